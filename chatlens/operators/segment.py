"""Dictionary segmentation of messages, as Spark joins and windows.

A message is split into *atoms*: one Han character, a run of Latin letters
and ASCII digits, one white-space character, or a run of anything else. A
*match* is 2 to K consecutive atoms spelling a lexicon word, K being the
longest word in atoms.

* Full mode emits every match, overlaps included, plus each atom that no
  match covers.
* Precise mode walks left to right, taking the longest match at each
  position, else the single atom.

The word list becomes one regular expression, a tree of common beginnings that
finds the longest word at a place, so a message is cut where it stands: it is
neither shuffled nor sorted. Shorter words at the same place are beginnings of the
longest one, and a broadcast lookup adds them. A word list too large for an
expression is joined instead (:func:`segment_pieces`), by the first two atoms of
each run, with the same tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import patterns as P
from chatlens.functions.text import trim_space
from chatlens.operators.joins import small_side

TOKEN_TYPE = "array<struct<pos:int,len:int,word:string>>"

# Word lists up to this many words are searched by a regular expression.
PATTERN_WORDS = 20_000

# Up to this length in atoms of the longest word, the places before an atom are looked at one by one.
NEAR = 8

# A place where an atom ends: not within a run of Latin letters and digits, or of other
# characters. The Han range is written out for its letters beyond U+FFFF, without
# which looking back would see half a letter. A common Han character is always a whole atom.
ATOM_END = (
    rf"(?:(?<={P.COMMON_HAN})|"
    r"(?!(?<=[\p{IsLatin}0-9])[\p{IsLatin}0-9]"
    "|(?<=[^\\p{IsHan}\U00020000-\U000323af\\p{IsLatin}0-9\\t\\n\\r\\p{Z}])"
    r"[^\p{IsHan}\p{IsLatin}0-9\t\n\r\p{Z}]))"
)


def atoms(text: Column | str) -> Column:
    """The atoms of a text, left to right."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(P.ATOM), 0)


def scan_lexicon(entries: DataFrame, column: str = "entry") -> DataFrame:
    """Word-list lines to distinct lexicon words with their length in atoms.

    Each entry is trimmed of edge white space, Unicode spaces included; empty
    results are dropped; words compare exactly.
    """
    words = entries.select(trim_space(column).alias("word")).where(F.col("word") != "").distinct()
    return words.withColumn("atoms", F.size(atoms("word")).cast("int"))


def atoms_count(word: Column | str) -> Column:
    """A word's length in atoms."""
    return F.size(atoms(word)).cast("int")


def segment_pieces(
    df: DataFrame, lexicon: DataFrame, key: Sequence[str], text: str = "message"
) -> DataFrame:
    """All atoms and all matches of each text: ``key, pos, len, word``.

    Rows with ``len = 1`` are atoms; longer rows are matches. Null and empty
    texts give no rows. The lexicon must be distinct, as matches would
    otherwise repeat.
    """
    multi = lexicon.where(F.col("atoms") >= 2).select("word", "atoms")
    longest = multi.agg(F.max(F.length("word"))).first()[0]
    texts = df.where(F.col(text).isNotNull())
    if not longest:
        rows = texts.select(*key, F.posexplode(atoms(text)).alias("pos", "word"))
        return rows.select(*key, "pos", F.lit(1).alias("len"), "word")
    first_two = F.array_join(F.slice(atoms("word"), 1, 2), "")
    words = multi.groupBy(first_two.alias("_two")).agg(F.collect_list(F.struct(F.col("atoms").alias("len"), "word")).alias("_words"))
    after = F.regexp_extract_all(text, F.lit(f"(?:{P.ATOM})(?=((?s:.{{0,{longest}}})))"), F.lit(1))
    rows = texts.select(*key, F.posexplode(F.arrays_zip(atoms(text).alias("atom"), after.alias("after"))).alias("pos", "_a"))
    ahead = rows.select(
        *key,
        "pos",
        F.col("_a.atom").alias("_atom"),
        F.concat("_a.atom", "_a.after").alias("_ahead"),
        F.concat("_a.atom", F.regexp_extract("_a.after", f"^(?:{P.ATOM})", 0)).alias("_two"),
    )

    def fits(w: Column) -> Column:
        # The character after the word must begin an atom of its own.
        more = F.substring(F.col("_ahead"), F.lit(1), F.length(w["word"]) + 1)
        ends = F.length(more) == F.length(w["word"])
        return F.col("_ahead").startswith(w["word"]) & (ends | (atoms_count(more) > w["len"]))

    single = F.array(F.struct(F.lit(1).alias("len"), F.col("_atom").alias("word")))
    found = F.when(F.col("_words").isNull(), single).otherwise(F.concat(single, F.filter("_words", fits)))
    return ahead.join(small_side(words), "_two", "left").select(*key, "pos", F.inline(found))


def full_mode(pieces: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every match plus each atom no match covers."""
    ordered = Window.partitionBy(*key).orderBy(F.col("pos"), F.col("len").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    end = F.max(F.when(F.col("len") >= 2, F.col("pos") + F.col("len"))).over(ordered)
    covered = pieces.withColumn("_end", end)
    keep = (F.col("len") >= 2) | F.col("_end").isNull() | (F.col("_end") <= F.col("pos"))
    return covered.where(keep).select(*key, "pos", "len", "word")


def precise_mode(pieces: DataFrame, key: Sequence[str]) -> DataFrame:
    """One non-overlapping split, the longest match at each reached position.

    An atom that no match spans from the left and none starts at is always
    reached (no step can jump over it) and always taken alone, so it is
    emitted directly. Only the remaining pieces, the longest at each of
    their positions, go through the left-to-right walk, a fold over each
    message's sorted pieces: a piece is taken when it starts at or after the
    end of the last piece taken.
    """
    is_match = F.col("len") >= 2
    order = Window.partitionBy(*key).orderBy("pos")
    reach = F.max(F.when(is_match, F.col("pos") + F.col("len"))).over(
        order.rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = pieces.select(
        *key, "pos", "len", "word", reach.alias("_reach"), F.max("len").over(order.rangeBetween(0, 0)).alias("_best")
    )
    alone = (F.col("_reach").isNull() | (F.col("_reach") <= F.col("pos"))) & (F.col("_best") == 1)
    lone = marked.where(alone).select(*key, "pos", "len", "word")
    rest = marked.where(~alone & (F.col("len") == F.col("_best")))
    gathered = rest.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("pos", "len", "word"))).alias("_p"))
    start = F.struct(F.lit(0).alias("next"), F.array().cast(TOKEN_TYPE).alias("out"))
    walk = F.aggregate(
        "_p",
        start,
        lambda acc, x: F.when(
            x["pos"] >= acc["next"],
            F.struct((x["pos"] + x["len"]).alias("next"), F.array_append(acc["out"], x).alias("out")),
        ).otherwise(acc),
        lambda acc: acc["out"],
    )
    walked = gathered.select(*key, F.explode(walk).alias("_t")).select(
        *key, F.col("_t.pos").alias("pos"), F.col("_t.len").alias("len"), F.col("_t.word").alias("word")
    )
    return lone.unionByName(walked)


def _escaped(text: str) -> str:
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def _any_of(endings: list[str]) -> str:
    """A pattern for the longest of ``endings``, sorted and distinct, that a text goes on with."""
    shared = os.path.commonprefix(endings)
    rest = [e[len(shared):] for e in endings]
    if rest == [""]:
        return _escaped(shared)
    longer = [(c, list(same)) for c, same in groupby((e for e in rest if e), key=lambda e: e[0])]
    # With nothing more to come the shorter word counts, so longer ones are tried first.
    return _escaped(shared) + f"(?:{_branches(longer)}{'|' if rest[0] == '' else ''})"


def _branches(by_first: list[tuple[str, list[str]]]) -> str:
    """Alternatives by first character, halved again and again so that few are tried."""
    if len(by_first) <= 4:
        return "|".join(_any_of(same) for _, same in by_first)
    half = len(by_first) // 2
    parts = by_first[:half], by_first[half:]
    return "|".join(f"(?=[{_escaped(p[0][0])}-{_escaped(p[-1][0])}])(?:{_branches(p)})" for p in parts)


def word_pattern(lexicon: DataFrame) -> str | None:
    """A pattern for the longest word of several atoms at a place; None for more than ``PATTERN_WORDS`` words."""
    words = lexicon.where(F.col("atoms") >= 2).select("word").limit(PATTERN_WORDS + 1).collect()
    if len(words) > PATTERN_WORDS:
        return None
    # Without any word, a pattern that never matches.
    return f"(?:{_any_of(sorted({r[0] for r in words}))}){ATOM_END}" if words else "(?!)"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def longest_tokens(text: str, lexicon: DataFrame, pattern: str) -> Column:
    """``pos, len, word`` for the longest word at each atom of a text, or the atom itself if no word holds it."""
    reach = lexicon.agg(F.max("atoms")).first()[0] or 1
    longest = F.regexp_extract_all(text, F.lit(f"(?=({pattern}|{P.ATOM}))(?:{P.ATOM})"), F.lit(1))
    sized = F.transform(longest, lambda w, i: F.struct(i.alias("pos"), word_atoms(w).alias("len"), w.alias("word")))

    def kept(tokens: Column) -> Column:
        def covered(i: Column) -> Column:
            # A word that starts further back than the longest one reaches can't cover this atom.
            if reach > NEAR:
                before = F.slice(tokens, F.greatest(i - (reach - 2), F.lit(1)), F.least(i, F.lit(reach - 1)))
                return F.exists(before, lambda t: t["pos"] + t["len"] > i)
            # Looking at each place in turn is quicker than copying a few.
            spans = [F.coalesce(F.get(tokens, i - back)["len"] > back, F.lit(False)) for back in range(1, reach)]
            return reduce(lambda a, b: a | b, spans)

        return F.filter(tokens, lambda t, i: (t["len"] > 1) | ~covered(i))

    return _once(sized, kept) if reach > 1 else sized


def word_atoms(word: Column) -> Column:
    """:func:`atoms_count` of a word or atom, which most often is one character."""
    return F.when(F.length(word) == 1, 1).otherwise(atoms_count(word))


def segment_full(df: DataFrame, lexicon: DataFrame, key: Sequence[str], text: str = "message") -> DataFrame:
    """Full-mode tokens ``key, pos, len, word`` of each text."""
    pattern = word_pattern(lexicon)
    if pattern is None:
        return full_mode(segment_pieces(df, lexicon, key, text), key)
    rows = df.where(F.length(text) > 0).select(*key, F.inline(longest_tokens(text, lexicon, pattern)))
    # The words that a word begins with, itself included, where there are others.
    words = lexicon.where(F.col("atoms") >= 2).select("word", "atoms")
    begun = words.select(F.col("word").alias("_longest"), F.explode(F.transform(F.sequence(F.lit(2), "atoms"), lambda n: F.struct(
        n.alias("len"), F.array_join(F.slice(atoms("word"), 1, n), "").alias("word")))).alias("_t"))
    begun = begun.join(words.select(F.col("word").alias("_known")), F.col("_t.word") == F.col("_known"), "left_semi")
    lists = begun.groupBy("_longest").agg(F.collect_list("_t").alias("_words")).where(F.size("_words") > 1)
    found = rows.join(small_side(lists), F.col("word") == F.col("_longest"), "left")
    return found.select(*key, "pos", F.inline(F.coalesce("_words", F.array(F.struct("len", "word")))))


def segment_precise(df: DataFrame, lexicon: DataFrame, key: Sequence[str], text: str = "message") -> DataFrame:
    """Precise-mode tokens ``key, pos, len, word`` of each text."""
    pattern = word_pattern(lexicon)
    if pattern is None:
        return precise_mode(segment_pieces(df, lexicon, key, text), key)
    words = F.regexp_extract_all(text, F.lit(f"{pattern}|{P.ATOM}"), F.lit(0))
    # A word takes as many places as it has atoms, so that its place in the list is its position.
    places = F.flatten(F.transform(words, lambda w: F.concat(F.array(w), F.array_repeat(F.lit(None).cast("string"), word_atoms(w) - 1))))
    tokens = df.where(F.length(text) > 0).select(*key, F.posexplode(places).alias("pos", "word")).where("word is not null")
    return tokens.select(*key, "pos", word_atoms(F.col("word")).alias("len"), "word")


def uncovered_han_runs(pieces: DataFrame, key: Sequence[str]) -> DataFrame:
    """Maximal runs of two or more consecutive Han atoms that no match covers.

    Returns ``key, pos, term``. Runs are found with the gaps-and-islands
    pattern: uncovered Han atoms whose position minus their rank agrees form
    one run.
    """
    ordered = Window.partitionBy(*key).orderBy(F.col("pos"), F.col("len").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    end = F.max(F.when(F.col("len") >= 2, F.col("pos") + F.col("len"))).over(ordered)
    atoms_only = pieces.withColumn("_end", end).where(F.col("len") == 1)
    free_han = atoms_only.where(
        (F.col("_end").isNull() | (F.col("_end") <= F.col("pos"))) & F.col("word").rlike(r"^\p{IsHan}$")
    )
    island = F.col("pos") - F.row_number().over(Window.partitionBy(*key).orderBy("pos"))
    runs = free_han.withColumn("_island", island).groupBy(*key, "_island").agg(
        F.min("pos").alias("pos"),
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]), "").alias(
            "term"
        ),
    )
    return runs.where(F.col("_n") >= 2).select(*key, "pos", "term")


def uncovered_runs(df: DataFrame, lexicon: DataFrame, key: Sequence[str], text: str = "message") -> DataFrame:
    """``key, term`` for each maximal run of two or more consecutive Han atoms that no word covers."""
    pattern = word_pattern(lexicon)
    if pattern is None:
        return uncovered_han_runs(segment_pieces(df, lexicon, key, text), key).select(*key, "term")
    # A word stands between atoms that aren't neighbours.
    left = F.transform(longest_tokens(text, lexicon, pattern), lambda t: F.when(t["len"] == 1, t["word"]).otherwise("\n"))
    runs = F.regexp_extract_all(F.array_join(left, ""), F.lit(r"\p{IsHan}{2,}"), F.lit(0))
    return df.where(F.length(text) > 0).select(*key, F.explode(runs).alias("term"))
