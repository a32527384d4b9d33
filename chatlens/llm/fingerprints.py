"""Fingerprints of documents as multisets of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, entry by entry, modulo a power of two. Sums do
not depend on order, so the same paragraphs in any order give the same
fingerprint, and a paragraph is inserted or deleted by adding or subtracting
its vector, without the rest of the text.

A vector has a one (the paragraphs' count), two 62-bit hashes that make unequal
documents differ, and sets of lanes. A paragraph fills only one lane of a set.
Two documents then differ in just the lanes that their differing paragraphs
fall in, and the number of such lanes tells how many paragraphs differ. The
first set takes every paragraph, the next one in eight, and so on, so that
however long the documents are, some set has lanes left that do not differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanes of a set, in rows of ``SIDE``. A set tells about twice as many differing paragraphs.
SIDE, ROWS = 16, 8
WIDTH = SIDE * ROWS

# Sets, each of which takes one in ``THIN`` paragraphs of the one before. The last
# is not full even for the longest strings that Spark can hold.
SETS, THIN_BITS = 8, 3
THIN = 1 << THIN_BITS
LANES = SETS * (1 + WIDTH)  # every set begins with the count of its paragraphs

# Equal lanes from which a set is not full. With fewer, the next set tells more.
LEAST_EQUAL = 8
LANE_BITS, HASH_BITS = 32, 62
SUMS = 3  # entries before the lanes

# Line breaks end a paragraph. Long ones are cut at the ends of sentences and then
# every few words, so that a text in one line still has parts to compare.
BREAKS = r"\n+|(?<=[.!?。！？])\s+"
RUN = r"(?:\S+\s*){1,8}"


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text in order; a null text or one of white space has none."""
    return F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda p: F.regexp_extract_all(p, F.lit(RUN), F.lit(0))))


def _low(x: Column, bits: int) -> Column:
    return x.bitwiseAND(F.lit((1 << bits) - 1))


def _total(values: Column, bits: int) -> Column:
    """Sum of an array of numbers below 2^bits, modulo 2^bits."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda s, v: _low(s + v, bits))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of ``SUMS + LANES`` numbers.

    The lanes are filled in two steps, by row and then within each row, so each
    paragraph is looked at about ``SIDE + ROWS`` times rather than ``WIDTH``.
    """

    def of_parts(parts: Column) -> Column:
        second = F.transform(parts, lambda p: _low(F.xxhash64(p, F.lit(1)), HASH_BITS))
        return _let(
            F.transform(parts, lambda p: _low(F.xxhash64(p), HASH_BITS)),
            lambda first: F.concat(F.array(F.size(parts).cast("bigint"), _total(first, HASH_BITS), _total(second, HASH_BITS)), _sets(first)),
        )

    return _let(paragraphs(text), of_parts)


def _sets(hashes: Column, number: int = 0) -> Column:
    """The sets from ``number`` on, of which the first takes all ``hashes``."""
    found = [F.array(F.size(hashes).cast("bigint")), F.flatten(_lanes(hashes))]
    if number + 1 < SETS:
        # The bits above those that choose the lane, and below those that are summed.
        fewer = F.filter(hashes, lambda h: F.shiftright(h, 7 + THIN_BITS * number) % THIN == 0)
        found.append(_let(fewer, lambda rest: _sets(rest, number + 1)))
    empty = F.array_repeat(F.lit(0).cast("bigint"), (SETS - number) * (1 + WIDTH))
    return F.when(F.size(hashes) == 0, empty).otherwise(F.concat(*found))


def _lanes(hashes: Column) -> Column:
    """Sums of the hashes in every lane, as ``ROWS`` arrays of ``SIDE``."""
    by_row = F.transform(F.sequence(F.lit(0), F.lit(ROWS - 1)), lambda r: F.filter(hashes, lambda h: h % ROWS == r))
    return F.transform(
        by_row,
        lambda own: F.transform(
            F.sequence(F.lit(0), F.lit(SIDE - 1)),
            lambda c: F.aggregate(
                own,
                F.lit(0).cast("bigint"),
                lambda s, h: F.when(F.shiftright(h, 3) % SIDE == c, _low(s + F.shiftright(h, HASH_BITS - LANE_BITS), LANE_BITS)).otherwise(s),
            ),
        ),
    )


def _wrap(values: Column) -> Column:
    """Bring every entry back into its range."""
    return F.transform(values, lambda v, i: F.when(i == 0, v).when(i < SUMS, _low(v, HASH_BITS)).otherwise(_low(v, LANE_BITS)))


def insert(whole: Column, part: Column) -> Column:
    """Fingerprint of a document after the paragraphs of ``part`` are added to ``whole``."""
    return _wrap(F.zip_with(whole, part, lambda a, b: a + b))


def delete(whole: Column, part: Column) -> Column:
    """Fingerprint of a document after the paragraphs of ``part`` are taken out of ``whole``."""
    return _wrap(F.zip_with(whole, part, lambda a, b: a - b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two fingerprints have in common, from 0 to 1.

    1 for equal fingerprints, two empty ones included. Lanes fill up at random,
    so of ``d`` differing paragraphs about ``WIDTH * (1 - exp(-d / WIDTH))``
    lanes of a set show a difference. The first set that is not full tells the share.
    """

    def told_by(number: int) -> Column:
        count = SUMS + number * (1 + WIDTH)
        lanes = [F.slice(x, count + 2, WIDTH) for x in (a, b)]
        same = F.size(F.filter(F.zip_with(*lanes, lambda x, y: x == y), lambda e: e))
        both = F.greatest(a[count] + b[count], F.lit(1))
        return _let(same, lambda n: F.when(n >= LEAST_EQUAL, 1 + WIDTH * F.log(n / WIDTH) / both))

    share = F.coalesce(*[told_by(number) for number in range(SETS)], F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0)))


def as_text(values: Column) -> Column:
    """A fingerprint in hexadecimal, eight digits for each entry after the three sums."""
    return F.array_join(F.transform(values, lambda v, i: F.lpad(F.hex(v), F.when(i < SUMS, 16).otherwise(8), F.lit("0"))), "")
