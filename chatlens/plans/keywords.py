"""Keyword jobs: segmentation, word counts, rankings, trends and word-list audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.text import strip_faces
from chatlens.operators import keywords as K
from chatlens.operators import segment as S
from chatlens.operators.faces import face_report
from chatlens.operators.joins import small_side
from chatlens.plans.cleaning import DELIVERED_LINES_SQL
from chatlens.plans.common import materialize, messages, run_folder
from chatlens.sources import files, tables

# Words grouped by message need no further shuffle, as these two are among their keys.
MESSAGE_KEY = ["log_file", "line_no"]

# Log lines whose words one task gathers on average, however long the log.
TASK_LINES = 1 << 15


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scan_lexicon(tables.read_user_dict(spark, data_dir))


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.stop_words(tables.read_stop_list(spark, data_dir))


def watch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_watch_groups(spark, data_dir)


def scan_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dictionary as distinct trimmed words with their length in atoms."""
    return lexicon(spark, data_dir).select("word", "atoms")


def _faceless_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    # Clustered by message before segmentation, which makes many rows of each.
    return messages(spark, data_dir).withColumn("message", strip_faces("message")).repartition(*MESSAGE_KEY)


def segment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-mode tokens of every clean message, faces removed."""
    toks = S.segment_full(_faceless_messages(spark, data_dir), lexicon(spark, data_dir), MESSAGE_KEY)
    return toks.select("log_file", "line_no", "pos", "len", "word")


def segment_precise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precise-mode tokens of every clean message, faces removed."""
    toks = S.segment_precise(_faceless_messages(spark, data_dir), lexicon(spark, data_dir), MESSAGE_KEY)
    return toks.select("log_file", "line_no", "pos", "len", "word")


def _archive_counts(spark: SparkSession, data_dir: str, csv_path: str | None = None, one_line: bool = False) -> DataFrame:
    """Full-mode word counts of the watched groups' archived messages, stop words included."""
    archive = files.scan_messages(spark, csv_path, one_line) if csv_path else tables.read_archived_messages(spark, data_dir)
    picked = K.watched(archive, watch_groups(spark, data_dir))
    return K.keyword_counts(picked, lexicon(spark, data_dir))


def keyword_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, csv_path: str | None = None, one_line: bool = False
) -> DataFrame:
    """Stop-filtered word counts for the watched groups in the archived messages.

    ``csv_path`` reads them from a headerless CSV export instead of the table,
    ``one_line`` from one with a line for each message.

    Writes the counts before stop-word removal as a headerless CSV and the
    distinct token list as a text file, one word per line.
    """
    out = run_folder(spark, "keyword_report", out_dir)
    counts = materialize(_archive_counts(spark, data_dir, csv_path, one_line), f"{out}/counts")
    files.write_frequencies(counts, f"{out}/frequencies_csv")
    files.write_word_list(counts.select("word"), f"{out}/vocabulary_txt")
    return K.remove_stopwords(counts, stopwords(spark, data_dir)).select("word", "frequency")


def staged_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word and emoticon counts from a CSV export of the cleaned log: ``report, term, frequency``.

    The two reports read nothing but the export, as jobs on another cluster
    would, and the counts equal those without the export in between.
    """
    out = run_folder(spark, "staged_reports", out_dir)
    files.write_messages(messages(spark, data_dir), f"{out}/messages_csv", one_line=True)
    words = keyword_report(spark, data_dir, f"{out}/words", csv_path=f"{out}/messages_csv", one_line=True)
    faces = face_report(files.scan_messages(spark, f"{out}/messages_csv", one_line=True).select("message"))
    return words.select(F.lit("word").alias("report"), F.col("word").alias("term"), "frequency").union(
        faces.select(F.lit("face"), "face_id", "frequency")
    )


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.remove_stopwords(_archive_counts(spark, data_dir), stopwords(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct words of the keyword report's segmentation, stop words included; written one per line."""
    out = run_folder(spark, "vocabulary", out_dir)
    words = materialize(_archive_counts(spark, data_dir).select("word"), f"{out}/words")
    files.write_word_list(words, f"{out}/vocabulary_txt")
    return words


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent stop-filtered words of the keyword report, ranked."""
    return K.top_words(_report(spark, data_dir), 100).select("rank", "word", "frequency")


def cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 keyword-report words with weights scaled to the most frequent."""
    return K.cloud_weights(_report(spark, data_dir), 200)


def _watched_log_counts(spark: SparkSession, data_dir: str, by: list[str], mode: str = "full") -> DataFrame:
    msgs = K.watched(messages(spark, data_dir), watch_groups(spark, data_dir))
    counts = K.keyword_counts(msgs, lexicon(spark, data_dir), by=by, mode=mode)
    return K.remove_stopwords(counts, stopwords(spark, data_dir))


def daily_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day, the top 200 stop-filtered words of the watched groups with cloud weights."""
    counts = _watched_log_counts(spark, data_dir, ["log_date"])
    return K.cloud_weights(counts, 200, by=["log_date"]).select("log_date", "word", "frequency", "rank", "weight")


def daily_group_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day and watched group, the top 50 stop-filtered words with cloud weights."""
    counts = _watched_log_counts(spark, data_dir, ["log_date", "chat_group"])
    return K.cloud_weights(counts, 50, by=["log_date", "chat_group"]).select(
        "log_date", "chat_group", "word", "frequency", "rank", "weight"
    )


def keyword_report_by_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-filtered word counts from the raw log for each report of the watch list."""
    reports = watch_groups(spark, data_dir).select(F.col("group_label").alias("chat_group"), "report").distinct()
    msgs = messages(spark, data_dir).join(small_side(reports), "chat_group")
    counts = K.keyword_counts(msgs, lexicon(spark, data_dir), by=["report"])
    return K.remove_stopwords(counts, stopwords(spark, data_dir)).select("report", "word", "frequency")


def keyword_report_precise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-filtered precise-mode word counts of the watched groups in the raw log."""
    return _watched_log_counts(spark, data_dir, [], mode="precise").select("word", "frequency")


def word_frequency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-mode counts per day, group and word over all clean messages, stop words kept.

    ``messages`` counts distinct messages holding the word: each distinct
    text adds its message count once per word it holds.
    """
    by = ["log_date", "chat_group"]
    texts = K.distinct_texts(messages(spark, data_dir), by)
    toks = K.text_tokens(texts, lexicon(spark, data_dir), by)
    per_text = toks.groupBy(*by, "_h1", "_h2", "_mult", "word").agg(F.count(F.lit(1)).alias("_n"))
    return per_text.groupBy(*by, "word").agg(
        F.sum(F.col("_n") * F.col("_mult")).cast("bigint").alias("frequency"),
        F.sum("_mult").cast("bigint").alias("messages"),
    )


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _watched_log_counts(spark, data_dir, ["log_date"])


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stop-filtered keyword counts with the change from the calendar day before."""
    daily = _daily(spark, data_dir)
    prev = daily.select(F.date_add("log_date", 1).alias("log_date"), "word", F.col("frequency").alias("prev_frequency"))
    out = daily.join(prev, ["log_date", "word"], "left").withColumn(
        "prev_frequency", F.coalesce("prev_frequency", F.lit(0)).cast("bigint")
    )
    return out.select(
        "log_date", "word", "frequency", "prev_frequency", (F.col("frequency") - F.col("prev_frequency")).alias("change")
    )


def rising_keywords(
    spark: SparkSession, data_dir: str, min_count: int = 10, factor: float = 3.0, days: int = 7
) -> DataFrame:
    """Keywords whose daily count is at least ``factor`` times their mean over the ``days`` before.

    Missing days count 0. Only days with ``days`` full days of log before them
    are judged; the log's first day comes from the data.
    """
    daily = _daily(spark, data_dir)
    first_day = tables.read_log_lines(spark, data_dir).agg(F.min("log_date")).scalar()
    day_no = F.datediff("log_date", F.lit("1970-01-01").cast("date"))
    window = Window.partitionBy("word").orderBy(day_no).rangeBetween(-days, -1)
    with_base = daily.withColumn(
        "baseline", F.coalesce(F.sum("frequency").over(window), F.lit(0)).cast("double") / F.lit(float(days))
    )
    judged = with_base.where(F.datediff("log_date", first_day) >= days)
    rising = judged.where((F.col("frequency") >= min_count) & (F.col("frequency") >= F.lit(factor) * F.col("baseline")))
    ratio = F.when(F.col("baseline") > 0, F.col("frequency") / F.col("baseline"))
    return rising.select("log_date", "word", "frequency", "baseline", ratio.alias("ratio"))


def tfidf_group_keywords(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per chat group, the ``n`` words with the highest tf-idf over groups."""
    msgs = messages(spark, data_dir).where(F.col("chat_group").isNotNull())
    counts = K.keyword_counts(msgs, lexicon(spark, data_dir), by=["chat_group"])
    tf = K.remove_stopwords(counts, stopwords(spark, data_dir)).withColumnRenamed("frequency", "tf")
    # Stored, as the counts are read three times.
    tf = materialize(tf, f"{run_folder(spark, 'tfidf_group_keywords', None)}/counts")
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    groups = tf.agg(F.count_distinct("chat_group")).scalar()
    scored = tf.join(df, "word").withColumn("score", F.col("tf") * F.log(groups / F.col("df")))
    order = Window.partitionBy("chat_group").orderBy(F.col("score").desc(), F.col("word"))
    top = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n)
    return top.select("chat_group", "rank", "word", "tf", "df", "score")


def word_cooccurrence(spark: SparkSession, data_dir: str, min_messages: int = 5) -> DataFrame:
    """Pairs of distinct keywords in the same watched-group message, held by at least ``min_messages``.

    Exact, with Apriori pruning: a pair can only reach the threshold if both
    words do, so words held by fewer messages are dropped before pairs are
    formed. Pairs come from each distinct word set once, weighted by the
    number of messages with that text.
    """
    msgs = K.watched(messages(spark, data_dir), watch_groups(spark, data_dir))
    texts = K.distinct_texts(msgs)
    toks = K.text_tokens(texts, lexicon(spark, data_dir))
    words = K.remove_stopwords(toks.select("_h1", "_h2", "_mult", "word").distinct(), stopwords(spark, data_dir))
    support = words.groupBy("word").agg(F.sum("_mult").alias("_support")).where(F.col("_support") >= min_messages)
    frequent = words.join(support.select("word"), "word", "left_semi")
    sets = frequent.groupBy("_h1", "_h2", "_mult").agg(F.array_sort(F.collect_list("word")).alias("_w"))
    # Each word meets those after it, one row at a time, so that no row holds all pairs of a text.
    first = sets.select("_mult", "_w", F.posexplode("_w").alias("_i", "word_a"))
    pairs = first.select("_mult", "word_a", F.explode(F.slice("_w", F.col("_i") + 2, F.size("_w"))).alias("word_b"))
    counted = pairs.groupBy("word_a", "word_b").agg(F.sum("_mult").cast("bigint").alias("messages"))
    return counted.where(F.col("messages") >= min_messages)


def oov_terms(spark: SparkSession, data_dir: str, min_occurrences: int = 3) -> DataFrame:
    """Frequent runs of two or more uncovered Han atoms: candidates for new lexicon words."""
    texts = K.distinct_texts(messages(spark, data_dir), ["chat_group"])
    key = ["chat_group", "_h1", "_h2", "_mult"]
    runs = S.uncovered_runs(texts, lexicon(spark, data_dir), key, text="_text")
    per_text = runs.groupBy("term", *key).agg(F.count(F.lit(1)).alias("_n"))
    out = per_text.groupBy("term").agg(
        F.sum(F.col("_n") * F.col("_mult")).cast("bigint").alias("occurrences"),
        F.sum("_mult").cast("bigint").alias("messages"),
        F.count_distinct("chat_group").alias("groups"),
    )
    return out.where(F.col("occurrences") >= min_occurrences)


def word_postings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A word-to-message index: token positions of each word in each clean message.

    Written as Parquet partitioned by the word's first character, so a lookup
    reads one partition.
    """
    out = run_folder(spark, "word_postings", out_dir)
    # Gathering positions sorts all words of a task, so tasks get more with the log, not larger.
    tasks = tables.read_log_lines(spark, data_dir).count() // TASK_LINES + 1
    msgs = _faceless_messages(spark, data_dir).repartition(tasks, *MESSAGE_KEY)
    toks = S.segment_full(msgs, lexicon(spark, data_dir), MESSAGE_KEY)
    postings = toks.groupBy("word", "log_file", "line_no").agg(F.array_sort(F.collect_list("pos")).alias("positions"))
    postings = postings.withColumn("n", F.size("positions")).withColumn("first_char", F.substring("word", 1, 1))
    table = materialize(postings, f"{out}/postings", partition_by=["first_char"])
    return table.select("word", "log_file", "line_no", "positions", "n")


def keyword_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword shares of the watched groups: archived period against logged period."""
    before = _report(spark, data_dir)
    after = _watched_log_counts(spark, data_dir, [])
    b_total = before.agg(F.sum("frequency")).scalar()
    a_total = after.agg(F.sum("frequency")).scalar()
    joined = before.select("word", F.col("frequency").alias("before_count")).join(
        after.select("word", F.col("frequency").alias("after_count")), "word", "full"
    )
    bc = F.coalesce("before_count", F.lit(0)).cast("bigint")
    ac = F.coalesce("after_count", F.lit(0)).cast("bigint")
    shares = joined.select(
        "word",
        bc.alias("before_count"),
        ac.alias("after_count"),
        (bc / b_total).alias("before_share"),
        (ac / a_total).alias("after_share"),
    )
    return shares.withColumn("delta", F.col("after_share") - F.col("before_share"))


def dedupe_word_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stop list without repeats, one empty entry kept; written one word per line to a new path."""
    out = run_folder(spark, "dedupe_word_list", out_dir)
    entries = tables.read_stop_list(spark, data_dir)
    deduped = entries.groupBy(F.col("entry").alias("word")).agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )
    table = materialize(deduped, f"{out}/entries")
    files.write_word_list(table.orderBy("first_line_no"), f"{out}/word_list_txt")
    return table


def stopword_lexicon_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the stop list against the lexicon: overlaps, blanks, repeats, case variants, escapes."""
    entries = tables.read_stop_list(spark, data_dir)
    distinct = entries.groupBy("entry").agg(F.count(F.lit(1)).alias("copies"))
    lex = small_side(lexicon(spark, data_dir).select(F.col("word").alias("entry"), F.lit(True).alias("_in")))
    variants = distinct.groupBy(F.lower("entry").alias("_low")).agg(F.count(F.lit(1)).alias("_same"))
    out = (
        distinct.withColumn("_low", F.lower("entry"))
        .join(variants, "_low")
        .join(lex, "entry", "left")
    )
    return out.select(
        "entry",
        F.coalesce("_in", F.lit(False)).alias("in_lexicon"),
        F.col("entry").rlike(r"(?U)^\s*$").alias("is_blank"),
        "copies",
        (F.col("_same") - 1).cast("bigint").alias("case_variants"),
        F.col("entry").rlike(r"\\\p{L}").alias("escape_text"),
    )


# Reference SQL for DuckDB. The segmentation CTEs read ``seg_input(id, grp,
# text)``; each query defines that input first. RE2 spells Han and Latin as
# script classes.
_ATOM_RE2 = r"\p{Han}|[\p{Latin}0-9]+|[\t\n\r\p{Z}]|[^\p{Han}\p{Latin}0-9\t\n\r\p{Z}]+"

LEXICON_SQL = r"""
lex_raw AS (
  SELECT DISTINCT regexp_replace(entry, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS word FROM user_dict
),
lexicon AS (SELECT word, CAST(len(regexp_extract_all(word, 'ATOM')) AS INTEGER) AS atoms FROM lex_raw WHERE word <> ''),
kmax AS (SELECT max(atoms) AS k FROM lexicon)
""".replace("ATOM", _ATOM_RE2)

SEGMENT_SQL = r"""
seg_atoms AS (SELECT id, grp, regexp_extract_all(text, 'ATOM') AS a FROM seg_input WHERE text IS NOT NULL),
seg_pos AS (SELECT id, grp, a, unnest(generate_series(1, len(a))) AS p FROM seg_atoms),
seg_cand AS (
  SELECT id, grp, CAST(p - 1 AS INTEGER) AS pos, CAST(l AS INTEGER) AS len, array_to_string(a[p:p + l - 1], '') AS word
  FROM (SELECT id, grp, a, p, unnest(generate_series(1, least((SELECT k FROM kmax), len(a) - p + 1))) AS l FROM seg_pos)
),
seg_pieces AS (
  SELECT * FROM seg_cand WHERE len = 1 OR word IN (SELECT word FROM lexicon WHERE atoms >= 2)
),
seg_full AS (
  SELECT id, grp, pos, len, word FROM (
    SELECT *, max(CASE WHEN len >= 2 THEN pos + len END)
      OVER (PARTITION BY id ORDER BY pos, len DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
    FROM seg_pieces)
  WHERE len >= 2 OR e IS NULL OR e <= pos
),
seg_best AS (SELECT id, grp, pos, max(len) AS len, arg_max(word, len) AS word FROM seg_pieces GROUP BY id, grp, pos),
seg_precise AS (
  WITH RECURSIVE walk(id, grp, pos, len, word) AS (
    SELECT id, grp, pos, len, word FROM seg_best WHERE pos = 0
    UNION ALL
    SELECT b.id, b.grp, b.pos, b.len, b.word FROM walk w JOIN seg_best b ON b.id = w.id AND b.pos = w.pos + w.len
  )
  SELECT * FROM walk
)
""".replace("ATOM", _ATOM_RE2)

_FACE_RE2 = r"\[CQ:face,id=[0-9]+\]"

_ARCHIVE_INPUT_SQL = r"""
seg_input AS (
  SELECT row_number() OVER () AS id, NULL AS grp, regexp_replace(message, 'FACE', '', 'g') AS text
  FROM archived_messages
  WHERE chat_group IN (SELECT group_label FROM watch_groups) AND message IS NOT NULL
)
""".replace("FACE", _FACE_RE2)

_ARCHIVE_COUNTS_SQL = """,
counts AS (SELECT word, count(*) AS frequency FROM seg_full GROUP BY word),
report AS (SELECT * FROM counts WHERE word NOT IN (SELECT entry FROM stop_list))
"""

SCAN_LEXICON_SQL = "WITH" + LEXICON_SQL + "SELECT word, atoms FROM lexicon"

KEYWORD_REPORT_SQL = "WITH" + LEXICON_SQL + "," + _ARCHIVE_INPUT_SQL + "," + SEGMENT_SQL.rstrip() + _ARCHIVE_COUNTS_SQL + "SELECT word, frequency FROM report"

VOCABULARY_SQL = "WITH" + LEXICON_SQL + "," + _ARCHIVE_INPUT_SQL + "," + SEGMENT_SQL.rstrip() + _ARCHIVE_COUNTS_SQL + "SELECT word FROM counts"

TOP_WORDS_SQL = (
    "WITH" + LEXICON_SQL + "," + _ARCHIVE_INPUT_SQL + "," + SEGMENT_SQL.rstrip() + _ARCHIVE_COUNTS_SQL
    + "SELECT row_number() OVER (ORDER BY frequency DESC, word) AS rank, word, frequency FROM report "
    + "ORDER BY frequency DESC, word LIMIT 100"
)

CLOUD_WEIGHTS_SQL = (
    "WITH" + LEXICON_SQL + "," + _ARCHIVE_INPUT_SQL + "," + SEGMENT_SQL.rstrip() + _ARCHIVE_COUNTS_SQL
    + """, top AS (SELECT word, frequency, row_number() OVER (ORDER BY frequency DESC, word) AS rank FROM report)
SELECT word, frequency, rank, frequency / max(frequency) OVER () AS weight FROM top WHERE rank <= 200"""
)

_LOG_INPUT_SQL = r"""
seg_input AS (
  SELECT struct_pack(log_file := log_file, line_no := line_no) AS id, NULL AS grp, regexp_replace(message, 'FACE', '', 'g') AS text FROM clean
)
""".replace("FACE", _FACE_RE2)

SEGMENT_FULL_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _LOG_INPUT_SQL + "," + SEGMENT_SQL
    + "SELECT struct_extract(id, 'log_file') AS log_file, struct_extract(id, 'line_no') AS line_no, pos, len, word FROM seg_full"
)

SEGMENT_PRECISE_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _LOG_INPUT_SQL + "," + SEGMENT_SQL
    + "SELECT struct_extract(id, 'log_file') AS log_file, struct_extract(id, 'line_no') AS line_no, pos, len, word FROM seg_precise"
)

_WATCHED_LOG_INPUT_SQL = r"""
seg_input AS (
  SELECT struct_pack(log_file := log_file, line_no := line_no) AS id, log_date AS grp, regexp_replace(message, 'FACE', '', 'g') AS text FROM clean
  WHERE chat_group IN (SELECT group_label FROM watch_groups)
)
""".replace("FACE", _FACE_RE2)

DAILY_KEYWORDS_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _WATCHED_LOG_INPUT_SQL + "," + SEGMENT_SQL
    + """, daily AS (
  SELECT grp AS log_date, word, count(*) AS frequency FROM seg_full
  WHERE word NOT IN (SELECT entry FROM stop_list) GROUP BY grp, word
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY frequency DESC, word) AS rank FROM daily
)
SELECT log_date, word, frequency, rank, frequency / max(frequency) OVER (PARTITION BY log_date) AS weight
FROM ranked WHERE rank <= 200"""
)

KEYWORD_TREND_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _WATCHED_LOG_INPUT_SQL + "," + SEGMENT_SQL
    + """, daily AS (
  SELECT grp AS log_date, word, count(*) AS frequency FROM seg_full
  WHERE word NOT IN (SELECT entry FROM stop_list) GROUP BY grp, word
)
SELECT d.log_date, d.word, d.frequency, coalesce(p.frequency, 0) AS prev_frequency,
       d.frequency - coalesce(p.frequency, 0) AS change
FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.log_date = d.log_date - INTERVAL 1 DAY"""
)

KEYWORD_REPORT_PRECISE_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _WATCHED_LOG_INPUT_SQL + "," + SEGMENT_SQL
    + """SELECT word, count(*) AS frequency FROM seg_precise
WHERE word NOT IN (SELECT entry FROM stop_list) GROUP BY word"""
)

WORD_FREQUENCY_DAILY_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL
    + r""",
seg_input AS (
  SELECT struct_pack(log_file := log_file, line_no := line_no) AS id, struct_pack(log_date := log_date, chat_group := chat_group) AS grp, regexp_replace(message, 'FACE', '', 'g') AS text FROM clean
),""".replace("FACE", _FACE_RE2)
    + SEGMENT_SQL
    + """SELECT struct_extract(grp, 'log_date') AS log_date, struct_extract(grp, 'chat_group') AS chat_group, word, count(*) AS frequency, count(DISTINCT id) AS messages
FROM seg_full GROUP BY grp, word"""
)

DEDUPE_WORD_LIST_SQL = "SELECT entry AS word, min(line_no) AS first_line_no, count(*) AS copies FROM stop_list GROUP BY entry"

TFIDF_GROUP_KEYWORDS_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL
    + r""",
seg_input AS (
  SELECT struct_pack(log_file := log_file, line_no := line_no) AS id, chat_group AS grp,
         regexp_replace(message, 'FACE', '', 'g') AS text FROM clean WHERE chat_group IS NOT NULL
),""".replace("FACE", _FACE_RE2)
    + SEGMENT_SQL
    + """, tf AS (
  SELECT grp AS chat_group, word, count(*) AS tf FROM seg_full WHERE word NOT IN (SELECT entry FROM stop_list) GROUP BY 1, 2
), df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
g AS (SELECT count(DISTINCT chat_group) AS n FROM tf),
scored AS (SELECT tf.chat_group, tf.word, tf.tf, df.df, tf.tf * ln((SELECT n FROM g) / df.df) AS score FROM tf JOIN df USING (word)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY chat_group ORDER BY score DESC, word) AS rank FROM scored)
SELECT chat_group, rank, word, tf, df, score FROM ranked WHERE rank <= 20"""
)

OOV_TERMS_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL
    + r""",
seg_input AS (
  SELECT struct_pack(log_file := log_file, line_no := line_no) AS id, chat_group AS grp,
         regexp_replace(message, 'FACE', '', 'g') AS text FROM clean
),""".replace("FACE", _FACE_RE2)
    + SEGMENT_SQL
    + r""", cover AS (
  SELECT *, max(CASE WHEN len >= 2 THEN pos + len END)
    OVER (PARTITION BY id ORDER BY pos, len DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM seg_pieces
), free AS (
  SELECT id, grp, pos, word FROM cover WHERE len = 1 AND (e IS NULL OR e <= pos) AND regexp_matches(word, '^\p{Han}$')
), isl AS (
  SELECT *, pos - row_number() OVER (PARTITION BY id ORDER BY pos) AS island FROM free
), runs AS (
  SELECT id, any_value(grp) AS grp, string_agg(word, '' ORDER BY pos) AS term, count(*) AS n FROM isl GROUP BY id, island
)
SELECT term, count(*) AS occurrences, count(DISTINCT id) AS messages, count(DISTINCT grp) AS groups
FROM runs WHERE n >= 2 GROUP BY term HAVING count(*) >= 3"""
)

RISING_KEYWORDS_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _WATCHED_LOG_INPUT_SQL + "," + SEGMENT_SQL
    + """, daily AS (
  SELECT grp AS log_date, word, count(*) AS frequency FROM seg_full
  WHERE word NOT IN (SELECT entry FROM stop_list) GROUP BY grp, word
), base AS (
  SELECT d.log_date, d.word, d.frequency,
         coalesce((SELECT sum(p.frequency) FROM daily p WHERE p.word = d.word
                   AND p.log_date BETWEEN d.log_date - INTERVAL 7 DAY AND d.log_date - INTERVAL 1 DAY), 0) / 7.0 AS baseline
  FROM daily d
  WHERE d.log_date >= (SELECT min(log_date) FROM log_lines) + INTERVAL 7 DAY
)
SELECT log_date, word, frequency, baseline, CASE WHEN baseline > 0 THEN frequency / baseline END AS ratio
FROM base WHERE frequency >= 10 AND frequency >= 3 * baseline"""
)

KEYWORD_SHIFT_SQL = (
    "WITH" + DELIVERED_LINES_SQL + "," + LEXICON_SQL + "," + _ARCHIVE_INPUT_SQL + "," + SEGMENT_SQL.rstrip()
    + _ARCHIVE_COUNTS_SQL
    + r""", seg_input2 AS (
  SELECT struct_pack(log_file := log_file, line_no := line_no) AS id, regexp_replace(message, 'FACE', '', 'g') AS text FROM clean
  WHERE chat_group IN (SELECT group_label FROM watch_groups)
), a2 AS (SELECT id, regexp_extract_all(text, 'ATOM') AS a FROM seg_input2),
p2 AS (SELECT id, a, unnest(generate_series(1, len(a))) AS p FROM a2),
c2 AS (
  SELECT id, CAST(p - 1 AS INTEGER) AS pos, CAST(l AS INTEGER) AS len, array_to_string(a[p:p + l - 1], '') AS word
  FROM (SELECT id, a, p, unnest(generate_series(1, least((SELECT k FROM kmax), len(a) - p + 1))) AS l FROM p2)
), pc2 AS (SELECT * FROM c2 WHERE len = 1 OR word IN (SELECT word FROM lexicon WHERE atoms >= 2)),
f2 AS (
  SELECT word FROM (SELECT *, max(CASE WHEN len >= 2 THEN pos + len END)
    OVER (PARTITION BY id ORDER BY pos, len DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e FROM pc2)
  WHERE len >= 2 OR e IS NULL OR e <= pos
), after AS (SELECT word, count(*) AS frequency FROM f2 WHERE word NOT IN (SELECT entry FROM stop_list) GROUP BY word),
j AS (
  SELECT coalesce(b.word, a.word) AS word, coalesce(b.frequency, 0) AS bc, coalesce(a.frequency, 0) AS ac
  FROM report b FULL JOIN after a ON a.word = b.word
)
SELECT word, bc AS before_count, ac AS after_count, bc / (SELECT sum(frequency) FROM report) AS before_share,
       ac / (SELECT sum(frequency) FROM after) AS after_share,
       ac / (SELECT sum(frequency) FROM after) - bc / (SELECT sum(frequency) FROM report) AS delta
FROM j""".replace("FACE", _FACE_RE2).replace("ATOM", _ATOM_RE2)
)
