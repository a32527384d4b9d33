"""Jobs over raw text logs and plain word-list files, as the bot writes them.

The table-based jobs read delivered lines with their delivery times; these
read ``<instance>/<YYYY-MM-DD>.log`` text files directly, number their lines
by byte offset, and run the same cleaning and keyword operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import faces as FO
from chatlens.operators import keywords as K
from chatlens.operators import logs as L
from chatlens.operators import segment as S
from chatlens.plans.common import run_folder
from chatlens.sources import files


def clean_text_logs(spark: SparkSession, log_glob: str, out_dir: str | None = None) -> DataFrame:
    """Clean messages of every matching text log; also written as a headerless CSV."""
    msgs = L.clean_lines(files.scan_logs(spark, log_glob)).select(*L.RECORD_COLUMNS, "log_date")
    out = run_folder(spark, "clean_text_logs", out_dir)
    files.write_messages(msgs, f"{out}/csv")
    return msgs


def text_log_faces(spark: SparkSession, log_glob: str) -> DataFrame:
    """Face counts per day and group straight from text logs."""
    msgs = L.clean_lines(files.scan_logs(spark, log_glob))
    return FO.face_report(msgs, by=["log_date", "chat_group"])


def daily_keywords_from_text(
    spark: SparkSession,
    log_glob: str,
    user_dict_path: str,
    stop_list_path: str,
    groups: Sequence[str],
    n: int = 200,
) -> DataFrame:
    """Per-day word-cloud weights of the given groups from text logs and word files.

    Every day matched by ``log_glob`` is done in one pass.
    """
    msgs = L.clean_lines(files.scan_logs(spark, log_glob))
    labels = spark.createDataFrame([(g,) for g in groups], "group_label string")
    picked = K.watched(msgs, labels)
    lexicon = S.scan_lexicon(files.scan_word_file(spark, user_dict_path))
    stop = K.stop_words(files.scan_word_file(spark, stop_list_path))
    counts = K.remove_stopwords(K.keyword_counts(picked, lexicon, by=["log_date"]), stop)
    return K.cloud_weights(counts, n, by=["log_date"])
