"""Text and CSV sources, sinks, and the validation jobs' flags."""

from __future__ import annotations

import os

import helpers
from chatlens.operators import keywords as K
from chatlens.operators import segment as S
from chatlens.plans import keywords
from chatlens.sources import files


def test_line_numbers_hold_across_splits(spark, scratch_dir):
    folder = f"{scratch_dir}/logs/a"
    os.makedirs(folder)
    for day in ("2024-01-01", "2024-01-02"):
        with open(f"{folder}/{day}.log", "w", encoding="utf-8") as fh:
            fh.write("\n".join(str(i) for i in range(1, 50_001)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = files.scan_logs(spark, f"{scratch_dir}/logs/*/*.log")
        bad = lines.where("CAST(line AS BIGINT) <> line_no").count()
        assert bad == 0 and lines.count() == 100_000
        assert {r.log_date.isoformat() for r in lines.select("log_date").distinct().collect()} == {"2024-01-01", "2024-01-02"}
        assert files.scan_log_day(spark, f"{scratch_dir}/logs", "2024-01-02").count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_message_csv_round_trip_keeps_edges(spark, scratch_dir):
    # Invented rows with commas, quotes, a backslash, the text null, a lone tab and nulls.
    rows = [("[t]", "g(1)", "u(2)", 'a,"b"'), ("[t]", "g(1)", "u(2)", "a,\\"), (None, None, None, "null"),
            ("[t]", "g", "u", "\t"), ("[t]", "g", "u", " x "), ("[t]", "g", "u", "")]
    df = spark.createDataFrame(rows, "log_time string, chat_group string, sender string, message string")
    files.write_messages(df, f"{scratch_dir}/csv")
    assert helpers.rows_of(files.scan_messages(spark, f"{scratch_dir}/csv")) == helpers.rows_of(df)


def test_one_line_export_splits_and_keeps_line_breaks(spark, scratch_dir):
    # Invented texts with line breaks, and with backslashes that look like escaped ones.
    texts = ["a\nb", "\r\n", "a\\nb", "\\\n", "\\\\n", "\\", "\n\\", '"\n"', "x,\ny", "", None, "\\r\r"]
    df = spark.createDataFrame([("[t]", None, "u", t) for t in texts * 400], "log_time string, chat_group string, sender string, message string")
    files.write_messages(df.coalesce(1), f"{scratch_dir}/lines", one_line=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        back = files.scan_messages(spark, f"{scratch_dir}/lines", one_line=True)
        assert back.rdd.getNumPartitions() > 3
        assert helpers.rows_of(back) == helpers.rows_of(df)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_word_file_round_trip_and_lexicon(spark, scratch_dir):
    # An invented word list with edge spaces, a blank line, a repeat and a bare comma.
    path = f"{scratch_dir}/words.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("蓝牙耳机\n  耳机\t\n\n耳机\n，\nT恤 衫\n")
    entries = files.scan_word_file(spark, path)
    assert [r.entry for r in entries.orderBy("line_no").collect()] == ["蓝牙耳机", "  耳机\t", "", "耳机", "，", "T恤 衫"]
    lex = {r.word: r.atoms for r in S.scan_lexicon(entries).collect()}
    assert lex == {"蓝牙耳机": 4, "耳机": 2, "，": 1, "T恤 衫": 4}
    stop = K.stop_words(entries)
    files.write_word_list(stop, f"{scratch_dir}/stop_out")
    back = files.scan_word_file(spark, f"{scratch_dir}/stop_out")
    assert sorted(r.entry for r in back.collect()) == sorted(r.word for r in stop.collect())


def test_stopword_audit(spark, sf0001):
    out = {r.entry: r for r in keywords.stopword_lexicon_overlap(spark, sf0001).collect()}
    assert out[""].is_blank and out[""].copies >= 1
    assert out["cq"].case_variants >= 1 and out["CQ"].case_variants >= 1
    assert out["\\t"].escape_text and not out["cq"].escape_text
