"""Cleaning chain: parsing, stitching, scrubbing and filtering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import helpers
from chatlens.functions import text as TX
from chatlens.operators import logs as L
from chatlens.plans import cleaning
from chatlens.sources import tables

# An invented 15-line log of one day; line 4 is empty. Names and groups are made up.
GOLDEN = [
    "boot banner",
    "[2024-01-01 09:00:00] [INFO]: 收到群 二手群(1001) 内 甲(1) 的消息: 出 蓝牙耳机 [CQ:face,id=14] (11)",
    "[2024-01-01 09:00:05] [INFO]: 收到群 二手群(1001) 内 乙 同学(2) 的消息: [CQ:reply,id=11][CQ:at,qq=1] 收耳机",
    "",
    "还收充电宝(全新) (-12)",
    "[2024-01-01 09:00:06] [INFO]: 群 二手群(1001) 内 甲(1) 上传了文件: a.pdf",
    "[2024-01-01 09:00:07] [INFO]: 新成员 丙(3) 进入了群 二手群(1001)",
    "[2024-01-01 09:00:08] [INFO]: 成员 丁(4) 离开了群 二手群(1001)",
    "[2024-01-01 09:00:09] [INFO]: 发送群 二手群(1001) 的消息: 欢迎",
    "请看公告 (13)",
    "[2024-01-01 09:00:10] [INFO]: 收到群 超市群(1002) 内 丙(3) 的消息: [CQ:image,file=a.image,url=https://example.com/a?b=1] (14)",
    '[2024-01-01 09:00:11] [INFO]: 收到群 超市群(1002) 内 丙(3) 的消息: [CQ:json,data={"a":1}] (15)',
    "[2024-01-01 09:00:12] [INFO]: 收到群 超市群(1002) 内 甲(1) 的消息: 冰红茶[CQ:face,id=14][CQ:face,id=178] (16)",
    "[2024-01-01 09:00:13] [INFO]: 收到群 闲聊群(1003) 内 乙 同学(2) 的消息: 猫[CQ:face,id=999] (17)",
    "[2024-01-01 09:00:14] [INFO]: 收到群 闲聊群(1003) 内 甲(1) 的消息: null (18)",
]

GOLDEN_MESSAGES = [
    ("logs/a/2024-01-01.log", 1, None, None, None, "bootbanne"),
    ("logs/a/2024-01-01.log", 2, "[2024-01-01 09:00:00]", "二手群(1001)", "甲(1)", "出蓝牙耳机[CQ:face,id=14]"),
    ("logs/a/2024-01-01.log", 3, "[2024-01-01 09:00:05]", "二手群(1001)", "乙 同学(2)", "收耳机还收充电宝(全新)"),
    ("logs/a/2024-01-01.log", 13, "[2024-01-01 09:00:12]", "超市群(1002)", "甲(1)", "冰红茶[CQ:face,id=14][CQ:face,id=178]"),
    ("logs/a/2024-01-01.log", 14, "[2024-01-01 09:00:13]", "闲聊群(1003)", "乙 同学(2)", "猫[CQ:face,id=999]"),
    ("logs/a/2024-01-01.log", 15, "[2024-01-01 09:00:14]", "闲聊群(1003)", "甲(1)", "null"),
]


def log_frame(spark, files: dict[str, list[str]], copies: int = 1):
    rows = []
    base = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    for path, lines in files.items():
        day = dt.date.fromisoformat(path.rsplit("/", 1)[1][:10])
        instance = path.split("/")[1]
        for i, line in enumerate(lines, start=1):
            for c in range(copies):
                rows.append((path, i, line, day, instance, base + dt.timedelta(hours=c)))
    return spark.createDataFrame(rows, tables.LOG_LINES_SCHEMA)


def golden_lines(spark, copies: int = 1):
    return log_frame(spark, {"logs/a/2024-01-01.log": GOLDEN}, copies)


def test_golden_clean(spark):
    got = L.clean_logs(golden_lines(spark)).select(*L.RECORD_COLUMNS)
    assert helpers.rows_of(got) == sorted(GOLDEN_MESSAGES, key=repr)


def test_golden_clean_with_repeated_deliveries_and_tiny_blocks(spark):
    parsed = L.parsed_lines(golden_lines(spark, copies=3))
    for block in (1, 2, 3, 5, 64):
        recs = L.stitch_lines(parsed, block_lines=block)
        got = L.clean_records(recs).select(*L.RECORD_COLUMNS)
        assert helpers.rows_of(got) == sorted(GOLDEN_MESSAGES, key=repr), block


def test_stitch_counts(spark):
    recs = L.stitched_records(golden_lines(spark))
    assert recs.count() == 9
    assert L.parsed_lines(golden_lines(spark)).count() == 12


@pytest.mark.parametrize("block", [1, 2, 7, 1 << 16])
def test_stitch_blocks_match_reference(spark, sf001, block):
    con = helpers.duck(sf001)
    parsed = L.parsed_lines(tables.read_log_lines(spark, sf001))
    got = L.stitch_lines(parsed, block_lines=block).select(*L.RECORD_COLUMNS, "n_lines")
    helpers.assert_same(got, con, cleaning.STITCH_LINES_SQL)


@pytest.mark.parametrize("block", [3, 1 << 16])
def test_stitch_across_files_matches_reference(spark, sf001, block):
    con = helpers.duck(sf001)
    parsed = L.parsed_lines(tables.read_log_lines(spark, sf001))
    got = L.stitch_lines(parsed, across_files=True, block_lines=block).select(*L.RECORD_COLUMNS, "n_lines")
    helpers.assert_same(got, con, cleaning.STITCH_LINES_ACROSS_FILES_SQL)


def test_across_files_joins_leading_continuation(spark):
    files = {
        "logs/a/2024-01-01.log": ["[2024-01-01 09:00:00] [INFO]: 收到群 g(1) 内 u(2) 的消息: 甲乙"],
        "logs/a/2024-01-02.log": ["丙 (1)"],
    }
    lines = log_frame(spark, files)
    per_file = L.clean_logs(lines).select("line_no", "chat_group", "message")
    assert helpers.rows_of(per_file) == sorted([(1, "g(1)", "甲"), (1, None, "丙")], key=repr)
    across = L.clean_records(L.stitched_records(lines, across_files=True)).select("message").collect()
    assert [r.message for r in across] == ["甲乙丙"]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("parse_lines", cleaning.PARSE_LINES_SQL),
        ("clean_logs", cleaning.CLEAN_LOGS_SQL),
        ("clean_log_day", cleaning.CLEAN_LOG_DAY_SQL),
        ("number_lines", cleaning.NUMBER_LINES_SQL),
        ("dedupe_deliveries", cleaning.DEDUPE_DELIVERIES_SQL),
        ("stitch_lines_across_files", cleaning.STITCH_LINES_ACROSS_FILES_SQL),
    ],
)
def test_jobs_match_reference(spark, sf001, odd, name, sql):
    for folder in (sf001, odd):
        helpers.assert_same(getattr(cleaning, name)(spark, folder), helpers.duck(folder), sql)


def test_clean_logs_writes_csv_round_trip(spark, sf0001, scratch_dir):
    from chatlens.sources import files

    out = cleaning.clean_logs(spark, sf0001, out_dir=f"{scratch_dir}/clean")
    back = files.scan_messages(spark, f"{scratch_dir}/clean/csv")
    assert helpers.rows_of(back) == helpers.rows_of(out.select("log_time", "chat_group", "sender", "message"))


def test_header_fields_equal_the_whole_pattern(spark):
    import re

    start = "[2024-01-01 09:00:00] [INFO]: "
    # Made up for the test: senders and messages that hold, or end in, the words between the two.
    lines = [start + x for x in (
        "收到群 甲(1) 内 乙(2) 的消息: 好", "收到群 甲(1) 内 乙 的消息: 丙 的消息: 好 (1)", "收到群 甲(1) 内 乙 的消息: 丙 的消息: ",
        "收到群 甲(1) 内 乙 的消息:  的消息: ", "收到群 甲(1) 内 乙 的消息: ", "收到群 甲(1) 内  的消息: 好", "收到群 甲 (1) 内 乙 的消息: 好",
        "收到群 甲(1) 内 乙 的消息:  ", "发送群 甲(1) 的消息: 好 的消息: ", "发送群 甲(1) 的消息: ", "发送群 甲(1) 的消息: 😀 (1",
    )]
    received = re.compile(r"(\[\S+ \S+\]) \[INFO\]: 收到群 (\S+) 内 (.+) 的消息: (.+)", re.S)
    sent = re.compile(r"(\[\S+ \S+\]) \[INFO\]: 发送群 (\S+) 的消息: (.+)", re.S)

    def fields(line):
        if m := sent.match(line):
            return ("sent", m[1], m[2], "self", m[3])
        return ("received", *m.groups()) if (m := received.match(line)) else ("continuation", None, None, None, line)

    parsed = L.parse_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string"))
    got = [tuple(r)[1:] for r in parsed.orderBy("i").select("i", "kind", "log_time", "chat_group", "sender", "message").collect()]
    assert got == [fields(x) for x in lines]


def test_message_id_trailer(spark):
    df = spark.createDataFrame([(s,) for s in ["a(b) (1)", "abc", "a(b)c", "a（1）", ""]], "m string")
    got = [r[0] for r in df.select(TX.strip_message_id("m")).collect()]
    assert got == ["a(b) ", "ab", "a", "a（1", ""]


def test_markup_rules(spark):
    cases = {
        "[CQ:at,name=甲]x": "x",
        "[CQ:json,data=1]x": "x",
        "[CQ:at,name=a b]": "[CQ:at,name=a b]",
        "[CQ:image,url=a&amp;b]": "[CQ:image,url=a&amp;b]",
        "[CQ:shake]": "[CQ:shake]",
        "[CQ:face,id=1]y": "[CQ:face,id=1]y",
        "[CQ:facex,id=1]y": "y",
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = dict(df.select("m", TX.strip_markup("m")).collect())
    assert got == cases


def test_parse_edge_cases(spark):
    lines = log_frame(
        spark,
        {
            "logs/a/2024-01-01.log": [
                "[d t] [INFO]: 收到群 a b(1) 内 u(2) 的消息: x (3)",
                "[d t] [INFO]: 收到群 g 内 u 的消息: a 的消息: b",
                "[d t] [INFO]: 收到群 g 内 u 的消息: ",
                "[d t] [WARNING]: f(x)",
            ]
        },
    )
    got = L.parse_lines(lines).orderBy("line_no").select("kind", "sender", "message").collect()
    assert got[0].kind == "continuation" and got[0].message.startswith("[d t]")
    assert (got[1].kind, got[1].sender, got[1].message) == ("received", "u 的消息: a", "b")
    assert got[2].kind == "continuation"
    assert got[3].kind == "continuation"


def test_empty_input_has_schema(spark):
    empty = spark.createDataFrame([], tables.LOG_LINES_SCHEMA)
    out = L.clean_logs(empty).select(*L.RECORD_COLUMNS)
    assert out.count() == 0
    assert out.columns == L.RECORD_COLUMNS


def test_day_reads_only_its_partition(spark, sf001):
    plan = cleaning.clean_log_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "log_date" in plan and "PushedFilters: [IsNotNull(log_date), EqualTo(log_date" in plan


def test_number_lines_is_consecutive(spark, sf001):
    out = cleaning.number_lines(spark, sf001)
    n = out.count()
    stats = out.agg(F.min("idx"), F.max("idx"), F.countDistinct("idx")).first()
    assert (stats[0], stats[1], stats[2]) == (0, n - 1, n)


@pytest.mark.parametrize("block", [1, 5])
def test_number_lines_with_small_blocks_matches_reference(spark, odd, block):
    lines = L.drop_system_events(L.dedupe_deliveries(tables.read_log_lines(spark, odd)))
    helpers.assert_same(L.number_lines(lines, block_lines=block), helpers.duck(odd), cleaning.NUMBER_LINES_SQL)


def test_a_system_line_without_a_name_is_a_continuation(spark):
    # Invented lines: an upload that names its file, and one cut off before the name.
    head = "[2024-01-01 09:00:00] [INFO]: "
    lines = [head + "收到群 甲(1) 内 乙(2) 的消息: 早 (1)", head + "群 甲(1) 内 乙(2) 上传了文件: a.pdf", head + "群 甲(1) 内 乙(2) 上传了文件: "]
    got = L.stitched_records(log_frame(spark, {"logs/a/2024-01-01.log": lines})).collect()
    assert [r["message"] for r in got] == ["早 (1)" + lines[2]]
