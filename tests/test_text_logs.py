"""Jobs over raw text logs and word files, on the invented golden log."""

from __future__ import annotations

import os

import helpers
from chatlens.plans import text_logs
from test_cleaning import GOLDEN, GOLDEN_MESSAGES
from test_keywords import GROUPS, LEXICON, STOP


def write_golden(folder: str) -> str:
    os.makedirs(f"{folder}/logs/a")
    with open(f"{folder}/logs/a/2024-01-01.log", "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN) + "\n")
    with open(f"{folder}/dict.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(LEXICON) + "\n")
    with open(f"{folder}/stop.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(STOP) + "\n")
    return f"{folder}/logs/*/*.log"


def test_text_log_cleaning_and_faces(spark, scratch_dir):
    glob = write_golden(scratch_dir)
    msgs = text_logs.clean_text_logs(spark, glob, out_dir=f"{scratch_dir}/out")
    got = [(os.path.basename(r[0]), *r[1:]) for r in helpers.rows_of(msgs.select(*["log_file", "line_no", "log_time", "chat_group", "sender", "message"]))]
    want = [(os.path.basename(r[0]), *r[1:]) for r in sorted(GOLDEN_MESSAGES, key=repr)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    faces = {r.face_id: r.frequency for r in text_logs.text_log_faces(spark, glob).groupBy("face_id").sum("frequency").withColumnRenamed("sum(frequency)", "frequency").collect()}
    assert faces == {"14": 2, "178": 1, "999": 1}


def test_daily_keywords_from_text(spark, scratch_dir):
    glob = write_golden(scratch_dir)
    out = text_logs.daily_keywords_from_text(spark, glob, f"{scratch_dir}/dict.txt", f"{scratch_dir}/stop.txt", GROUPS, n=3)
    rows = [(r.word, r.frequency, r.rank, r.weight) for r in out.orderBy("rank").collect()]
    assert rows == [("耳机", 2, 1, 1.0), ("充电", 1, 2, 0.5), ("充电宝", 1, 3, 0.5)]
