"""Emoticon extraction, counts and catalog lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import helpers
from chatlens.operators import faces as FO
from chatlens.operators import logs as L
from chatlens.plans import faces
from test_cleaning import golden_lines


def joined(df, col):
    return df.withColumn(col, F.array_join(col, ","))


@pytest.mark.parametrize(
    "name,sql,array_col",
    [
        ("face_report", faces.FACE_REPORT_SQL, None),
        ("name_faces", faces.NAME_FACES_SQL, None),
        ("extract_face_ids", faces.EXTRACT_FACE_IDS_SQL, "face_ids"),
        ("collect_terms", faces.COLLECT_TERMS_SQL, "face_ids"),
        ("log_face_report", faces.LOG_FACE_REPORT_SQL, None),
        ("unknown_faces", faces.UNKNOWN_FACES_SQL, None),
        ("face_by_sender", faces.FACE_BY_SENDER_SQL, None),
    ],
)
def test_face_jobs_match_reference(spark, sf001, odd, name, sql, array_col):
    for folder in (sf001, odd):
        got = getattr(faces, name)(spark, folder)
        helpers.assert_same(got, helpers.duck(folder), sql)


def test_golden_face_counts(spark):
    msgs = L.clean_logs(golden_lines(spark))
    got = helpers.rows_of(FO.face_report(msgs))
    assert got == [("14", 2), ("178", 1), ("999", 1)]
    # An invented three-row catalog with a zero-padded code and an empty shortcut.
    catalog = spark.createDataFrame(
        [("014", "/sm", "smile"), ("178", "", "smirk"), ("200", "/un", "unused")],
        "face_code string, shortcut string, face_name string",
    )
    named = helpers.rows_of(FO.name_faces(FO.face_report(msgs), catalog))
    assert named == sorted([("14", 2, "/sm", "smile"), ("178", 1, "", "smirk"), ("999", 1, None, None)], key=repr)


def test_malformed_face_codes_give_nothing(spark):
    df = spark.createDataFrame(
        [("[CQ:face,id=1,type=sticker]",), ("[CQ:face",), ("[CQ:face,id=١]",), (None,), ("null",)], "message string"
    )
    assert FO.face_report(df).count() == 0


def test_collect_terms_sorts_by_code_point(spark):
    occ = spark.createDataFrame([("g", "14"), ("g", "100"), ("g", "14"), (None, "2")], "chat_group string, face_id string")
    got = {r.chat_group: (r.face_ids, r.n) for r in FO.collect_terms(occ, ["chat_group"]).collect()}
    assert got == {"g": (["100", "14", "14"], 3), None: (["2"], 1)}


def test_face_report_from_csv_export(spark, odd, scratch_dir):
    from chatlens.sources import files, tables

    files.write_messages(tables.read_archived_messages(spark, odd), f"{scratch_dir}/export")
    from_csv = faces.face_report(spark, odd, csv_path=f"{scratch_dir}/export")
    assert helpers.rows_of(from_csv) == helpers.rows_of(faces.face_report(spark, odd))
    back = files.scan_messages(spark, f"{scratch_dir}/export")
    assert helpers.rows_of(back) == helpers.rows_of(tables.read_archived_messages(spark, odd))
