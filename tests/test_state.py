"""Jobs that keep state across runs: upserts, incremental cleaning, streams, restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

import helpers
from chatlens.operators import logs as L
from chatlens.operators import upserts
from chatlens.plans import cleaning, incremental, stores
from chatlens.plans.common import records
from chatlens.sources import tables
from chatlens.streaming import logs as ST


def test_upsert_inserts_updates_and_ignores_reruns(spark, scratch_dir):
    root, part = f"{scratch_dir}/store", F.substring("k", 1, 1)

    def merge(*rows):
        table = upserts.upsert(spark, root, spark.createDataFrame(rows, "k string, v long, w string"), ["k"], part)
        return helpers.rows_of(table), spark.read.parquet(f"{root}/rows").count()

    first = [("a1", 1, "x"), ("a2", 2, None), ("b1", 3, "x")]
    assert merge(*first) == (first, 3) and merge(*first) == (first, 3)
    second = [("a2", 5, None), ("b1", 3, "x"), ("c1", None, None)]
    assert merge(*second) == ([first[0], second[0], second[1], second[2]], 5)


def test_a_merge_that_stopped_is_completed_by_the_next(spark, scratch_dir):
    root, schema = f"{scratch_dir}/store", "k string, v long"
    upserts.upsert(spark, root, spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], schema), ["k"])
    # What a stop amid the second merge may leave: some of its rows.
    spark.createDataFrame([("b", 2, 2, "all")], f"{schema}, _merge long, _part string").write.mode("append").partitionBy("_part").parquet(f"{root}/rows")
    update = spark.createDataFrame([("b", 2), ("c", 2)], schema)
    assert helpers.rows_of(upserts.upsert(spark, root, update, ["k"])) == [("a", 1), ("b", 2), ("c", 2)]
    assert spark.read.parquet(f"{root}/rows").count() == 5


def test_merge_messages_rerun_changes_nothing(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/messages"
    copies = stores.message_copies(records(spark, sf0001))
    once = helpers.rows_of(stores.merge_message_store(spark, root, copies))
    twice = helpers.rows_of(stores.merge_message_store(spark, root, copies))
    assert once == twice and spark.read.parquet(f"{root}/rows").count() == copies.count()
    helpers.assert_same(stores.fold_messages(copies), helpers.duck(sf0001), stores.MERGE_MESSAGES_SQL)


def test_merge_messages_in_two_halves_equals_one_merge(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/halves"
    copies = stores.message_copies(records(spark, sf0001))
    first_files = copies.select("log_file").distinct().orderBy("log_file").limit(10)
    stores.merge_message_store(spark, root, copies.join(first_files, "log_file", "left_semi"))
    merged = stores.merge_message_store(spark, root, copies.join(first_files, "log_file", "left_anti"))
    assert helpers.rows_of(merged) == helpers.rows_of(stores.fold_messages(copies))


def test_member_registry_matches_reference(spark, odd):
    helpers.assert_same(stores.member_registry_upsert(spark, odd), helpers.duck(odd), stores.MEMBER_REGISTRY_UPSERT_SQL)


def test_incremental_runs_with_restart_equal_batch(spark, odd, scratch_dir):
    root = f"{scratch_dir}/incremental"
    source = tables.read_log_lines(spark, odd)
    cuts = incremental.shipping_cuts(source, 3)
    incremental.run_once(spark, root, source, upto=cuts[0])
    # A run that stops before its commit leaves folders no reader trusts.
    spark.createDataFrame([("x",)], "log_file string").write.parquet(f"{root}/files/run=000002-stopped")
    for cut in cuts[1:]:
        incremental.run_once(spark, root, source, upto=cut)
    incremental.run_once(spark, root, source)
    assert not incremental.run_once(spark, root, source)

    # A copy that stopped before its commit is no state; a whole one has each line and message once.
    copy = f"{scratch_dir}/compacted"
    spark.createDataFrame([("x",)], "log_file string").write.parquet(f"{copy}/files/run=000001-stopped")
    incremental.compact(spark, root, copy)
    assert helpers.rows_of(incremental.current_messages(spark, copy)) == helpers.rows_of(incremental.current_messages(spark, root))
    assert spark.read.parquet(f"{copy}/messages").count() == incremental.current_messages(spark, root).count()
    assert not incremental.run_once(spark, copy, source) and len(incremental.committed_runs(spark, copy)) == 1
    got = incremental.current_messages(spark, root).select(*L.RECORD_COLUMNS)
    helpers.assert_same(got, helpers.duck(odd), cleaning.CLEAN_LOGS_SQL)


def _write_in_delivery_order(spark, data_dir: str, folder: str, parts: int) -> list[str]:
    """Split the delivered lines into ``parts`` Parquet files by shipping time."""
    lines = tables.read_log_lines(spark, data_dir)
    cuts = incremental.shipping_cuts(lines, parts)
    bounds = [None, *cuts, None]
    paths = []
    for i in range(parts):
        part = lines
        if bounds[i] is not None:
            part = part.where(F.col("shipped_at") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("shipped_at") <= F.lit(bounds[i + 1]))
        path = f"{folder}/staging/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_gives_batch_result_without_duplicates(spark, odd, scratch_dir):
    inbox = f"{scratch_dir}/inbox"
    os.makedirs(inbox)
    parts = _write_in_delivery_order(spark, odd, scratch_dir, 4)

    def deliver(i: int) -> None:
        src = [f for f in os.listdir(parts[i]) if f.endswith(".parquet")][0]
        os.link(os.path.join(parts[i], src), os.path.join(inbox, f"lines-{i:03d}.parquet"))

    root = f"{scratch_dir}/stream"
    deliver(0)
    deliver(1)
    ST.run_stream(ST.line_stream(spark, inbox), root, derived={"faces": ST.face_counts_per_file})
    runs_before = len(incremental.committed_runs(spark, root))
    # Restart from the same checkpoint with the remaining files delivered.
    deliver(2)
    deliver(3)
    ST.run_stream(ST.line_stream(spark, inbox), root, derived={"faces": ST.face_counts_per_file})
    runs = incremental.committed_runs(spark, root)
    assert len(runs) == runs_before + 2
    con = helpers.duck(odd)
    helpers.assert_same(incremental.current_messages(spark, root).select(*L.RECORD_COLUMNS), con, cleaning.CLEAN_LOGS_SQL)
    helpers.assert_same(ST.face_counts_from_state(spark, root), con, ST.FACE_COUNTS_STREAM_SQL)
    # Replaying a committed batch id is recognised and skipped.
    assert not incremental.process(spark, root, tables.read_log_lines(spark, odd), batch_id=0)


def test_a_run_reads_the_delivered_lines_twice(spark, sf0001, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = tables.read_log_lines(spark, sf0001)
    # Once for its days and latest delivery, once to store the lines.
    assert incremental.run_once(spark, f"{scratch_dir}/state", lines.mapInArrow(counted, lines.schema))
    assert read.value == 2 * lines.count()


def test_files_of_a_run_are_found_once(spark, sf0001, scratch_dir):
    read, root = [], f"{scratch_dir}/state"
    lines = tables.read_log_lines(spark, sf0001)
    incremental.process(spark, root, lines, before_commit=lambda runs, days: read.extend(days.inputFiles()))
    assert read and all("/files/" in f for f in read)
    # The same lines again touch no file and change nothing.
    before = helpers.rows_of(incremental.current_messages(spark, root))
    assert incremental.process(spark, root, lines) and helpers.rows_of(incremental.current_messages(spark, root)) == before


def test_late_line_reopens_its_record(spark, scratch_dir):
    from test_cleaning import log_frame

    path = "logs/a/2024-01-01.log"
    lines = log_frame(spark, {path: ["[d t] [INFO]: 收到群 g(1) 内 u(2) 的消息: 甲", "乙 (7)"]})
    early = lines.where("line_no = 1")
    late = lines.where("line_no = 2").withColumn("shipped_at", F.col("shipped_at") + F.expr("INTERVAL 2 DAYS"))
    root = f"{scratch_dir}/late"
    incremental.process(spark, root, early, upto=dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
    # Alone, the header's body loses its last character to the id cut and is dropped.
    assert incremental.current_messages(spark, root).count() == 0
    incremental.process(spark, root, late, upto=dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc))
    assert [r.message for r in incremental.current_messages(spark, root).collect()] == ["甲乙"]


def test_waiting_files_are_cleaned_in_one_batch(spark, sf0001, scratch_dir):
    lines = tables.read_log_lines(spark, sf0001)
    lines.repartition(3).write.parquet(f"{scratch_dir}/log_lines.parquet")
    ST.run_stream(ST.stream_source(spark, scratch_dir), f"{scratch_dir}/state")
    assert len(incremental.committed_runs(spark, f"{scratch_dir}/state")) == 1
    assert incremental.current_messages(spark, f"{scratch_dir}/state").count() == L.clean_logs(lines).count()
