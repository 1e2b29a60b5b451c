"""Snapshot sink and stream runner: retried batches, replacement, and query tracking."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import rows_of, spark_rows
from tributary.session import new_dir, unique_name
from tributary.streaming.run import StreamRunner, snapshot_writer


def test_snapshot_retry_and_replacement(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS snapshot_test")
    write = snapshot_writer("snapshot_test", scratch)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write(first, 0)
    write(first, 0)
    assert spark_rows(spark.table("snapshot_test")) == rows_of([("a", 1), ("b", 2)])
    second = spark.createDataFrame([("a", 3), ("c", 1)], "k string, n bigint")
    write(second, 1)
    assert spark_rows(spark.table("snapshot_test")) == rows_of([("a", 3), ("c", 1)])


def test_snapshot_of_a_stream_without_files_is_empty(spark, scratch):
    spark.createDataFrame([], "k string").write.parquet(f"{scratch}/src")
    for part in os.listdir(f"{scratch}/src".removeprefix("file:")):
        if part.startswith("part"):
            os.remove(f"{scratch}/src/{part}".removeprefix("file:"))
    counts = spark.readStream.schema("k string").parquet(f"{scratch}/src").groupBy("k").count()
    for rows in ([], [("a", 1)]):
        with StreamRunner(spark) as runner:
            found = runner.drain_to_snapshot(counts, "empty_snapshot_test", f"{scratch}/snap", f"{scratch}/ck", state_partitions=1)
            assert spark_rows(found) == rows and found.columns == ["k", "count"]
        spark.createDataFrame([("a",)], "k string").write.mode("append").parquet(f"{scratch}/src")


def test_runner_drains_complete_aggregate_and_stops(spark, scratch):
    src = scratch + "/src"
    spark.createDataFrame([("a",), ("b",), ("a",)], "k string").write.parquet(src)
    spark.sql("DROP TABLE IF EXISTS runner_test")
    stream = spark.readStream.schema("k string").parquet(src).groupBy("k").count()
    with StreamRunner(spark) as runner:
        first = runner.drain_to_snapshot(stream, "runner_test", scratch + "/snap", scratch + "/ck", state_partitions=2)
        assert runner.active() == []
        assert len(runner.started) == 1
    assert spark_rows(first) == rows_of([("a", 2), ("b", 1)])
    spark.createDataFrame([("b",)], "k string").write.mode("append").parquet(src)
    with StreamRunner(spark) as runner:
        second = runner.drain_to_snapshot(stream, "runner_test", scratch + "/snap", scratch + "/ck")
    assert spark_rows(second) == rows_of([("a", 2), ("b", 2)])
    assert spark_rows(spark.table("runner_test")) == rows_of([("a", 2), ("b", 2)])


labels = st.lists(st.sampled_from(["sit", "walk", "bike", None]), min_size=1, max_size=30)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=labels, cuts=st.lists(st.integers(0, 30), max_size=3))
def test_drained_counts_equal_batch_counts_however_files_are_split(spark, values, cuts):
    root = new_dir(spark, "split")
    bounds = sorted({0, len(values), *[c % (len(values) + 1) for c in cuts]})
    for lo, hi in zip(bounds, bounds[1:]):
        spark.createDataFrame([(v,) for v in values[lo:hi]], "gt string").coalesce(1).write.mode("append").parquet(root + "/src")
    stream = spark.readStream.schema("gt string").option("maxFilesPerTrigger", 1).parquet(root + "/src")
    table = unique_name("split_counts")
    with StreamRunner(spark) as runner:
        drained = runner.drain_to_snapshot(stream.groupBy("gt").count(), table, root + "/snap", root + "/ck", state_partitions=2)
    batch = spark.read.parquet(root + "/src").groupBy("gt").count()
    assert spark_rows(drained) == spark_rows(batch)


def test_snapshot_writer_keeps_only_its_newest_snapshots(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS snapshot_keep")
    write = snapshot_writer("snapshot_keep", scratch, keep=2)
    for batch_id in range(4):
        write(spark.createDataFrame([("a", batch_id)], "k string, n bigint"), batch_id)
    folders = sorted(os.listdir(scratch.removeprefix("file:")))
    assert folders == ["snapshot-000000002", "snapshot-000000003"]
    assert spark_rows(spark.table("snapshot_keep")) == [("a", 3)]
