"""Incremental landing ingest: resumable runs, reconciliation, full refresh and name counts."""

from __future__ import annotations

import collections
import datetime
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of, spark_rows
from tributary.plans.landing import jobs as landing

FILE_SCHEMA = "No decimal(10,0), Num int, Time timestamp, Name binary"


def _delivery(spark, rows, folder):
    spark.createDataFrame(rows, FILE_SCHEMA).write.mode("append").parquet(folder)


def _rows(start, n, name):
    return [(Decimal(start + i), i, datetime.datetime(2026, 3, 1, i % 24), bytearray(name.encode())) for i in range(n)]


def test_resumable_ingest_and_full_refresh(spark, scratch):
    landing_dir = scratch + "/landing"
    # Made-up landing records: a repeated row, an empty and a non-ASCII name.
    first = _rows(0, 3, "view") + [(Decimal(0), 0, None, bytearray(b""))]
    second = _rows(10, 2, "café") + _rows(10, 1, "café")
    target = landing.new_target(spark, "landing_test.events")
    _delivery(spark, first, landing_dir)
    assert landing.ingest(spark, landing_dir, target).count() == 4
    _delivery(spark, second, landing_dir)
    landing.ingest(spark, landing_dir, target)
    table = landing.ingest(spark, landing_dir, target)
    assert table.columns == ["No", "Num", "Time", "Name"]
    assert table.count() == 7
    names = sorted(r["Name"] for r in table.collect())
    assert names == ["", "café", "café", "café", "view", "view", "view"]
    assert spark_rows(landing.reconcile(spark, landing_dir, target.table)) == [(7, 7)]

    counts = landing.name_counts(spark, target, "landing_test.names")
    assert spark_rows(counts.select("Name", "records")) == rows_of([("", 1), ("view", 3), ("café", 3)])

    for expected in ([("new", 2)], [("new", 2), ("newer", 1)]):  # made-up names, counted from a saved state
        _delivery(spark, _rows(90, expected[-1][1], expected[-1][0]), landing_dir)
        landing.ingest(spark, landing_dir, target)
        resumed = landing.name_counts(spark, target, "landing_test.resumed", root=scratch + "/counts")
        assert spark_rows(resumed.where("Name like 'new%'").select("Name", "records")) == rows_of(expected)
    assert len(os.listdir((scratch + "/counts/checkpoint/commits").removeprefix("file:"))) >= 2
    table = spark.table(target.table)

    refreshed, new_target = landing.full_refresh(spark, landing_dir, target.table)
    assert new_target.checkpoint != target.checkpoint
    assert spark_rows(refreshed) == spark_rows(table)
    again, _ = landing.full_refresh(spark, landing_dir, target.table)
    assert spark_rows(again) == spark_rows(table)


def test_duplicate_records_match_brute_force(spark, scratch):
    landing_dir = scratch + "/dups"
    # Made-up deliveries: record 1 twice in one file and once in another, record 5 once.
    _delivery(spark, _rows(0, 2, "a") + _rows(1, 1, "a"), landing_dir)
    _delivery(spark, _rows(1, 1, "b") + _rows(5, 1, "b"), landing_dir)
    got = spark_rows(landing.duplicate_records(spark, landing_dir).select("No", "copies", "total_copies"))
    per_file = collections.Counter()
    local = landing_dir.removeprefix("file:")
    for name in os.listdir(local):
        if name.endswith(".parquet"):
            for no in pq.read_table(os.path.join(local, name)).column("No").to_pylist():
                per_file[(no, name)] += 1
    totals = collections.Counter()
    for (no, _), n in per_file.items():
        totals[no] += n
    want = [(no, n, totals[no]) for (no, _), n in per_file.items() if totals[no] > 1]
    assert got == rows_of(want)
    assert {r[0] for r in got} == {Decimal(1)}


def test_an_ingest_called_again_by_name_goes_on_where_it_stopped(spark, scratch):
    landing_dir = scratch + "/landing"
    for files, rows in enumerate([3, 5, 0], 1):
        if rows:
            _delivery(spark, _rows(10 * files, rows, "view"), landing_dir)
        table = landing.ingest(spark, landing_dir, landing.new_target(spark, "landing_again.events"))
        assert table.count() == (3 if files == 1 else 8)
    spark.sql(f"CREATE TABLE landing_again.other (No int) USING parquet LOCATION '{scratch}/other'")
    with pytest.raises(ValueError, match="was not filled by an ingest"):
        landing.new_target(spark, "landing_again.other")


def test_every_run_is_logged_with_what_it_loaded(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS landing_log LOCATION '{scratch}/landing_log.db'")
    landing_dir = scratch + "/landing"
    for rows in (_rows(0, 3, "view") + [(Decimal(9), None, None, None)], [], _rows(20, 2, "")):
        if rows:
            _delivery(spark, rows, landing_dir)
        log = landing.ingest_logged(spark, landing_dir, landing.new_target(spark, "landing_log.events"), "landing_log.runs")
    day = lambda hour: datetime.datetime(2026, 3, 1, hour)
    assert spark_rows(log) == rows_of([(1, 4, 1, 1, 1, day(0), day(2)), (2, 0, 0, 0, 0, None, None), (3, 2, 0, 0, 0, day(0), day(1))])
    assert spark.table("landing_log.events").count() == 6
