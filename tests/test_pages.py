"""Page log reports: ranges of the log give the same result as one pass, and a hand-worked history."""

from __future__ import annotations

import datetime

import pytest

from tests.helpers import duck_result, duck, spark_rows
from tributary.plans.pages import jobs, sql
from tributary.sources.files import parquet_stream

COLUMNS = "change_id bigint, page_id bigint, kind string, title string, digest string, user string, changed_at timestamp"


@pytest.mark.parametrize("span", [1, 7, 400])
def test_pages_followed_over_many_ranges(spark, odd_dir, span):
    changes = spark.read.parquet(f"{odd_dir}/page_changes.parquet")
    con = duck(odd_dir)
    assert spark_rows(jobs.title_periods(changes, span)) == duck_result(con, sql.TITLE_PERIODS_SQL)[1]
    assert spark_rows(jobs.text_reverts(changes, span)) == duck_result(con, sql.TEXT_REVERTS_SQL)[1]


def test_history_and_reverts_of_one_page(spark):
    # Made-up changes: a rename, a copy of it, a deletion, a restoration and edits that bring back an old text.
    log = [
        (1, "create", "Oak", "a"), (2, "edit", "Oak", "b"), (3, "move", "Oak tree", "b"), (3, "move", "Oak tree", "b"),
        (4, "delete", None, None), (5, "restore", "Oak tree", "b"), (6, "edit", "Oak tree", "a"), (7, "edit", "Oak tree", "b"),
    ]
    rows = spark.createDataFrame([(i, 9, kind, title, digest, "ann") for i, kind, title, digest in log], COLUMNS.rsplit(",", 1)[0])
    changes = rows.selectExpr("*", "timestamp_seconds(change_id) as changed_at")
    at = "unix_seconds(valid_from)", "unix_seconds(valid_to)"
    periods = jobs.title_periods(changes, 2).selectExpr("period", "title", *at, "ended_by", "changes").orderBy("period").collect()
    assert [tuple(p) for p in periods] == [(1, "Oak", 1, 3, "rename", 2), (2, "Oak tree", 3, 4, "delete", 1), (3, "Oak tree", 5, None, None, 3)]
    reverts = jobs.text_reverts(changes, 2).select("change_id", "restored_change_id", "undone_changes").orderBy("change_id").collect()
    assert [tuple(r) for r in reverts] == [(6, 1, 3), (7, 5, 1)]


def test_empty_log(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert jobs.title_periods(none).collect() == jobs.text_reverts(none).collect() == []


def test_mirror_over_restarts_keeps_deleted_pages_away(spark, scratch):
    # Made-up changes: page 1 is deleted and an old change arrives late; page 2 comes back; page 3 is changed again.
    at = datetime.datetime(2026, 3, 1)
    rows = lambda *changes: [(c, p, kind, f"t{c}", None, "u", at) for c, p, kind in changes]
    schema = "change_id long, page_id long, kind string, title string, digest string, user string, changed_at timestamp"
    batches = [
        (rows((1, 1, "create"), (2, 2, "create"), (3, 3, "create"), (3, 3, "create")), {(1, 1), (2, 2), (3, 3)}),
        (rows((6, 1, "delete"), (5, 2, "delete"), (7, 9, "delete")), {(3, 3)}),
        (rows((4, 1, "edit"), (8, 2, "restore"), (9, 3, None)), {(2, 8), (3, 9)}),
        ([], {(2, 8), (3, 9)}),
    ]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mirror_test LOCATION '{scratch}/mirror_test.db'")
    for changes, want in batches:
        if changes:
            spark.createDataFrame(changes, schema).repartition(2).write.mode("append").parquet(f"{scratch}/changes")
        found = jobs.mirror_pages(parquet_stream(spark, f"{scratch}/changes", schema, 1), "mirror_test.pages", f"{scratch}/mirror", buckets=2)
        assert sorted((r.page_id, r.change_id) for r in found.collect()) == sorted(want)
