"""Joins keep the right rows, with NULL and hot keys, broadcast or shuffled."""

from __future__ import annotations

import pytest

from tests.helpers import rows_of, spark_rows
from tributary.operators.joins import flag_unmatched, left_join_spread_nulls, star_join
from tributary.sources import files


def test_star_join_keeps_matches_only(spark):
    fact = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (9, 1, "c"), (None, 1, "d"), (1, 1, "e")], "x int, y int, v string")
    xs = spark.createDataFrame([(1, "x1"), (None, "never")], "x int, xn string")
    ys = spark.createDataFrame([(1, "y1"), (1, "y1 again"), (3, "y3")], "y int, yn string")
    got = spark_rows(star_join(fact, [(xs, ["x"]), (ys, ["y"])]).select("v", "xn", "yn"))
    assert got == rows_of([("a", "x1", "y1"), ("a", "x1", "y1 again"), ("e", "x1", "y1"), ("e", "x1", "y1 again")])


def test_flag_unmatched(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    right = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    assert spark_rows(flag_unmatched(left, right, ["k"], "missing")) == rows_of([(1, "a", False), (2, "b", True), (None, "c", True)])


@pytest.mark.parametrize("broadcast", ["-1", "10MB"])
def test_left_join_with_mostly_null_and_one_hot_key(spark, broadcast):
    rows = [(None, f"n{i}") for i in range(600)] + [(1, f"h{i}") for i in range(300)] + [(2, "d")]
    left = spark.createDataFrame(rows, "k int, v string")
    right = spark.createDataFrame([(1, "x"), (None, "never")], "k int, w string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        joined = left_join_spread_nulls(left, right, ["k"], buckets=4)
        assert spark_rows(joined) == rows_of([(k, v, "x" if k == 1 else None) for k, v in rows])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_inventory_decodes_partition_values(spark, scratch):
    # Made-up country names with characters that partition folders must escape.
    names = ["a b", "x%y", "p+q", "s/t", "Ünïcode", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "v int, Country string")
    files.write_parquet(df, scratch, partition_by=["Country"])
    found = {r["country"] for r in files.file_inventory(spark, scratch, "Country").collect()}
    assert found == set(names)
