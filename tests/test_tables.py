"""Replacing tables whose columns or partitioning have changed."""

from __future__ import annotations

import pytest

from tributary.sources.tables import create_database, save_table


@pytest.mark.parametrize(
    ("columns", "partition_by"),
    [(["a", "b"], None), (["a", "b", "c"], None), (["a"], None), (["b", "a"], None), (["cast(a as string) a", "b"], None), (["a", "b"], ["a"]), (["a", "b", "c"], ["c", "a"])],
)
@pytest.mark.parametrize("older_partitions", [None, ["b"]])
def test_replaced_table_has_the_new_columns_and_rows(spark, scratch, columns, partition_by, older_partitions):
    create_database(spark, "replace_test", f"{scratch}/replace_test.db")
    rows = spark.createDataFrame([(1, "x", 2.5), (2, "y", None)], "a int, b string, c double")
    save_table(rows.select("a", "b"), "replace_test.t", f"{scratch}/old", older_partitions)
    new = rows.selectExpr(*columns)
    saved = save_table(new, "replace_test.t", f"{scratch}/new", partition_by)
    assert dict(saved.dtypes) == dict(new.dtypes)
    assert sorted(map(str, saved.select(new.columns).collect())) == sorted(map(str, new.collect()))
    assert {c.name for c in spark.catalog.listColumns("replace_test.t") if c.isPartition} == set(partition_by or [])
