"""Reports over orders and lines that are stored by order."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from tributary.operators.joins import materialize
from tributary.plans.orders import jobs as orders
from tributary.plans.orders import sql as orders_sql
from tributary.session import new_dir
from tributary.sources import tables


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_returns_equal_sql(spark, table, request):
    folder = request.getfixturevalue(table)
    want = {r[0]: r[1:] for r in duck(folder).execute(orders_sql.CUSTOMER_RETURNS_SQL).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in orders.customer_returns(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_tables_saved_by_order_join_without_an_exchange(spark, sf0001):
    plan = orders.returns_by_customer(*orders.save_by_order(spark, sf0001, "sales_test"))._jdf.queryExecution().executedPlan().toString()
    above, join, below = plan.partition("SortMergeJoin")
    assert join and "Exchange" not in below and len(re.findall("Exchange", above)) == 1


def test_no_task_sorts_a_whole_stripe(spark, monkeypatch):
    spread = []

    def watched(df):
        spread.extend(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        return materialize(df)

    monkeypatch.setattr(orders, "materialize", watched)
    rows = spark.range(6400).selectExpr("id", "id * 7919 % 6400 as day", "id * 104729 % 6400 as part")
    tables.save_table(rows, "lines_to_lay_out", new_dir(spark, "lines"))
    laid = orders.lay_out_by_two(spark, "lines_to_lay_out", "day", "part", 64)
    assert sum(spread) == 6400 and max(spread) <= 2 * 6400 / 64
    assert sorted(laid.collect()) == sorted(rows.collect())
    files = laid.groupBy("_metadata.file_path").agg(F.min("day"), F.max("day"), F.min("part"), F.max("part")).collect()
    opened = [sum(f[k] <= value <= f[k + 1] for f in files) for k in (1, 3) for value in range(0, 6400, 100)]
    assert len(files) <= 64 and max(opened) <= 3 * 8 + 1
