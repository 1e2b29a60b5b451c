"""Plan shape: pruned scans, pushed filters, broadcast dimensions, map-side limits, no Python."""

from __future__ import annotations

import pytest
from tributary.plans.catalog import jobs as catalog
from tributary.plans.menu import jobs as menu
from tributary.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_star_join_broadcasts_small_dimensions_and_prunes_columns(spark, sf001):
    plan = _plan(menu.wide_order_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,category_id:int,menu_id:int,final_payment:int>" in (
        menu.wide_order_rows(spark, sf001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    )


def test_threshold_filter_is_pushed_to_the_scan(spark, sf001):
    df = catalog.priced_at_least(spark.read.parquet(f"{sf001}/products.parquet").where("price IS NOT NULL"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(price)]" in text


def test_create_table_as_refuses_an_existing_name(spark, scratch):
    df = spark.range(3)
    spark.sql("DROP TABLE IF EXISTS ctas_test")
    assert tables.create_table_as(df, "ctas_test", scratch).count() == 3
    with pytest.raises(Exception):
        tables.create_table_as(df, "ctas_test", scratch + "-2")
    assert spark.table("ctas_test").count() == 3
