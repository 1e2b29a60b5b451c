"""Orders and their lines, stored so that they can be joined again and again without moving rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.joins import materialize
from tributary.session import new_dir, table_path
from tributary.sources import tables

DEFAULT_DATABASE = "sales"


def save_by_order(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Save orders and lines as tables in equal buckets of the order key, replacing older ones.

    ``buckets`` defaults to ``spark.sql.shuffle.partitions``; it should follow the size of the lines.
    """
    if not spark.catalog.databaseExists(database):
        tables.create_database(spark, database, new_dir(spark, f"{database}.db"))
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    saved = []
    for table, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey")):
        name = f"{database}.{table}_by_order"
        spark.sql(f"DROP TABLE IF EXISTS {tables.quote_name(name)}")
        rows = spark.read.parquet(table_path(data_dir, table))
        saved.append(tables.save_bucketed(rows, name, new_dir(spark, f"{table}-by-order"), [key], buckets))
    return saved[0], saved[1]


def returns_by_customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with lines, their lines, revenue and returned revenue per customer.

    Lines are added up per order before the join, so tables in buckets of the order key are only
    redistributed by customer, as one row per customer and task.
    """
    revenue = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0))
    returned = F.when(F.col("l_returnflag") == "R", revenue).otherwise(0.0)
    per_order = lines.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("lines"), F.sum(revenue).alias("revenue"), F.sum(returned).alias("returned"))
    # A merge join reads the sorted buckets as they lie; broadcasting one side would move it.
    joined = orders.select("o_orderkey", "o_custkey").join(per_order.hint("merge"), F.col("o_orderkey") == F.col("l_orderkey"))
    totals = joined.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("returned").alias("returned")
    )
    return totals.withColumn("returned_share", F.try_divide("returned", "revenue"))


def lay_out_by_two(spark: SparkSession, table: str, first: str, second: str, files: int = 64) -> DataFrame:
    """Rewrite a table under its name into at most ``files`` files, so that lookups by either column skip most of them.

    The rows are cut into stripes by ``first``, and each stripe into files by ``second``, up in one stripe and down
    in the next.  Each file thus covers a small range of both columns, also where it reaches into the next stripe.
    Values that many rows share are spread over several files; the rows themselves don't change.
    """
    rows = spark.table(table)
    # Equal rows are told apart by where they lie, which a repeated task finds unchanged.
    placed = rows.withColumn("__tie", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    # Several tasks share a stripe, so that none handles more than about one file's rows.
    stripes = max(1, math.isqrt(files))
    tasks = math.ceil(files / stripes)
    stripe = F.floor(F.spark_partition_id() / tasks)
    striped = materialize(placed.repartitionByRange(stripes * tasks, first, second, "__tie").withColumn("__stripe", stripe))
    up = F.col("__stripe") % 2 == 0
    order = ["__stripe", F.asc(F.when(up, F.col(second))), F.desc(F.when(~up, F.col(second))), "__tie"]
    laid = striped.repartitionByRange(files, *order).sortWithinPartitions(*order).select(rows.columns)
    return tables.save_table(laid, table, new_dir(spark, table.replace(".", "-")))


def with_file_number(stored: DataFrame) -> DataFrame:
    """Rows of a stored table with ``file_no``, the number of the file that holds each, from 1."""
    rows = stored.select("*", F.col("_metadata.file_path").alias("__file"))
    files = rows.select("__file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("__file")))
    return rows.join(files, "__file").drop("__file")


def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned revenue per customer, from orders and lines saved by order."""
    return returns_by_customer(*save_by_order(spark, data_dir))
