"""Top-k reports.

``top_n`` sorts only the ``n`` winners: Spark plans ``orderBy(...).limit(n)`` as a
per-task top-n followed by a merge of at most ``n`` rows per task.  ``top_n_per_group``
filters ``row_number() <= n``, which Spark turns into a group limit applied inside
each task before the shuffle, so a group with many rows sends only ``n`` per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` (all if fewer), numbered 1..n in ``rank_col``."""
    winners = df.orderBy(*order).limit(n)
    return winners.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: list[str], n: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """Within each ``group``, the first ``n`` rows under ``order``, numbered in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))
