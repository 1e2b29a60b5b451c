"""Prefix computations over a table's stored row order, without a single-task sort.

A running maximum or a global row number over the whole table is naturally a
window with no partition, which Spark evaluates in one task.  Here the table
order (file, row index within the file) is cut into blocks of ``block_rows``
rows.  A first aggregation gives each block's row count and maximum; a window
over those few block rows turns them into offsets and the maximum of all earlier
blocks; that small table is materialised once and joined to the rows;
a window partitioned by block then finishes the prefix within each block.  No
task handles more than one block's rows, and the table is scanned twice: once for
the block statistics and once for the rows.

The same idea gives the previous row and running counts within groups of any size, where the
rows of a group are ordered by a unique number: the numbers are cut into ranges, and what a range
needs from earlier ones is carried over in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.joins import materialize

DEFAULT_BLOCK_ROWS = 1 << 20
# Range of order numbers that one task handles for one group.
ORDER_SPAN = 1 << 22

# Seconds that one task handles for one key of an as-of join.
TIME_SPAN = 3600

FILE = "__file"
FILE_ID = "__file_id"
ROW = "__row"
BLOCK = "__block"


def with_table_order(df: DataFrame) -> DataFrame:
    """Add the stored order of a Parquet scan: file path and row index within the file."""
    return df.withColumn(FILE, F.col("_metadata.file_path")).withColumn(ROW, F.col("_metadata.row_index"))


def prefix_max_and_position(
    ordered: DataFrame,
    value_col: str,
    prev_max_col: str = "prev_max",
    position_col: str = "position",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add the 1-based position and the maximum of ``value_col`` over all earlier rows.

    ``ordered`` must carry the columns added by :func:`with_table_order`.  NULL values
    are skipped by the maximum; the first row's previous maximum is NULL.
    """
    # Rows travel with a 64-bit file id; the path itself stays in the small block table.
    blocked = ordered.withColumn(FILE_ID, F.xxhash64(FILE)).withColumn(
        BLOCK, F.floor(F.col(ROW) / F.lit(block_rows))
    )
    stats = blocked.groupBy(FILE_ID, FILE, BLOCK).agg(
        F.count(F.lit(1)).alias("__rows"), F.max(value_col).alias("__max")
    )
    before = Window.orderBy(FILE, BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = materialize(
        stats.select(
            FILE_ID,
            BLOCK,
            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"),
            F.max("__max").over(before).alias("__block_prev_max"),
        )
    )
    rows = blocked.drop(FILE)
    with_prefix = rows.join(prefix, [FILE_ID, BLOCK], "inner")
    in_block = Window.partitionBy(FILE_ID, BLOCK).orderBy(ROW)
    earlier_in_block = in_block.rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_prefix.withColumn(position_col, F.col("__offset") + F.row_number().over(in_block))
        .withColumn(
            prev_max_col,
            F.greatest(F.col("__block_prev_max"), F.max(value_col).over(earlier_in_block)),
        )
        .drop("__offset", "__block_prev_max", BLOCK, FILE_ID)
    )


def with_previous(df: DataFrame, group: list[str], order: str, fields: list[str], name: str, span: int = ORDER_SPAN) -> DataFrame:
    """Add ``name``: a struct of ``order`` and ``fields`` from the row before, within each ``group``.

    ``order`` is a unique whole number.  The first row of a group gets NULL.  No task sorts
    more than ``span`` rows of one group, however large the group is.  Keys must not be NULL.
    """
    row = F.struct(order, *fields)
    cut = df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(span)))
    last = cut.groupBy(*group, BLOCK).agg(F.max(row).alias("__last"))
    carried = last.select(*group, BLOCK, F.lag("__last").over(Window.partitionBy(*group).orderBy(BLOCK)).alias("__carried"))
    in_block = Window.partitionBy(*group, BLOCK).orderBy(order)
    return (
        cut.join(carried, [*group, BLOCK])
        .withColumn(name, F.coalesce(F.lag(row).over(in_block), F.col("__carried")))
        .select(*df.columns, name)
    )


def with_running_count(df: DataFrame, group: list[str], order: str, counted: Column, name: str, span: int = ORDER_SPAN) -> DataFrame:
    """Add ``name``: how many rows of the ``group`` up to and including this one fulfil ``counted``.

    The same rules hold as for :func:`with_previous`.
    """
    cut = df.withColumn(BLOCK, F.floor(F.col(order) / F.lit(span))).withColumn("__counted", F.when(counted, 1).otherwise(0))
    totals = cut.groupBy(*group, BLOCK).agg(F.sum("__counted").alias("__total"))
    earlier = Window.partitionBy(*group).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, BLOCK, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    so_far = Window.partitionBy(*group, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.join(offsets, [*group, BLOCK])
        .withColumn(name, F.col("__offset") + F.sum("__counted").over(so_far))
        .select(*df.columns, name)
    )


def with_latest_before(events: DataFrame, states: DataFrame, keys: list[str], time: str, state_time: str, order: list[str], name: str, span_seconds: int = TIME_SPAN) -> DataFrame:
    """Add ``name``: the row of ``states`` with equal ``keys`` that was the latest one at each event's ``time`` (an as-of join).

    A state counts from its ``state_time`` on; of several with the latest time, the one that is last by the
    columns ``order`` wins.  ``name`` is a struct of ``state_time``, ``order`` and the other columns of ``states``; it is NULL if
    there is no such state, or if a key or time is NULL.  No pairs are made: both tables are sorted into one sequence per key
    and stretch of time, so a key that holds a large share of the rows is spread over many tasks.
    """
    others = [c for c in states.columns if c not in (*keys, state_time, *order)]
    usable = " and ".join(f"`{c}` is not null" for c in keys)
    state = F.struct(state_time, *order, *others)
    event = F.struct(*[F.col(c) for c in events.columns])
    kind = {"state": states.select(state.alias("s")).schema["s"].dataType, "event": events.select(event.alias("e")).schema["e"].dataType}
    known = states.where(f"{usable} and `{state_time}` is not null").select(*keys, F.col(state_time).alias("__at"), state.alias("__state"), F.lit(None).cast(kind["event"]).alias("__event"))
    asked = events.select(*keys, F.col(time).alias("__at"), F.lit(None).cast(kind["state"]).alias("__state"), event.alias("__event"))
    lost = asked.where(f"not ({usable}) or __at is null").select("__event.*", F.col("__state").alias(name))
    rows = known.union(asked.where(f"{usable} and __at is not null")).withColumn(BLOCK, F.floor(F.unix_seconds("__at") / span_seconds))

    last = known.withColumn(BLOCK, F.floor(F.unix_seconds("__at") / span_seconds)).groupBy(*keys, BLOCK).agg(F.max("__state").alias("__last"))
    # What a stretch inherits: the last state of the latest earlier stretch that has one.
    stretches = rows.select(*keys, BLOCK).distinct().join(last, [*keys, BLOCK], "left")
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select(*keys, BLOCK, F.max("__last").over(earlier).alias("__carried"))
    so_far = Window.partitionBy(*keys, BLOCK).orderBy("__at", F.col("__event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("__found", F.max("__state").over(so_far)).where("__event is not null").join(carried, [*keys, BLOCK])
    return found.select("__event.*", F.coalesce("__found", "__carried").alias(name)).union(lost)
