"""Groups of rows that belong together, directly or through others, because they share values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.joins import materialize


def linked_groups(holds: DataFrame) -> DataFrame:
    """``holds`` says which ``value`` each ``id`` has; the result says for each id that shares one its ``group_id``.

    That is the smallest id reachable by shared values.  Every round passes the smallest id known to a value's
    holders on to all of them, then looks up what that id itself has found, so long chains shrink by half
    and more.  A value that many ids hold costs one row for each of them, never their pairs.  NULLs link nothing.
    """
    held = holds.where("id is not null and value is not null").select("id", "value").distinct()
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").select("value")
    held = materialize(held.join(shared, "value"))
    groups = held.select("id", F.col("id").alias("group_id")).distinct()
    while True:
        least = held.join(groups, "id").groupBy("value").agg(F.min("group_id").alias("least"))
        near = materialize(held.join(least, "value").groupBy("id").agg(F.min("least").alias("near")))
        known = near.select(F.col("id").alias("near"), F.col("near").alias("further"))
        moved = near.join(known, "near").select("id", F.least("near", "further").alias("group_id"))
        before, groups = groups, materialize(moved)
        if groups.join(before, ["id", "group_id"], "left_anti").isEmpty():
            return groups
