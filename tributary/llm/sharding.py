"""Random order over any amount of data: a two-pass external shuffle into shards.

The first pass scatters the records evenly into buckets that fit in memory, by a seeded random
number that is stored with each record, so that equal records part and a repeated task deals alike.  The second shuffles each bucket (Fisher-Yates) and deals its records out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import stored

#: Bytes of text in a bucket; a few times as much memory is used while it is shuffled.
BUCKET_BYTES = 16 << 20


def scattered_records(docs: DataFrame, text_column: str, seed: int, bucket_bytes: int) -> DataFrame:
    """Every record of ``docs`` as the struct ``record``, with its random ``key`` and its ``bucket``."""
    keyed = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"), F.rand(seed).alias("key")), "keyed-records")
    size = F.octet_length(F.coalesce(F.col("record")[text_column], F.lit(""))) + 1
    total = keyed.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    return keyed.withColumn("bucket", F.floor(F.col("key") * buckets))


def shuffled_shards(docs: DataFrame, text_column: str = "text", shards: int = 8, seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every record of ``docs`` as the struct ``record``, with its ``shard`` and its ``slot`` there.

    Shards count from 0 and hold equally many records, give or take one; slots run from 0 without
    gaps.  Null and empty texts are records like others, and repeated rows all stay.  An empty
    table gives an empty result.  The same seed gives the same order if ``docs`` is read in the same
    partitions.
    """
    scattered = scattered_records(docs, text_column, seed, bucket_bytes)
    counts = scattered.groupBy("bucket").agg(F.count("*").alias("records"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))

    in_order = F.array_sort(F.collect_list(F.struct("key", "record")))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(in_order, F.lit(seed)).alias("records"))
    dealt = shuffled.join(starts, "bucket").select("start", F.posexplode("records").alias("place", "item"))
    at = F.col("start") + F.col("place")
    return dealt.select("item.record", (at % shards).cast("int").alias("shard"), F.floor(at / shards).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records below ``path``, one folder ``shard=N`` a shard, each file in slot order."""
    rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    rows.select("shard", "slot", "record.*").write.partitionBy("shard").parquet(path)
