"""Clustering vectors around centroids (Lloyd's algorithm), with the dimensions spread over shards.

The vectors are stored in column blocks: the same few components of a group of vectors.  In every
round, the tasks of a shard compute exact partial distances between their blocks and their slice of
the centroids.  The blocks' distances are added per group of vectors and the nearest centroid is taken.
The assignments go back to the blocks, and each shard updates its own slice.  Blocks are stored in
buckets by group, so only distances and assignments are shuffled, never the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.vectors import exact_products, matrix
from tributary.session import new_dir, unique_name
from tributary.sources.tables import quote_name, save_bucketed

#: Components in a shard's slice.
SLICE = 16
#: Vectors in a group, and distances that one group may have; many centroids make smaller groups.
GROUP = 4096
GROUP_DISTANCES = 1 << 22
#: Groups in a bucket of the stored blocks.
BUCKET_GROUPS = 64


def first_by_hash(vectors: DataFrame, k: int, salt: int, id_column: str = "vec_id", vector_column: str = "vector") -> list[list[int]]:
    """``k`` vectors to start from (all, if there are fewer): those with the smallest SHA-256 of ``salt:id``, in that order."""
    key = F.sha2(F.concat_ws(":", F.lit(str(salt)), F.col(id_column).cast("string")), 256)
    chosen = vectors.where(F.col(vector_column).isNotNull()).select(key.alias("key"), F.col(vector_column).alias("vector"))
    return [r.vector for r in chosen.orderBy("key", "vector").limit(k).collect()]


def clustered(vectors: DataFrame, first: list[list[int]], rounds: int = 3, id_column: str = "vec_id", vector_column: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Assign whole-number vectors to centroids that start at ``first`` and move ``rounds`` times.

    Returns one row (id, ``cluster``, ``distance``) per vector, and the final centroids.  Distances are
    squared and exact; of equally near centroids the first is taken.  A centroid moves to the floor
    of its vectors' mean, or stays where it is if it has none.  Vectors that are null or have another
    length than the centroids are left out; repeated rows all count; other columns are ignored.
    Without centroids or vectors the result is empty.
    """
    spark = vectors.sparkSession
    centroids = np.array(first, np.int64).reshape(len(first), len(first[0]) if first else 0)
    k, dimensions = centroids.shape
    id_type = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(F.size("vector") == dimensions)
    if not k:
        return spark.createDataFrame([], f"{id_column} {id_type}, cluster int, distance long"), centroids

    widths = [slice(at, min(at + SLICE, dimensions)) for at in range(0, dimensions, SLICE)]
    name = unique_name("vector_blocks")
    group_rows = max(1, min(GROUP, GROUP_DISTANCES // k))
    buckets = max(1, rows.count() // (group_rows * BUCKET_GROUPS))
    save_bucketed(_column_blocks(rows, widths, group_rows, id_type), name, new_dir(spark, "vector-blocks"), ["vectors"], buckets, partition_by=["shard"])
    blocks = spark.table(name)
    for _ in range(rounds):
        centroids = _moved(blocks, _nearest(blocks, centroids, widths), centroids, widths)
    nearest = _nearest(blocks, centroids, widths)
    found = blocks.where("shard = 0").select("vectors", "ids").join(nearest, "vectors")
    result = stored(found.select(F.explode(F.arrays_zip("ids", "clusters", "distances")).alias("v")).select(F.col("v.ids").alias(id_column), F.col("v.clusters").alias("cluster"), F.col("v.distances").alias("distance")), "clusters")
    spark.sql(f"DROP TABLE {quote_name(name)}")
    return result, centroids


def _column_blocks(rows: DataFrame, widths: list[slice], group_rows: int, id_type: str) -> DataFrame:
    """For each group of vectors, one row per shard with its components; that of shard 0 has the ids too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, group_rows):
                part = batch.slice(at, group_rows)
                whole = matrix(part.column("vector"), widths[-1].stop)
                ids = part.column("id")
                lists = pa.ListArray.from_arrays(pa.array([0, len(ids)] + [len(ids)] * (len(widths) - 1), pa.int32()), ids)
                columns = [pa.array([np.ascontiguousarray(whole[:, w]).tobytes() for w in widths], pa.binary()), lists]
                yield pa.record_batch([pa.array([group] * len(widths), pa.int64()), *columns, pa.array(range(len(widths)), pa.int32())], names=["vectors", "part", "ids", "shard"])
                group += 1

    return rows.mapInArrow(cut, f"vectors long, part binary, ids array<{id_type}>, shard int")


def _nearest(blocks: DataFrame, centroids: np.ndarray, widths: list[slice]) -> DataFrame:
    """Per group of vectors, the nearest centroid and the squared distance of each."""

    def partial(shard: int) -> DataFrame:
        own = np.ascontiguousarray(centroids[:, widths[shard]])

        def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group, part in zip(batch.column("vectors"), batch.column("part")):
                    x = np.frombuffer(part.as_buffer(), np.int64).reshape(-1, own.shape[1])
                    squares = (x * x).sum(1)[:, None] + (own * own).sum(1) - 2 * exact_products(x, own)
                    yield pa.record_batch([pa.array([group.as_py()], pa.int64()), pa.array([squares.tobytes()], pa.binary())], names=["vectors", "squares"])

        return blocks.where(F.col("shard") == shard).select("vectors", "part").mapInArrow(distances, "vectors long, squares binary")

    k = len(centroids)

    def add(shards: pa.Table) -> pa.Table:
        squares = sum(np.frombuffer(s.as_buffer(), np.int64) for s in shards.column("squares")).reshape(-1, k)
        clusters = squares.argmin(1)
        return pa.table({
            "vectors": shards.column("vectors")[:1], "clusters": pa.array([clusters.astype(np.int32)], pa.list_(pa.int32())),
            "distances": pa.array([squares[np.arange(len(squares)), clusters]], pa.list_(pa.int64())),
        })

    every = reduce(DataFrame.union, [partial(s) for s in range(len(widths))])
    return stored(every.groupBy("vectors").applyInArrow(add, "vectors long, clusters array<int>, distances array<long>"), "nearest")


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray, widths: list[slice]) -> np.ndarray:
    """The centroids after each shard has moved its slice to the floor of the mean of the assigned vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, part, clusters in zip(batch.column("shard").to_pylist(), batch.column("part"), batch.column("clusters")):
                owner = clusters.values.to_numpy()
                x = np.frombuffer(part.as_buffer(), np.int64).reshape(len(owner), -1)
                order = np.argsort(owner, kind="stable")
                found, starts, counts = np.unique(owner[order], return_index=True, return_counts=True)
                totals = np.add.reduceat(x[order], starts)
                yield pa.record_batch([pa.array([shard] * len(found), pa.int32()), pa.array(found, pa.int32()), pa.array(counts, pa.int64()), pa.array(list(totals), pa.list_(pa.int64()))], names=["shard", "cluster", "n", "sums"])

    parts = blocks.select("vectors", "shard", "part").join(nearest.select("vectors", "clusters"), "vectors").mapInArrow(sums, "shard int, cluster int, n long, sums array<long>")
    totals = parts.groupBy("shard", "cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(SLICE)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():  # as many numbers as the centroids have
        own = widths[row.shard]
        moved[row.cluster, own] = np.array(row.sums[: own.stop - own.start], np.int64) // row.n
    return moved
