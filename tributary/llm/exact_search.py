"""Exact search for the highest inner products, with bounds from segment statistics.

Every vector is cut into segments, of which the mean and the deviation are kept, coarsely at first
and then more finely.  They give a lower bound of the distance between a query and a candidate.  As
the inner product is half of what the squared lengths exceed the squared distance by, that is an upper
bound of the score.  Candidates that can't reach any query's best scores so far are dropped from level
to level, and only the survivors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.vectors import exact_products, matrix
from tributary.operators.ranking import top_n_per_group
from tributary.session import new_dir

#: Segments at each level of the statistics.
LEVELS = (1, 4, 16)
#: Components of all queries that are held in memory at once, and queries that are pruned together.
WAVE = 1 << 22
TILE = 64
#: Candidates scored against the queries at a time.
BATCH = 4096
#: Share of the candidates that gives the first best scores; it affects the speed only.
FIRST_LOOK = 0.02


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each query, the ``k`` candidates with the highest inner products: (query_id, rank, id, score).

    Vectors hold whole numbers.  Equal scores go to the smaller id.  A candidate with the query's own
    id doesn't count; queries with fewer than ``k`` candidates get all.  Null vectors and null ids
    take no part, and vectors of another length than the query's are no candidates for it.  Ids should not
    repeat among the queries.  Other columns are ignored.
    """
    spark = queries.sparkSession
    usable = f"`{id_column}` is not null and size(`{vector_column}`) > 0"
    own = lambda rows: rows.where(usable).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    asked = stored(own(queries).select("*", F.size("vector").alias("length"), F.rand(1).alias("part")), "search-queries")
    path = new_dir(spark, "search-scores")
    schema = "query_id long, id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for length, number in asked.groupBy("length").count().collect():
        waves = -(-number * length // WAVE)
        pool = own(candidates).where(F.size("vector") == length)
        for wave in range(waves):
            # About WAVE components, however many queries there are.
            part = asked.where((F.col("length") == length) & (F.floor(F.col("part") * waves) == wave)).select("id", "vector").toArrow()
            ids, rows = part.column("id").to_numpy(), matrix(part.column("vector").combine_chunks(), length)
            order = np.lexsort(_statistics(rows, LEVELS[1])[:, : LEVELS[1]].T)  # alike queries next to each other
            ids, rows = ids[order], rows[order]
            first = pool.sample(FIRST_LOOK, seed=1).mapInArrow(_search(ids, rows, np.full(len(ids), -np.inf), k), schema)
            found = top_n_per_group(first, ["query_id"], k, [F.desc("score"), F.asc("id")]).where(F.col("rank") == k).select("query_id", "score").toArrow()
            least = dict(zip(found.column(0).to_pylist(), found.column(1).to_pylist()))
            floors = np.array([least.get(i, -np.inf) for i in ids.tolist()])
            pool.mapInArrow(_search(ids, rows, floors, k), schema).write.mode("append").parquet(path)
    best = top_n_per_group(spark.read.schema(schema).parquet(path), ["query_id"], k, [F.desc("score"), F.asc("id")])
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of each segment, both scaled so that their products bound the inner product."""
    width = -(-rows.shape[1] // segments)
    padded = np.zeros((len(rows), segments * width))
    padded[:, : rows.shape[1]] = rows
    parts = padded.reshape(len(rows), segments, width)
    return np.hstack([parts.mean(2), parts.std(2)]) * np.sqrt(width)


def _search(ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int):
    """A function over batches of candidates that gives the best ``k`` of a task for each query, none below ``floors``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [_statistics(queries, s) for s in LEVELS]
        tiles = [slice(at, at + TILE) for at in range(0, len(ids), TILE)]
        least, best = floors.copy(), [np.zeros((3, 0), np.int64) for _ in tiles]
        for whole in batches:
            for batch in (whole.slice(at, BATCH) for at in range(0, whole.num_rows, BATCH)):
                names, rows = batch.column("id").to_numpy(), matrix(batch.column("vector"), queries.shape[1])
                offered = [_statistics(rows, s) for s in LEVELS]
                slack = 1e-9 * (1 + np.abs(asked[0]).max() * np.abs(offered[0]).max())
                for n, tile in enumerate(tiles):
                    alive = np.arange(len(names))
                    for a, b in zip(asked, offered):
                        alive = alive[(a[tile] @ b[alive].T + slack >= least[tile, None]).any(0)]
                    if len(alive):
                        best[n] = _best(best[n], tile.start, ids[tile], names[alive], exact_products(queries[tile], rows[alive]), least, k)
        place, candidate, score = np.hstack(best)
        yield pa.record_batch([pa.array(ids[place]), pa.array(candidate), pa.array(score)], names=["query_id", "id", "score"])

    return search


def _best(before: np.ndarray, start: int, ids: np.ndarray, names: np.ndarray, scores: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
    """The best ``k`` of each query among those ``before`` and new ones, as rows (place, id, score); raises ``least``."""
    own = ids[:, None] == names
    floor = least[start : start + len(ids)]
    if len(names) > k + 1:  # a query's own row may be among the k + 1 highest
        floor = np.maximum(floor, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
    query, candidate = np.nonzero((scores >= floor[:, None]) & ~own)
    every = np.hstack([before, np.array([query + start, names[candidate], scores[query, candidate]], np.int64)])
    every = every[:, np.lexsort((every[1], -every[2], every[0]))]
    places, first = np.unique(every[0], return_index=True)
    rank = np.arange(every.shape[1]) - np.repeat(first, np.diff([*first, every.shape[1]]))
    full = every[:, rank == k - 1]
    least[full[0]] = np.maximum(least[full[0]], full[2])
    return every[:, rank < k]
