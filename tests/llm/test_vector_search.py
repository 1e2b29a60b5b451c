"""Clusters and exact search over embeddings against plain numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tributary.llm.centroids import clustered, first_by_hash
from tributary.llm.exact_search import top_scores
from tributary.llm.queries import best_matches, vector_clusters
from tributary.llm.vectors import whole_vector


def by_hand(rows, first, rounds):
    """rows: (id, vector) with repeats; cluster and distance of each, and the final centroids."""
    x, centroids = np.array([v for _, v in rows]), np.array(first)
    for last in range(rounds + 1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distances.argmin(1)
        if last < rounds:
            centroids = np.array([x[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any() else centroids[c] for c in range(len(first))])
    return sorted((i, int(c), int(d[c])) for (i, _), c, d in zip(rows, nearest, distances)), centroids


def test_clusters_of_the_embeddings(spark, odd_dir):
    rows = [(r.vec_id, np.floor(64 * np.array(r.embedding, float)).astype(int).tolist()) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect() if r.embedding]
    first = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]]
    want, centroids = by_hand(rows, first, 3)
    got = vector_clusters(spark, odd_dir).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.inertia == sum(d for _, _, d in want) and r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_with_ties_repeats_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.integers(-9, 9, 20).tolist()) for i in range(300)] + [(7, [0] * 20)] * 50 + [(8, [10**7] * 20)]
    first = [rows[0][1], rows[0][1], rows[1][1], [10**6] * 20]
    odd = [(901, None), (902, []), (903, [1] * 19)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows + odd], "vec_id long, vector array<long>, cluster int, shard string")
    got, centroids = clustered(frame, first, rounds=2)
    want, final = by_hand(rows, first, 2)
    assert sorted(map(tuple, got.collect())) == want and (centroids == final).all()
    assert clustered(frame.limit(0), first)[0].count() == 0
    assert clustered(frame, [])[0].columns == got.columns and first_by_hash(frame.limit(0), 3, 1) == []


def highest(queries, candidates, k):
    found = []
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in candidates if i != q and len(v) == len(w))[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(found)


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_matches_of_the_embeddings(spark, table, request):
    folder = request.getfixturevalue(table)
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)).astype(int)) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding]
    assert sorted(map(tuple, best_matches(spark, folder).collect())) == highest([r for r in rows if r[0] % 50 == 0], rows, 5)


def test_matches_with_ties_copies_and_several_lengths(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-4, 5, 10).tolist()) for i in range(200)] + [(i, [3] * 10) for i in range(200, 260)] + [(300, [1, 2]), (301, [10**8, 5]), (302, [-(10**9), 1])]
    frame = spark.createDataFrame([(*r, "x") for r in [*rows, (400, None), (401, []), (None, [1, 2])]], "vec_id long, vector array<long>, score string").repartition(5)
    asked = frame.where("vec_id % 3 = 0 or vec_id > 299")
    assert sorted(map(tuple, top_scores(asked, frame, k=4).collect())) == highest([r for r in rows if r[0] % 3 == 0 or r[0] > 299], rows, 4)
    assert top_scores(frame.limit(0), frame).count() == 0 and top_scores(frame, frame.limit(0)).count() == 0


def test_whole_vectors_leave_out_damaged_ones(spark):
    values = [[0.5, -0.01], [float("nan")], [1.0, None], [float("-inf")], None, []]
    frame = spark.createDataFrame([(v,) for v in values], "v array<float>")
    assert [r[0] for r in frame.select(whole_vector("v", 64)).collect()] == [[32, -1], None, None, None, None, []]
