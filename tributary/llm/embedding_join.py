"""Near-duplicate embeddings: an epsilon grid order join.

Vectors are laid on a grid over their leading principal dimensions, with cells as wide as the
distance that links two of them, and sorted by cell.  The sorted sequence is cut into blocks.
Pairs of blocks are joined by halving them recursively; two stretches that are further apart than
that distance in any way the grid shows are skipped whole.  Equal vectors are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.storage import stored

#: Principal dimensions of the grid.
GRID = 8
#: Random directions from whose images the principal ones are found.
PROBES = 32
#: Vectors in a block, and in the stretches that are compared directly.
BLOCK = 1024
DIRECT = 128


def near_vectors(vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not null and their cosine, in double
    precision, is at least ``least``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row that has
    it.  Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, and so do vectors of different lengths.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = F.expr("label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)")
    key = F.when(usable, F.struct("label", "vector"))
    rows = stored(rows.select("id", key.alias("key"), F.when(usable, F.xxhash64("label", "vector")).alias("node")), "vectors")
    distinct = rows.where("node is not null").groupBy("node", "key").agg(F.count("*").alias("copies")).select("node", "key.label", "key.vector", "copies")

    found = stored(_joined_blocks(stored(_grid_order(distinct, least), "vector-blocks"), least), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed = rows.select("id", "node").join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    component = F.coalesce("first", "id")
    return placed.join(first, "component", "left").select(
        F.col("id").alias(id_column), F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _grid_order(vectors: DataFrame, least: float) -> DataFrame:
    """Blocks of the sorted sequence: packed vectors, and the range they take on each grid dimension."""
    axes = _principal_axes(vectors)
    width = float(np.sqrt(max(2 - 2 * least, 1e-12)))

    def laid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                on_grid = _units(_matrix(part.column("vector"), size)) @ axes[int(size)]
                cells = np.floor(on_grid / width).astype(np.int32)
                yield part.append_column("cells", pa.array(list(cells), pa.list_(pa.int32()))).append_column("spot", pa.array(list(on_grid), pa.list_(pa.float64())))

    placed = vectors.mapInArrow(laid, "node long, label string, vector array<double>, copies long, cells array<int>, spot array<double>")
    order = ["label", F.size("vector"), "cells", "node"]
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            labels = batch.column("label").dictionary_encode().indices.to_numpy()
            edges = np.flatnonzero((np.diff(sizes, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            for start, end in zip(edges, [*edges[1:], len(sizes)]):
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at))
                    nodes, spot = part.column("node").to_numpy(), _matrix(part.column("spot"), len(part.column("spot")[0]))
                    row = {
                        "block": int(nodes[0]), "label": part.column("label")[0].as_py(), "size": int(sizes[at]), "low": spot.min(0).tolist(), "high": spot.max(0).tolist(),
                        "nodes": nodes.tobytes(), "copies": part.column("copies").to_numpy().tobytes(), "spots": spot.tobytes(), "units": _units(_matrix(part.column("vector"), sizes[at])).tobytes(),
                    }
                    yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema(
        [("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
        + [(n, pa.binary()) for n in ("nodes", "copies", "spots", "units")]
    )
    return placed.mapInArrow(cut, "block long, label string, size int, low array<double>, high array<double>, nodes binary, copies binary, spots binary, units binary")


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, about the leading principal directions of all unit vectors.

    The covariance is never built: its products with a few random directions span nearly the same
    space.  One row per component is fetched.  Any orthonormal axes give right links; these skip most.
    """
    probes = lambda size: np.random.default_rng(size).normal(size=(size, min(size, PROBES)))

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            for size in np.unique(sizes).tolist():
                x = _units(_matrix(batch.filter(pa.array(sizes == size)).column("vector"), size))
                totals[size] = totals.get(size, 0) + np.hstack([x.T @ (x @ probes(size)), x.sum(0)[:, None], np.full((size, 1), len(x))])
        for size, total in totals.items():
            padded = np.hstack([total, np.zeros((size, PROBES + 2 - total.shape[1]))])
            yield pa.record_batch([pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array(list(padded), pa.list_(pa.float64()))], names=["size", "i", "sums"])

    parts = vectors.select("vector").mapInArrow(images, "size int, i int, sums array<double>")
    added = parts.groupBy("size", "i").agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(PROBES + 2)]).alias("sums"))
    rows: dict[int, list[list[float]]] = {}
    for row in added.orderBy("size", "i").collect():
        rows.setdefault(row.size, []).append(row.sums)
    axes = {}
    for size, sums in rows.items():
        total, directions = np.array(sums), probes(size)
        k = directions.shape[1]
        mean = total[:, k] / total[0, k + 1]
        image = total[:, :k] / total[0, k + 1] - np.outer(mean, mean @ directions)
        basis = np.linalg.qr(image)[0]
        # within the basis, the covariance is what maps the directions to their images
        inner = np.linalg.lstsq((basis.T @ directions).T, (basis.T @ image).T, rcond=None)[0]
        axes[size] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1][:, :GRID]
    return axes


def _joined_blocks(blocks: DataFrame, least: float) -> DataFrame:
    """(node, links, root): for each pair of near blocks, the links of each vector and one that connects it to all it reaches there."""
    width = float(np.sqrt(max(2 - 2 * least, 1e-12))) * (1 + 1e-9)
    slab = lambda c: F.floor(F.col(c)[0] / width)
    bounds = blocks.select("block", "label", "size", "low", "high")
    left = bounds.withColumn("slab", F.explode(F.sequence(slab("low"), slab("high")))).alias("a")
    right = bounds.withColumn("slab", F.explode(F.sequence(slab("low") - 1, slab("high") + 1))).alias("b")
    gap = "aggregate(zip_with(zip_with(a.low, b.high, (x, y) -> x - y), zip_with(b.low, a.high, (x, y) -> x - y), (x, y) -> greatest(x, y, 0D)), 0D, (s, x) -> s + x * x)"
    near = left.join(right, F.expr(f"a.label = b.label and a.size = b.size and a.slab = b.slab and a.block <= b.block and {gap} <= {width * width}"))
    pairs = near.select(F.col("a.block").alias("a"), F.col("b.block").alias("b")).distinct()
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    packed = sides.join(blocks.select("block", "size", "nodes", "copies", "spots", "units"), "block")
    return packed.groupBy("a", "b").applyInArrow(lambda rows: _join_pair(rows, least, width), "node long, links long, root long")


def _join_pair(rows: pa.Table, least: float, width: float) -> pa.Table:
    sides = []
    for row in rows.to_pylist():
        of = lambda n, kind: np.frombuffer(row[n], kind)
        nodes = of("nodes", np.int64)
        sides.append((nodes, of("copies", np.int64), of("spots", np.float64).reshape(len(nodes), -1), of("units", np.float64).reshape(len(nodes), -1)))
    same = len(sides) == 1
    (nodes_a, copies_a, spots_a, a), (nodes_b, copies_b, spots_b, b) = sides[0], sides[-1]
    links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def join(i: int, j: int, k: int, m: int) -> None:
        """Join the stretch i:j of one block with k:m of the other."""
        gaps = np.maximum(0, np.maximum(spots_a[i:j].min(0) - spots_b[k:m].max(0), spots_b[k:m].min(0) - spots_a[i:j].max(0)))
        if gaps @ gaps > width * width:
            return
        if max(j - i, m - k) > DIRECT:
            if j - i >= m - k:
                half = (i + j) // 2
                join(i, half, k, m)
                join(half, j, k, m)
            else:
                half = (k + m) // 2
                join(i, j, k, half)
                join(i, j, half, m)
            return
        near = a[i:j] @ b[k:m].T >= least
        links_a[i:j] += near @ copies_b[k:m]
        if not same:
            links_b[k:m] += copies_a[i:j] @ near
        x, y = np.nonzero(near)
        found.append((x + i, y + k))

    join(0, len(a), 0, len(b))
    x, y = (np.concatenate([f[s] for f in found] or [np.zeros(0, np.int64)]) for s in (0, 1))
    nodes = nodes_a if same else np.concatenate([nodes_a, nodes_b])
    y = y if same else y + len(a)
    root = np.arange(len(nodes))
    while True:  # smallest position reachable within the pair of blocks
        before = root.copy()
        np.minimum.at(root, x, before[y])
        np.minimum.at(root, y, before[x])
        root = root[root]
        if (root == before).all():
            break
    links = links_a if same else np.concatenate([links_a, links_b])
    some = links > 0
    return pa.table({"node": nodes[some], "links": links[some], "root": nodes[root[some]]})
