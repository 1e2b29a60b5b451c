"""Near-duplicate texts: an exact similarity join on word shingles by vertical partitioning.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.

1. Every text becomes a set of hashed shingles; texts with equal sets form one class.
2. The order of all shingles is cut into fragments.  Each fragment counts, by itself, how many
   sets hold each of its shingles and drops those that only one set has; summed over the
   fragments, this tells how much of a set occurs elsewhere at all.  Most texts end here.
3. What remains is ordered from rare to common shingles.  Linked sets must share one of their
   first few.  Each such shingle pairs its sets with the one most typical of them, so a group of
   thousands of near copies gives thousands of pairs, not millions.
4. Pairs are compared fragment by fragment, and the overlaps are summed per pair.
5. Only sets that are not yet connected need comparing beyond that.  Of two linked sets, the
   smaller one shares nearly all of itself, so texts that have a long template in common but
   differ in the rest are never paired with each other.  No link between two components is lost.

Shingles travel packed in binary columns, which keeps the shuffles near eight bytes a shingle.
A shingle common in one task's input is settled there, so no fragment collects its owners.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.grams import shingle_set, text_bytes
from tributary.llm.storage import shuffle_width, stored

#: Shingles that a task packs at once, which bounds its memory.
FLUSH = 1 << 20
#: So many sets of one packing make a shingle common; its owners then don't travel to its fragment.
COMMON = 32
#: Bits of a shingle's place in the order that hold how common it is.
RANK_BITS = 5
#: Fragments in which a pair is compared.
SEGMENTS = 8
#: Bytes of text whose shingles are counted, or put together, as one group; it bounds a group's memory.
GROUP_BYTES = 64 << 20

_PACKED = "key long, sets binary, sizes binary, counts binary, grams binary, common binary"
_ARROW = pa.schema([("key", pa.int64()), *((n, pa.binary()) for n in ("sets", "sizes", "counts", "grams", "common"))])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links, the row's own included.  Texts link
    when ``100 * shared >= percent * union`` over distinct lower-cased shingles of ``words`` words.
    Null texts and texts without words have no shingles and link with nothing.  Repeated rows
    each keep their row; a row without id takes part and passes on no id.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    of_id = texts.schema["id"].dataType.simpleString()
    classes = stored(texts.mapInArrow(partial(_digests, words=words), f"id {of_id}, n_shingles long, set_id long"), "shingle-classes")
    sets = stored(shared_shingles(texts.select("text"), words, percent), "shingle-sets")
    groups = connected_components(linked_sets(sets, percent)).withColumnRenamed("node", "set_id")
    placed = classes.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("first"))
    return placed.join(first, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("first", "id").alias("component_id")
    )


def _set_id(grams: np.ndarray) -> int:
    """Same for equal sets; for 10**9 different sets, two are alike with a probability of 3 %."""
    return int((grams * (grams >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64))


def _digests(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _set_id(s) if len(s) else None) for s in (shingle_set(t, words) for t in text_bytes(batch.column("text")))]
        yield pa.record_batch(
            [batch.column("id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.int64())],
            names=["id", "n_shingles", "set_id"],
        )


def shared_shingles(texts: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The distinct shingle sets that can link at all: (set_id, n, grams).

    ``n`` is the set's size; ``grams`` has the shingles that other sets hold too, as places in
    the global order (rarest first), sorted.  Sets with too few of them are left out.
    """
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    width = max(shuffle_width(texts), -(-size // GROUP_BYTES))
    dealt = texts.mapInArrow(partial(_into_fragments, words=words, fragments=2 * width), _PACKED)
    counted = dealt.groupBy("key").applyInArrow(lambda key, rows: _count_fragment(key, rows, width), _PACKED)
    return counted.groupBy("key").applyInArrow(lambda rows: _gather_sets(rows, percent), "set_id long, n int, grams array<long>")


def _pack(keys: np.ndarray, counts: np.ndarray, sets: np.ndarray, sizes: np.ndarray, grams: np.ndarray, common: dict[int, np.ndarray] | None = None) -> pa.RecordBatch:
    """Rows of the packed form.  ``keys``, ``sets``, ``sizes``: by owner entry, ordered by key; ``counts``: its grams."""
    common = common or {}
    names = np.union1d(np.unique(keys), np.array(sorted(common), np.int64)).astype(np.int64)
    first, last = np.searchsorted(keys, names), np.searchsorted(keys, names, "right")
    ends = np.concatenate(([0], np.cumsum(counts)))
    none = np.zeros(0, np.uint64)
    rows = [
        (k, sets[a:b].tobytes(), sizes[a:b].astype(np.int32).tobytes(), counts[a:b].astype(np.int32).tobytes(), grams[ends[a] : ends[b]].tobytes(), common.get(int(k), none).tobytes())
        for k, a, b in zip(names.tolist(), first, last)
    ]
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW) if rows else pa.RecordBatch.from_pylist([], _ARROW)


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    kinds = {"sets": np.int64, "sizes": np.int32, "counts": np.int32, "grams": np.uint64, "common": np.uint64}
    return tuple(np.frombuffer(b"".join(table.column(n).to_pylist()), kind) for n, kind in kinds.items())


def _runs(*ordered: np.ndarray) -> np.ndarray:
    """Lengths of the runs of equal entries."""
    change = np.zeros(len(ordered[0]) - 1, bool)
    for x in ordered:
        change |= x[1:] != x[:-1]
    return np.diff(np.concatenate(([0], np.flatnonzero(change) + 1, [len(ordered[0])])))


def _deal(key: np.ndarray, owner: np.ndarray, sets: np.ndarray, sizes: np.ndarray, grams: np.ndarray, common: dict[int, np.ndarray] | None = None) -> pa.RecordBatch:
    """Pack grams by key and owner.  ``key``, ``owner``: for each gram; ``sets``, ``sizes``: for each owner."""
    if not len(grams):
        return _pack(np.zeros(0, np.int64), np.zeros(0, np.int64), sets[:0], sizes[:0], grams, common)
    order = np.argsort(key, kind="stable")
    key, owner, grams = key[order], owner[order], grams[order]
    counts = _runs(key, owner)
    at = np.cumsum(counts) - counts
    return _pack(key[at].astype(np.int64), counts, sets[owner[at]], sizes[owner[at]], grams, common)


def _place(grams: np.ndarray, rank: np.ndarray | int) -> np.ndarray:
    """A shingle's place in the global order: by how common it is, then by its hash."""
    return (np.asarray(rank, np.uint64) << np.uint64(63 - RANK_BITS)) | (grams >> np.uint64(RANK_BITS + 1))


def _into_fragments(batches: Iterator[pa.RecordBatch], words: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """Each set of the task once, cut into fragments; keys below 0 hold what is settled here."""
    seen: set[int] = set()
    sets: list[tuple[int, np.ndarray]] = []
    held = 0
    for batch in batches:
        for text in text_bytes(batch.column("text")):
            grams = shingle_set(text, words)
            if len(grams) and (name := _set_id(grams)) not in seen:
                seen.add(name)
                sets.append((name, grams))
                held += len(grams)
                if held >= FLUSH:
                    yield from _cut(sets, fragments)
                    sets, held = [], 0
    if sets:
        yield from _cut(sets, fragments)


def _cut(sets: list[tuple[int, np.ndarray]], fragments: int) -> Iterator[pa.RecordBatch]:
    names, sizes = np.array([s for s, _ in sets], np.int64), np.array([len(g) for _, g in sets], np.int32)
    grams, owner = np.concatenate([g for _, g in sets]), np.repeat(np.arange(len(sets)), sizes)
    of = lambda g: ((g >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.uint16 if fragments < 1 << 16 else np.int64)
    ordered = np.sort(grams)
    often = np.unique(ordered[: -COMMON + 1][ordered[: -COMMON + 1] == ordered[COMMON - 1 :]]) if len(grams) >= COMMON else grams[:0]
    if len(often):
        settled = often[np.minimum(np.searchsorted(often, grams), len(often) - 1)] == grams
        spread = -1 - (names.view(np.uint64)[owner[settled]] % np.uint64(fragments)).astype(np.int64)
        yield _deal(spread, owner[settled], names, sizes, _place(grams[settled], (1 << RANK_BITS) - 1))
        grams, owner = grams[~settled], owner[~settled]
    where = of(often)
    yield _deal(of(grams), owner, names, sizes, grams, {int(k): often[where == k] for k in np.unique(where)})


def _count_fragment(key: tuple, table: pa.Table, owners: int) -> pa.Table:
    """Drop the shingles that one set has alone, rank the others, and send them back to their sets."""
    sets, sizes, counts, grams, common = _unpack(table)
    if key[0].as_py() < 0:
        owner = np.repeat(np.arange(len(sets)), counts)
    else:
        _, once = np.unique(sets, return_index=True)  # other tasks may have had a copy of the set
        single = np.zeros(len(sets), bool)
        single[once] = True
        owner, grams = np.repeat(np.arange(len(sets)), counts), grams[np.repeat(single, counts)]
        owner = owner[single[owner]]
        if len(grams):
            order = np.argsort(grams)
            runs = _runs(grams[order])
            often = np.empty(len(grams), np.int64)
            often[order] = np.repeat(runs, runs)
            rank = np.minimum(np.frexp(often.astype(float))[1], (1 << RANK_BITS) - 2)
            if len(common):
                common = np.unique(common)
                rank[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams] = (1 << RANK_BITS) - 1
            keep = rank > 1
            owner, grams = owner[keep], _place(grams[keep], rank[keep])
    to = (sets.view(np.uint64) % np.uint64(owners)).astype(np.int64)
    return pa.Table.from_batches([_deal(to[owner], owner, sets, sizes, grams)])


def _gather_sets(table: pa.Table, percent: int) -> pa.Table:
    """Put the fragments of each set together; keep the sets that share enough of themselves."""
    sets, sizes, counts, grams, _ = _unpack(table)
    owner, size = np.repeat(sets, counts), np.repeat(sizes, counts)
    order = np.lexsort((grams, owner))
    owner, size, grams = owner[order], size[order], grams[order]
    if len(grams):
        new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])))
        owner, size, grams = owner[new], size[new], grams[new]
        runs = _runs(owner)
        enough = 100 * runs >= percent * size[np.cumsum(runs) - runs].astype(np.int64)
        keep = np.repeat(enough, runs)
        owner, size, grams, runs = owner[keep], size[keep], grams[keep], runs[enough]
    else:
        runs = np.zeros(0, np.int64)
    at = np.cumsum(runs) - runs
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate((at, [len(grams)])), pa.int32()), pa.array(grams.view(np.int64)))
    return pa.table({"set_id": owner[at], "n": size[at], "grams": lists})


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets of ``shared_shingles`` that connect all that are connected."""
    needed = F.ceil(F.col("n") * percent / 100)
    shared = F.size("grams")
    heads = sets.select(
        "set_id", "n", (shared / F.col("n")).alias("typical"), shared.alias("shared"), F.posexplode(F.slice("grams", F.lit(1), (shared - needed + 1).cast("int"))).alias("place", "gram")
    ).withColumn("rest", F.col("shared") - F.col("place")).drop("shared", "place")
    heads = stored(heads, "shingle-heads")

    def can_link(a: str, b: str):
        """From this shingle on, the two sets have enough left to share."""
        return F.expr(f"{100 + percent} * cast(least({a}.rest, {b}.rest) as long) >= {percent} * (cast({a}.n as long) + {b}.n)")

    typical = heads.groupBy("gram").agg(F.max(F.struct("typical", "set_id", "n", "rest")).alias("b"), F.count("*").alias("sets")).where("sets > 1")
    pairs = heads.alias("a").join(typical, "gram").where(F.expr("a.set_id <> b.set_id") & can_link("a", "b"))
    links = stored(_compared(_pairs(pairs), sets, percent), "set-links")

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    grouped = stored(heads.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "grouped-heads")
    # can_link(a, b) implies that the set with the smaller n passes `whole`, and that both have enough for the smallest such set.
    whole = f"{100 + percent} * cast(rest as long) >= {2 * percent} * cast(n as long)"
    split = grouped.groupBy("gram").agg(
        F.max(F.struct("typical", "set_id", "component")).alias("top"), F.min("component").alias("low"), F.max("component").alias("high"), F.expr(f"min(n) filter (where {whole})").alias("least")
    ).where("low <> high and least is not null").select("gram", F.col("top.component").alias("main"), "least")
    able = grouped.join(split, "gram").where(f"{100 + percent} * cast(rest as long) >= {percent} * (cast(n as long) + least)").withColumn("whole", F.expr(whole))
    apart = able.where("component <> main")
    meet = F.expr("a.gram = b.gram and a.component <> b.component") & can_link("a", "b")
    smaller, larger = apart.where("whole").alias("a").join(able.alias("b"), meet), apart.where("not whole").alias("a").join(able.where("whole").alias("b"), meet)
    pairs = _pairs(smaller).union(_pairs(larger)).distinct()
    return links.union(stored(_compared(pairs, sets, percent), "set-links"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.expr("least(a.set_id, b.set_id)").alias("a"), F.expr("greatest(a.set_id, b.set_id)").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link: overlaps are counted in each fragment and summed per pair."""
    fragments = F.transform(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)), lambda k: F.filter("grams", lambda g: g % SEGMENTS == k))
    parts = sets.select("set_id", "n", F.posexplode(fragments).alias("fragment", "part")).where(F.size("part") > 0)
    left = parts.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("part").alias("part_a"))
    right = parts.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("part").alias("part_b"))
    partial_counts = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
    summed = partial_counts.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return summed.where(F.expr(f"100 * shared >= {percent} * (n_a + n_b - shared)")).select("a", "b")
