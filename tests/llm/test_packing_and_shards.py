"""Packing, sharding, the classifier and the pipeline."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tributary.llm.packing import LENGTHS, filled_sequences, pack, packed_sequences
from tributary.llm.queries import quality_scores, shuffled_documents
from tributary.llm.sharding import scattered_records, shuffled_shards, write_shards


def test_packing_is_whole_tight_and_downsized(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "x" * 50_000), (-3, "x" * 50_000), (None, "é")], "doc_id long, text string")
    rows = packed_sequences(docs.select("doc_id", "text").union(odd)).collect()
    covered, sequences = Counter(), defaultdict(list)
    for r in rows:
        covered[r.doc_id] += r.size
        sequences[r.sequence, r.sequence_length].append((r.offset, r.size))
    want = Counter()
    for r in docs.select("doc_id", "text").collect():
        want[r.doc_id] += len((r.text or "").encode()) + 1
    assert covered == want + Counter({-1: 1, -2: 1, -3: 2 * 50_001, None: 3})
    assert len(sequences) == len({s for s, _ in sequences})
    for (_, length), parts in sequences.items():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert length == min(n for n in LENGTHS if n >= end)
    assert sum(covered.values()) > 0.97 * sum(length for _, length in sequences)
    assert packed_sequences(odd.limit(0)).count() == 0


def test_filled_sequences_give_every_document_back(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "é" * 25_000), (-4, "nul \0 byte")], "doc_id long, text string")
    docs = docs.union(odd).selectExpr("*", "0 as sequence", "'x' as tokens")
    parts, tokens, room = defaultdict(dict), 0, 0
    for r in filled_sequences(docs).collect():
        at = 0
        for doc_id, start, size in zip(r.doc_ids, r.starts, r.sizes, strict=True):
            parts[doc_id][start] = bytes(r.tokens[at : at + size])
            at += size
        assert at == len(r.tokens) and r.sequence_length == min(n for n in LENGTHS if n >= at)
        tokens, room = tokens + at, room + r.sequence_length
    assert {i: b"".join(p[k] for k in sorted(p)) for i, p in parts.items()} == {r.doc_id: (r.text or "").encode() + b"\xff" for r in docs.collect()}
    assert tokens > 0.97 * room


def test_token_lists_fill_sequences(spark):
    rows = [(1, [5, 6, 7]), (2, None), (3, []), (4, list(range(1, 40))), (None, [8, None]), (1, [5, 6, 7])]
    out = filled_sequences(spark.createDataFrame(rows, "doc_id int, ids array<int>"), content_column="ids", lengths=(8, 16), end_token=99).collect()
    got = Counter()
    for r in out:
        at = 0
        for doc_id, start, size in zip(r.doc_ids, r.starts, r.sizes, strict=True):
            got[doc_id, start, tuple(r.tokens[at : at + size])] += 1
            at += size
        assert at == len(r.tokens) <= r.sequence_length
    long = [*range(1, 40), 99]
    assert got == Counter({(1, 0, (5, 6, 7, 99)): 2, (2, 0, (99,)): 1, (3, 0, (99,)): 1, (None, 0, (8, 99, 99)): 1, (4, 0, tuple(long[:16])): 1, (4, 16, tuple(long[16:32])): 1, (4, 32, tuple(long[32:])): 1})
    assert filled_sequences(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_packing_costs_no_more_than_one_length():
    draw = random.Random(1)
    sizes = [draw.randint(1, 16384) if i % 9 == 0 else draw.randint(1, 1500) for i in range(3000)]
    cost = lambda lengths: int((pack(sizes, lengths)[1] + 64).sum())
    assert cost(LENGTHS) <= cost(LENGTHS[-1:])


def test_shards_hold_every_record_once_in_random_order(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    out = shuffled_documents(spark, odd_dir).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == want
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_many_buckets_and_written_shards(spark, scratch):
    frame = spark.createDataFrame([(i, "same text", "x", i) for i in range(2000)], "doc_id long, text string, bucket string, start int")
    sharded = shuffled_shards(frame, shards=3, bucket_bytes=1000)
    write_shards(sharded, scratch)
    rows = spark.read.parquet(scratch).orderBy("slot", "shard").collect()
    order = [r.doc_id for r in rows]
    assert sorted(order) == list(range(2000))
    assert sum(b == a + 1 for a, b in zip(order, order[1:])) < 20
    assert shuffled_shards(frame.limit(0)).count() == 0


def test_equal_records_part(spark):
    frame = spark.createDataFrame([(1, "same text")] * 2000, "doc_id long, text string")
    sizes = [r["count"] for r in scattered_records(frame, "text", 42, 1000).groupBy("bucket").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 300
    assert shuffled_shards(frame, bucket_bytes=1000).count() == 2000


@pytest.mark.parametrize("table", ["sf001", "odd_dir"])
def test_classifier_is_right_on_labels_it_never_saw(spark, table, request):
    folder = request.getfixturevalue(table)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    seen = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    for kind in (0, 1):
        own = [p == q for q, p in seen if q == kind]
        assert sum(own) >= 0.95 * len(own)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd_dir).persist()
        assert docs.schema.simpleString() == before.schema.simpleString()
        assert 0 < docs.count() < before.count(), name
    assert docs.groupBy("doc_id", "text").count().where("count > 1").isEmpty()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    packed_ids = {i for r in packed.select("doc_ids").collect() for i in r.doc_ids}
    assert packed_ids == {r.doc_id for r in docs.select("doc_id").collect()}
