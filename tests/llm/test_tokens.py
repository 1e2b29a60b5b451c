"""Token ids and counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tributary.llm.pieces import decoded, encoded, piece_table
from tributary.llm.queries import document_tokens
from tributary.llm.token_counts import safe_parts, with_token_counts
from tributary.session import work_root

ODD_TEXTS = [
    None, "", " ", "  a  b ", "\ta\n\nb", "ＡＢ ﬁ é", "x y", "▁a ▁ ▁▁b", "<s> </s> <unk>", "\x00a", "日本語 🎉👩‍👩‍👧 ok", "a" * 500, "ab" * 300 + " end", "   " * 50 + "x", "The cat sat on the mat.",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lattice_tokens_equal_the_library_and_decode_back(spark, model_path, sf0001):
    model, pieces = SentencePieceProcessor(model_file=model_path), piece_table(spark, model_path)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "row int, text string, word string")
    out = decoded(encoded(frame, pieces), pieces).collect()
    assert len(out) == 2 * len(texts)
    for r in out:
        assert r.tokens == model.encode(r.text or ""), r.text
        assert r.decoded == (r.text or "").replace("▁", " ")
    assert encoded(frame.limit(0), pieces).count() == 0


def test_every_document_is_encoded(spark, model_path, sf0001):
    model = SentencePieceProcessor(model_file=model_path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_tokens(spark, sf0001).collect()
    assert len(rows) == len(texts)
    assert all(r.tokens == model.encode(texts[r.doc_id]) and r.decoded == texts[r.doc_id].replace("▁", " ") for r in rows)


def _bytes_below(folder):
    return sum(os.path.getsize(os.path.join(top, f)) for top, _, files in os.walk(folder.removeprefix("file:")) for f in files)


def test_many_parts_share_words_and_only_distinct_words_are_stored(spark, model_path, monkeypatch):
    monkeypatch.setattr("tributary.llm.pieces.PART_BYTES", 10_000)
    monkeypatch.setattr("tributary.llm.pieces.PARTS_A_BLOCK", 7)
    # Made-up texts: few words in random order, and copies of one text.
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["tea", "Wörter", "counted", "x1", "🎉"], k=500)) for _ in range(150)] + ["same words again"] * 50
    model, pieces = SentencePieceProcessor(model_file=model_path), piece_table(spark, model_path)
    before = _bytes_below(work_root(spark))
    out = encoded(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), pieces)
    assert _bytes_below(work_root(spark)) - before < sum(map(len, texts)) / 5
    assert {r.id: r.tokens for r in out.collect()} == dict(enumerate(map(model.encode, texts)))


def test_texts_are_encoded_where_they_are_read(spark, model_path, monkeypatch):
    monkeypatch.setattr("tributary.llm.pieces.PART_BYTES", 2_000)
    monkeypatch.setattr("tributary.llm.pieces.KNOWN_WORDS", 300)
    # Made-up words, of which some come back after they were forgotten.
    draw = random.Random(7)
    texts = ODD_TEXTS + [" ".join("".join(draw.choices("aeinrst日\n.", k=draw.randint(1, 9))) for _ in range(80)) for _ in range(60)] * 2
    model, pieces = SentencePieceProcessor(model_file=model_path), piece_table(spark, model_path)
    out = encoded(spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1), pieces)
    assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.tokens for r in out.collect()} == {i: model.encode(t or "") for i, t in enumerate(texts)}


def test_counts_equal_the_library(spark, model_path, sf001):
    model = SentencePieceProcessor(model_file=model_path)
    texts = ODD_TEXTS + ["one two  three\n" * 20_000, "word " * 30_000, "x" * 200_000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "row int, text string, n_tokens int").union(
        spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("cast(doc_id + 1000 as int)", "text", "1")
    )
    for r in with_token_counts(frame, model_path).collect():
        assert r.n_tokens == len(model.encode(r.text or "")), (r.text or "")[:50]


def test_parts_lose_only_the_spaces_between_them():
    text = "some words and\nlines  with gaps " * 400
    parts = list(safe_parts(text, 100))
    assert " ".join(parts) == text and len(parts) > 50
