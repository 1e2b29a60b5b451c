"""Aligned tokens of two vocabularies against a plain walk over each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tributary.llm import token_alignment
from tributary.llm.queries import aligned_documents
from tributary.llm.token_alignment import aligned_batches, aligned_tokens, byte_alphabet, with_link_measures

ODD_TEXTS = [None, "", " ", "  a  b ", "▁a", "<s> x </s> <|endoftext|> <unk>", "\x00a", "日本語 🎉👩‍👩‍👧 ok", "a" * 500, "x\n\n y\t", "ﬁ é", "long text " * 3000]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(texts, byte_level, piece_level):
    """The groups of each text as pairs of id lists."""
    tokenizer, model, byte = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=piece_level), byte_alphabet()
    tokenizer.encode_special_tokens = True
    found = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text or "")]
        groups = []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            ends = [list(accumulate(len(x) for _, x in side)) for side in (a, b)]
            shared, own = set(ends[0]) & set(ends[1]), ([], [])
            i = j = 0
            for end in sorted(shared):
                own = ([], [])
                while i < len(a) and ends[0][i] <= end:
                    own[0].append(a[i][0])
                    i += 1
                while j < len(b) and ends[1][j] <= end:
                    own[1].append(b[j][0])
                    j += 1
                groups.append(own)
        found.append(groups)
    return found


def measures(groups_of_texts):
    links = Counter((a[-1], b[-1]) for groups in groups_of_texts for a, b in groups)
    best = {}
    for (_, b), n in links.items():
        best[b] = max(n, best.get(b, 0))
    rows = []
    for groups in groups_of_texts:
        own = [links[a[-1], b[-1]] for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups), sum(n == best[b[-1]] for n, (_, b) in zip(own, groups)), sum(own), digest))
    return rows


def test_documents_and_odd_texts(spark, sf0001, paths):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "row int, text string, b string")
    groups = walked(texts, *paths)
    for r in aligned_tokens(frame, *paths).collect():
        assert (r.a, r.b) == ([i for a, _ in groups[r.row] for i in a], [i for _, b in groups[r.row] for i in b])
        assert list(zip(r.a_sizes, r.b_sizes)) == [(len(a), len(b)) for a, b in groups[r.row]]
    got = {r.row: tuple(r)[1:] for r in with_link_measures(aligned_tokens(frame, *paths)).collect()}
    assert got == dict(enumerate(measures(groups)))
    assert with_link_measures(aligned_tokens(frame.limit(0), *paths)).count() == 0


def test_every_document_is_measured(spark, sf0001, paths):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = dict(zip([r.doc_id for r in docs], measures(walked([r.text for r in docs], *paths))))
    assert {r.doc_id: tuple(r)[1:] for r in aligned_documents(spark, sf0001).collect()} == want


def test_repeated_words_are_encoded_once_in_blocks_of_bounded_size(paths, monkeypatch):
    encoded, align = [], token_alignment._aligned
    monkeypatch.setattr(token_alignment, "_aligned", lambda words, *files: encoded.append(len(words)) or align(words, *files))
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100_000)
    # Made-up texts: three words over and over, a changed text between them, and one text in each batch.
    texts = ["tea counted twice " * 1000 + "end", None, "tea ▁a counted"] * 20
    batches = [pa.record_batch({"row": [i], "__text": pa.array([t], pa.string())}) for i, t in enumerate(texts)]
    rows = [r for batch in aligned_batches(iter(batches), ["row"], *paths) for r in batch.to_pylist()]
    assert len(encoded) > 2 and max(encoded) < 10
    for r, groups in zip(rows, walked(texts, *paths), strict=True):
        assert (r["a"], r["b"]) == ([i for a, _ in groups for i in a], [i for _, b in groups for i in b])
        assert list(zip(r["a_sizes"], r["b_sizes"])) == [(len(a), len(b)) for a, b in groups]
