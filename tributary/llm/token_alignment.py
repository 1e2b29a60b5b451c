"""Aligning the tokens of two tokenizers by the bytes that they cover.

Texts are encoded by a byte-level vocabulary (A) and by a SentencePiece model (B).  Offsets at which
tokens of both end cut a text into groups; the tokens of A and B that end a group are linked.  No token
of either reaches over a single space from the left, so each distinct word of some texts is encoded and
aligned once, and the texts take the tokens of their words.  The work is done on flat Arrow columns:
segmented cumulative sums give the ends, a hash join on text and end finds the shared ones, and pairs
are counted per task before Spark adds the counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import rows_per_batch, stored

#: Bytes of text that leave a task at a time, bytes that share their distinct words, and texts that a task gets at a time.
TEXT_BYTES = 1 << 18
BLOCK_BYTES = 1 << 23
TEXTS = 500
#: Distinct words that are encoded in one call.
WORDS_AT_ONCE = 10_000

#: A space at which both vocabularies start a new token, whatever the words beside it are.
WORD_GAP = re.compile(r" (?<=[^\s▁] )(?=[^\s▁])")

ALIGNMENT = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
_LISTS = pa.list_(pa.int32())


def byte_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def _byte_level(path: str):
    """The tokenizer and the bytes of each of its ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
    from tokenizers import Tokenizer

    tokenizer, byte = Tokenizer.from_file(path), byte_alphabet()
    tokenizer.encode_special_tokens = True
    special = {i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
    spelled = {i: b"" if i in special else bytes(byte[c] for c in t) for t, i in tokenizer.get_vocab().items()}
    return tokenizer, pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())


@cache
def _piece_level(path: str):
    """The model and the bytes of each of its ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.is_byte(i)) for i in range(model.get_piece_size())]
    return model, pa.array([bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces], pa.binary())


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with the token ids ``a`` and ``b`` and how many of them each group has.

    ``a`` encodes a space and the text, ``b`` the text, to which its model adds that space; strings of
    special tokens are ordinary text.  All four lists are empty for texts that are null or empty, or that
    one of the tokenizers changes.  Both files must be readable on every executor.  Texts may have
    any length; repeated rows stay; columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("a", "b", "a_sizes", "b_sizes", text_column)]
    fields = [docs.schema[c] for c in kept]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aligned_batches(batches, kept, byte_level_path, piece_path)

    columns = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_column).alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), ALIGNMENT])
    return columns.mapInArrow(align, schema)


def aligned_batches(batches: Iterator[pa.RecordBatch], kept: list[str], byte_level_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    """The columns ``kept`` and the four lists, for batches with the texts in ``__text``."""
    for block in _blocks(batches):
        cut = [_words(part.column("__text")) for part in block]
        coded = pa.concat_arrays([words for words, _ in cut]).dictionary_encode()
        distinct, places = coded.dictionary, coded.indices.to_numpy()
        slices = [distinct.slice(i, WORDS_AT_ONCE) for i in range(0, max(1, len(distinct)), WORDS_AT_ONCE)]
        found = [_aligned(words, _byte_level(byte_level_path), _piece_level(piece_path)) for words in slices]
        lists = [pa.concat_arrays(column) for column in zip(*found)]
        own = np.split(places, np.cumsum([len(words) for words, _ in cut])[:-1])
        for part, (_, counts), words in zip(block, cut, own):
            joined = _joined_words(lists, words, counts)
            yield pa.record_batch([*(part.column(c) for c in kept), *joined], names=[*kept, "a", "b", "a_sizes", "b_sizes"])


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts and how many each text has."""
    split = [WORD_GAP.split(t) if t else [] for t in texts.to_pylist()]
    return pa.array([word for text in split for word in text], pa.string()), np.array([len(text) for text in split], np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows in parts of about ``TEXT_BYTES`` of text, and these in lists of about ``BLOCK_BYTES``."""
    block, held = [], 0
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("__text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // TEXT_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            block.append(batch.slice(start, end - start))
            held += pc.sum(pc.binary_length(block[-1].column("__text"))).as_py() or 0
            if held >= BLOCK_BYTES:
                yield block
                block, held = [], 0
    if block:
        yield block


def _joined_words(lists: list[pa.ListArray], words: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """The lists of each text from those of its words; all are empty if a word has no tokens."""
    text = np.repeat(np.arange(len(counts)), counts)
    changed = np.bincount(text[lists[0].value_lengths().to_numpy()[words] == 0], minlength=len(counts)) > 0
    words, text = words[~changed[text]], text[~changed[text]]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(counts)))])
    joined = []
    for values in lists:
        taken = values.take(pa.array(words))
        offsets = np.concatenate([[0], np.cumsum(taken.value_lengths().to_numpy(), dtype=np.int64)])[ends]
        joined.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), taken.flatten()))
    return joined


def _aligned(texts: pa.Array, byte_level, piece_level) -> list[pa.Array]:
    (tokenizer, bytes_a), (model, bytes_b) = byte_level, piece_level
    plain = [t or "" for t in texts.to_pylist()]
    spaced = [f" {t}" if t else "" for t in plain]
    a = pa.array([e.ids for e in tokenizer.encode_batch_fast(spaced, add_special_tokens=False)], _LISTS)
    b = pa.array(model.encode(plain, num_threads=1), _LISTS)
    want = pa.array([t.encode() for t in spaced], pa.binary())
    same = pc.and_(pc.equal(_spelled(a, bytes_a), want), pc.equal(_spelled(b, bytes_b), want))
    nothing = pa.scalar([], _LISTS)
    a, b = (pc.if_else(same, ids, nothing) for ids in (a, b))

    linked = _ends(a, bytes_a).join(_ends(b, bytes_b), ["text", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("place")
    sizes = [np.diff(linked.column(c).to_numpy(), prepend=-1).astype(np.int32) for c in ("place", "place_b")]
    groups = np.bincount(linked.column("text").to_numpy(), minlength=len(texts))
    offsets = pa.array(np.concatenate([[0], np.cumsum(groups)]), pa.int32())
    return [a, b, *(pa.ListArray.from_arrays(offsets, pa.array(s)) for s in sizes)]


def _spelled(ids: pa.ListArray, spelling: pa.BinaryArray) -> pa.Array:
    """The bytes of all tokens of each text, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelling.take(ids.values)), b"")


def _ends(ids: pa.ListArray, spelling: pa.BinaryArray) -> pa.Table:
    """For each token, its text, the offset at which it ends there, and its place among all tokens."""
    text, length = pc.list_parent_indices(ids), pc.binary_length(spelling).take(ids.flatten()).cast(pa.int64())
    total = pc.cumulative_sum(length)
    before = np.concatenate([[0], total.to_numpy()])[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
    return pa.table({"text": text, "end": pc.subtract(total, pa.array(before).take(text)), "place": np.arange(len(text))})


def _last_tokens(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that end each group, of A and of B, over all texts of the batch."""
    last = lambda ids, sizes: batch.column(ids).flatten().to_numpy()[np.cumsum(batch.column(sizes).flatten().to_numpy(), dtype=np.int64) - 1]
    return last("a", "a_sizes"), last("b", "b_sizes")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links each pair of ids has in all texts: (a, b, links)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()), "links": pa.array([], pa.int64())})
        for batch in batches:
            a, b = _last_tokens(batch)
            counts = pa.table({"a": a, "b": b}).group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["a", "b", "links"])
            total = pa.concat_tables([total, counts]).group_by(["a", "b"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["a", "b", "links"])
        yield from total.to_batches()

    parts = aligned.select("a", "b", "a_sizes", "b_sizes").mapInArrow(count, "a int, b int, links long")
    return parts.groupBy("a", "b").agg(F.sum("links").alias("links"))


def with_link_measures(aligned: DataFrame) -> DataFrame:
    """``aligned`` with measures of each text's links in place of the lists.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` and ``n_links`` groups and links.  ``count_sum`` adds up, over
    the links, how many links of all texts have the same pair of ids; ``n_best`` counts those whose pair is
    the most frequent one of its B id, ties included.  ``groups_sha256`` is the digest of all groups
    written as ``a1,a2|b1;a3|b2``; it is empty for texts without tokens.
    """
    with rows_per_batch(aligned.sparkSession, TEXTS):
        return stored(_with_measures(stored(aligned, "aligned-tokens")), "link-measures")


def _with_measures(aligned: DataFrame) -> DataFrame:
    # One token of a pair ends with the other, so the two vocabularies bound the number of pairs, whatever the texts are.
    counts = pair_counts(aligned).toArrow()
    keys = _pair_keys(counts.column("a").to_numpy(), counts.column("b").to_numpy())
    order = np.argsort(keys)
    b, links = counts.column("b").to_numpy()[order], counts.column("links").to_numpy()[order]
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, links)
    known = aligned.sparkSession.sparkContext.broadcast((keys[order], links, links == highest[b]))
    kept = [f for f in aligned.schema if f.name not in ("a", "b", "a_sizes", "b_sizes")]
    measures = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measures(batch, *known.value)
            yield pa.record_batch([*(batch.column(f.name) for f in kept), *found.values()], names=[*(f.name for f in kept), *found])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), measures])
    return aligned.mapInArrow(measure, schema)


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def _measures(batch: pa.RecordBatch, keys: np.ndarray, links: np.ndarray, best: np.ndarray) -> dict[str, pa.Array]:
    count = lambda c: batch.column(c).value_lengths().cast(pa.int64())
    groups = count("a_sizes").to_numpy()
    starts = np.concatenate([[0], np.cumsum(groups)])
    at = np.searchsorted(keys, _pair_keys(*_last_tokens(batch)))
    total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])
    texts = _joined(pc.binary_join_element_wise(_group_texts(batch, "a"), _group_texts(batch, "b"), "|"), starts, ";")
    digests = [hashlib.sha256(t.as_buffer()).hexdigest() if n else "" for t, n in zip(texts, groups)]
    return {
        "n_a": count("a"), "n_b": count("b"), "n_groups": pa.array(groups), "n_links": pa.array(groups),
        "n_best": pa.array(total(best[at])), "count_sum": pa.array(total(links[at])), "groups_sha256": pa.array(digests, pa.string()),
    }


def _group_texts(batch: pa.RecordBatch, side: str) -> pa.Array:
    """The ids of each group, joined by commas."""
    sizes = batch.column(f"{side}_sizes").flatten().to_numpy()
    return _joined(batch.column(side).flatten().cast(pa.string()), np.concatenate([[0], np.cumsum(sizes)]), ",")


def _joined(texts: pa.Array, starts: np.ndarray, mark: str) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), texts), mark)
