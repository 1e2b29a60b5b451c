"""SentencePiece encoding and decoding over a relational lattice.

Texts fall apart into words, since no piece reaches from a word into the next.  The substrings of
every new word are joined with the piece table; the matches are the edges of the word's lattice.
Each word's edges are then merged in the order of the model's scores, and the texts take the
tokens of their words.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE_MARK = "▁"
#: Bytes of text whose new words pass the lattice together, and how many such parts share the lattice of a word.
PART_BYTES = 2 << 20
PARTS_A_BLOCK = 32
#: Words that a task remembers at most before it starts a new block.
KNOWN_WORDS = 500_000
#: Characters of a word whose substrings are made in one row; longer words take several rows and merge one by one.
WINDOW = 64
#: Characters that the first look at the piece table compares.
PREFIX = 3
#: Words whose edges are merged at a time.
WORDS_AT_ONCE = 10_000


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The model's vocabulary: (id, piece, score, byte); ``byte`` marks the pieces that stand for one byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    rows = [(i, model.id_to_piece(i), model.get_score(i), model.is_byte(i)) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return spark.createDataFrame(rows, "id int, piece string, score double, byte boolean")


def merge_edges(word: str, edges: dict[tuple[int, int], tuple[float, int]], bytes_from: int) -> list[int]:
    """Token ids of one word.

    ``edges`` has the score and id of every substring (start, end) that is a piece.  The two
    neighbours that make the best piece merge first, the leftmost of equals.  Characters that are
    no piece become the ids of their bytes, counted from ``bytes_from``.
    """
    n = len(word)
    end, previous = list(range(1, n + 1)), list(range(-1, n))
    waiting: list[tuple[float, int, int, int]] = []

    def offer(left: int) -> None:
        if left >= 0 and (middle := end[left]) < n and (found := edges.get((left, end[middle]))):
            heapq.heappush(waiting, (-found[0], left, middle, end[middle]))

    for i in range(n - 1):
        offer(i)
    while waiting:
        _, left, middle, right = heapq.heappop(waiting)
        if end[left] != middle or end[middle] != right:
            continue
        end[left], end[middle] = right, -1
        if right < n:
            previous[right] = left
        offer(left)
        offer(previous[left])
    ids, at = [], 0
    while at < n:
        found = edges.get((at, end[at]))
        ids += [found[1]] if found else [bytes_from + b for b in word[at : end[at]].encode()]
        at = end[at]
    return ids


@dataclass
class Vocabulary:
    """What merging needs to know of the pieces, by their ids."""

    lengths: np.ndarray
    scores: np.ndarray
    ranks: np.ndarray
    characters: np.ndarray
    bytes_from: int
    lines_apart: bool
    stops: str

    @classmethod
    def of(cls, pieces: DataFrame) -> Vocabulary:
        rows = pieces.collect()
        whole = [r for r in rows if not r.byte]
        lengths, scores = np.zeros(max(r.id for r in whole) + 1, int), np.zeros(max(r.id for r in whole) + 1)
        for r in whole:
            lengths[r.id], scores[r.id] = len(r.piece), r.score
        single = {ord(r.piece): r.id for r in whole if len(r.piece) == 1}
        characters = np.full(max(single, default=0) + 2, -1)
        characters[list(single)] = list(single.values())
        lines_apart = not any("\n" in r.piece and len(r.piece) > 1 for r in whole)
        stops = "".join(c for c in ".,;:!?" if not any(re.search(f"[A-Za-z]{re.escape(c)}", r.piece) for r in whole))
        return cls(lengths, scores, np.unique(-scores, return_inverse=True)[1], characters, min((r.id for r in rows if r.byte), default=0), lines_apart, stops)

    def words(self, text: str | None) -> list[str]:
        """The words of a text, each with the marks for the spaces before it; some may be empty."""
        if not text:
            return []
        marked = SPACE_MARK + text.replace(SPACE_MARK, " ").replace(" ", f" {SPACE_MARK}")
        for _ in range(2):  # marks in a row stay together; the second pass joins the pairs of the first
            marked = marked.replace(f"{SPACE_MARK} {SPACE_MARK}", SPACE_MARK * 2)
        if self.lines_apart:
            marked = marked.replace("\n", " \n ")
        if self.stops:  # a word is the same with and without the stop behind it
            marked = re.sub(f"([{self.stops}])(?<=[A-Za-z].)", r" \1", marked)
        return marked.split(" ")


def encoded(docs: DataFrame, pieces: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``tokens``, the ids of the text's pieces without special tokens.

    Texts may have any length and characters.  Null and empty texts have an empty list.  Repeated
    rows stay.  All other columns pass through; one named ``tokens`` is replaced.

    Nothing is shuffled or stored: in each task, the words that a part of the texts adds go through
    the lattice just before these texts, and later parts use their tokens again.
    """
    vocabulary = Vocabulary.of(pieces)
    text_at = docs.columns.index(text_column)
    kept = [i for i, c in enumerate(docs.columns) if c != "tokens"]

    def with_new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each part: its new words, a row with their list and the number of words known before, a row with its texts."""
        known: set[str] = set()
        parts = 0
        for batch in batches:
            for part in _parts(batch, text_at, PART_BYTES):
                if parts % PARTS_A_BLOCK == 0 or len(known) > KNOWN_WORDS:
                    known, parts = set(), 0
                parts += 1
                found: set[str] = set()
                for text in part.column(text_at):
                    found.update(vocabulary.words(text.as_py()))
                new = pa.array(found - known, pa.string())
                starts = np.append(0, np.cumsum(pc.utf8_length(new).to_numpy(), dtype=int))
                packed = [_packed(pa.RecordBatch.from_arrays([new], ["word"])), _packed(part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b""] * len(new) + packed, pa.binary()), pa.concat_arrays([new, pa.nulls(2, pa.string())]), pa.array([*starts[:-1], len(known), -1], pa.int64())], ["packed", "word", "at"]
                )
                known |= found

    def with_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        ids, ends = np.zeros(0, np.int32), np.zeros(1, int)
        edges = [np.zeros(0, int)]
        for batch in batches:
            packed, edge = batch.column("packed"), batch.column("edge").to_numpy()
            first = 0
            for i in np.flatnonzero(pc.binary_length(packed).to_numpy()).tolist():
                edges.append(edge[first:i])
                first = i + 1
                part = pa.ipc.open_stream(packed[i].as_buffer()).read_next_batch()
                if edge[i] < 0:
                    tokens = [_taken(ids, ends, [numbers[w] for w in vocabulary.words(t.as_py())]) for t in part.column(text_at)]
                    offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.ListArray.from_arrays(offsets, np.concatenate(tokens))], schema.names)
                    continue
                if edge[i] == 0:
                    numbers, ids, ends = {}, ids[:0], ends[:1]
                words = part.column(0).to_pylist()
                numbers.update(zip(words, range(len(numbers), len(numbers) + len(words))))
                more, sizes = _word_tokens(words, np.sort(np.concatenate(edges), kind="stable"), vocabulary)
                ends = np.concatenate([ends, len(ids) + np.cumsum(sizes)])
                ids = np.concatenate([ids, more])
                edges = [np.zeros(0, int)]
            edges.append(edge[first:])

    schema = T.StructType([docs.schema[i] for i in kept]).add("tokens", T.ArrayType(T.IntegerType()))
    words = docs.mapInArrow(with_new_words, "packed binary, word string, at long")
    return _with_edges(words, pieces, int(vocabulary.lengths.max())).mapInArrow(with_tokens, schema)


def _packed(rows: pa.RecordBatch) -> bytes:
    """The rows as one value, so that they pass the lattice's joins as a single row."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _parts(rows: pa.RecordBatch, text_at: int, size: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with about ``size`` bytes of text together."""
    total = np.cumsum(pc.fill_null(pc.binary_length(rows.column(text_at)), 0).to_numpy(zero_copy_only=False), dtype=int)
    cuts = np.flatnonzero(np.diff(total // size)) + 1
    for first, end in zip([0, *cuts], [*cuts, rows.num_rows]):
        if end > first:
            yield rows.slice(first, end - first)


def _with_edges(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """The lattice: a row for every substring of a ``word`` that is a piece of two or more characters.

    ``edge`` holds where it starts, counted from the part's first word, and in the lower 32 bits the
    piece's id.  Rows without a word pass through, with ``at`` as ``edge``; all rows keep their order.
    """
    passed = ("packed", "word", "at")
    # Windows keep the cost of reaching a place in a long word low.
    windows = words.select(*passed, F.explode_outer(F.expr(f"sequence(0, greatest(0, cast(floor((length(word) - 1) / {WINDOW}) as int)))")).alias("window")).select(
        *passed, (F.col("window") * WINDOW).alias("first"), F.expr(f"substring(word, window * {WINDOW} + 1, {WINDOW + longest - 1})").alias("part")
    )
    starts = windows.select(*passed, "first", "part", F.explode_outer(F.expr(f"if(length(part) > 0, sequence(0, least({WINDOW}, length(part)) - 1), null)")).alias("i")).select(
        *passed, (F.col("first") + F.col("i")).alias("start"), F.expr(f"substring(part, i + 1, {longest})").alias("rest")
    )
    # A substring meets only the pieces that begin like it; pieces shorter than the prefix meet their equals.
    sizes = F.expr(f"if(length(rest) > 1, sequence(2, least({PREFIX}, length(rest))), null)")
    beginnings = starts.select(*passed, "start", "rest", F.explode_outer(sizes).alias("n")).select(*passed, "start", "rest", F.expr("left(rest, n)").alias("beginning"))
    known = pieces.where("not byte and length(piece) > 1").select("id", "piece", F.expr(f"left(piece, {PREFIX})").alias("prefix"))
    matches = beginnings.join(F.broadcast(known), (F.col("beginning") == F.col("prefix")) & F.expr("startswith(rest, piece)"), "left")
    return matches.where("word is null or id is not null").select("packed", F.expr("if(word is null, at, shiftleft(at + start, 32) + id)").alias("edge"))


def _taken(ids: np.ndarray, ends: np.ndarray, words: list[int]) -> np.ndarray:
    """The tokens of these words in a row; word w has ``ids[ends[w]:ends[w + 1]]``."""
    number = np.array(words, int)
    first, size = ends[number], ends[number + 1] - ends[number]
    before = np.cumsum(size) - size
    return ids[np.repeat(first - before, size) + np.arange(size.sum())]


def _word_tokens(words: list[str], edges: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and how many each word has.  ``edges`` are sorted."""
    starts = np.cumsum([0, *map(len, words)])
    tokens, sizes = [np.zeros(0, np.int32)], [np.zeros(0, int)]
    for i in range(0, len(words), WORDS_AT_ONCE):
        some = words[i : i + WORDS_AT_ONCE]
        first, end = np.searchsorted(edges, [starts[i] << 32, starts[i + len(some)] << 32])
        own = edges[first:end]
        ids, counts = _merged(some, (own >> 32) - starts[i], own & 0xFFFFFFFF, vocabulary)
        tokens.append(ids)
        sizes.append(counts)
    return np.concatenate(tokens), np.concatenate(sizes)


def _merged(words: list[str], begins: np.ndarray, numbers: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """As ``merge_edges`` for many words: each round merges the best two neighbours of every word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(int)
    longest = int(vocabulary.lengths.max())
    edge = np.full((len(letters), longest + 1), -1, np.int32)
    edge[begins, vocabulary.lengths[numbers]] = numbers
    edge[:, 1] = vocabulary.characters[np.minimum(letters, len(vocabulary.characters) - 1)]
    lengths = np.array([len(w) for w in words], int)
    word = np.repeat(np.arange(len(words)), lengths)
    start = np.flatnonzero(lengths[word] <= WINDOW)
    word, end = word[start], start + 1
    done = []
    none = np.iinfo(int).max
    while n := len(start):
        size = np.append(end[1:] - start[:-1], longest + 1)
        joined = np.where((np.append(word[1:], -1) == word) & (size <= longest), edge[start, np.minimum(size, longest)], -1)
        order = np.where(joined >= 0, vocabulary.ranks[joined] * n + np.arange(n), none)
        firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(order, firsts)
        ready = np.repeat(best == none, np.diff(np.append(firsts, n)))
        done.append((start[ready], end[ready], word[ready]))
        left = best[best < none] % n
        end[left] = end[left + 1]
        stays = ~ready
        stays[left + 1] = False
        start, end, word = start[stays], end[stays], word[stays]
    begun = np.cumsum(lengths) - lengths
    long = {}
    for w in np.flatnonzero(lengths > WINDOW).tolist():
        own = slice(*np.searchsorted(begins, [begun[w], begun[w] + lengths[w]]))
        at, ids = begins[own] - begun[w], numbers[own]
        found = dict(zip(zip(at.tolist(), (at + vocabulary.lengths[ids]).tolist()), zip(vocabulary.scores[ids].tolist(), ids.tolist())))
        found |= {(i, i + 1): (0.0, c) for i, c in enumerate(edge[begun[w] : begun[w] + lengths[w], 1].tolist()) if c >= 0}
        long[w] = merge_edges(words[w], found, vocabulary.bytes_from)
    start, end, word = (np.concatenate([np.zeros(0, int), *x]) for x in zip(*done)) if done else np.zeros((3, 0), int)
    tokens = edge[start, end - start].astype(int)
    # Characters that are no piece become their bytes, long words all their tokens.
    spelled = [(int(start[k]), int(word[k]), [vocabulary.bytes_from + b for b in chr(letters[start[k]]).encode()]) for k in np.flatnonzero(tokens < 0)]
    spelled += [(int(begun[w]), w, ids) for w, ids in long.items()]
    whole = tokens >= 0
    more = [len(ids) for _, _, ids in spelled]
    places = np.concatenate([start[whole], np.repeat(np.array([s for s, _, _ in spelled], int), more)])
    owners = np.concatenate([word[whole], np.repeat(np.array([w for _, w, _ in spelled], int), more)])
    tokens = np.concatenate([tokens[whole], np.array([i for _, _, ids in spelled for i in ids], int)])
    return tokens[np.argsort(places, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(words))


def decoded(docs: DataFrame, pieces: DataFrame, tokens_column: str = "tokens") -> DataFrame:
    """``docs`` with the column ``decoded``, the text that the tokens spell.

    Null and empty lists give an empty text; ids outside the vocabulary and bytes that are no
    UTF-8 give the replacement character.  Other columns pass through.
    """
    rows = pieces.collect()
    spelled = [b"\xff"] * (max(r.id for r in rows) + 2)
    for r in rows:
        spelled[r.id] = bytes([int(r.piece[3:5], 16)]) if r.byte else r.piece.replace(SPACE_MARK, " ").encode()

    @F.arrow_udf("string")
    def spell(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = pa.array(spelled, pa.binary())
        unknown = len(known) - 1
        for batch in lists:
            ids = pc.fill_null(batch.flatten(), unknown).to_numpy(zero_copy_only=False)
            parts = known.take(pa.array(np.where((ids < 0) | (ids > unknown), unknown, ids)))
            offsets = np.cumsum([0, *pc.fill_null(batch.value_lengths(), 0).to_pylist()]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(offsets, parts), pa.scalar(b"", pa.binary()))
            yield pa.array([t.as_py().decode("utf-8", "replace").removeprefix(" ") for t in texts], pa.string())

    return docs.withColumn("decoded", spell(F.col(tokens_column)))
