"""Packing documents into training sequences of several permitted lengths.

Best fit with variable capacities: the longest pieces go first, each into the open sequence that
it fills best.  If none has room, the length that costs least for what is left opens.  At the end
every sequence shrinks to the shortest permitted length that holds its contents.  All lengths are
tried as the least to open, and the cheapest packing wins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.grams import text_bytes

#: Permitted sequence lengths, in tokens of a byte-level vocabulary.
LENGTHS = (2048, 4096, 8192, 16384)
#: What a sequence costs besides its tokens, in tokens.
OVERHEAD = 64
#: Pieces that one task packs together; more would hardly fill sequences better.
PIECES_PER_TASK = 50_000
#: Bytes of contents that one task puts into sequences, and that it hands on at a time.
BYTES_PER_TASK = 64 << 20
BYTES_AT_ONCE = 8 << 20
#: The byte after each text; UTF-8 never has it.
TEXT_END = 0xFF


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence; for each sequence its permitted length.

    No size may exceed the longest length.
    """
    lengths = sorted(lengths)
    order = np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist()
    packings = [_best_fit(sizes, order, lengths, least, overhead) for least in lengths]
    return min(packings, key=lambda p: int((p[1] + overhead).sum()))


def _best_fit(sizes: Sequence[int], order: list[int], lengths: list[int], least: int, overhead: int) -> tuple[np.ndarray, np.ndarray]:
    place, filled, rooms, bins = np.zeros(len(sizes), np.int64), [], [], {}  # rooms: the free lengths there are, sorted; bins: by free length
    left = int(sum(sizes))
    for i in order:
        size = int(sizes[i])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            number = bins[room].pop()
            if not bins[room]:
                del bins[room], rooms[at]
        else:
            fitting = [n for n in lengths if n >= max(size, least)]
            room = min(fitting, key=lambda n: (n + overhead) / min(n, left))
            number = len(filled)
            filled.append(0)
        place[i], filled[number] = number, filled[number] + size
        left -= size
        if room := room - size:
            if room not in bins:
                insort(rooms, room)
                bins[room] = []
            bins[room].append(number)
    return place, np.array(lengths)[np.searchsorted(lengths, filled)] if filled else np.zeros(0, np.int64)


def packed_sequences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per piece: doc_id, piece, start, size, sequence, sequence_length and offset.

    A document is its UTF-8 bytes and an end mark.  One longer than the longest sequence is cut
    into pieces; a piece covers the tokens from ``start`` on and lies at ``offset`` of its
    sequence.  Null and empty texts are an end mark alone.  Repeated rows are packed each; ids
    may be null.  Other columns of ``docs`` are ignored.
    """
    longest = max(lengths)
    size = F.octet_length(F.coalesce(F.col(text_column), F.lit(""))).cast("long") + 1
    sized = docs.select(F.col(id_column).alias("doc_id"), size.alias("all"))
    pieces = sized.select("doc_id", "all", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all") - 1) / longest))).alias("piece")).select(
        "doc_id", "piece", (F.col("piece") * longest).alias("start"), F.least(F.lit(longest), F.col("all") - F.col("piece") * longest).alias("size")
    )
    tasks = max(1, -(-sized.agg(F.sum(F.ceil(F.col("all") / longest))).first()[0] // PIECES_PER_TASK)) if not sized.isEmpty() else 1

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if not (batches := [b for b in batches if b.num_rows]):
            return
        rows = pa.Table.from_batches(batches)
        sizes = rows["size"].to_numpy()
        place, room = pack(sizes, lengths)
        order = np.argsort(place, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(place[order], np.arange(len(room)))
        offset = ends - sizes[order] - (ends - sizes[order])[first][place[order]]
        number = (TaskContext.get().partitionId() << 32) + place[order]
        for name, values in (("sequence", number), ("sequence_length", room[place[order]]), ("offset", offset)):
            rows = (rows.take(pa.array(order)) if name == "sequence" else rows).append_column(name, pa.array(values, pa.int64()))
        yield from rows.to_batches(max_chunksize=10_000)

    of_id = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {of_id}, piece long, start long, size long, sequence long, sequence_length long, offset long"
    return pieces.repartition(int(tasks)).mapInArrow(packed, schema)


def filled_sequences(docs: DataFrame, id_column: str = "doc_id", content_column: str = "text", lengths: Sequence[int] = LENGTHS, end_token: int = 0) -> DataFrame:
    """Training sequences, one row each: sequence, sequence_length, doc_ids, starts, sizes and tokens.

    The contents are texts, whose tokens are their UTF-8 bytes and TEXT_END, or lists of token ids,
    each followed by ``end_token``.  ``tokens`` (binary, or a list of ids) joins the pieces that the
    sequence holds; the lists ``doc_ids``, ``starts`` and ``sizes`` name them in that order, ``starts``
    being a piece's first token within its document.  Documents longer than the longest sequence
    are cut.  Nothing is dropped: null and empty contents are an end mark alone, repeated rows are
    packed each, ids may be null; a null among token ids counts as ``end_token``.  Other columns
    are ignored.
    """
    longest = max(lengths)
    kind = docs.schema[content_column].dataType
    is_text = not isinstance(kind, T.ArrayType)
    content = F.col(content_column) if is_text else F.transform(F.col(content_column).cast("array<int>"), lambda t: F.coalesce(t, F.lit(end_token)))
    rows = docs.select(F.col(id_column).alias("doc_id"), content.alias("content"))
    width, mark = (1, np.array([TEXT_END], np.uint8)) if is_text else (4, np.array([end_token], np.int32))
    length = F.coalesce(F.octet_length("content") if is_text else F.size("content"), F.lit(0)).cast("long")
    total = rows.agg(F.sum(F.greatest(length, F.lit(0)) * width), F.sum(F.ceil((F.greatest(length, F.lit(0)) + 1) / longest))).first()
    tasks = max(1, -(-(total[0] or 0) // BYTES_PER_TASK), -(-(total[1] or 0) // PIECES_PER_TASK))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, starts, parts, held = [], [], [], 0
            for i, tokens in enumerate(text_bytes(batch.column("content")) if is_text else _token_lists(batch.column("content"))):
                tokens = np.concatenate([tokens, mark])
                for start in range(0, len(tokens), longest):
                    owner.append(i)
                    starts.append(start)
                    parts.append(tokens[start : start + longest].tobytes())
                    held += len(parts[-1])
                    if held >= BYTES_AT_ONCE:
                        yield _cut_rows(batch, owner, starts, parts)
                        owner, starts, parts, held = [], [], [], 0
            yield _cut_rows(batch, owner, starts, parts)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if not (batches := [b for b in batches if b.num_rows]):
            return
        pieces = pa.Table.from_batches(batches)
        sizes = pc.binary_length(pieces["content"]).to_numpy().astype(np.int64) // width
        place, room = pack(sizes, lengths)
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange(len(room) + 1))
        first = TaskContext.get().partitionId() << 32
        step = max(1, BYTES_AT_ONCE // (longest * width))
        for a in range(0, len(room), step):
            b = min(a + step, len(room))
            own = pieces.take(pa.array(order[edges[a] : edges[b]])).combine_chunks()
            ends = pa.array(edges[a : b + 1] - edges[a], pa.int32())
            listed = lambda values: pa.ListArray.from_arrays(ends, values)
            contents = own["content"].to_pylist()
            joined = [b"".join(contents[i:j]) for i, j in zip(ends.to_pylist(), ends.to_pylist()[1:])]
            tokens = pa.array(joined, pa.binary()) if is_text else pa.array([np.frombuffer(t, np.int32) for t in joined], pa.list_(pa.int32()))
            flat = lambda name: own[name].chunk(0) if own[name].num_chunks else pa.array([], own[name].type)
            yield pa.record_batch(
                [pa.array(first + np.arange(a, b)), pa.array(room[a:b].astype(np.int64)), listed(flat("doc_id")), listed(flat("start")), listed(pa.array(sizes[order[edges[a] : edges[b]]], pa.int64())), tokens],
                names=["sequence", "sequence_length", "doc_ids", "starts", "sizes", "tokens"],
            )

    of_id = rows.schema["doc_id"].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"doc_id {of_id}, start long, content binary").repartition(int(tasks))
    return pieces.mapInArrow(fill, f"sequence long, sequence_length long, doc_ids array<{of_id}>, starts array<long>, sizes array<long>, tokens {'binary' if is_text else 'array<int>'}")


def _token_lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each list; null gives none."""
    ids, at = column.flatten().to_numpy(zero_copy_only=False).astype(np.int32), 0
    for n in column.value_lengths().fill_null(0).to_pylist():
        yield ids[at : at + n]
        at += n


def _cut_rows(batch: pa.RecordBatch, owner: list[int], starts: list[int], parts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(starts, pa.int64()), pa.array(parts, pa.binary())], names=["doc_id", "start", "content"])
