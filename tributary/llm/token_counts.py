"""Counting the tokens of texts with a SentencePiece model.

Texts are encoded in batches of about equal bytes, and only the lengths leave the function.
Long texts are cut at single spaces between words.  The model marks the start of a text like a
space, and no piece reaches over a space from the left, so the parts have as many tokens as the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded in one call, and the length from which a text is cut.
BATCH_CHARS = 1 << 20
PART_CHARS = 1 << 16

_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def safe_parts(text: str, limit: int = PART_CHARS) -> Iterator[str]:
    """Parts that are encoded apart with the same number of tokens; a part is longer only if it has no safe place."""
    start = 0
    while len(text) - start > limit and (cut := _CUT.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def with_token_counts(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``n_tokens``, without begin, end or other special tokens.

    ``model_path`` must be readable on every executor.  Null and empty texts have none.  All
    other columns pass through; one named ``n_tokens`` is replaced.
    """

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        for batch in texts:
            totals = [0] * len(batch)
            parts, owners, held = [], [], 0

            def encode() -> None:
                for owner, ids in zip(owners, model.encode(parts, num_threads=1)):
                    totals[owner] += len(ids)

            for i, text in enumerate(batch):
                for part in safe_parts(text.as_py() or ""):
                    parts.append(part)
                    owners.append(i)
                    held += len(part)
                    if held >= BATCH_CHARS:
                        encode()
                        parts, owners, held = [], [], 0
            encode()
            yield pa.array(totals, pa.int64())

    return docs.withColumn("n_tokens", count(F.col(text_column)))
