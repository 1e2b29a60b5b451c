"""Quality classifier learned from trusted positives and unlabelled web text.

Only good documents are trusted.  A linear model over character pairs and a few measures of
repetition minimises the non-negative unbiased risk: the loss on positives, plus the loss on
unlabelled text as if it were bad, less the part of it that the positives among it cause.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.grams import text_bytes, window_hashes, word_hashes

PAIRS = 1024
MEASURES = 3
#: Words among which repeats count for the share of distinct words, so that it doesn't fall with a text's length.
WINDOW = 200
#: Most documents of each kind, trusted and unlabelled, that the model is fitted on.
SAMPLE = 4000


def repeated_share(words: np.ndarray) -> float:
    """Share of words that occurred before in their window, over successive windows of the whole text."""
    whole = len(words) - len(words) % WINDOW
    windows = np.sort(words[:whole].reshape(-1, WINDOW), axis=1)
    distinct = len(windows) + np.count_nonzero(windows[:, 1:] != windows[:, :-1]) + len(np.unique(words[whole:]))
    return 1 - distinct / len(words)


def features(text: np.ndarray) -> np.ndarray:
    """Hashed character-pair frequencies and shares of repeated words; all zero without text."""
    x = np.zeros(PAIRS + MEASURES, np.float32)
    if len(text) > 1:
        pairs = (text[:-1].astype(np.uint16) * np.uint16(2531) + text[1:] * np.uint16(37)) >> np.uint16(6)
        x[:PAIRS] = np.sqrt(np.bincount(pairs, minlength=PAIRS) / len(pairs))
    words = word_hashes(text, fold_case=True)
    if len(words) > 3:
        windows = np.sort(window_hashes(words, 3))
        x[PAIRS:] = (words[1:] == words[:-1]).mean(), (windows[1:] == windows[:-1]).mean(), repeated_share(words)
    return x


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> np.ndarray:
    """Weights, the last one the intercept, that minimise the non-negative risk of the sigmoid loss.

    That loss is bounded, so a prior that is a little off does little harm.
    """
    rows = [np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (positive, unlabelled)]
    w = np.zeros(rows[0].shape[1], np.float32)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        good, other = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in rows)
        slope_good, slope_other = (x.T @ (p * (1 - p)) / len(p) for x, p in zip(rows, (good, other)))
        slope_bad = slope_other - prior * slope_good
        if other.mean() < prior * good.mean():  # the risk on bad text can't be negative: undo the overfit
            slope = -slope_bad
        else:
            slope = slope_bad - prior * slope_good
        slope = slope + decay * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return w


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality: 1 good, else not).

    At most ``sample`` good documents and as many of any kind are drawn, by a hash of their ids.
    The share of good documents among the labelled ones estimates the class prior.  Ids with
    conflicting labels count as not good; null ids and labels are ignored.  Without any good
    document the weights are all zero.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    drawn = lambda ids, good: ids.select("doc_id", F.lit(good).alias("good")).orderBy(F.xxhash64("doc_id", F.lit(good)), "doc_id").limit(sample)
    chosen = drawn(known.where("quality = 1"), True).union(drawn(docs.select("doc_id").where("doc_id is not null").distinct(), False))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "good"]).select("good", "text")
    rows = texts.mapInArrow(_featured, "good boolean, x binary").collect()
    x = {k: np.array([np.frombuffer(r.x, np.float32) for r in rows if r.good == k]) for k in (True, False)}
    if not prior or not len(x[True]) or not len(x[False]):
        return np.zeros(PAIRS + MEASURES + 1, np.float32)
    return fit(x[True], x[False], min(prior, 0.99))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = [features(t).tobytes() for t in text_bytes(batch.column("text"))]
        yield pa.record_batch([batch.column("good"), pa.array(x, pa.binary())], names=["good", "x"])


def scored(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1: how likely the text is good.

    Only the text counts.  Null and empty texts get the score of the intercept.  All other
    columns pass through; one named ``score`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            z = np.array([float(features(t) @ weights[:-1] + weights[-1]) for t in text_bytes(batch)])
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))), pa.float64())

    return docs.withColumn("score", score(F.col(text_column)))
