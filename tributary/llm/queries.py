"""The operations of this package applied to whole tables of a data folder.

Every function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.centroids import clustered, first_by_hash
from tributary.llm.embedding_join import near_vectors
from tributary.llm.exact_search import top_scores
from tributary.llm.html_text import with_main_text
from tributary.llm.jaccard_join import near_duplicates
from tributary.llm.packing import filled_sequences
from tributary.llm.pieces import decoded, encoded, piece_table
from tributary.llm.quality_classifier import scored, train
from tributary.llm.quality_rules import clean_documents
from tributary.llm.sharding import shuffled_shards
from tributary.llm.token_alignment import aligned_tokens, with_link_measures
from tributary.llm.token_counts import with_token_counts
from tributary.llm.vectors import whole_vector
from tributary.session import table_path

#: Longest text, in tokens, that fits the model's context.
TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first cleaning for every document."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_lines", "n_removed_words")
    judged = clean_documents(_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", *[F.col(f"cleaning.{m}").alias(m) for m in measures])


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = with_main_text(spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of four permitted lengths that hold every document."""
    return filled_sequences(_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they spell."""
    pieces = piece_table(spark, _piece_model())
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return decoded(encoded(docs, pieces), pieces).select("doc_id", "tokens", "decoded")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed the context."""
    counted = with_token_counts(_documents(spark, data_dir).select("doc_id", "text"), _piece_model())
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents, by a checksum of the id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the classifier learned from two thirds of the labels."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    weights = train(docs.where(~held_out()), labels.where(~held_out()))
    rated = scored(docs, weights)
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in eight shards with equal numbers of rows."""
    text = F.coalesce("record.text", F.lit(""))
    return shuffled_shards(_documents(spark, data_dir)).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def _whole_embeddings(spark: SparkSession, data_dir: str, scale: int) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", whole_vector("embedding", scale).alias("vector"))


def vector_clusters(spark: SparkSession, data_dir: str, k: int = 16, dimensions: int = 64) -> DataFrame:
    """Every embedding's nearest of 16 centroids after three rounds, with sums of the squared distances."""
    vectors = _whole_embeddings(spark, data_dir, 64).where(F.size("vector") == dimensions)
    rows, centroids = clustered(vectors, first_by_hash(vectors, k, salt=1), rounds=3)
    sums = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, n, sum(sums.values()), digests[c]) for c, n in sums.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return with_link_measures(aligned_tokens(_documents(spark, data_dir).select("doc_id", "text"), byte_level, _piece_model()))


def best_matches(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth embedding, by id."""
    vectors = _whole_embeddings(spark, data_dir, 256)
    return top_scores(vectors.where(F.col("vec_id") % every == 0), vectors)
