"""From raw documents to packed training sequences, in four stages.

Every stage takes (spark, docs, data_dir) and works on all documents that the one before kept.
The first three return documents with their columns; the last returns the training sequences
that hold them.  Null and empty texts fail the quality rules; repeated rows are near duplicates,
of which one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.jaccard_join import near_duplicates
from tributary.llm.packing import filled_sequences
from tributary.llm.quality_classifier import scored, train
from tributary.llm.quality_rules import clean_documents
from tributary.llm.queries import held_out
from tributary.llm.storage import stored
from tributary.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from two thirds of the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    weights = train(docs.where(~held_out()), labels.where(~held_out()))
    return scored(docs, weights).where("score >= 0.5").select(docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    passed = clean_documents(docs).where("cleaning.kept")
    text = F.col("cleaning.clean_text")
    return passed.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.struct("*").alias("doc"))
    groups = near_duplicates(keyed.select("key", "doc.text"), id_column="key")
    first = groups.where("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents packed into sequences of several permitted lengths."""
    return filled_sequences(docs)


STAGES = [("quality classifier", keep_good), ("quality rules", keep_clean), ("near duplicates", keep_distinct), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
