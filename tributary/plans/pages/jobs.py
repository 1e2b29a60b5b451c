"""Wiki page log: the titles that pages stood under, and the changes that restored earlier texts.

Each change has a unique ``change_id``, which gives the order of changes; copies of a change
count once.  ``title`` and ``digest`` describe the page after the change.  A single page may hold
a large share of the log, so its changes are followed in ranges of ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.joins import materialize
from tributary.operators.merge import merge_into_table
from tributary.operators.ordering import ORDER_SPAN, with_previous, with_running_count
from tributary.session import new_dir, table_path
from tributary.sources import tables
from tributary.sources.files import parquet_stream
from tributary.streaming.run import StreamRunner

DELETION = "delete"
# Partition column of the table of present pages.
BUCKET = "bucket"


def title_periods(changes: DataFrame, span: int = ORDER_SPAN) -> DataFrame:
    """One row per period in which a page stood under one title, numbered from 1 within the page.

    A period ends with the next change that deletes the page or gives it another title; its
    time is ``valid_to`` and ``ended_by`` says which.  The last period of a page has neither.
    """
    log = changes.dropDuplicates(["change_id"]).select(
        "page_id", "change_id", "title", "changed_at", F.col("kind").eqNullSafe(DELETION).alias("deleted")
    )
    followed = with_previous(log, ["page_id"], "change_id", ["title", "deleted"], "before", span)
    stood = F.coalesce(~F.col("before.deleted"), F.lit(False))
    stays = stood & ~F.col("deleted") & F.col("title").eqNullSafe(F.col("before.title"))
    marked = materialize(
        followed.select(
            "page_id", "change_id", "title", "changed_at", "deleted",
            (~F.col("deleted") & ~stays).alias("starts"), (stood & ~stays).alias("ends"),
        )
    )
    numbered = with_running_count(marked, ["page_id"], "change_id", F.col("starts"), "period", span)
    # A rename belongs to the period that it starts and ends the one before.
    change = F.when(~F.col("deleted"), F.struct("change_id", "changed_at", "title"))
    end = F.when(F.col("ends"), F.struct("changed_at", "deleted"))
    parts = numbered.select("page_id", F.col("period").alias("own"), "starts", change.alias("change"), end.alias("end"))
    held = parts.where("change is not null").select("page_id", F.col("own").alias("period"), "change", F.lit(None).cast(parts.schema["end"].dataType).alias("end"))
    ended = parts.where("end is not null").select("page_id", (F.col("own") - F.col("starts").cast("int")).alias("period"), F.lit(None).cast(parts.schema["change"].dataType).alias("change"), "end")
    periods = held.union(ended).groupBy("page_id", "period").agg(
        F.min("change").alias("first"), F.max("end").alias("end"), F.count("change").alias("changes")
    )
    return periods.select(
        "page_id",
        F.col("period").cast("int").alias("period"),
        "first.title",
        F.col("first.changed_at").alias("valid_from"),
        F.col("end.changed_at").alias("valid_to"),
        F.when(F.col("end.deleted"), "delete").when(F.col("end").isNotNull(), "rename").alias("ended_by"),
        "changes",
    )


def text_reverts(changes: DataFrame, span: int = ORDER_SPAN) -> DataFrame:
    """Changes that put a page back to an earlier text, with the number of revisions undone.

    Revisions are the changes with a digest.  A revision restores the latest earlier one with an
    equal digest; if none lies between the two, it only keeps the text and is left out.
    """
    revisions = changes.where("digest is not null").dropDuplicates(["change_id"]).select("change_id", "page_id", "digest", "user", "changed_at")
    numbered = materialize(with_running_count(revisions, ["page_id"], "change_id", F.lit(True), "revision", span))
    matched = with_previous(numbered, ["page_id", "digest"], "change_id", ["revision"], "restored", span)
    undone = F.col("revision") - F.col("restored.revision") - 1
    return matched.where(undone > 0).select(
        "change_id", "page_id", "user", "changed_at", F.col("restored.change_id").alias("restored_change_id"), undone.alias("undone_changes")
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change of each page with the largest ``change_id``; ``deleted`` tells whether it took the page away."""
    latest = F.max(F.struct("change_id", "title", "digest", "user", "changed_at", F.col("kind").eqNullSafe(DELETION).alias("deleted")))
    return changes.groupBy("page_id").agg(latest.alias("last")).select("page_id", "last.title", "last.digest", "last.user", "last.changed_at", "last.change_id", "last.deleted")


def mirror_pages(changes: DataFrame, table: str, root: str, buckets: int = 16) -> DataFrame:
    """Bring the table of present pages up to date with a stream of changes, batch by batch.

    The stream remembers the last change of every page, deleted ones too, so an old change that comes late can't bring
    a page back.  Each batch merges the pages that changed into the table; repeating one changes nothing.
    The table is partitioned by a hash of the page, and only partitions with changed pages are written.
    """
    spark, latest = changes.sparkSession, latest_changes(changes)
    bucket = F.pmod(F.xxhash64("page_id"), F.lit(buckets)).cast("int").alias(BUCKET)
    pages = latest.drop("deleted")
    tables.create_table(spark, table, T.StructType([*pages.schema.fields, T.StructField(BUCKET, T.IntegerType())]), f"{root}/empty", [BUCKET])
    with StreamRunner(spark) as runner:
        runner.drain_each_batch(
            latest.select("*", bucket), lambda batch, _: merge_into_table(batch.sparkSession, table, batch, ["page_id"], delete_flag="deleted"),
            f"{root}/checkpoint", "update", "pages",
        )
    spark.catalog.refreshTable(table)
    return spark.table(table).select(pages.columns)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "page_changes"))


def page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under which title every page stood from when to when."""
    return title_periods(_changes(spark, data_dir))


def page_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that restored an earlier text of its page."""
    return text_reverts(_changes(spark, data_dir))


def page_mirror(spark: SparkSession, data_dir: str, database: str = "wiki") -> DataFrame:
    """The wiki's present pages, kept in step with the stream of page changes."""
    if not spark.catalog.databaseExists(database):
        tables.create_database(spark, database, new_dir(spark, f"{database}.db"))
    table = f"{database}.present_pages"
    spark.sql(f"DROP TABLE IF EXISTS {tables.quote_name(table)}")
    path = table_path(data_dir, "page_changes")
    return mirror_pages(parquet_stream(spark, path, spark.read.parquet(path).schema), table, new_dir(spark, "present-pages"))
