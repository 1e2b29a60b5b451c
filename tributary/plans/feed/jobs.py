"""Publish change-feed events to a message bus, and find the pages that its edits concern.

Only events of type ``message`` with a non-empty payload qualify.  At most ``cap``
of them are sent, the earliest in receive order first, each exactly once.  The
selection is a bounded top-n: every task keeps its ``cap`` smallest sequence
numbers and only those are merged.  The write itself is distributed; Kafka is
used where its connector is installed, otherwise JSON-lines files stand in for
the bus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.ordering import with_latest_before
from tributary.plans.edits.jobs import json_object
from tributary.plans.pages.jobs import page_history
from tributary.session import new_dir, table_path

DEFAULT_CAP = 1000


def qualifying_events(feed: DataFrame) -> DataFrame:
    """Events of type exactly ``message`` whose data is neither NULL nor empty."""
    return feed.where((F.col("event") == F.lit("message")) & F.col("data").isNotNull() & (F.col("data") != F.lit("")))


def events_to_publish(feed: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` earliest qualifying events by ``seq``, as ``seq, value``."""
    return qualifying_events(feed).orderBy("seq").limit(cap).select("seq", F.col("data").alias("value"))


def feed_edits(feed: DataFrame) -> DataFrame:
    """Edits in the feed, with the title and the time that their payload states: ``seq, title, edited_at``.

    Payloads must be one complete JSON object of type ``edit`` with a text as title and a whole number of
    seconds as timestamp; all others are left out.
    """
    payload = json_object(F.col("data"), T.StructType([T.StructField("type", T.StringType())]))
    edits = feed.where(F.col("event") == "message").where(payload["type"] == "edit").withColumn("fields", F.try_parse_json("data"))
    field = lambda path, kind: F.try_variant_get("fields", f"$.{path}", kind)
    typed = lambda path, kind: F.schema_of_variant(field(path, "variant")) == kind
    return edits.where(typed("title", "STRING") & typed("timestamp", "BIGINT")).select(
        "seq", field("title", "string").alias("title"), F.timestamp_seconds(field("timestamp", "long")).alias("edited_at")
    )


def edited_pages(edits: DataFrame, periods: DataFrame) -> DataFrame:
    """The page behind each edit: the one that last took the edit's title before it was made.

    ``periods`` says under which title each page stood from when to when.  ``still_there`` tells whether the page
    still had the title at the time of the edit.  All three columns are NULL if no page ever had it.
    """
    states = periods.select("title", "valid_from", "page_id", "period", "valid_to")
    found = with_latest_before(edits, states, ["title"], "edited_at", "valid_from", ["page_id", "period"], "page")
    still = F.when(F.col("page").isNotNull(), F.col("page.valid_to").isNull() | (F.col("page.valid_to") > F.col("edited_at")))
    return found.select("seq", "title", "edited_at", "page.page_id", F.col("page.valid_from").alias("page_since"), still.alias("still_there"))


def publish(events: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Send ``seq, value`` rows to Kafka (with ``kafka_options``) or to JSON-lines files at ``target``."""
    if kafka_options:
        (
            events.select(F.col("seq").cast("string").alias("key"), F.col("value"))
            .write.format("kafka")
            .options(**kafka_options)
            .option("topic", target)
            .save()
        )
    else:
        events.write.mode("errorifexists").json(target)


def publish_events(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Publish qualifying change-feed events to the file stand-in of the bus and read them back."""
    feed = spark.read.parquet(table_path(data_dir, "change_feed"))
    bus = new_dir(spark, "bus")
    publish(events_to_publish(feed, cap), bus)
    return spark.read.schema("seq BIGINT, value STRING").json(bus)


def feed_edit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wiki page behind each edit of the change feed, although titles pass from page to page."""
    return edited_pages(feed_edits(spark.read.parquet(table_path(data_dir, "change_feed"))), page_history(spark, data_dir))
