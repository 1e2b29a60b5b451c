"""Phone and watch sensor readings: store them from a JSON stream, then count activities.

Readings arrive as JSON-lines files.  The schema is inferred once from a batch read
and then fixed for the stream, which takes one file per trigger.  ``Index``
identifies the participant and is stored as ``User_ID``; ``event_time`` is the
arrival time in epoch milliseconds as a timestamp.  Hourly counts use 60-minute
event-time windows with 180 minutes of allowed lateness.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.times import hour_of_day_utc, millis_to_timestamp
from tributary.operators.joins import materialize
from tributary.operators.ordering import prefix_max_and_position, with_table_order
from tributary.operators.ranking import top_n_per_group
from tributary.session import new_dir, table_path
from tributary.sources import files, tables
from tributary.streaming.run import FEW_KEYS_STATE_PARTITIONS, StreamRunner

WINDOW = "60 minutes"
ALLOWED_LATENESS = "180 minutes"
LATENESS_MS = 180 * 60 * 1000
SESSION_GAP_MS = 30 * 60 * 1000
DEFAULT_DATABASE = "activity"


# --------------------------------------------------------------------------- transforms


def with_event_time(readings: DataFrame) -> DataFrame:
    """Rename ``Index`` to ``User_ID`` in place and append ``event_time`` from ``Arrival_Time``."""
    return readings.withColumnRenamed("Index", "User_ID").withColumn(
        "event_time", millis_to_timestamp("Arrival_Time")
    )


def label_counts(readings: DataFrame) -> DataFrame:
    """Rows per exact activity label (NULL is its own group)."""
    return readings.groupBy("gt").count()


def hourly_label_counts(readings: DataFrame, watermark: str | None = ALLOWED_LATENESS) -> DataFrame:
    """Readings per 60-minute event-time window and label, with the window's UTC hour of day.

    With a watermark, a streaming query in append mode emits each window once, after the
    watermark passes its end, and drops readings that arrive after that.
    """
    timed = readings.where(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    return (
        timed.groupBy(F.window("event_time", WINDOW).alias("w"), "gt")
        .count()
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "gt",
            "count",
            hour_of_day_utc(F.col("w.start")).alias("hour"),
        )
    )


def user_label_counts(readings: DataFrame) -> DataFrame:
    """Readings per participant and label, with the first and last arrival time."""
    return (
        readings.groupBy(F.col("Index").alias("User_ID"), "gt")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("Arrival_Time").alias("__first"),
            F.max("Arrival_Time").alias("__last"),
        )
        .select(
            "User_ID",
            "gt",
            "readings",
            millis_to_timestamp("__first").alias("first_time"),
            millis_to_timestamp("__last").alias("last_time"),
        )
    )


def late_readings(ordered: DataFrame, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Readings more than ``lateness_ms`` behind the largest arrival time of all earlier rows.

    ``ordered`` is a Parquet scan with its stored order attached by
    :func:`tributary.operators.ordering.with_table_order`.  Rows with a NULL arrival
    time are never late and do not raise the running maximum.
    """
    with_prev = prefix_max_and_position(ordered, "Arrival_Time", prev_max_col="__prev_max")
    lag = F.col("__prev_max") - F.col("Arrival_Time")
    return with_prev.where(lag > F.lit(lateness_ms)).select(
        F.col("position").cast("bigint").alias("position"),
        "Index",
        "gt",
        "Arrival_Time",
        lag.alias("lag_ms"),
    )


def reading_sessions(readings: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per participant: runs of readings in time order with no gap over ``gap_ms``.

    Time is cut into buckets ``gap_ms`` wide.  Two readings of one bucket are less than
    ``gap_ms`` apart, so a session can only start at a bucket's first reading, and it does
    exactly when the participant has no reading in the previous bucket or the previous
    bucket's last reading is more than ``gap_ms`` earlier.  All work therefore happens on
    per-bucket aggregates, whose size follows the time span rather than the number of
    readings: no task ever sorts one participant's readings.

    Output: ``User_ID, session`` (1, 2, ... in time order), ``start_time, end_time``,
    ``readings`` and ``label``, the most frequent non-NULL activity label of the session
    (ties broken by label text; NULL when none).  Readings without a time are left out.
    """
    r = readings.where(F.col("Arrival_Time").isNotNull()).select(
        F.col("Index").alias("User_ID"),
        "Arrival_Time",
        "gt",
        F.floor(F.col("Arrival_Time") / F.lit(gap_ms)).alias("__bucket"),
    )
    buckets = r.groupBy("User_ID", "__bucket").agg(
        F.min("Arrival_Time").alias("__first"),
        F.max("Arrival_Time").alias("__last"),
        F.count(F.lit(1)).alias("__rows"),
    )
    # One window per participant over its non-empty buckets (bounded by the time span).
    in_order = Window.partitionBy("User_ID").orderBy("__bucket")
    starts = (
        F.lag("__bucket").over(in_order).isNull()
        | (F.lag("__bucket").over(in_order) != F.col("__bucket") - 1)
        | (F.col("__first") - F.lag("__last").over(in_order) > F.lit(gap_ms))
    )
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = materialize(
        buckets.withColumn("__starts", starts.cast("int")).withColumn(
            "session", F.sum("__starts").over(running).cast("int")
        )
    )
    sessions = numbered.groupBy("User_ID", "session").agg(
        F.min("__first").alias("__start"), F.max("__last").alias("__end"), F.sum("__rows").alias("readings")
    )
    label_counts = (
        r.where(F.col("gt").isNotNull())
        .groupBy("User_ID", "__bucket", "gt")
        .agg(F.count(F.lit(1)).alias("__n"))
        .join(numbered.select("User_ID", "__bucket", "session"), ["User_ID", "__bucket"])
        .groupBy("User_ID", "session", "gt")
        .agg(F.sum("__n").alias("__n"))
    )
    top_label = top_n_per_group(label_counts, ["User_ID", "session"], 1, [F.desc("__n"), F.asc("gt")], "__rank")
    return sessions.join(top_label.select("User_ID", "session", F.col("gt").alias("label")), ["User_ID", "session"], "left").select(
        "User_ID",
        "session",
        millis_to_timestamp("__start").alias("start_time"),
        millis_to_timestamp("__end").alias("end_time"),
        F.col("readings").cast("bigint").alias("readings"),
        "label",
    )


# --------------------------------------------------------------------------- streams


def reading_stream(spark: SparkSession, json_dir: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Readings from JSON-lines files as a stream, ``files_per_trigger`` files per micro-batch (None: all there are)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return with_event_time(reader.json(json_dir))


@dataclass
class ActivityLayout:
    """The stored readings table and its checkpoint, side by side below ``root``."""

    root: str
    database: str = DEFAULT_DATABASE

    @property
    def store(self) -> str:
        return f"{self.root}/readings"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_layout(spark: SparkSession, database: str = DEFAULT_DATABASE) -> ActivityLayout:
    if not spark.catalog.databaseExists(database):
        tables.create_database(spark, database, new_dir(spark, f"{database}.db"))
    return ActivityLayout(new_dir(spark, "activity"), database)


def store_readings(
    runner: StreamRunner,
    json_dir: str,
    layout: ActivityLayout,
    schema: T.StructType | None = None,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Append the readings of every new JSON file to the stored table, ``files_per_trigger`` per trigger.

    Running it again with the same layout adds only files that arrived since.
    """
    schema = schema or files.infer_json_schema(runner.spark, json_dir)
    stream = reading_stream(runner.spark, json_dir, schema, files_per_trigger)
    runner.drain_to_path(stream, layout.store, layout.checkpoint("store"), name="store")
    return runner.spark.read.parquet(layout.store)


def stored_stream(spark: SparkSession, layout: ActivityLayout) -> DataFrame:
    """The stored readings table followed as a stream."""
    schema = spark.read.parquet(layout.store).schema
    return spark.readStream.schema(schema).parquet(layout.store)


def snapshot(
    runner: StreamRunner, aggregate: DataFrame, layout: ActivityLayout, name: str, state_partitions: int | None = None
) -> DataFrame:
    """Keep the complete result of a streaming aggregate as the table ``name``, replaced each trigger.

    A table of the same name kept by another layout is dropped first; one of this layout stays.
    """
    table = layout.table(name)
    location = tables.table_location(runner.spark, table)
    if location is not None and layout.folder(name).removeprefix("file:") not in location:
        runner.spark.sql(f"DROP TABLE IF EXISTS {tables.quote_name(table)}")
    return runner.drain_to_snapshot(
        aggregate, table, layout.folder(name), layout.checkpoint(name), name=name, state_partitions=state_partitions
    )


# --------------------------------------------------------------------------- jobs on JSON files


def activity_store(spark: SparkSession, json_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the JSON readings into a stored table and return its rows."""
    with StreamRunner(spark) as runner:
        return store_readings(runner, json_dir, new_layout(spark), files_per_trigger=files_per_trigger)


def activity_counts(spark: SparkSession, json_dir: str, files_per_trigger: int = 1, layout: ActivityLayout | None = None) -> DataFrame:
    """Store the readings, then keep a running count per label as a snapshot table.

    With the ``layout`` of an earlier run, only files that arrived since are stored and counted.
    """
    layout = layout or new_layout(spark)
    with StreamRunner(spark) as runner:
        store_readings(runner, json_dir, layout, files_per_trigger=files_per_trigger)
        counts = label_counts(stored_stream(spark, layout))
        return snapshot(runner, counts, layout, "label_counts", FEW_KEYS_STATE_PARTITIONS)


def activity_count_growth(spark: SparkSession, json_dir: str, layout: ActivityLayout, schema: T.StructType) -> DataFrame:
    """Go on counting readings per label from ``layout``, and report what the new files added.

    The counts are kept as the snapshot table ``label_growth`` and, with the record of the files
    already counted, below ``layout``; a new layout starts from nothing.  ``schema`` is that of
    the files, so that no counted file is read again to infer it.
    """
    table = layout.table("label_growth")
    location = tables.table_location(spark, table)
    resumed = location is not None and layout.folder("label_growth").removeprefix("file:") in location
    empty = spark.createDataFrame([], "gt STRING, count BIGINT")
    saved = materialize((spark.table(table) if resumed else empty).select(F.col("gt").alias("label"), F.col("count").alias("saved")))
    with StreamRunner(spark) as runner:
        stream = reading_stream(spark, json_dir, schema, files_per_trigger=None)
        counts = snapshot(runner, label_counts(stream), layout, "label_growth", FEW_KEYS_STATE_PARTITIONS)
    before = F.coalesce("saved", F.lit(0).cast("bigint"))
    return counts.join(saved, F.col("gt").eqNullSafe(F.col("label")), "left").select(
        "gt", before.alias("count_before"), (F.col("count") - before).alias("added"), "count"
    )


def activity_hourly(
    spark: SparkSession, json_dir: str, files_per_trigger: int | None = None, layout: ActivityLayout | None = None
) -> DataFrame:
    """Complete hourly counts per label: every window, no reading dropped.

    Each trigger writes the whole snapshot, so by default one trigger takes all waiting files.
    With the ``layout`` of an earlier run, only files that arrived since are counted.
    """
    layout = layout or new_layout(spark)
    schema = files.infer_json_schema(spark, json_dir)
    with StreamRunner(spark) as runner:
        agg = hourly_label_counts(reading_stream(spark, json_dir, schema, files_per_trigger))
        return snapshot(runner, agg, layout, "hourly_counts")


def activity_hourly_closed(spark: SparkSession, json_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Hourly counts emitted once per window after the watermark closes it; late readings dropped.

    Which readings count as late depends on how files are grouped into triggers, so the
    result is defined for a given ``files_per_trigger``.
    """
    layout = new_layout(spark)
    schema = files.infer_json_schema(spark, json_dir)
    with StreamRunner(spark) as runner:
        agg = hourly_label_counts(reading_stream(spark, json_dir, schema, files_per_trigger))
        runner.drain_to_path(agg, layout.folder("hourly_closed"), layout.checkpoint("hourly_closed"), name="hourly_closed")
        return spark.read.parquet(layout.folder("hourly_closed"))


# --------------------------------------------------------------------------- jobs on the readings table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "activity_readings"))


def activity_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit readings that arrive more than 180 minutes behind the latest time already seen."""
    return late_readings(with_table_order(_readings(spark, data_dir)))


def activity_sessions(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Activity sessions per participant, split where readings pause for over 30 minutes."""
    return reading_sessions(_readings(spark, data_dir), gap_ms)


def activity_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per participant and activity label."""
    return user_label_counts(_readings(spark, data_dir))
