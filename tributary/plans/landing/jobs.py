"""Incremental ingestion of Parquet files dropped in a landing folder.

A file stream under a declared schema picks up every file not yet recorded in the
checkpoint, appends its rows to a named table, and stops once the backlog is
processed.  Running it again with the same checkpoint adds only new files.  A full
refresh drops the table and starts over with a new folder and a new checkpoint,
so no progress record can hide files from the rebuilt table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.session import new_dir
from tributary.sources import tables
from tributary.streaming.run import FEW_KEYS_STATE_PARTITIONS, StreamRunner

# Declared schema of landing files; Name is stored as bytes without a text annotation and read as UTF-8 text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("No", T.DecimalType(10, 0)),
        T.StructField("Num", T.IntegerType()),
        T.StructField("Time", T.TimestampType()),
        T.StructField("Name", T.StringType()),
    ]
)


LOG_SCHEMA = T.StructType(
    [T.StructField("run", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("loaded", "null_num", "null_time", "null_name")]
    + [T.StructField(c, T.TimestampType()) for c in ("earliest", "latest")]
)

# Table property that names the progress record.
PROGRESS = "ingest.checkpoint"


@dataclass
class IngestTarget:
    """A target table with its folder and the checkpoint that records ingested files."""

    table: str
    location: str
    checkpoint: str


def new_target(spark: SparkSession, table: str) -> IngestTarget:
    """Where ``table`` is ingested: its own folder and progress record if it exists, else new ones.

    The progress record belongs to the table and is found by the table's name, so a later call goes on
    with the files that are not in it yet.  A table that was not ingested has none and is refused.
    """
    if spark.catalog.tableExists(table):
        checkpoint = tables.table_property(spark, table, PROGRESS)
        if checkpoint is None:
            raise ValueError(f"{table} exists but was not filled by an ingest; ingesting into it could repeat its rows")
        return IngestTarget(table, tables.table_location(spark, table), checkpoint)
    root = new_dir(spark, table.replace(".", "-"))
    database = table.split(".")[0] if "." in table else None
    if database and not spark.catalog.databaseExists(database):
        tables.create_database(spark, database, new_dir(spark, f"{database}.db"))
    return IngestTarget(table, f"{root}/table", f"{root}/checkpoint")


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """New files of the landing folder as a stream under the declared schema."""
    return spark.readStream.schema(schema).parquet(landing_dir)


def ingest(spark: SparkSession, landing_dir: str, target: IngestTarget, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """Append rows of landing files not yet ingested to the target table, then stop.

    The table is created at its folder if missing; the call returns after the stream
    has processed the backlog.
    """
    tables.create_table(spark, target.table, schema, target.location)
    tables.set_table_property(spark, target.table, PROGRESS, target.checkpoint)
    with StreamRunner(spark) as runner:
        runner.drain_to_table(landing_stream(spark, landing_dir, schema), target.table, target.checkpoint, "ingest")
    spark.catalog.refreshTable(target.table)
    return spark.table(target.table)


def ingest_logged(spark: SparkSession, landing_dir: str, target: IngestTarget, log_table: str, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """:func:`ingest`, and one more row in ``log_table``: what this run loaded, its gaps and its time span.

    The figures are taken while the rows are written, so nothing is read again.  A run that fails logs
    the batches that it finished; the next run repeats the others and counts them then.
    """
    tables.create_table(spark, log_table, LOG_SCHEMA, new_dir(spark, log_table.replace(".", "-")))
    tables.create_table(spark, target.table, schema, target.location)
    tables.set_table_property(spark, target.table, PROGRESS, target.checkpoint)
    missing = [F.count_if(F.col(c).isNull()).alias(f"null_{c.lower()}") for c in ("Num", "Time", "Name")]
    watched = landing_stream(spark, landing_dir, schema).observe("load", F.count(F.lit(1)).alias("loaded"), *missing, F.unix_micros(F.min("Time")).alias("earliest"), F.unix_micros(F.max("Time")).alias("latest"))
    with StreamRunner(spark) as runner:
        try:
            runner.drain_to_table(watched, target.table, target.checkpoint, "ingest")
        finally:
            batches = [p.observedMetrics["load"] for q in runner.started for p in q.recentProgress if "load" in p.observedMetrics]
            run = (spark.table(log_table).agg(F.max("run")).first()[0] or 0) + 1
            counts = [sum(b[c] for b in batches) for c in LOG_SCHEMA.names[1:5]]
            span = [pick((b[c] for b in batches if b[c] is not None), default=None) for pick, c in ((min, "earliest"), (max, "latest"))]
            row = spark.createDataFrame([(run, *counts, *span)], ", ".join(["run int", *(f"{c} long" for c in LOG_SCHEMA.names[1:])]))
            times = {c: F.timestamp_micros(c) for c in ("earliest", "latest")}
            row.withColumns(times).coalesce(1).write.insertInto(log_table)
    spark.catalog.refreshTable(target.table)
    return spark.table(log_table)


def reconcile(spark: SparkSession, landing_dir: str, table: str, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """One row: rows in all landing files (batch read) and rows in the target table."""
    source_rows = spark.read.schema(schema).parquet(landing_dir).count()
    target_rows = spark.table(table).count()
    return spark.createDataFrame([(source_rows, target_rows)], "source_rows BIGINT, target_rows BIGINT")


def duplicate_records(spark: SparkSession, landing_dir: str, schema: T.StructType = LANDING_SCHEMA) -> DataFrame:
    """Landing records delivered more than once (same ``No``), with the files that carry them.

    One row per record number and file: ``copies`` in that file and ``total_copies`` over
    all files.  Copies are counted per (record, file) inside each task first, so a record
    copied many times costs one row per file rather than one per copy.
    """
    files = spark.read.schema(schema).parquet(landing_dir).select(
        "No", F.col("_metadata.file_path").alias("file")
    )
    per_file = files.where(F.col("No").isNotNull()).groupBy("No", "file").agg(F.count(F.lit(1)).alias("copies"))
    repeated = (
        per_file.groupBy("No")
        .agg(F.sum("copies").alias("total_copies"))
        .where(F.col("total_copies") > 1)
    )
    return per_file.join(repeated, "No").select(
        "No", "file", "copies", F.col("total_copies").cast("bigint").alias("total_copies")
    )


def full_refresh(spark: SparkSession, landing_dir: str, table: str, schema: T.StructType = LANDING_SCHEMA) -> tuple[DataFrame, IngestTarget]:
    """Drop ``table`` and its progress record, then ingest every landing file again.

    The rebuilt table gets a new folder and a new checkpoint; the previous ones are left
    as they were, so nothing outside this run is deleted.
    """
    spark.sql(f"DROP TABLE IF EXISTS {tables.quote_name(table)}")
    target = new_target(spark, table)
    return ingest(spark, landing_dir, target, schema), target


def name_counts(
    spark: SparkSession,
    target: IngestTarget,
    snapshot_table: str,
    state_partitions: int | None = FEW_KEYS_STATE_PARTITIONS,
    root: str | None = None,
) -> DataFrame:
    """Follow the ingested table as a stream; keep records and latest time per Name as a snapshot.

    ``root`` is the folder of the snapshots and the progress record.  Given that of an earlier
    run, only records ingested since are counted; without one, everything is counted anew.
    Event names are few, so the state uses few partitions unless ``state_partitions`` says otherwise.
    """
    stream = spark.readStream.schema(spark.table(target.table).schema).parquet(target.location)
    agg = stream.groupBy("Name").agg(F.count(F.lit(1)).alias("records"), F.max("Time").alias("latest"))
    root = root or new_dir(spark, snapshot_table.replace(".", "-"))
    location = tables.table_location(spark, snapshot_table)
    if location is not None and root.removeprefix("file:") not in location:
        spark.sql(f"DROP TABLE {tables.quote_name(snapshot_table)}")
    with StreamRunner(spark) as runner:
        return runner.drain_to_snapshot(
            agg, snapshot_table, f"{root}/snapshots", f"{root}/checkpoint", name="names", state_partitions=state_partitions
        )
