"""Named tables in the session catalog: create, load, register, replace and describe.

Tables are Parquet folders.  A table is never overwritten in place by a plan that
reads it: replacing writes a new folder and then points the table name at it, so a
failed write leaves the previous contents readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_name(name: str) -> str:
    """Backtick-quote each part of a possibly database-qualified name."""
    return ".".join(f"`{p}`" for p in name.split("."))


def quote_text(text: str) -> str:
    """A text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ddl_columns(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ```a` INT, `b` STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if it does not exist yet."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{loc}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Create an empty typed Parquet table if it does not exist yet."""
    parts = ""
    if partition_by:
        parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({ddl_columns(schema)}) USING parquet{parts}{loc}"
    )


def register_path(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Register existing Parquet files under ``name``, replacing an older registration.

    Dropping an external table keeps its files.  Partitioned folders are scanned for
    their partitions, which a fresh registration would otherwise not see.
    """
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    if schema is not None:
        create_table(spark, name, schema, location, partition_by)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    if partition_by:
        spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
    return spark.table(name)


def save_table(df: DataFrame, name: str, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and make ``name`` refer to it, replacing any older table.

    ``location`` must be a folder no existing table uses, so the write never deletes
    files that the plan of ``df`` might read.  The new folder is complete before the name
    moves, so readers never see half a table.  Columns and partitioning may differ from
    the older table's.
    """
    spark = df.sparkSession
    partition_by = partition_by or []
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)
    fields = {f.name: f.dataType for f in df.schema.fields}
    order = [c for c in df.columns if c not in partition_by] + partition_by
    schema = T.StructType([T.StructField(c, fields[c]) for c in order])
    if spark.catalog.tableExists(name) and _layout(spark, name) == (schema, partition_by):
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{location}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {quote_name(name)} RECOVER PARTITIONS")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return register_path(spark, name, location, schema, partition_by)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns that a table is partitioned by, in their order."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def replace_partitions(df: DataFrame, name: str, location: str, replaced: list[tuple]) -> DataFrame:
    """Let the partitions that occur in ``df`` consist of its rows; other partitions and their files stay as they are.

    The rows are written to the new folder ``location`` first; then each partition's name moves there.
    ``replaced`` lists the values (as text or None) of partitions whose rows ``df`` stands for; those that it has
    no rows of are dropped from the table.
    """
    spark = df.sparkSession
    columns = partition_columns(spark, name)
    df.hint("rebalance", *columns).write.mode("errorifexists").partitionBy(*columns).parquet(location)
    values = [F.col(c).cast("string").alias(c) for c in columns]
    written = spark.read.schema(df.schema).parquet(location).select(*values, F.col("_metadata.file_path").alias("file"))
    # A file's path is encoded once; '+' stands for itself there.
    folder = F.url_decode(F.replace(F.regexp_replace("file", "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    folders = {tuple(r)[:-1]: r.folder for r in written.select(*columns, folder.alias("folder")).distinct().collect()}
    known = {tuple(r) for r in spark.table(name).select(*values).distinct().collect()} if folders else set()
    spec = lambda part: "PARTITION (" + ", ".join(f"`{c}` = {'null' if v is None else quote_text(v)}" for c, v in zip(columns, part)) + ")"
    for part, place in folders.items():
        if part in known:
            spark.sql(f"ALTER TABLE {quote_name(name)} {spec(part)} SET LOCATION {quote_text(place)}")
        else:
            spark.sql(f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {spec(part)} LOCATION {quote_text(place)}")
    for part in set(replaced) - set(folders):
        spark.sql(f"ALTER TABLE {quote_name(name)} DROP IF EXISTS {spec(part)}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_bucketed(df: DataFrame, name: str, location: str, keys: list[str], buckets: int, partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as a new table whose rows lie in ``buckets`` files by a hash of ``keys``, sorted by them.

    Tables with equal buckets join and group by these keys without a shuffle.  Each bucket is
    written by one task, so ``buckets`` should follow the size of the data.
    """
    writer = df.repartition(buckets, *keys).write.mode("errorifexists").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)


def _layout(spark: SparkSession, name: str) -> tuple[T.StructType, list[str]]:
    """Columns of a table, and those it is partitioned by."""
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in spark.table(name).schema.fields])
    return schema, partition_columns(spark, name)


def create_table_as(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Materialise ``df`` as a new table ``name`` (CREATE TABLE AS SELECT); fails if the name exists."""
    w = df.write.mode("errorifexists").format("parquet")
    if location:
        w = w.option("path", location)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def insert_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Append literal rows to a table, matched to its columns by position."""
    target = spark.table(name)
    df = spark.createDataFrame(rows, schema=target.schema)
    df.write.insertInto(name)
    return spark.table(name)


def insert_select(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> DataFrame:
    """Copy every row of table ``source`` into table ``target``, columns matched by position."""
    spark.table(source).write.insertInto(target, overwrite=overwrite)
    return spark.table(target)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a table, or None if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Keep a text under ``key`` with the table itself."""
    spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ({quote_text(key)} = {quote_text(value)})")


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """What :func:`set_table_property` has kept, or None."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}
    return found.get(key)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and SQL types of a table: ``position, col_name, data_type``."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(spark.table(name).schema.fields)
    ]
    return spark.createDataFrame(rows, "position INT, col_name STRING, data_type STRING")
