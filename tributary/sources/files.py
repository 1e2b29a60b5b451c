"""File readers and writers: CSV, JSON lines, Parquet and file listings.

CSV follows RFC 4180: fields are double-quoted where needed and a quote inside a
quoted field is doubled.  Spark's default escape character is a backslash, so the
readers and writers here set the quote-doubling convention explicitly and keep
surrounding spaces, which Spark's CSV writer would otherwise trim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by every CSV read: RFC 4180 quoting, values kept as written.
CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for CSV writes: RFC 4180 quoting, no trimming, NULL and empty both written as an empty field.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def read_csv_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Every CSV record as a row of text columns ``_c0 .. _cN``; a header line is an ordinary row.

    ``multi_line`` keeps quoted line breaks inside one record.  It reads each file in one
    task, so set it to False for large exports known to hold no quoted line breaks.
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line).csv(path)


def read_csv_header(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """CSV with column names taken from the first line; every value stays text, empty fields NULL."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", multi_line)
        .option("header", True)
        .csv(path)
    )


def read_csv_as_text(
    spark: SparkSession, path: str, names: list[str], multi_line: bool = True
) -> DataFrame:
    """CSV with a header line whose fields are named by position after ``names``, all text.

    This is the first half of applying a declared schema by position: the caller then
    converts the text columns with the strict parsers in :mod:`tributary.functions`.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", multi_line)
        .option("header", True)
        .option("enforceSchema", True)
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 0) -> None:
    """Write CSV files with a header line, RFC 4180 quoting and values kept as they are.

    ``rows_per_file`` bounds the files (0: no bound), so that :func:`read_csv_header` can share them among tasks.
    """
    df.write.options(**CSV_WRITE_OPTIONS).option("header", True).option("maxRecordsPerFile", rows_per_file).mode(mode).csv(path)


def infer_json_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema that Spark infers from all records of JSON-lines files, to be fixed for a stream."""
    return spark.read.json(path).schema


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files as a stream: a single file, or a folder that may hold any number of files.

    ``files_per_batch`` bounds how much of a backlog one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = path.rstrip("/")
    # As a pattern, a path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet; with ``partition_by`` rows are first rebalanced on those columns.

    Rebalancing lets adaptive execution split a partition value that holds a large share
    of the rows into several tasks while still writing few files per value.
    """
    writer_df = df
    if partition_by:
        writer_df = df.hint("rebalance", *partition_by)
    w = writer_df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _partition_value(path: Column, column: str) -> Column:
    """Decoded value of ``<column>=<value>`` in a file path; the default partition is NULL."""
    raw = F.regexp_extract(path, rf"/{column}=([^/]*)/", 1)
    found = F.regexp_like(path, F.lit(rf"/{column}=[^/]*/"))
    # Spark escapes special characters as %XX in partition folders; '+' is literal there.
    decoded = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return F.when(found & (raw != F.lit("__HIVE_DEFAULT_PARTITION__")), decoded)


def file_inventory(spark: SparkSession, folder: str, partition_column: str | None = None) -> DataFrame:
    """One row per data file below ``folder``: full path, size in bytes and modification time.

    Hidden and metadata files (names starting with '.' or '_') are skipped by Spark's
    listing.  With ``partition_column`` the decoded partition value of each file's
    ``<column>=<value>`` folder is added under the column's lower-case name.  The
    listing runs as a distributed scan of file metadata; file contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    if partition_column:
        files = files.withColumn(partition_column.lower(), _partition_value(F.col("path"), partition_column))
    return files
