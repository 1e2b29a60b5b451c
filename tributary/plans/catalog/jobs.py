"""Product catalogue jobs.

The catalogue arrives as a CSV export whose fields are all text.  Its declared
schema is ``product_id INT, price DOUBLE`` and six text columns, applied by
position.  Values that do not fit their type become NULL in the typed catalogue
and are listed by the validation report, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, empty_to_null, strict_double, strict_int
from tributary.operators.ranking import top_n
from tributary.session import new_dir, table_path
from tributary.sources import files

# Column names of the product export, in file order.
PRODUCT_COLUMNS = ["product_id", "category", "brand", "model", "price", "processor", "size", "display"]

# Declared schema of the typed catalogue.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("processor", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("display", T.StringType()),
    ]
)

# Types a text column can be inferred as, most specific first.
INFERRED_TYPES = ["int", "bigint", "double", "boolean", "timestamp"]
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def _products_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "products"))


# --------------------------------------------------------------------------- transforms


def type_products(text: DataFrame) -> DataFrame:
    """Apply the declared schema by position to text rows; unparseable values become NULL.

    Empty text becomes NULL, as it does when the rows come through a CSV file.
    """
    named = text.toDF(*PRODUCT_COLUMNS)
    return named.select(
        [
            strict_int(f.name).alias(f.name)
            if f.dataType == T.IntegerType()
            else strict_double(f.name).alias(f.name)
            if f.dataType == T.DoubleType()
            else empty_to_null(f.name).alias(f.name)
            for f in PRODUCT_SCHEMA.fields
        ]
    )


def invalid_product_values(text: DataFrame) -> DataFrame:
    """One row per product row and column whose text would silently become NULL when typed.

    Checks ``product_id`` (integer within 32 bits) and ``price`` (decimal number),
    surrounding spaces ignored; NULL and empty text are not offences.  Runs as a
    single map-only pass: each row is expanded into at most two findings.
    """
    named = text.toDF(*PRODUCT_COLUMNS)
    checks = F.array(
        F.struct(F.lit("product_id").alias("bad_column"), F.col("product_id").alias("raw_value"),
                 strict_int("product_id").isNull().alias("bad")),
        F.struct(F.lit("price").alias("bad_column"), F.col("price").alias("raw_value"),
                 strict_double("price").isNull().alias("bad")),
    )
    found = F.filter(checks, lambda c: c["raw_value"].isNotNull() & (c["raw_value"] != "") & c["bad"])
    return (
        named.select(F.explode(found).alias("f"), "product_id", "brand", "model", "price")
        .select("f.bad_column", "f.raw_value", "product_id", "brand", "model", "price")
    )


def infer_text_types(text: DataFrame) -> DataFrame:
    """Report the narrowest type that fits every non-empty value of each text column.

    One output row per column: ``position, column_name, data_type``.  The candidate types
    are, in order: int, bigint, double, boolean, timestamp; anything else (or a column
    with no non-empty value) is string.

    Every row is unpivoted into ``(position, value)`` cells, each cell gets a bit mask of
    the types its value fits, and one grouped aggregation ANDs the masks per column.  The
    masks are combined in each task before the shuffle, so the shuffle carries at most one
    row per column and task.
    """
    cells = text.select(
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).alias("value")) for i, c in enumerate(text.columns, 1)])
        )
    ).where((F.col("value").isNotNull()) & (F.col("value") != ""))
    v = F.col("value")
    tests = {
        "int": v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull(),
        "bigint": v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(DECIMAL_PATTERN) & v.try_cast("double").isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
        "timestamp": F.coalesce(F.when(v.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(v).isNotNull()), F.lit(False)),
    }
    mask = F.lit(0)
    for bit, t in enumerate(INFERRED_TYPES):
        mask = mask.bitwiseOR(F.when(tests[t], F.lit(1 << bit)).otherwise(F.lit(0)))
    fitted = cells.groupBy("position").agg(F.bit_and(mask).alias("mask"))
    columns = text.sparkSession.createDataFrame(
        list(enumerate(text.columns, 1)), "position INT, column_name STRING"
    )
    decided = F.lit("string")
    m = F.coalesce(F.col("mask"), F.lit(0))
    for bit, t in reversed(list(enumerate(INFERRED_TYPES))):
        decided = F.when(m.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(t)).otherwise(decided)
    return columns.join(F.broadcast(fitted), "position", "left").select(
        "position", "column_name", decided.alias("data_type")
    )


def brand_counts(text: DataFrame) -> DataFrame:
    """Rows per exact brand text (NULL is one group), pre-aggregated in each task."""
    return text.groupBy("brand").agg(F.count(F.lit(1)).alias("count"))


def rank_brands(text: DataFrame) -> DataFrame:
    """Brands ordered by number of rows, most first."""
    return brand_counts(text).orderBy(F.desc("count"), F.asc_nulls_last("brand"))


def top_brands(text: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` non-NULL brands with most rows, ties broken by brand text."""
    counts = brand_counts(text.where(F.col("brand").isNotNull()))
    ranked = top_n(counts, n, [F.desc("count"), F.asc("brand")])
    return ranked.select("rank", "brand", "count")


def project_core_fields(typed: DataFrame) -> DataFrame:
    """Keep the five core fields, renaming ``product_id`` to ``prodID`` and dropping the rest."""
    return typed.drop("processor", "size", "display").withColumnRenamed("product_id", "prodID")


def with_doubled_price(typed: DataFrame) -> DataFrame:
    """Project with SQL expressions, adding ``2xPrice`` (a name starting with a digit)."""
    return typed.selectExpr("product_id AS prodID", "category", "brand", "price", "price * 2 AS `2xPrice`")


def priced_at_least(typed: DataFrame, threshold: float = 2000.0, as_sql: bool = False) -> DataFrame:
    """Rows priced at or above ``threshold``; the condition as a column or as SQL text."""
    if as_sql:
        return typed.where(f"price >= {float(threshold)!r}")
    return typed.where(F.col("price") >= F.lit(float(threshold)))


def first_rows(text: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in file order, numbered from 1 in ``row_number``.

    Several files follow each other by name.  Within a file the scan order counts, captured with
    a monotonically increasing id.  Each task keeps only its first ``n`` rows before they are merged.
    """
    ordered = text.withColumns({"__file": F.input_file_name(), "__order": F.monotonically_increasing_id()})
    ranked = top_n(ordered, n, [F.col("__file"), F.col("__order")], rank_col="row_number")
    return ranked.select("row_number", *text.columns)


# --------------------------------------------------------------------------- jobs on CSV files


def csv_raw_read(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file without a header: each record, the header line included, is a row of text."""
    return files.read_csv_raw(spark, csv_path, multi_line)


def csv_header_read(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV file taking column names from its first line; all values stay text."""
    return files.read_csv_header(spark, csv_path, multi_line)


def csv_infer_schema(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Infer the column types of a CSV file with a header and report the schema."""
    return infer_text_types(files.read_csv_header(spark, csv_path, multi_line))


def product_catalog_to_parquet(
    spark: SparkSession, csv_path: str, parquet_path: str, view: str = "products", multi_line: bool = True
) -> DataFrame:
    """Type the product CSV by the declared schema, save it as Parquet (replacing earlier output).

    Returns the Parquet folder read back, also registered as the session view ``view``.
    """
    text = files.read_csv_as_text(spark, csv_path, PRODUCT_COLUMNS, multi_line)
    files.write_parquet(type_products(text), parquet_path, mode="overwrite")
    typed = spark.read.parquet(parquet_path)
    typed.createOrReplaceTempView(view)
    return typed


def product_brand_report(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Brands of the product CSV ranked by number of catalogue rows."""
    return rank_brands(files.read_csv_header(spark, csv_path, multi_line))


def take_rows(spark: SparkSession, csv_path: str, n: int = 10, multi_line: bool = True) -> DataFrame:
    """Preview the first ``n`` data rows of the product CSV, with their 1-based position."""
    return first_rows(files.read_csv_header(spark, csv_path, multi_line), n)


# --------------------------------------------------------------------------- jobs on the catalogue table


def product_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of product ids and prices that do not fit their declared types."""
    return invalid_product_values(_products_text(spark, data_dir))


def product_brand_top10(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten brands with most catalogue rows, ties broken by brand."""
    return top_brands(_products_text(spark, data_dir), n)


def product_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue's five core fields, with ``product_id`` renamed ``prodID``."""
    return project_core_fields(type_products(_products_text(spark, data_dir)))


def doubled_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed catalogue projected with SQL expressions and a doubled price."""
    return with_doubled_price(type_products(_products_text(spark, data_dir)))


def products_above_price(spark: SparkSession, data_dir: str, threshold: float = 2000.0) -> DataFrame:
    """Typed products priced at or above ``threshold``."""
    return priced_at_least(type_products(_products_text(spark, data_dir)), threshold)


def temp_view_sql(spark: SparkSession, data_dir: str, view: str = "products") -> DataFrame:
    """Register the typed catalogue as a session view and query it in SQL."""
    type_products(_products_text(spark, data_dir)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")


def limit_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` product rows, unchanged."""
    return _products_text(spark, data_dir).limit(n)


def group_limit(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Any ``n`` brand groups with their true row counts; not a top-k."""
    return brand_counts(_products_text(spark, data_dir)).limit(n)


def catalog_to_parquet_dir(spark: SparkSession, csv_path: str) -> DataFrame:
    """Type the product CSV into a fresh Parquet folder below the work root."""
    return product_catalog_to_parquet(spark, csv_path, new_dir(spark, "products-typed"))
