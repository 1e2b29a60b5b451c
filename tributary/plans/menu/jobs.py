"""Food-ordering star schema: load the tables, denormalise orders, build the marts.

``menu_orders`` is the fact table; ``members``, ``menu_categories`` and ``menu``
are its dimensions.  The wide table joins each order to its member, category and
menu item; the marts count and total it per grade, per order, per member and per
menu item.  Every saved table is written to a new folder and the name is then
moved to it, so a rerun replaces a table instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.joins import flag_unmatched, star_join
from tributary.operators.merge import merge_into_table
from tributary.session import new_dir, table_path
from tributary.sources import tables

STAR_TABLES = ["menu_orders", "members", "menu_categories", "menu"]
WIDE_COLUMNS = ["order_id", "user_id", "grade", "category_name", "menu_name", "price", "dis_ratio", "final_payment"]
DEFAULT_DATABASE = "ordering"


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four star tables stored as ``<data_dir>/<name>.parquet``."""
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in STAR_TABLES}


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` below the work root if it does not exist; return its name."""
    if not spark.catalog.databaseExists(database):
        tables.create_database(spark, database, new_dir(spark, f"{database}.db"))
    return database


def save_mart(spark: SparkSession, df: DataFrame, database: str, name: str) -> DataFrame:
    """Save ``df`` as ``database.name`` in a new folder, replacing an older version."""
    ensure_database(spark, database)
    return tables.save_table(df, f"{database}.{name}", new_dir(spark, name))


# --------------------------------------------------------------------------- transforms


def wide_orders(
    orders: DataFrame,
    members: DataFrame,
    categories: DataFrame,
    menu: DataFrame,
    keep_menu_keys: bool = False,
) -> DataFrame:
    """Inner-join each order to its member, category and menu item.

    The menu key is (category_id, menu_id) because menu ids restart in each category.
    Orders with a NULL or unknown key drop out; a key listed twice gives one row per
    match.  The small menu dimensions are joined first (broadcast when their size is
    proven small), then members, whose size grows with the data.
    """
    joined = star_join(
        orders,
        [(categories, ["category_id"]), (menu, ["category_id", "menu_id"]), (members, ["user_id"])],
    )
    extra = ["category_id", "menu_id"] if keep_menu_keys else []
    return joined.select(*WIDE_COLUMNS, *extra)


def grade_counts(wide: DataFrame) -> DataFrame:
    """Wide rows per exact grade text; the NULL-grade group counts 0, as ``count(grade)`` does."""
    return wide.groupBy("grade").agg(F.count("grade").alias("grade_cnt"))


def order_counts(wide: DataFrame) -> DataFrame:
    """Wide rows per order; more than 1 means join fan-out or a repeated order."""
    return wide.groupBy("order_id").agg(F.count("order_id").alias("cnt_order"))


def payment_totals(wide: DataFrame) -> DataFrame:
    """List price and amount paid per member and grade, as exact integer sums."""
    return wide.groupBy("user_id", "grade").agg(
        F.sum("price").cast("bigint").alias("price"),
        F.sum("final_payment").cast("bigint").alias("total_payment"),
    )


def with_discount(totals: DataFrame) -> DataFrame:
    """Add ``dis_amount = price - total_payment`` (NULL if either is NULL)."""
    return totals.withColumn("dis_amount", F.col("price") - F.col("total_payment"))


def discount_rows(totals: DataFrame) -> DataFrame:
    """The discount mart: price, amount paid and their difference, without the group keys."""
    return with_discount(totals).select("price", "total_payment", "dis_amount")


def misfit_payments(wide: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Orders whose payment is further than ``tolerance`` from price × discount ratio.

    An order has several expected payments when its member or menu item is listed twice; it fits
    if one of them does.  Rows without price, ratio or payment can't be checked.  Decimals keep
    payments exactly at the tolerance from depending on binary fractions.
    """
    expected = F.col("price") * F.round("dis_ratio", 2).cast("decimal(10,2)")
    checked = wide.where("price is not null and dis_ratio is not null and final_payment is not null").withColumn("expected", expected)
    off = F.abs(F.col("final_payment") - F.col("expected")) > F.lit(tolerance).cast("decimal(10,2)")
    orders = checked.withColumn("off", off).groupBy("order_id", "user_id", "final_payment").agg(
        F.min("expected").cast("double").alias("expected_low"), F.max("expected").cast("double").alias("expected_high"), F.min("off").alias("off")
    )
    return orders.where("off").drop("off")


def menu_item_popularity(wide_with_keys: DataFrame) -> DataFrame:
    """Orders and paid revenue per menu item, most ordered first, then by menu key."""
    return (
        wide_with_keys.groupBy("category_id", "menu_id", "menu_name", "category_name")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_payment").cast("bigint").alias("paid"))
        .select("category_id", "menu_id", "menu_name", "category_name", "orders", "paid")
        .orderBy(F.desc("orders"), F.asc("category_id"), F.asc("menu_id"))
    )


def category_grade_totals(wide: DataFrame) -> DataFrame:
    """Orders, list total, paid total and discount per category name and grade."""
    return (
        wide.groupBy("category_name", "grade")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price").cast("bigint").alias("list_total"),
            F.sum("final_payment").cast("bigint").alias("paid_total"),
        )
        .withColumn("discount", F.col("list_total") - F.col("paid_total"))
    )


def unmatched_orders(
    orders: DataFrame, members: DataFrame, categories: DataFrame, menu: DataFrame
) -> DataFrame:
    """Orders the star join drops, with one flag per dimension that has no match."""
    flagged = flag_unmatched(orders, members, ["user_id"], "no_member")
    flagged = flag_unmatched(flagged, categories, ["category_id"], "no_category")
    flagged = flag_unmatched(flagged, menu, ["category_id", "menu_id"], "no_menu")
    return flagged.where(F.col("no_member") | F.col("no_category") | F.col("no_menu")).select(
        *orders.columns, "no_member", "no_category", "no_menu"
    )


# --------------------------------------------------------------------------- jobs


def wide_order_rows(spark: SparkSession, data_dir: str, keep_menu_keys: bool = False) -> DataFrame:
    """The wide order rows of the star tables in ``data_dir``, not saved."""
    t = read_star(spark, data_dir)
    return wide_orders(t["menu_orders"], t["members"], t["menu_categories"], t["menu"], keep_menu_keys)


def star_tables_load(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Create the ordering database and its four typed tables if missing, then fill them.

    Each table is overwritten with its input, so a rerun leaves the same rows.  Returns
    ``table_name, row_count`` as read back through the names.
    """
    ensure_database(spark, database)
    counts = []
    for name, df in read_star(spark, data_dir).items():
        qualified = f"{database}.{name}"
        tables.create_table(spark, qualified, df.schema)
        df.write.insertInto(qualified, overwrite=True)
        counts.append(
            spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def star_wide_table(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Save the denormalised wide order table as ``<database>.menu_wide`` and read it back."""
    return save_mart(spark, wide_order_rows(spark, data_dir), database, "menu_wide")


def order_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payment does not fit the menu price and the member's discount ratio."""
    return misfit_payments(wide_order_rows(spark, data_dir))


def grade_order_counts(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Wide rows per member grade, saved as the mart ``grade_order_counts``."""
    return save_mart(spark, grade_counts(wide_order_rows(spark, data_dir)), database, "grade_order_counts")


def order_line_counts(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Wide rows per order, saved as the mart ``order_line_counts``."""
    return save_mart(spark, order_counts(wide_order_rows(spark, data_dir)), database, "order_line_counts")


def user_payment_totals(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """List price and amount paid per member and grade, saved as the mart ``user_payment_totals``."""
    return save_mart(spark, payment_totals(wide_order_rows(spark, data_dir)), database, "user_payment_totals")


def discount_mart(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Build the whole mart chain and return the discount mart.

    The wide table is saved first; the grade counts, order counts and payment totals are
    built from the saved wide table, and the discount mart from the saved totals, so the
    joins run once however many marts read them.
    """
    wide = star_wide_table(spark, data_dir, database)
    save_mart(spark, grade_counts(wide), database, "grade_order_counts")
    save_mart(spark, order_counts(wide), database, "order_line_counts")
    totals = save_mart(spark, payment_totals(wide), database, "user_payment_totals")
    return save_mart(spark, discount_rows(totals), database, "discount_mart")


def user_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount per member and grade, keys kept."""
    return with_discount(payment_totals(wide_order_rows(spark, data_dir)))


def menu_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items ranked by number of orders, with paid revenue."""
    return menu_item_popularity(wide_order_rows(spark, data_dir, keep_menu_keys=True))


def category_grade_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and paid totals per menu category and member grade."""
    return category_grade_totals(wide_order_rows(spark, data_dir))


def star_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders the star join drops, with the reason, so dropped revenue can be audited."""
    t = read_star(spark, data_dir)
    return unmatched_orders(t["menu_orders"], t["members"], t["menu_categories"], t["menu"])


# --------------------------------------------------------------------------- catalog statements


def register_source(spark: SparkSession, data_dir: str, table: str, database: str = "sources") -> str:
    """Register ``<data_dir>/<table>.parquet`` as the external table ``<database>.<table>``."""
    ensure_database(spark, database)
    name = f"{database}.{table}"
    tables.register_path(spark, name, table_path(data_dir, table))
    return name


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every row of ``menu_orders`` through a database-qualified table name."""
    return spark.table(register_source(spark, data_dir, "menu_orders"))


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions, names and SQL types of the registered ``members`` table."""
    return tables.describe_table(spark, register_source(spark, data_dir, "members"))


def fresh_table(spark: SparkSession, name: str, like: DataFrame) -> str:
    """(Re)create ``name`` as an empty table with the columns and types of ``like``, in a new folder."""
    spark.sql(f"DROP TABLE IF EXISTS {tables.quote_name(name)}")
    tables.create_table(spark, name, like.schema, new_dir(spark, name.replace(".", "-")))
    return name


def insert_select(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Copy all rows of the registered ``menu_orders`` into an existing empty table of the same shape."""
    source = register_source(spark, data_dir, "menu_orders")
    ensure_database(spark, database)
    target = fresh_table(spark, f"{database}.menu_orders_copy", spark.table(source))
    return tables.insert_select(spark, source, target)


def insert_values(
    spark: SparkSession, data_dir: str, rows: list[tuple], database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Load ``menu_categories`` into a typed table, then append literal ``rows`` by position."""
    source = register_source(spark, data_dir, "menu_categories")
    ensure_database(spark, database)
    target = fresh_table(spark, f"{database}.menu_category", spark.table(source))
    tables.insert_select(spark, source, target)
    return tables.insert_rows(spark, target, rows)


def upsert_members(
    spark: SparkSession, data_dir: str, changes: DataFrame, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Save ``members`` as a table, then upsert grade changes keyed by ``user_id``."""
    members = spark.read.parquet(table_path(data_dir, "members"))
    name = f"{ensure_database(spark, database)}.members_current"
    spark.sql(f"DROP TABLE IF EXISTS {tables.quote_name(name)}")
    tables.save_table(members, name, new_dir(spark, "members"))
    return merge_into_table(spark, name, changes, ["user_id"])
