"""CSV round trips, typing, validation and brand reports on hand-made catalogue rows."""

from __future__ import annotations

from tests.helpers import rows_of, spark_rows
from tributary.plans.catalog import jobs as catalog
from tributary.sources import files

COLUMNS = "product_id string, category string, brand string, model string, price string, processor string, size string, display string"

# Made-up catalogue rows: quotes, commas, padded text, empty and NULL fields, bad numbers.
ROWS = [
    ("1", "laptop", "Acme", 'Book 15.6" Pro', "999.5", "x1", "15", "oled"),
    ("2", "phone", " acme ", "Fone, Max", " 12 ", "", "6", None),
    ("P-3", "tablet", None, "Tab", "N/A", "x2", "10", "lcd"),
    ("", "laptop", "Acme", 'quote "inside"', "$12.00", "x3", "14", "lcd"),
    ("99999999999", "phone", "Zed", "Z", "1e3", None, None, None),
    ("2", "phone", " acme ", "Fone, Max", " 12 ", "", "6", None),
]


def _csv(spark, scratch):
    df = spark.createDataFrame(ROWS, COLUMNS).coalesce(1)
    files.write_csv(df, scratch)
    return scratch


def _as_read(v):
    return None if v == "" else v


def test_raw_read_keeps_header_and_every_record(spark, scratch):
    got = catalog.csv_raw_read(spark, _csv(spark, scratch))
    assert got.columns == [f"_c{i}" for i in range(8)]
    header = tuple(c.split()[0] for c in COLUMNS.split(", "))
    assert spark_rows(got) == rows_of([header] + [tuple(_as_read(v) for v in r) for r in ROWS])


def test_header_read_keeps_text_unchanged(spark, scratch):
    got = catalog.csv_header_read(spark, _csv(spark, scratch))
    assert got.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert spark_rows(got) == rows_of([tuple(_as_read(v) for v in r) for r in ROWS])


def test_typed_catalogue_round_trip(spark, scratch):
    typed = catalog.product_catalog_to_parquet(spark, _csv(spark, scratch), scratch + "-typed")
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [
        "int", "string", "string", "string", "double", "string", "string", "string"
    ]
    got = spark_rows(typed.select("product_id", "price"))
    assert got == rows_of([(1, 999.5), (2, 12.0), (None, None), (None, None), (None, 1000.0), (2, 12.0)])
    assert spark_rows(spark.sql("SELECT count(*) FROM products")) == [(6,)]
    again = catalog.product_catalog_to_parquet(spark, _csv(spark, scratch + "-2"), scratch + "-typed")
    assert again.count() == 6


def test_invalid_values_report(spark):
    text = spark.createDataFrame(ROWS, COLUMNS)
    got = spark_rows(catalog.invalid_product_values(text).select("bad_column", "raw_value"))
    assert got == rows_of(
        [("product_id", "P-3"), ("price", "N/A"), ("price", "$12.00"), ("product_id", "99999999999")]
    )


def test_first_rows_in_file_order(spark, scratch):
    got = catalog.take_rows(spark, _csv(spark, scratch), n=3).orderBy("row_number").collect()
    assert [(r["row_number"], r["product_id"]) for r in got] == [(1, "1"), (2, "2"), (3, "P-3")]


def test_brand_report_and_top_brands(spark, scratch):
    report = catalog.product_brand_report(spark, _csv(spark, scratch)).collect()
    assert report[0]["count"] == 2
    assert rows_of([tuple(r) for r in report]) == rows_of([("Acme", 2), (" acme ", 2), (None, 1), ("Zed", 1)])
    text = spark.createDataFrame(ROWS, COLUMNS)
    top = catalog.top_brands(text, 2).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, " acme ", 2), (2, "Acme", 2)]


def test_group_limit_counts_are_true_counts(spark, sf001):
    limited = {r["brand"]: r["count"] for r in catalog.group_limit(spark, sf001, 5).collect()}
    full = {r["brand"]: r["count"] for r in catalog.brand_counts(spark.read.parquet(f"{sf001}/products.parquet")).collect()}
    assert len(limited) == 5
    assert all(full[b] == c for b, c in limited.items())


def test_limit_rows_is_a_sub_multiset(spark, sf001):
    got = spark_rows(catalog.limit_rows(spark, sf001, 5))
    table = spark_rows(spark.read.parquet(f"{sf001}/products.parquet"))
    assert len(got) == 5
    for r in got:
        assert got.count(r) <= table.count(r)


def test_inferred_types(spark):
    df = spark.createDataFrame(
        [("1", "3000000000", "1.5", "TRUE", "2020-01-01T10:00:00Z", "x", ""), ("-2", "4", "2e3", "false", "2020-01-02 10:00", "1", None)],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    got = [tuple(r) for r in catalog.infer_text_types(df).orderBy("position").collect()]
    assert got == [
        (1, "a", "int"), (2, "b", "bigint"), (3, "c", "double"), (4, "d", "boolean"),
        (5, "e", "timestamp"), (6, "f", "string"), (7, "g", "string"),
    ]


def test_first_rows_come_from_the_first_file(spark, scratch):
    # Made-up files: the second is larger, so a scan starts with it.
    for name, values in (("a", ["1", "2"]), ("b", [str(i) for i in range(100, 900)])):
        spark.createDataFrame([(v,) for v in values], "v string").coalesce(1).write.csv(f"{scratch}/{name}")
    text = spark.read.csv([f"{scratch}/b", f"{scratch}/a"])
    assert [tuple(r) for r in catalog.first_rows(text, 3).orderBy("row_number").collect()] == [(1, "1"), (2, "2"), (3, "100")]
