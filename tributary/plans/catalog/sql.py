"""Reference SQL (DuckDB dialect) stating what the catalogue jobs on the product table return."""

# The product table under its declared types: strict integer id and decimal price, empty text as NULL.
TYPED_PRODUCTS_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(product_id) AS INTEGER) END AS product_id,
  NULLIF(category, '') AS category,
  NULLIF(brand, '') AS brand,
  NULLIF(model, '') AS model,
  CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
  NULLIF(processor, '') AS processor,
  NULLIF(size, '') AS size,
  NULLIF(display, '') AS display
FROM products
"""

CORE_PRODUCT_FIELDS_SQL = f"SELECT product_id AS prodID, category, brand, model, price FROM ({TYPED_PRODUCTS_SQL}) t"

DOUBLED_PRICE_SQL = f'SELECT product_id AS prodID, category, brand, price, price * 2 AS "2xPrice" FROM ({TYPED_PRODUCTS_SQL}) t'

PRICED_AT_LEAST_2000_SQL = f"SELECT * FROM ({TYPED_PRODUCTS_SQL}) t WHERE price >= 2000"

ALL_TYPED_PRODUCTS_SQL = f"SELECT * FROM ({TYPED_PRODUCTS_SQL}) t"

TOP_BRANDS_SQL = """
WITH counts AS (SELECT brand, count(*) AS count FROM products WHERE brand IS NOT NULL GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY count DESC, brand) AS INTEGER) AS rank, brand, count
FROM counts ORDER BY count DESC, brand LIMIT 10
"""

INVALID_PRODUCT_VALUES_SQL = r"""
SELECT 'product_id' AS bad_column, product_id AS raw_value, product_id, brand, model, price
FROM products
WHERE product_id IS NOT NULL AND product_id <> ''
  AND NOT (regexp_full_match(trim(product_id), '[+-]?[0-9]+') AND TRY_CAST(trim(product_id) AS INTEGER) IS NOT NULL)
UNION ALL
SELECT 'price', price, product_id, brand, model, price
FROM products
WHERE price IS NOT NULL AND price <> ''
  AND NOT (regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(trim(price) AS DOUBLE) IS NOT NULL)
"""

REFERENCE_SQL = {
    "product_projection": CORE_PRODUCT_FIELDS_SQL,
    "doubled_price": DOUBLED_PRICE_SQL,
    "products_above_price": PRICED_AT_LEAST_2000_SQL,
    "temp_view_sql": ALL_TYPED_PRODUCTS_SQL,
    "product_brand_top10": TOP_BRANDS_SQL,
    "product_invalid_rows": INVALID_PRODUCT_VALUES_SQL,
}
