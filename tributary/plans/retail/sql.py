"""Reference SQL (DuckDB dialect) stating what the retail reports return.

Each statement reads the raw text table ``invoice_lines`` and types it with the
same rules as :func:`tributary.plans.retail.jobs.type_invoice_lines`.  Tests run
the statements in DuckDB and compare the results with the Spark jobs.
"""

# Invoice lines under the declared types: strict integers and decimals, empty text as NULL.
TYPED_INVOICE_LINES_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(trim(InvoiceNo), '[+-]?[0-9]+') THEN TRY_CAST(trim(InvoiceNo) AS INTEGER) END AS InvoiceNo,
  NULLIF(StockCode, '') AS StockCode,
  NULLIF(Description, '') AS Description,
  CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(Quantity) AS INTEGER) END AS Quantity,
  NULLIF(InvoiceDate, '') AS InvoiceDate,
  CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(UnitPrice) AS DOUBLE) END AS UnitPrice,
  CASE WHEN regexp_full_match(trim(CustomerID), '[+-]?[0-9]+') THEN TRY_CAST(trim(CustomerID) AS INTEGER) END AS CustomerID,
  NULLIF(Country, '') AS Country
FROM invoice_lines
"""

COUNT_INVOICE_LINES_SQL = "SELECT count(*) AS rows FROM invoice_lines"

REVENUE_BY_COUNTRY_SQL = f"""
SELECT Country, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity, sum(Quantity * UnitPrice) AS revenue
FROM ({TYPED_INVOICE_LINES_SQL}) t
GROUP BY Country
"""

INVOICE_AMOUNTS_SQL = f"""
SELECT InvoiceNo, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity, sum(Quantity * UnitPrice) AS amount
FROM ({TYPED_INVOICE_LINES_SQL}) t
WHERE InvoiceNo IS NOT NULL
GROUP BY InvoiceNo
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH per_customer AS (
  SELECT CustomerID, sum(Quantity * UnitPrice) AS revenue, count(*) AS lines
  FROM ({TYPED_INVOICE_LINES_SQL}) t
  WHERE CustomerID IS NOT NULL
  GROUP BY CustomerID
  HAVING sum(Quantity * UnitPrice) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, CustomerID) AS INTEGER) AS rank, CustomerID, revenue, lines
FROM per_customer
ORDER BY revenue DESC, CustomerID
LIMIT 20
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                 THEN strftime(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), '%Y-%m') END AS month
  FROM ({TYPED_INVOICE_LINES_SQL}) t
)
SELECT month, Country, count(*) AS lines, sum(Quantity * UnitPrice) AS revenue
FROM dated
WHERE month IS NOT NULL
GROUP BY month, Country
"""

CUSTOMER_STOCK_CODE_FIX_SQL = f"""
SELECT InvoiceNo, CASE WHEN CustomerID = 17850 THEN '99999' ELSE StockCode END AS StockCode,
       Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM ({TYPED_INVOICE_LINES_SQL}) t
"""

CANCELLATIONS_SQL = f"""
WITH cancelled AS (
  SELECT * FROM ({TYPED_INVOICE_LINES_SQL.replace("FROM invoice_lines", "FROM invoice_lines WHERE starts_with(trim(InvoiceNo), 'C')")}) t
), dated AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                 THEN strftime(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'), '%Y-%m') END AS month
  FROM cancelled
)
SELECT CustomerID, month, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity, sum(Quantity * UnitPrice) AS amount
FROM dated
GROUP BY CustomerID, month
"""

CUSTOMER_SCORES_SQL = f"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                 THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS purchased
  FROM ({TYPED_INVOICE_LINES_SQL}) t
), customers AS (
  SELECT CustomerID, max(purchased) AS last_purchase, count(DISTINCT InvoiceNo) AS invoices,
         round(coalesce(sum(Quantity * UnitPrice), 0), 2) AS revenue
  FROM dated WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL AND purchased IS NOT NULL
  GROUP BY CustomerID
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM customers
"""

BOUGHT_TOGETHER_SQL = f"""
WITH lines AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM ({TYPED_INVOICE_LINES_SQL}) t WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
), codes AS (
  SELECT StockCode, count(*) AS n FROM lines GROUP BY StockCode
), total AS (
  SELECT count(DISTINCT InvoiceNo) AS n FROM lines
), pairs AS (
  SELECT a.StockCode AS code_a, b.StockCode AS code_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY 1, 2
)
SELECT code_a, code_b, baskets, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba, baskets * total.n / (a.n * b.n) AS lift
FROM pairs JOIN codes a ON a.StockCode = code_a JOIN codes b ON b.StockCode = code_b, total
WHERE baskets * 1000 >= total.n
"""

REFERENCE_SQL = {
}
