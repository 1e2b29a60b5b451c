"""Reference SQL (DuckDB dialect) stating what the order reports return."""

CUSTOMER_RETURNS_SQL = """
WITH priced AS (
  SELECT l_orderkey, l_returnflag, coalesce(l_extendedprice * (1 - l_discount), 0) AS revenue FROM lineitem
)
SELECT o_custkey, count(DISTINCT o_orderkey) AS orders, count(*) AS lines, sum(revenue) AS revenue,
       coalesce(sum(revenue) FILTER (l_returnflag = 'R'), 0) AS returned,
       coalesce(sum(revenue) FILTER (l_returnflag = 'R'), 0) / nullif(sum(revenue), 0) AS returned_share
FROM orders JOIN priced ON o_orderkey = l_orderkey GROUP BY o_custkey
"""

REFERENCE_SQL = {"customer_returns": CUSTOMER_RETURNS_SQL}
