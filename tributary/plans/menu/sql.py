"""Reference SQL (DuckDB dialect) stating what the star-schema jobs return."""

WIDE_ORDERS_SQL = """
SELECT o.order_id, o.user_id, u.grade, c.category_name, m.menu_name, m.price, u.dis_ratio, o.final_payment
FROM menu_orders o
JOIN menu_categories c ON o.category_id = c.category_id
JOIN menu m ON o.category_id = m.category_id AND o.menu_id = m.menu_id
JOIN members u ON o.user_id = u.user_id
"""

WIDE_ORDERS_WITH_MENU_KEYS_SQL = """
SELECT o.order_id, o.user_id, u.grade, c.category_name, m.menu_name, m.price, u.dis_ratio, o.final_payment,
       o.category_id, o.menu_id
FROM menu_orders o
JOIN menu_categories c ON o.category_id = c.category_id
JOIN menu m ON o.category_id = m.category_id AND o.menu_id = m.menu_id
JOIN members u ON o.user_id = u.user_id
"""

GRADE_COUNTS_SQL = f"SELECT grade, count(grade) AS grade_cnt FROM ({WIDE_ORDERS_SQL}) w GROUP BY grade"

ORDER_COUNTS_SQL = f"SELECT order_id, count(order_id) AS cnt_order FROM ({WIDE_ORDERS_SQL}) w GROUP BY order_id"

PAYMENT_TOTALS_SQL = f"""
SELECT user_id, grade, CAST(sum(price) AS BIGINT) AS price, CAST(sum(final_payment) AS BIGINT) AS total_payment
FROM ({WIDE_ORDERS_SQL}) w
GROUP BY user_id, grade
"""

DISCOUNTS_SQL = f"SELECT price, total_payment, price - total_payment AS dis_amount FROM ({PAYMENT_TOTALS_SQL}) t"

USER_DISCOUNTS_SQL = f"""
SELECT user_id, grade, price, total_payment, price - total_payment AS dis_amount FROM ({PAYMENT_TOTALS_SQL}) t
"""

MENU_POPULARITY_SQL = f"""
SELECT category_id, menu_id, menu_name, category_name, count(*) AS orders, CAST(sum(final_payment) AS BIGINT) AS paid
FROM ({WIDE_ORDERS_WITH_MENU_KEYS_SQL}) w
GROUP BY category_id, menu_id, menu_name, category_name
ORDER BY orders DESC, category_id, menu_id
"""

CATEGORY_GRADE_TOTALS_SQL = f"""
SELECT category_name, grade, count(*) AS orders,
       CAST(sum(price) AS BIGINT) AS list_total, CAST(sum(final_payment) AS BIGINT) AS paid_total,
       CAST(sum(price) AS BIGINT) - CAST(sum(final_payment) AS BIGINT) AS discount
FROM ({WIDE_ORDERS_SQL}) w
GROUP BY category_name, grade
"""

UNMATCHED_ORDERS_SQL = """
WITH flagged AS (
  SELECT o.*,
    NOT EXISTS (SELECT 1 FROM members u WHERE u.user_id = o.user_id) AS no_member,
    NOT EXISTS (SELECT 1 FROM menu_categories c WHERE c.category_id = o.category_id) AS no_category,
    NOT EXISTS (SELECT 1 FROM menu m WHERE m.category_id = o.category_id AND m.menu_id = o.menu_id) AS no_menu
  FROM menu_orders o
)
SELECT * FROM flagged WHERE no_member OR no_category OR no_menu
"""

STAR_ROW_COUNTS_SQL = """
SELECT 'menu_orders' AS table_name, count(*) AS row_count FROM menu_orders
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'menu_categories', count(*) FROM menu_categories
UNION ALL SELECT 'menu', count(*) FROM menu
"""

ALL_ORDERS_SQL = "SELECT order_id, user_id, category_id, menu_id, final_payment FROM menu_orders"

MEMBER_COLUMNS_SQL = """
SELECT * FROM (VALUES (1, 'user_id', 'bigint'), (2, 'grade', 'string'), (3, 'dis_ratio', 'float'))
  AS t(position, col_name, data_type)
"""

MISFIT_PAYMENTS_SQL = f"""
WITH checked AS (
  SELECT *, price * CAST(round(dis_ratio, 2) AS DECIMAL(10,2)) AS expected FROM ({WIDE_ORDERS_SQL}) w
  WHERE price IS NOT NULL AND dis_ratio IS NOT NULL AND final_payment IS NOT NULL
)
SELECT order_id, user_id, final_payment, CAST(min(expected) AS DOUBLE) AS expected_low, CAST(max(expected) AS DOUBLE) AS expected_high
FROM checked GROUP BY order_id, user_id, final_payment
HAVING min(abs(final_payment - expected)) > 0.5
"""

REFERENCE_SQL = {
    "order_payment_audit": MISFIT_PAYMENTS_SQL,
    "star_wide_table": WIDE_ORDERS_SQL,
    "grade_order_counts": GRADE_COUNTS_SQL,
    "order_line_counts": ORDER_COUNTS_SQL,
    "user_payment_totals": PAYMENT_TOTALS_SQL,
    "discount_mart": DISCOUNTS_SQL,
    "user_discount": USER_DISCOUNTS_SQL,
    "menu_popularity": MENU_POPULARITY_SQL,
    "category_grade_revenue": CATEGORY_GRADE_TOTALS_SQL,
    "star_orphan_orders": UNMATCHED_ORDERS_SQL,
    "star_tables_load": STAR_ROW_COUNTS_SQL,
    "table_scan": ALL_ORDERS_SQL,
    "insert_select": ALL_ORDERS_SQL,
    "describe_schema": MEMBER_COLUMNS_SQL,
}
