"""Run a job over a folder of Parquet tables from the command line.

    python -m tributary JOB DATA_DIR [--show N] [--output PATH]

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  The result is shown, or
written as Parquet to ``--output``.  ``python -m tributary --list`` names the jobs.
Outputs of the jobs themselves (tables, checkpoints) go below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tributary.plans.activity import jobs as activity
from tributary.plans.catalog import jobs as catalog
from tributary.plans.edits import jobs as edits
from tributary.plans.events import jobs as events
from tributary.plans.feed import jobs as feed
from tributary.plans.menu import jobs as menu
from tributary.plans.orders import jobs as orders
from tributary.plans.pages import jobs as pages
from tributary.plans.retail import jobs as retail
from tributary.plans.warehouse import jobs as warehouse

# Jobs that read their inputs from a folder of Parquet tables.
TABLE_FOLDER_JOBS = {
    f.__name__: f
    for f in [
        catalog.product_invalid_rows, catalog.product_brand_top10, catalog.product_projection,
        catalog.doubled_price, catalog.products_above_price, catalog.temp_view_sql, catalog.limit_rows,
        catalog.group_limit,
        retail.retail_customer_correction, retail.country_revenue, retail.customer_revenue_top,
        retail.invoice_totals, retail.monthly_country_revenue, retail.count_rows, retail.invoice_cancellations,
        retail.customer_rfm_scores, retail.products_bought_together,
        menu.star_tables_load, menu.star_wide_table, menu.grade_order_counts, menu.order_line_counts,
        menu.user_payment_totals, menu.discount_mart, menu.user_discount, menu.menu_popularity,
        menu.category_grade_revenue, menu.star_orphan_orders, menu.table_scan, menu.describe_schema,
        menu.insert_select, menu.order_payment_audit,
        edits.edits_bronze, edits.edits_silver, edits.edits_gold, edits.edits_malformed_messages,
        edits.edits_robot_share, edits.edits_hourly_by_wiki, edits.edits_top_pages, edits.anonymous_edits_hourly, edits.edits_unique_messages,
        edits.edits_delivery_delay, edits.edits_text_losses, edits.edits_payload_fields,
        pages.page_history, pages.page_reverts, pages.page_mirror,
        activity.activity_late_readings, activity.activity_user_counts, activity.activity_sessions,
        feed.publish_events, feed.feed_edit_pages,
        events.active_users, events.user_silence_alerts, events.purchases_after_errors,
        orders.customer_returns, warehouse.customer_identity_groups,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(TABLE_FOLDER_JOBS)))
        return 0
    if args.job not in TABLE_FOLDER_JOBS or not args.data_dir:
        parser.error(f"unknown job or missing DATA_DIR; jobs: {', '.join(sorted(TABLE_FOLDER_JOBS))}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tributary-{args.job}").getOrCreate()
    result = TABLE_FOLDER_JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
