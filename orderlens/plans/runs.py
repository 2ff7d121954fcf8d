"""End-to-end workload runs: load or clean once, answer every question, write each answer.

Each run writes its answers under ``<checkpoint folder>/orderlens/runs/<run>``,
one table per answer, as a new version beside those of earlier runs, and
returns one row per answer with the number of rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import clean_deliveries, clean_order_lines, quarantine_deliveries
from orderlens.plans import delivery, loyalty, orders
from orderlens.session import work_path
from orderlens.sources.tables import read_table
from orderlens.sources.versions import publish


def write_answers(spark: SparkSession, answers: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish each answer at ``<root>/<name>`` and return (answer, row_count)."""
    rows = [(name, publish(df, f"{root}/{name}").count()) for name, df in answers.items()]
    return spark.createDataFrame(rows, "answer string, row_count bigint")


def _load_typed(spark: SparkSession, data_dir: str, names, root: str) -> dict[str, DataFrame]:
    return {n: publish(read_table(spark, data_dir, n), f"{root}/tables/{n}") for n in names}


def loyalty_report_run(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load the restaurant tables, snapshot the member ledger once, write every answer."""
    t = _load_typed(spark, data_dir, ("restaurant_purchases", "menu_products", "loyalty_members"), root)
    p, m, mem = t["restaurant_purchases"], t["menu_products"], t["loyalty_members"]
    ledger = publish(loyalty.member_ledger(p, m, mem), f"{root}/member_ledger")
    answers = {
        "customer_spend": loyalty.customer_spend(p, m),
        "visit_days": loyalty.visit_days(p),
        "first_purchase": loyalty.first_purchase(p, m),
        "top_product": loyalty.top_product(p, m),
        "favorite_products": loyalty.favorite_products(p, m),
        "first_after_joining": loyalty.first_after_joining(ledger),
        "last_before_joining": loyalty.last_before_joining(ledger),
        "pre_membership_totals": loyalty.pre_membership_totals(ledger),
        "loyalty_points": loyalty.loyalty_points(ledger),
        "promo_points": loyalty.promo_points(ledger),
        "ranked_ledger": loyalty.ranked_ledger(p, m, mem),
    }
    return write_answers(spark, answers, f"{root}/answers")


def order_metrics_run(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load the raw order tables typed and write every order-metric answer (raw text semantics)."""
    t = _load_typed(spark, data_dir, ("order_lines", "delivery_reports", "menu_items"), root)
    lines, reports, items = t["order_lines"], t["delivery_reports"], t["menu_items"]
    answers = {
        "items_ordered": orders.items_ordered(lines),
        "unique_orders": orders.unique_orders(lines),
        "courier_deliveries": orders.courier_deliveries(reports),
        "delivered_by_item": orders.delivered_by_item(lines, reports, items),
        "delivered_by_item_semi": orders.delivered_by_item_semi(lines, reports, items),
        "customer_item_pivot": orders.customer_item_pivot(lines, orders.menu_item_ids(items)),
        "max_order_size": orders.max_order_size(lines, reports),
        "max_order_size_ranked": orders.max_order_size_ranked(lines, reports),
        "change_counts": orders.change_counts(lines, reports),
        "change_counts_semi": orders.change_counts_semi(lines, reports),
        "both_changes": orders.both_changes(lines, reports),
        "volume_by_hour": orders.volume_by_hour(lines),
        "volume_by_weekday": orders.volume_by_weekday(lines),
    }
    return write_answers(spark, answers, f"{root}/answers")


def delivery_performance_run(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Clean lines and reports once (with a quarantine), then write every delivery answer."""
    raw_reports = read_table(spark, data_dir, "delivery_reports")
    quarantine = publish(quarantine_deliveries(raw_reports), f"{root}/quarantine")
    lines = publish(clean_order_lines(read_table(spark, data_dir, "order_lines")), f"{root}/clean_order_lines")
    deliveries = publish(clean_deliveries(raw_reports), f"{root}/clean_deliveries")
    answers = {
        "weekly_signups": delivery.weekly_signups(read_table(spark, data_dir, "couriers")),
        "avg_pickup_minutes": delivery.avg_pickup_minutes(lines, deliveries),
        "prep_time_by_order": delivery.prep_time_by_order(lines, deliveries),
        "avg_customer_distance": delivery.avg_customer_distance(lines, deliveries),
        "duration_range": delivery.duration_range(deliveries),
        "delivery_speed": delivery.delivery_speed(deliveries),
        "courier_success_rate": delivery.courier_success_rate(deliveries),
    }
    written = write_answers(spark, answers, f"{root}/answers")
    tables = spark.createDataFrame(
        [
            ("clean_order_lines", lines.count()),
            ("clean_deliveries", deliveries.count()),
            ("quarantine", quarantine.count()),
        ],
        "answer string, row_count bigint",
    )
    return tables.unionByName(written)


def loyalty_report_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty_report_run(spark, data_dir, work_path(spark, "runs", "loyalty_report"))


def order_metrics_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_metrics_run(spark, data_dir, work_path(spark, "runs", "order_metrics"))


def delivery_performance_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_performance_run(spark, data_dir, work_path(spark, "runs", "delivery_performance"))
