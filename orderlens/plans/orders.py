"""Order metrics over the raw order lines and delivery reports.

An order line is one item unit; identical lines are real.  "Delivered" is
decided per delivery report from its raw cancellation text (NULL, or anything
but the two cancellation reasons).

Scale notes.  Queries whose answer counts a line once per matching delivered
report join lines to *per-order report counts* (one row per order) and weight
by that count, instead of joining the two raw fact tables row by row.
Queries that keep a line once if its order was delivered use a left-semi join
against the distinct delivered order ids.  Both shuffle lines on order_id,
whose groups are small (an order has at most a few lines), so a hot customer
never concentrates in one task.  All per-customer counts are sums with
map-side partial aggregation.  The menu, recipe and ingredient tables are
small fixed dimensions that Spark broadcasts from their file statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import CANCEL_REASONS, id_list, is_delivered, sentinel_to_value
from orderlens.functions.time import anchored_week_start, elapsed_seconds, hour_of_day, weekday_name, weekday_number
from orderlens.operators.cleaning import clean_order_lines
from orderlens.operators.joins import null_safe_join
from orderlens.operators.timeline import with_previous
from orderlens.sources.tables import read_table

WEEK_ANCHOR = dt.date(2021, 1, 1)
SESSION_GAP_MINUTES = 30


# --------------------------------------------------------------------------- building blocks


def delivered_report_counts(reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Delivered reports per order_id (repeated and pending reports each count)."""
    return (
        reports.where(is_delivered("cancellation", cancel_reasons) & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )


def delivered_order_ids(reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Distinct order ids with at least one delivered report."""
    return delivered_report_counts(reports, cancel_reasons).select("order_id")


# Stands for a modifier whose text names nothing.
ANY_CHANGE = "1"


def _has_change() -> F.Column:
    return F.col("exclusions").isNotNull() | F.col("extras").isNotNull()


# --------------------------------------------------------------------------- counts


def items_ordered(lines: DataFrame) -> DataFrame:
    """Every line, cancelled orders included; 0 on an empty table."""
    return lines.agg(F.count(F.lit(1)).alias("total_items"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids."""
    return lines.agg(F.count_distinct("order_id").alias("unique_orders"))


def courier_deliveries(reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Delivered reports (with an order id) per courier; repeated reports each count."""
    return (
        reports.where(is_delivered("cancellation", cancel_reasons))
        .groupBy("courier_id")
        .agg(F.count("order_id").alias("successful_orders"))
    )


def delivered_by_item(lines: DataFrame, reports: DataFrame, items: DataFrame,
                      cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Delivered units per item name, a line counting once per delivered report of its order."""
    return (
        lines.select("order_id", "item_id")
        .join(items.select("item_id", "item_name"), "item_id")
        .join(delivered_report_counts(reports, cancel_reasons), "order_id")
        .groupBy("item_name")
        .agg(F.sum("n_reports").cast("long").alias("delivered_count"))
    )


def delivered_by_item_semi(lines: DataFrame, reports: DataFrame, items: DataFrame,
                           cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Delivered units per item name, each line once however many reports its order has."""
    return (
        lines.select("order_id", "item_id")
        .join(items.select("item_id", "item_name"), "item_id")
        .join(delivered_order_ids(reports, cancel_reasons), "order_id", "left_semi")
        .groupBy("item_name")
        .agg(F.count(F.lit(1)).alias("delivered_count"))
        .orderBy("item_name")
    )


def customer_item_pivot(lines: DataFrame, item_ids) -> DataFrame:
    """Units per customer, one zero-filled ``item_<id>`` column per id in ``item_ids``.

    One conditional sum per column keeps this a single aggregate with map-side
    combine; lines with other item ids still give their customer a row.
    """
    return lines.groupBy("customer_id").agg(
        *[
            F.sum(F.when(F.col("item_id") == F.lit(i), 1).otherwise(0)).cast("long").alias(f"item_{i}")
            for i in item_ids
        ]
    )


def max_order_size(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Largest count of joined delivered rows with an item in one order; NULL if none join."""
    per_order = (
        lines.select("order_id", "item_id")
        .join(delivered_report_counts(reports, cancel_reasons), "order_id")
        .groupBy("order_id")
        .agg(F.sum(F.when(F.col("item_id").isNotNull(), F.col("n_reports")).otherwise(0)).alias("n"))
    )
    return per_order.agg(F.max("n").cast("long").alias("max_count"))


def max_order_size_ranked(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """One row per delivered order tied for the most lines (each line once)."""
    sizes = (
        lines.select("order_id")
        .join(delivered_order_ids(reports, cancel_reasons), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )
    largest = sizes.agg(F.max("item_count").alias("item_count"))
    return sizes.join(largest, "item_count", "left_semi").select("item_count")


def change_counts(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Per customer, delivered joined rows with at least one modifier versus none."""
    n = F.col("n_reports")
    return (
        lines.select("order_id", "customer_id", "exclusions", "extras")
        .join(delivered_report_counts(reports, cancel_reasons), "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(_has_change(), n).otherwise(0)).cast("long").alias("at_least_1_change"),
            F.sum(F.when(_has_change(), 0).otherwise(n)).cast("long").alias("no_changes"),
        )
    )


def change_counts_semi(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """As :func:`change_counts` but each line of a delivered order counts once.

    A modifier spelled '' or 'null' was entered, so it is a change; it reads as ``ANY_CHANGE``.
    """
    entered = [sentinel_to_value(c, ANY_CHANGE).alias(c) for c in ("exclusions", "extras")]
    return (
        lines.select("order_id", "customer_id", *entered)
        .join(delivered_order_ids(reports, cancel_reasons), "order_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(_has_change(), 1).otherwise(0)).cast("long").alias("at_least_1_change"),
            F.sum(F.when(_has_change(), 0).otherwise(1)).cast("long").alias("no_changes"),
        )
    )


def both_changes(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Delivered joined rows with both an exclusion and an extra; NULL if no row joins."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return (
        lines.select("order_id", "exclusions", "extras")
        .join(delivered_report_counts(reports, cancel_reasons), "order_id")
        .agg(F.sum(F.when(both, F.col("n_reports")).otherwise(0)).cast("long").alias("both_changes"))
    )


# --------------------------------------------------------------------------- volume over time


def _timed(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_time").isNotNull())


def volume_by_hour(lines: DataFrame) -> DataFrame:
    return _timed(lines).groupBy(hour_of_day("order_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("total_items")
    )


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Units per weekday name, Sunday first."""
    return (
        _timed(lines)
        .groupBy(weekday_name("order_time").alias("day_of_week"), weekday_number("order_time").alias("dow"))
        .agg(F.count(F.lit(1)).alias("total_items"))
        .orderBy("dow")
        .select("day_of_week", "total_items")
    )


def hourly_weekday_volume(lines: DataFrame) -> DataFrame:
    return _timed(lines).groupBy(
        weekday_name("order_time").alias("day_of_week"), hour_of_day("order_time").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("total_items"))


def item_daily_volume(lines: DataFrame, reports: DataFrame, items: DataFrame,
                      cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Units ordered and units delivered (line once) per item name and order day."""
    flags = delivered_order_ids(reports, cancel_reasons).withColumn("delivered", F.lit(1))
    return (
        _timed(lines.select("order_id", "item_id", "order_time"))
        .join(items.select("item_id", "item_name"), "item_id")
        .join(flags, "order_id", "left")
        .groupBy("item_name", F.to_date("order_time").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum(F.coalesce("delivered", F.lit(0))).cast("long").alias("delivered_units"),
        )
    )


def weekly_order_trend(lines: DataFrame, anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Orders, units and customers per seven-day week aligned to ``anchor``."""
    return (
        _timed(lines)
        .groupBy(anchored_week_start("order_time", anchor).alias("week_start"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def customer_order_sessions(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Split each customer's lines into sessions at gaps of ``gap_minutes`` or more.

    A busy account can hold a large share of all lines, so sessions are not
    found with one window over a customer's whole history.  The distinct order
    times are cut into hour buckets.  One window per (customer, hour) finds the
    gaps inside a bucket; a small window over the bucket summaries (one row per
    busy hour of a customer) decides whether each bucket's first order starts a
    session and how many sessions began before the bucket.  A session's number
    is that offset plus the starts seen so far in its bucket.
    """
    gap = gap_minutes * 60
    per_order = _timed(lines).groupBy("customer_id", "order_time", "order_id").agg(F.count(F.lit(1)).alias("n"))
    stamps = per_order.groupBy("customer_id", "order_time").agg(F.count(F.lit(1)).alias("_k")).select(
        "customer_id", "order_time", F.date_trunc("hour", "order_time").alias("bucket")
    )
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("order_time")
    prev = F.lag("order_time").over(in_bucket)
    inner_start = F.when(prev.isNotNull() & (elapsed_seconds(prev, F.col("order_time")) >= gap), 1).otherwise(0)
    local = stamps.withColumn("inner_start", inner_start).withColumn(
        "inner_no", F.sum("inner_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    by_bucket = Window.partitionBy("customer_id").orderBy("bucket")
    prev_last = F.lag("last_time").over(by_bucket)
    summary = (
        local.groupBy("customer_id", "bucket")
        .agg(F.min("order_time").alias("first_time"), F.max("order_time").alias("last_time"),
             F.sum("inner_start").alias("inner_starts"))
        .withColumn(
            "first_start",
            F.when(prev_last.isNull() | (elapsed_seconds(prev_last, F.col("first_time")) >= gap), 1).otherwise(0),
        )
        .withColumn(
            "offset",
            F.coalesce(
                F.sum(F.col("first_start") + F.col("inner_starts")).over(
                    by_bucket.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("customer_id", "bucket", "first_start", "offset")
    )
    sessions = null_safe_join(local, summary, ["customer_id", "bucket"]).select(
        "customer_id", "order_time",
        (F.col("offset") + F.col("first_start") + F.col("inner_no")).alias("session_no"),
    )
    return (
        null_safe_join(per_order, sessions, ["customer_id", "order_time"])
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("order_time").alias("session_start"),
            F.max("order_time").alias("session_end"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("n").cast("long").alias("items"),
        )
        .select("customer_id", "session_start", "session_end", "orders", "items")
    )


def customer_reorder_interval(lines: DataFrame, within_days: int = 7) -> DataFrame:
    """How soon each delivery customer orders again.

    Orders are the distinct (order_id, order_time) of a customer's timed
    lines, in order of time then order id.  For every order after the first,
    the gap is the time since the customer's previous order.
    ``median_gap_days`` is the lower median of the gaps in whole days
    (floor of the gap / 24 hours), NULL with fewer than two orders, and
    ``within_share`` the share of gaps of at most ``within_days`` days.

    The previous order comes from :func:`with_previous`, and the median from a
    per-customer histogram of whole-day gaps (a few hundred distinct values at
    most), so neither step holds a busy customer's orders in one task.
    """
    orders_ = _timed(lines).select("customer_id", "order_id", "order_time").distinct()
    gap = elapsed_seconds("prev_time", "order_time")
    # One histogram row per (customer, whole-day gap, within the window); the first order has a NULL gap.
    hist = (
        with_previous(orders_, "customer_id", "order_time", ["order_id"])
        .groupBy(
            "customer_id",
            F.floor(gap / 86400).cast("long").alias("gap_days"),
            (gap <= within_days * 86400).alias("within"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_customer = Window.partitionBy("customer_id")
    running = per_customer.orderBy(F.asc_nulls_first("gap_days"), "within").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gaps_n = F.sum(F.when(F.col("gap_days").isNotNull(), F.col("n"))).over(per_customer)
    with_totals = hist.select(
        "customer_id", "gap_days", "n",
        F.sum("n").over(per_customer).alias("orders"),
        gaps_n.alias("n_gaps"),
        F.sum(F.when(F.col("within"), F.col("n"))).over(per_customer).alias("n_within"),
        F.sum(F.when(F.col("gap_days").isNotNull(), F.col("n"))).over(running).alias("upto"),
    )
    at_median = F.col("gap_days").isNotNull() & (F.col("upto") >= F.ceil(F.col("n_gaps") / 2))
    return with_totals.groupBy("customer_id").agg(
        F.first("orders").alias("orders"),
        F.min(F.when(at_median, F.col("gap_days"))).alias("median_gap_days"),
        F.first(F.when(F.col("n_gaps") > 0, F.coalesce("n_within", F.lit(0)) / F.col("n_gaps"))).alias("within_share"),
    )


# --------------------------------------------------------------------------- ingredients


def recipe_ingredient_rows(recipes: DataFrame, ingredients: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item and distinct ingredient id of its recipe text, with names."""
    return (
        recipes.select("item_id", F.explode(id_list("ingredients")).alias("ingredient_id"))
        .join(items.select("item_id", "item_name"), "item_id", "left")
        .join(ingredients.select("ingredient_id", "ingredient_name"), "ingredient_id", "left")
        .select("item_id", "item_name", "ingredient_id", "ingredient_name")
    )


def modifier_frequency(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """How many lines exclude and add each ingredient (each distinct id once per line).

    Lines are first counted per distinct (exclusions, extras) text, so each
    spelling of a list is parsed once however many lines carry it.
    """
    combos = lines.groupBy("exclusions", "extras").agg(F.count(F.lit(1)).alias("n"))
    tagged = F.concat(
        F.transform(id_list("exclusions"), lambda i: F.struct(i.alias("ingredient_id"), F.lit(1).alias("excl"))),
        F.transform(id_list("extras"), lambda i: F.struct(i.alias("ingredient_id"), F.lit(0).alias("excl"))),
    )
    counts = (
        combos.select("n", F.explode(tagged).alias("m"))
        .groupBy(F.col("m.ingredient_id").alias("ingredient_id"))
        .agg(
            F.sum(F.when(F.col("m.excl") == 1, F.col("n")).otherwise(0)).alias("excluded"),
            F.sum(F.when(F.col("m.excl") == 0, F.col("n")).otherwise(0)).alias("added"),
        )
    )
    return ingredients.select("ingredient_id", "ingredient_name").join(counts, "ingredient_id", "left").select(
        "ingredient_id", "ingredient_name",
        F.coalesce("excluded", F.lit(0)).cast("long").alias("excluded"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
    )


def ingredient_usage(lines: DataFrame, reports: DataFrame, recipes: DataFrame, ingredients: DataFrame,
                     cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Ingredient use in delivered lines: recipe minus exclusions, plus extras."""
    kept = (
        lines.select("order_id", "item_id", "exclusions", "extras")
        .join(delivered_order_ids(reports, cancel_reasons), "order_id", "left_semi")
        .groupBy("item_id", "exclusions", "extras")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    recipe_ids = recipes.select("item_id", id_list("ingredients").alias("recipe"))
    used = kept.join(recipe_ids, "item_id", "left").select(
        "n",
        F.explode(
            F.concat(
                F.array_except(F.coalesce("recipe", F.array().cast("array<bigint>")), id_list("exclusions")),
                id_list("extras"),
            )
        ).alias("ingredient_id"),
    )
    uses = used.groupBy("ingredient_id").agg(F.sum("n").alias("uses"))
    return ingredients.select("ingredient_id", "ingredient_name").join(uses, "ingredient_id", "left").select(
        "ingredient_id", "ingredient_name", F.coalesce("uses", F.lit(0)).cast("long").alias("uses")
    )


# --------------------------------------------------------------------------- jobs over the raw tables


def menu_item_ids(items: DataFrame) -> list[int]:
    """Ids of the delivery menu, a small fixed dimension, in ascending order."""
    return sorted(r.item_id for r in items.select("item_id").where(F.col("item_id").isNotNull()).distinct().collect())


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "order_lines")


def _reports(spark, data_dir):
    return read_table(spark, data_dir, "delivery_reports")


def _items(spark, data_dir):
    return read_table(spark, data_dir, "menu_items")


def items_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, cancelled orders included; 0 on an empty table. Reads the raw tables under ``data_dir``."""
    return items_ordered(_lines(spark, data_dir))


def unique_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL order ids. Reads the raw tables under ``data_dir``."""
    return unique_orders(_lines(spark, data_dir))


def courier_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered reports (with an order id) per courier; repeated reports each count.

    Reads the raw tables under ``data_dir``.
    """
    return courier_deliveries(_reports(spark, data_dir))


def delivered_by_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered units per item name, a line counting once per delivered report of its order.

    Reads the raw tables under ``data_dir``.
    """
    return delivered_by_item(_lines(spark, data_dir), _reports(spark, data_dir), _items(spark, data_dir))


def delivered_by_item_semi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered units per item name, each line once however many reports its order has.

    Reads the raw tables under ``data_dir``.
    """
    return delivered_by_item_semi(_lines(spark, data_dir), _reports(spark, data_dir), _items(spark, data_dir))


def customer_item_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per customer, one zero-filled ``item_<id>`` column per delivery menu item."""
    return customer_item_pivot(_lines(spark, data_dir), menu_item_ids(_items(spark, data_dir)))


def max_order_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest count of joined delivered rows with an item in one order; NULL if none join.

    Reads the raw tables under ``data_dir``.
    """
    return max_order_size(_lines(spark, data_dir), _reports(spark, data_dir))


def max_order_size_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered order tied for the most lines (each line once).

    Reads the raw tables under ``data_dir``.
    """
    return max_order_size_ranked(_lines(spark, data_dir), _reports(spark, data_dir))


def change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered joined rows with at least one modifier versus none.

    Reads the raw tables under ``data_dir``.
    """
    return change_counts(_lines(spark, data_dir), _reports(spark, data_dir))


def change_counts_semi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`change_counts` but each line of a delivered order counts once.

    Reads the raw tables under ``data_dir``.
    """
    return change_counts_semi(_lines(spark, data_dir), _reports(spark, data_dir))


def change_counts_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered units with and without modifiers after '' and 'null' become NULL."""
    return change_counts(clean_order_lines(_lines(spark, data_dir)), _reports(spark, data_dir))


def both_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered joined rows with both an exclusion and an extra; NULL if no row joins.

    Reads the raw tables under ``data_dir``.
    """
    return both_changes(_lines(spark, data_dir), _reports(spark, data_dir))


def both_changes_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered units with both an exclusion and an extra after '' and 'null' become NULL."""
    return both_changes(clean_order_lines(_lines(spark, data_dir)), _reports(spark, data_dir))


def volume_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_by_hour(_lines(spark, data_dir))


def volume_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per weekday name, Sunday first. Reads the raw tables under ``data_dir``."""
    return volume_by_weekday(_lines(spark, data_dir))


def hourly_weekday_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_weekday_volume(_lines(spark, data_dir))


def item_daily_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units ordered and units delivered (line once) per item name and order day.

    Reads the raw tables under ``data_dir``.
    """
    return item_daily_volume(_lines(spark, data_dir), _reports(spark, data_dir), _items(spark, data_dir))


def weekly_order_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and customers per seven-day week aligned to ``anchor``.

    Reads the raw tables under ``data_dir``.
    """
    return weekly_order_trend(_lines(spark, data_dir))


def customer_order_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each customer's lines into sessions at gaps of ``gap_minutes`` or more.

    Reads the raw tables under ``data_dir``.
    """
    return customer_order_sessions(_lines(spark, data_dir))


def customer_reorder_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon each delivery customer orders again. Reads the raw tables under ``data_dir``."""
    return customer_reorder_interval(_lines(spark, data_dir))


def recipe_ingredient_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item and distinct ingredient id of its recipe text, with names.

    Reads the raw tables under ``data_dir``.
    """
    return recipe_ingredient_rows(
        read_table(spark, data_dir, "item_recipes"), read_table(spark, data_dir, "ingredients"), _items(spark, data_dir)
    )


def modifier_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines exclude and add each ingredient (each distinct id once per line).

    Reads the raw tables under ``data_dir``.
    """
    return modifier_frequency(_lines(spark, data_dir), read_table(spark, data_dir, "ingredients"))


def ingredient_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredient use in delivered lines: recipe minus exclusions, plus extras.

    Reads the raw tables under ``data_dir``.
    """
    return ingredient_usage(
        _lines(spark, data_dir), _reports(spark, data_dir),
        read_table(spark, data_dir, "item_recipes"), read_table(spark, data_dir, "ingredients"),
    )


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests

_DELIVERED_R = "(r.cancellation IS NULL OR r.cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation'))"
_EXISTS_DELIVERED = f"EXISTS (SELECT 1 FROM delivery_reports r WHERE r.order_id = l.order_id AND {_DELIVERED_R})"
_CLEAN_LINES = """
cl AS (
  SELECT order_id, customer_id, item_id,
         CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras, order_time
  FROM order_lines
)"""

ITEMS_ORDERED_SQL = "SELECT COUNT(*) AS total_items FROM order_lines"

UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM order_lines"

COURIER_DELIVERIES_SQL = f"""
SELECT r.courier_id, COUNT(r.order_id) AS successful_orders
FROM delivery_reports r WHERE {_DELIVERED_R} GROUP BY r.courier_id
"""

DELIVERED_BY_ITEM_SQL = f"""
SELECT i.item_name, COUNT(*) AS delivered_count
FROM order_lines l JOIN delivery_reports r ON l.order_id = r.order_id JOIN menu_items i ON l.item_id = i.item_id
WHERE {_DELIVERED_R} GROUP BY i.item_name
"""

DELIVERED_BY_ITEM_SEMI_SQL = f"""
SELECT i.item_name, COUNT(*) AS delivered_count
FROM order_lines l JOIN menu_items i ON l.item_id = i.item_id
WHERE {_EXISTS_DELIVERED} GROUP BY i.item_name ORDER BY i.item_name
"""

CUSTOMER_ITEM_PIVOT_SQL = (
    "SELECT customer_id, "
    + ", ".join(f"CAST(SUM(CASE WHEN item_id = {i} THEN 1 ELSE 0 END) AS BIGINT) AS item_{i}" for i in range(1, 11))
    + " FROM order_lines GROUP BY customer_id"
)

MAX_ORDER_SIZE_SQL = f"""
SELECT MAX(n) AS max_count FROM (
  SELECT l.order_id, COUNT(l.item_id) AS n
  FROM order_lines l JOIN delivery_reports r ON l.order_id = r.order_id
  WHERE {_DELIVERED_R} GROUP BY l.order_id
) t
"""

MAX_ORDER_SIZE_RANKED_SQL = f"""
WITH s AS (SELECT l.order_id, COUNT(*) AS item_count FROM order_lines l WHERE {_EXISTS_DELIVERED} GROUP BY l.order_id)
SELECT item_count FROM (SELECT item_count, RANK() OVER (ORDER BY item_count DESC) AS rk FROM s) t WHERE rk = 1
"""

_CHANGE_SUMS = """
CAST(SUM(CASE WHEN l.exclusions IS NOT NULL OR l.extras IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS at_least_1_change,
CAST(SUM(CASE WHEN l.exclusions IS NULL AND l.extras IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_changes"""

CHANGE_COUNTS_SQL = f"""
SELECT l.customer_id, {_CHANGE_SUMS}
FROM order_lines l JOIN delivery_reports r ON l.order_id = r.order_id
WHERE {_DELIVERED_R} GROUP BY l.customer_id
"""

CHANGE_COUNTS_SEMI_SQL = f"""
SELECT l.customer_id, {_CHANGE_SUMS}
FROM order_lines l WHERE {_EXISTS_DELIVERED} GROUP BY l.customer_id
"""

CHANGE_COUNTS_CLEAN_SQL = f"""
WITH {_CLEAN_LINES}
SELECT l.customer_id, {_CHANGE_SUMS}
FROM cl l JOIN delivery_reports r ON l.order_id = r.order_id
WHERE {_DELIVERED_R} GROUP BY l.customer_id
"""

_BOTH_SUM = "CAST(SUM(CASE WHEN l.exclusions IS NOT NULL AND l.extras IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS both_changes"

BOTH_CHANGES_SQL = f"""
SELECT {_BOTH_SUM} FROM order_lines l JOIN delivery_reports r ON l.order_id = r.order_id WHERE {_DELIVERED_R}
"""

BOTH_CHANGES_CLEAN_SQL = f"""
WITH {_CLEAN_LINES}
SELECT {_BOTH_SUM} FROM cl l JOIN delivery_reports r ON l.order_id = r.order_id WHERE {_DELIVERED_R}
"""

VOLUME_BY_HOUR_SQL = """
SELECT hour(order_time) AS hour_of_day, COUNT(*) AS total_items
FROM order_lines WHERE order_time IS NOT NULL GROUP BY 1
"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS day_of_week, COUNT(*) AS total_items
FROM order_lines WHERE order_time IS NOT NULL
GROUP BY dayname(order_time), dayofweek(order_time) ORDER BY dayofweek(order_time)
"""

HOURLY_WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS day_of_week, hour(order_time) AS hour_of_day, COUNT(*) AS total_items
FROM order_lines WHERE order_time IS NOT NULL GROUP BY 1, 2
"""

ITEM_DAILY_VOLUME_SQL = f"""
SELECT i.item_name, CAST(l.order_time AS DATE) AS order_date, COUNT(*) AS units, COUNT(d.order_id) AS delivered_units
FROM order_lines l JOIN menu_items i ON l.item_id = i.item_id
LEFT JOIN (SELECT DISTINCT r.order_id FROM delivery_reports r WHERE {_DELIVERED_R}) d ON d.order_id = l.order_id
WHERE l.order_time IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_ORDER_TREND_SQL = """
WITH t AS (SELECT order_id, customer_id, CAST(order_time AS DATE) AS d FROM order_lines WHERE order_time IS NOT NULL)
SELECT d - CAST((((d - DATE '2021-01-01') % 7) + 7) % 7 AS INTEGER) AS week_start,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items, COUNT(DISTINCT customer_id) AS customers
FROM t GROUP BY 1
"""

CUSTOMER_ORDER_SESSIONS_SQL = """
WITH t AS (SELECT customer_id, order_time, order_id FROM order_lines WHERE order_time IS NOT NULL),
s AS (SELECT DISTINCT customer_id, order_time FROM t),
g AS (
  SELECT customer_id, order_time,
         CASE WHEN LAG(order_time) OVER w IS NULL OR order_time - LAG(order_time) OVER w >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS st
  FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)
),
n AS (
  SELECT customer_id, order_time,
         SUM(st) OVER (PARTITION BY customer_id ORDER BY order_time ROWS UNBOUNDED PRECEDING) AS sn
  FROM g
)
SELECT t.customer_id, MIN(t.order_time) AS session_start, MAX(t.order_time) AS session_end,
       COUNT(DISTINCT t.order_id) AS orders, COUNT(*) AS items
FROM t JOIN n ON t.customer_id IS NOT DISTINCT FROM n.customer_id AND t.order_time = n.order_time
GROUP BY t.customer_id, n.sn
"""


CUSTOMER_REORDER_INTERVAL_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id, order_time FROM order_lines WHERE order_time IS NOT NULL),
g AS (
  SELECT customer_id,
         epoch(order_time) - epoch(LAG(order_time) OVER (PARTITION BY customer_id ORDER BY order_time, order_id)) AS gap
  FROM o
)
SELECT customer_id, COUNT(*) AS orders,
       CAST(quantile_disc(floor(gap / 86400), 0.5) AS BIGINT) AS median_gap_days,
       CASE WHEN COUNT(gap) > 0 THEN COUNT(*) FILTER (WHERE gap <= 7 * 86400) / COUNT(gap) END AS within_share
FROM g GROUP BY customer_id
"""


def _id_rows(source: str, key: str, column: str) -> str:
    """DuckDB rows (key, id) of the distinct whole-number ids in a comma-separated list column."""
    return (
        f"SELECT DISTINCT {key}, CAST(trim(x) AS BIGINT) AS id FROM "
        f"(SELECT {key}, unnest(string_split({column}, ',')) AS x FROM {source}) u "
        f"WHERE regexp_full_match(trim(x), '[0-9]+')"
    )


RECIPE_INGREDIENT_ROWS_SQL = f"""
WITH p AS ({_id_rows('item_recipes', 'item_id', 'ingredients')})
SELECT p.item_id, i.item_name, p.id AS ingredient_id, g.ingredient_name
FROM p LEFT JOIN menu_items i ON i.item_id = p.item_id LEFT JOIN ingredients g ON g.ingredient_id = p.id
"""

MODIFIER_FREQUENCY_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS rid, exclusions, extras FROM order_lines),
e AS ({_id_rows('l', 'rid', 'exclusions')}),
a AS ({_id_rows('l', 'rid', 'extras')})
SELECT g.ingredient_id, g.ingredient_name,
       CAST(COALESCE(ec.n, 0) AS BIGINT) AS excluded, CAST(COALESCE(ac.n, 0) AS BIGINT) AS added
FROM ingredients g
LEFT JOIN (SELECT id, COUNT(*) AS n FROM e GROUP BY id) ec ON ec.id = g.ingredient_id
LEFT JOIN (SELECT id, COUNT(*) AS n FROM a GROUP BY id) ac ON ac.id = g.ingredient_id
"""

INGREDIENT_USAGE_SQL = f"""
WITH k AS (SELECT row_number() OVER () AS rid, l.item_id, l.exclusions, l.extras FROM order_lines l WHERE {_EXISTS_DELIVERED}),
rec AS ({_id_rows('item_recipes', 'item_id', 'ingredients')}),
ex AS ({_id_rows('k', 'rid', 'exclusions')}),
ad AS ({_id_rows('k', 'rid', 'extras')}),
u AS (
  SELECT k.rid, rec.id FROM k JOIN rec ON rec.item_id = k.item_id
  WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.rid = k.rid AND ex.id = rec.id)
  UNION ALL SELECT rid, id FROM ad
)
SELECT g.ingredient_id, g.ingredient_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS uses
FROM ingredients g LEFT JOIN (SELECT id, COUNT(*) AS n FROM u GROUP BY id) c ON c.id = g.ingredient_id
"""
