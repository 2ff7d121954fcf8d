"""Current delivery state: one row per order, the latest report winning.

The merge puts new reports beside the stored rows and takes the per-order ``max``
of :mod:`orderlens.operators.latest`; it is idempotent and order-independent, so
reruns, replays and late older reports leave the state unchanged.

The table is cut into ranges of order ids.  Order ids grow with time and reports
arrive soon after their order, so a batch of reports touches few ranges, and only
these are read and written anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.latest import latest_report_per_order
from orderlens.session import work_path
from orderlens.sources.loads import source_key
from orderlens.sources.schemas import schema_of
from orderlens.sources.tables import read_table
from orderlens.sources.versions import merge_into, read_keyed

# Orders that one range of a new table holds, about.
ORDERS_PER_RANGE = 2_000_000


def range_width(reports: DataFrame, orders: int = ORDERS_PER_RANGE) -> int:
    """Order ids in a range, so that it gets about ``orders`` of those in ``reports``."""
    low, high, rows = reports.agg(F.min("order_id"), F.max("order_id"), F.count("order_id")).first()
    return max(1, (high - low + 1) * orders // rows) if rows else orders


def merge_reports(
    spark: SparkSession, state_path: str, reports: DataFrame, orders_per_range: int = ORDERS_PER_RANGE,
    combine: Callable[[DataFrame], DataFrame] = latest_report_per_order,
) -> DataFrame:
    """Upsert ``reports`` into the state table at ``state_path`` and return the new state.

    ``combine`` picks the reports to keep.  Ranges in which these stay the same are not written.
    """

    def bucket(width: int) -> Column:
        return F.floor(F.col("order_id") / F.lit(width)).cast("long")

    updates = reports.select(*schema_of("delivery_reports").fieldNames()).where(F.col("order_id").isNotNull())
    merge_into(updates, state_path, bucket, lambda: range_width(updates, orders_per_range), combine, skip_unchanged=True)
    return read_state(spark, state_path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every order; no rows if nothing was merged yet."""
    return read_keyed(spark, path, schema_of("delivery_reports"))


def delivery_status_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every delivery report into the current-state table of ``data_dir``; a rerun changes nothing."""
    target = work_path(spark, "state", f"delivery_status-{source_key(data_dir)}")
    return merge_reports(spark, target, read_table(spark, data_dir, "delivery_reports"))


DELIVERY_STATUS_UPSERT_SQL = """
SELECT order_id, courier_id, pickup_time, distance, duration, cancellation, reported_at FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY order_id
    ORDER BY reported_at DESC NULLS LAST, pickup_time DESC NULLS LAST, cancellation DESC NULLS LAST,
             distance DESC NULLS LAST, duration DESC NULLS LAST, courier_id DESC NULLS LAST) AS rn
  FROM delivery_reports WHERE order_id IS NOT NULL
) t WHERE rn = 1
"""
