"""Latest report per order: the current state of each delivery.

The winner per order is the report with the greatest ``reported_at``; ties go
to the greatest pickup_time, then cancellation, distance, duration and
courier_id, text compared by code points with NULL lowest.  This is one
``max`` of a struct per order: an aggregate with map-side partial
aggregation, so an order (or courier) holding many reports never lands whole
in one task, and the result does not depend on input order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import DELIVERY_COLUMNS

# Tie-break order for reports of one order, most significant first.
REPORT_PRECEDENCE = ("reported_at", "pickup_time", "cancellation", "distance", "duration", "courier_id")


def latest_report_per_order(reports: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: its winning report, all columns unchanged."""
    best = F.max(F.struct(*REPORT_PRECEDENCE)).alias("best")
    return (
        reports.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(best)
        .select("order_id", *[F.col(f"best.{c}").alias(c) for c in DELIVERY_COLUMNS if c != "order_id"])
    )
