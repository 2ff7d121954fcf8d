"""What was known at an earlier time: past states of deliveries, and customers as they stood when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import CANCEL_REASONS
from orderlens.functions.time import elapsed_seconds
from orderlens.operators.latest import REPORT_PRECEDENCE
from orderlens.operators.timeline import INSTANT, with_totals_so_far
from orderlens.plans.marts import order_facts_job
from orderlens.plans.state import merge_reports
from orderlens.session import work_path
from orderlens.sources.loads import source_key
from orderlens.sources.tables import read_table

# What makes up the state of a delivery.
STATE = ("courier_id", "pickup_time", "distance", "duration", "cancellation")


def report_per_instant(reports: DataFrame) -> DataFrame:
    """For each order and instant of reporting the report that counts from then on."""
    best = F.max(F.struct(*[c for c in REPORT_PRECEDENCE if c != "reported_at"])).alias("best")
    found = reports.where(F.col("order_id").isNotNull() & F.col("reported_at").isNotNull())
    return found.groupBy("order_id", "reported_at").agg(best).select("order_id", *[f"best.{c}" for c in STATE], "reported_at")


def state_periods(reports: DataFrame) -> DataFrame:
    """Each state of each delivery with the time for which it held; ``valid_to`` is NULL for the current one.

    Takes the rows of :func:`report_per_instant`.  A report that repeats the state before it starts no period.
    """
    by_time = Window.partitionBy("order_id").orderBy("reported_at")
    before = F.lag(F.struct(*STATE)).over(by_time)
    changes = reports.withColumn("is_new", before.isNull() | ~before.eqNullSafe(F.struct(*STATE))).where("is_new")
    return changes.select(
        "order_id", *STATE, F.col("reported_at").alias("valid_from"), F.lead("reported_at").over(by_time).alias("valid_to")
    )


def merge_history(spark: SparkSession, path: str, reports: DataFrame) -> DataFrame:
    """Add ``reports`` to the history at ``path`` and return all periods.

    The stored table keeps reports that changed nothing when they came: one that arrives
    late may fall between two equal ones, and then the second starts a period again.
    """
    return state_periods(merge_reports(spark, path, reports, combine=report_per_instant))


def customer_history_at_order(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """For each order what was known of its customer when it was placed.

    Orders and changes of what is known about them form one timeline per customer, and
    an order takes the totals of all that lies before it.  A report counts for orders placed at its own
    instant too, so it stands just before that, but never before the order that it is about.
    """
    orders = facts.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())
    orders = orders.select("order_id", "customer_id", "order_time", "units")
    cancelled = periods.where(F.col("cancellation").isin(*CANCEL_REASONS)).select("order_id", "valid_from", "valid_to")
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_time"))
    known = F.expr(f"struct(greatest(order_time, valid_from - {INSTANT}) AS at, 1 AS known_cancelled)")
    withdrawn = F.when(F.col("valid_to").isNotNull(), F.expr(f"struct(valid_to - {INSTANT} AS at, -1 AS known_cancelled)"))
    changes = (
        orders.join(cancelled, "order_id").where(lasting)
        .select("customer_id", F.inline(F.array_compact(F.array(known, withdrawn))))
        .repartition("customer_id", "at")  # few rows, so that both readers of the events take these instead of working them out
    )
    placed = orders.select(
        "order_id", "customer_id", F.col("order_time").alias("at"), F.lit(1).alias("earlier_orders"),
        F.col("units").alias("earlier_units"), F.lit(0).alias("known_cancelled"), F.col("order_time").alias("last_time"),
    )
    events = placed.unionByName(changes, allowMissingColumns=True)
    sums = ["earlier_orders", "earlier_units", "known_cancelled"]
    days = F.floor(elapsed_seconds("last_time", "at") / 86400).cast("long")
    return (
        with_totals_so_far(events, "customer_id", "at", sums, ["last_time"], counted=orders)
        .where(F.col("order_id").isNotNull())
        .select(
            "order_id", "customer_id", F.col("at").alias("order_time"), "earlier_orders", "earlier_units",
            days.alias("days_since_last"), "known_cancelled",
        )
    )


# --------------------------------------------------------------------------- jobs over the raw tables


def delivery_state_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every past state of each delivery, so that earlier reports can be reproduced; a rerun changes nothing."""
    target = work_path(spark, "state", f"delivery_history-{source_key(data_dir)}")
    return merge_history(spark, target, read_table(spark, data_dir, "delivery_reports"))


def customer_history_at_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier orders of each order's customer as known at the time, for judging orders as they come in."""
    reports = read_table(spark, data_dir, "delivery_reports").repartition("order_id")  # as each step after this needs them
    periods = state_periods(report_per_instant(reports))
    return customer_history_at_order(order_facts_job(spark, data_dir), periods)


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests

_PERIODS_CTE = """
w AS (
  SELECT *, row(courier_id, pickup_time, distance, duration, cancellation) AS state FROM delivery_reports
  WHERE order_id IS NOT NULL AND reported_at IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY order_id, reported_at
    ORDER BY pickup_time DESC NULLS LAST, cancellation DESC NULLS LAST,
             distance DESC NULLS LAST, duration DESC NULLS LAST, courier_id DESC NULLS LAST) = 1
),
c AS (SELECT * FROM w QUALIFY state IS DISTINCT FROM LAG(state) OVER (PARTITION BY order_id ORDER BY reported_at)),
p AS (
  SELECT order_id, courier_id, pickup_time, distance, duration, cancellation, reported_at AS valid_from,
         LEAD(reported_at) OVER (PARTITION BY order_id ORDER BY reported_at) AS valid_to
  FROM c
)"""

DELIVERY_STATE_HISTORY_SQL = f"WITH {_PERIODS_CTE} SELECT * FROM p"

CUSTOMER_HISTORY_AT_ORDER_SQL = f"""
WITH {_PERIODS_CTE},
o AS (
  SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS units
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT x.order_id, x.customer_id, x.order_time, COUNT(y.order_id) AS earlier_orders,
       CAST(COALESCE(SUM(y.units), 0) AS BIGINT) AS earlier_units,
       CAST(floor((epoch(x.order_time) - epoch(MAX(y.order_time))) / 86400) AS BIGINT) AS days_since_last,
       COUNT(p.order_id) AS known_cancelled
FROM o x
LEFT JOIN o y ON x.customer_id = y.customer_id AND y.order_time < x.order_time
LEFT JOIN p ON p.order_id = y.order_id AND p.cancellation IN ('Restaurant Cancellation', 'Customer Cancellation')
           AND p.valid_from <= x.order_time AND (p.valid_to IS NULL OR p.valid_to > x.order_time)
WHERE x.customer_id IS NOT NULL AND x.order_time IS NOT NULL
GROUP BY x.order_id, x.customer_id, x.order_time
"""
