"""Approximate aggregates: distinct counts, quantiles and top customers.

All are mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) that Spark builds per partition and merges, so a hot
group never needs all its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_deliveries
from orderlens.sources.tables import read_table

# Relative standard deviation of the distinct-count sketch (5% bounds sit at 5 deviations).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_customers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct delivery customers per order day."""
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time").alias("order_date"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_monthly_guests(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct restaurant customers (exact id text) per month."""
    return (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("guests"))
    )


def approx_courier_duration_quantiles(deliveries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of picked-up durations per courier."""
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9], accuracy)
    return (
        deliveries.where(F.col("pickup_time").isNotNull() & F.col("duration").isNotNull())
        .groupBy("courier_id")
        .agg(q.alias("q"))
        .select("courier_id", F.col("q")[0].alias("median_duration"), F.col("q")[1].alias("p90_duration"))
    )


def top_customers(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most lines.

    Counting is an aggregate with map-side combine, and the top-k is taken per
    partition before a single small merge (``TakeOrderedAndProject``), so the
    exact answer costs no more than a sketch would and is within any error
    bound.
    """
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("units"))
        .orderBy(F.desc("units"), F.asc("customer_id"))
        .limit(k)
    )


def approx_daily_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct delivery customers per order day. Reads the raw tables under ``data_dir``."""
    return approx_daily_customers(read_table(spark, data_dir, "order_lines"))


def approx_monthly_guests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct restaurant customers (exact id text) per month.

    Reads the raw tables under ``data_dir``.
    """
    return approx_monthly_guests(read_table(spark, data_dir, "restaurant_purchases"))


def approx_courier_duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of picked-up durations per courier.

    Reads the raw tables under ``data_dir``.
    """
    return approx_courier_duration_quantiles(clean_deliveries(read_table(spark, data_dir, "delivery_reports")))


def approx_top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 delivery customers with the most lines, with their counts."""
    return top_customers(read_table(spark, data_dir, "order_lines"))
