"""Cleaning jobs that publish the typed tables later jobs read.

Cleaning is a per-row projection without a shuffle.  The published tables
live under the session's shared checkpoint folder (``spark.checkpoint.dir``)
under the state of the raw files, so later jobs and other sessions reuse them
until those files change.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import (
    UnparseableValues,
    clean_deliveries,
    clean_deliveries_strict,
    clean_order_lines,
    parse_deliveries,
    quarantine_deliveries,
)
from orderlens.session import fresh_path
from orderlens.sources.tables import read_table
from orderlens.sources.versions import publish, snapshot

CLEAN_ORDER_LINES_TABLE = "clean_order_lines"
CLEAN_DELIVERIES_TABLE = "clean_deliveries"
QUARANTINE_TABLE = "delivery_quarantine"


def cleaned_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published clean order lines of ``data_dir``, cleaned now if its files have changed since."""
    lines = read_table(spark, data_dir, "order_lines")
    return snapshot(spark, CLEAN_ORDER_LINES_TABLE, data_dir, ["order_lines"], lambda: clean_order_lines(lines))


def delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw reports of ``data_dir`` that hold unreadable values, with the names of the failing columns."""
    reports = read_table(spark, data_dir, "delivery_reports")
    return snapshot(spark, QUARANTINE_TABLE, data_dir, ["delivery_reports"], lambda: quarantine_deliveries(reports))


def cleaned_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published clean reports of ``data_dir``; publishing them also fills the quarantine."""

    def build() -> DataFrame:
        delivery_quarantine(spark, data_dir)
        return clean_deliveries(read_table(spark, data_dir, "delivery_reports"))

    return snapshot(spark, CLEAN_DELIVERIES_TABLE, data_dir, ["delivery_reports"], build)


def publish_clean_deliveries_strict(reports: DataFrame, path: str) -> DataFrame:
    """Write the cleaned reports to ``path`` only if every value parses; else raise.

    A first pass looks for one unreadable value (it stops at the first) and
    raises before anything is written.  The write itself re-checks each row
    inside its tasks, so input that changes between the two passes still
    aborts the job instead of publishing it.
    """
    bad = (
        parse_deliveries(reports)
        .where(F.size("failed_columns") > 0)
        .select("order_id", F.array_join("failed_columns", ",").alias("columns"))
        .limit(1)
        .collect()
    )
    if bad:
        raise UnparseableValues(f"unparseable delivery report value in {bad[0].columns} for order {bad[0].order_id}")
    try:
        return publish(clean_deliveries_strict(reports), path)
    except PySparkException as err:
        raise UnparseableValues(str(err).splitlines()[0]) from err


def clean_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order lines with every spelling of a missing modifier as NULL."""
    return cleaned_order_lines(spark, data_dir)


def clean_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivery reports with typed values, and set aside rows that cannot be read."""
    return cleaned_deliveries(spark, data_dir)


def clean_deliveries_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_clean_deliveries_strict(
        read_table(spark, data_dir, "delivery_reports"), fresh_path(spark, "strict", CLEAN_DELIVERIES_TABLE)
    )
