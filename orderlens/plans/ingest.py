"""Typed table loads and the restartable append of delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import work_path
from orderlens.sources.loads import append_in_batches, load_tables, source_key
from orderlens.sources.schemas import DELIVERY_TABLES, RESTAURANT_TABLES, schema_of
from orderlens.sources.tables import read_table


def load_restaurant_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the typed purchase, menu and member tables from the raw files."""
    return load_tables(spark, data_dir, RESTAURANT_TABLES, work_path(spark, "tables", "typed"))


def load_delivery_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the typed order, delivery, courier and menu-item tables from the raw files."""
    return load_tables(spark, data_dir, DELIVERY_TABLES, work_path(spark, "tables", "typed"))


def append_delivery_reports(reports: DataFrame, target: str, batches_per_commit: int = 128) -> DataFrame:
    """Append delivery reports to ``target`` one report date at a time, in date order."""
    return append_in_batches(
        reports, target, schema_of("delivery_reports"), "reported_at", batches_per_commit
    )


def append_delivery_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all delivery reports of ``data_dir``; a rerun finds every batch committed and adds nothing."""
    target = work_path(spark, "append", f"delivery_reports-{source_key(data_dir)}")
    return append_delivery_reports(read_table(spark, data_dir, "delivery_reports"), target)
