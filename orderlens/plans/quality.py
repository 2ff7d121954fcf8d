"""Data-quality checks: column audit, dangling references, delivery coverage.

Each check is one or two aggregates over the raw tables: value histograms and
distinct keys are reduced map-side before any join, so a hot value costs one
row, not one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.sources.schemas import schema_of
from orderlens.sources.tables import read_table

AUDITED_TABLES = ("order_lines", "delivery_reports")


def column_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column: type name and counts of NULL, ``''`` and ``'null'`` values.

    One aggregate pass per table computes every column's counts; ``inline``
    then turns the single result row into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs, rows = [], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            is_text = isinstance(field.dataType, StringType)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if is_text:
                aggs.append(F.count_if(c == F.lit("")).alias(f"e{i}"))
                aggs.append(F.count_if(c == F.lit("null")).alias(f"t{i}"))
            zero = F.lit(0).cast("long")
            rows.append(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    F.col(f"n{i}").alias("null_count"),
                    (F.col(f"e{i}") if is_text else zero).alias("empty_count"),
                    (F.col(f"t{i}") if is_text else zero).alias("null_text_count"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_check(table_name: str, column_name: str, fact: DataFrame, dimension: DataFrame,
                    dimension_column: str) -> DataFrame:
    """NULL rows, orphan rows and distinct orphan values of ``fact.column_name``."""
    values = fact.groupBy(F.col(column_name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    known = dimension.select(F.col(dimension_column).alias("v")).where(F.col("v").isNotNull()).distinct()
    known = known.withColumn("known", F.lit(True))
    orphan = F.col("v").isNotNull() & F.col("known").isNull()
    return (
        values.join(known, "v", "left")
        .agg(
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"),
        )
        .select(F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"), "*")
    )


def referential_check(purchases, products, lines, items, reports, couriers) -> DataFrame:
    """The four references from fact tables to their dimensions, one row each."""
    checks = [
        foreign_key_check("restaurant_purchases", "product_id", purchases, products, "product_id"),
        foreign_key_check("order_lines", "item_id", lines, items, "item_id"),
        foreign_key_check("delivery_reports", "courier_id", reports, couriers, "courier_id"),
        foreign_key_check("delivery_reports", "order_id", reports, lines, "order_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def delivery_coverage_check(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Orders without reports, reports without lines, repeated and conflicting reports."""
    line_orders = lines.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn(
        "has_lines", F.lit(True)
    )
    distinct_reports = reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("n"))
    per_order = distinct_reports.groupBy("order_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    keyed = F.col("order_id").isNotNull()
    return (
        per_order.join(line_orders, "order_id", "full")
        .agg(
            F.count_if(F.col("has_lines") & F.col("rows").isNull()).alias("orders_without_report"),
            F.count_if(keyed & F.col("rows").isNotNull() & F.col("has_lines").isNull()).alias("reports_without_lines"),
            F.count_if(keyed & (F.col("rows") >= 2)).alias("orders_with_repeated_reports"),
            F.count_if(keyed & (F.col("distinct_rows") >= 2)).alias("orders_with_conflicting_reports"),
            F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias(
                "exact_repeated_reports"
            ),
        )
    )


def column_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column: type name and counts of NULL, ``''`` and ``'null'`` values.

    Reads the raw tables under ``data_dir``.
    """
    return column_audit({t: read_table(spark, data_dir, t) for t in AUDITED_TABLES})


def referential_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four references from fact tables to their dimensions, one row each.

    Reads the raw tables under ``data_dir``.
    """
    names = ("restaurant_purchases", "menu_products", "order_lines", "menu_items", "delivery_reports", "couriers")
    return referential_check(*[read_table(spark, data_dir, t) for t in names])


def delivery_coverage_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders without reports, reports without lines, repeated and conflicting reports.

    Reads the raw tables under ``data_dir``.
    """
    return delivery_coverage_check(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "delivery_reports"))


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests


def _audit_sql() -> str:
    selects = []
    for table in AUDITED_TABLES:
        for field in schema_of(table).fields:
            c = field.name
            text = isinstance(field.dataType, StringType)
            empty = f"COUNT(*) FILTER (WHERE {c} = '')" if text else "0"
            null_text = f"COUNT(*) FILTER (WHERE {c} = 'null')" if text else "0"
            selects.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{field.dataType.simpleString()}' AS data_type, "
                f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, CAST({empty} AS BIGINT) AS empty_count, "
                f"CAST({null_text} AS BIGINT) AS null_text_count FROM {table}"
            )
    return "\nUNION ALL\n".join(selects)


COLUMN_AUDIT_SQL = _audit_sql()


def _foreign_key_sql(table: str, column: str, dimension: str, dimension_column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       COUNT(*) FILTER (WHERE f.{column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE f.{column} IS NOT NULL AND d.v IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.{column}) FILTER (WHERE f.{column} IS NOT NULL AND d.v IS NULL) AS orphan_values
FROM {table} f LEFT JOIN (SELECT DISTINCT {dimension_column} AS v FROM {dimension}) d ON d.v = f.{column}"""


REFERENTIAL_CHECK_SQL = "\nUNION ALL\n".join(
    [
        _foreign_key_sql("restaurant_purchases", "product_id", "menu_products", "product_id"),
        _foreign_key_sql("order_lines", "item_id", "menu_items", "item_id"),
        _foreign_key_sql("delivery_reports", "courier_id", "couriers", "courier_id"),
        _foreign_key_sql("delivery_reports", "order_id", "order_lines", "order_id"),
    ]
)

DELIVERY_COVERAGE_CHECK_SQL = """
WITH lo AS (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL),
ro AS (SELECT DISTINCT order_id FROM delivery_reports WHERE order_id IS NOT NULL),
dr AS (SELECT DISTINCT * FROM delivery_reports),
po AS (
  SELECT r.order_id, COUNT(*) AS n,
         (SELECT COUNT(*) FROM dr WHERE dr.order_id = r.order_id) AS d
  FROM delivery_reports r WHERE r.order_id IS NOT NULL GROUP BY r.order_id
)
SELECT (SELECT COUNT(*) FROM lo WHERE order_id NOT IN (SELECT order_id FROM ro)) AS orders_without_report,
       (SELECT COUNT(*) FROM ro WHERE order_id NOT IN (SELECT order_id FROM lo)) AS reports_without_lines,
       (SELECT COUNT(*) FROM po WHERE n >= 2) AS orders_with_repeated_reports,
       (SELECT COUNT(*) FROM po WHERE d >= 2) AS orders_with_conflicting_reports,
       CAST((SELECT COUNT(*) FROM delivery_reports) - (SELECT COUNT(*) FROM dr) AS BIGINT) AS exact_repeated_reports
"""
