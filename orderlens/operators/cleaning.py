"""Cleaning of the raw order lines and delivery reports.

Cleaning is a per-row projection: it keeps every row (repeats included) and
needs no shuffle, so it streams through whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import (
    measure_fails,
    parse_measure,
    parse_timestamp_text,
    sentinel_to_null,
    timestamp_fails,
)

DELIVERY_COLUMNS = ("order_id", "courier_id", "pickup_time", "distance", "duration", "cancellation", "reported_at")


class UnparseableValues(RuntimeError):
    """Strict cleaning met a value it cannot read."""


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Turn the modifier spellings ``''`` and ``'null'`` into NULL; all else verbatim."""
    return lines.withColumns(
        {"exclusions": sentinel_to_null("exclusions"), "extras": sentinel_to_null("extras")}
    )


def parse_deliveries(reports: DataFrame, precision: int = 12, scale: int = 2) -> DataFrame:
    """Typed delivery reports plus ``failed_columns``: the raw columns that did not parse, and ``failed`` if any.

    pickup_time: sentinels to NULL, then ``yyyy-MM-dd HH:mm:ss`` as
    ``timestamp_ntz``.  distance, duration: only ``'null'`` is missing; the unit
    (first run of lower-case letters) is stripped and the number read as a
    decimal.  Units are not converted.  cancellation: sentinels to NULL.
    """
    pickup = parse_timestamp_text("pickup_time")
    distance = parse_measure("distance", precision, scale)
    duration = parse_measure("duration", precision, scale)
    fails = {
        "pickup_time": timestamp_fails("pickup_time", pickup),
        "distance": measure_fails("distance", distance),
        "duration": measure_fails("duration", duration),
    }
    failed = F.array_compact(F.array(*[F.when(bad, F.lit(c)) for c, bad in fails.items()]))
    return reports.select(
        "order_id",
        "courier_id",
        pickup.alias("pickup_time"),
        distance.alias("distance"),
        duration.alias("duration"),
        sentinel_to_null("cancellation").alias("cancellation"),
        "reported_at",
        failed.alias("failed_columns"),
        reduce(or_, fails.values()).alias("failed"),
        *[F.col(c).alias(f"raw_{c}") for c in ("pickup_time", "distance", "duration", "cancellation")],
    )


def clean_deliveries(reports: DataFrame, precision: int = 12, scale: int = 2) -> DataFrame:
    """Typed delivery reports; a value that cannot be read becomes NULL."""
    return parse_deliveries(reports, precision, scale).select(*DELIVERY_COLUMNS)


def quarantine_deliveries(reports: DataFrame, precision: int = 12, scale: int = 2) -> DataFrame:
    """Raw delivery rows holding a value that failed to parse, with the failing column names."""
    parsed = parse_deliveries(reports, precision, scale).where("failed")
    return parsed.select(
        "order_id",
        "courier_id",
        *[F.col(f"raw_{c}").alias(c) for c in ("pickup_time", "distance", "duration", "cancellation")],
        "reported_at",
        F.array_join("failed_columns", ",").alias("failed_columns"),
    )


def clean_deliveries_strict(reports: DataFrame, precision: int = 12, scale: int = 2) -> DataFrame:
    """As :func:`clean_deliveries`, but evaluating a row with an unreadable value fails the job.

    The check runs inside the tasks (``raise_error``), so a write of this frame
    fails as a whole and the output committer leaves no partial table.
    """
    parsed = parse_deliveries(reports, precision, scale)
    guard = F.when(
        F.size("failed_columns") > 0,
        F.raise_error(
            F.concat(
                F.lit("unparseable delivery report value in "),
                F.array_join("failed_columns", ","),
                F.lit(" for order "),
                F.coalesce(F.col("order_id").cast("string"), F.lit("NULL")),
            )
        ),
    )
    return parsed.select(
        "order_id",
        "courier_id",
        F.coalesce(guard.cast("timestamp_ntz"), F.col("pickup_time")).alias("pickup_time"),
        "distance",
        "duration",
        "cancellation",
        "reported_at",
    )
