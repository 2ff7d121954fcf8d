"""Delivery performance over the cleaned order lines and delivery reports.

Scale notes.  Pickup and distance questions pair each line with each
picked-up report of its order.  Both sides are first reduced per order: lines
to (order_id, order_time) or (order_id, customer_id) with a line count,
reports to (order_id, pickup_time) or per-order distance sums with a report
count.  The join then meets one or two rows per order on each side, and line
weights multiply counts instead of materialising every pair.  Per-courier
and per-customer results are aggregates with map-side partial aggregation,
so a courier or customer holding a large share of rows stays spread across
tasks.  Means are rounded once, from exact integer sums, half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import floor_ratio_long, hundredths, round_ratio, round_ratio_long
from orderlens.functions.time import (
    anchored_week_start,
    elapsed_seconds,
    hour_of_day,
    minute_field,
    monday_week_label,
    whole_minutes,
)
from orderlens.operators.cleaning import clean_deliveries
from orderlens.operators.latest import latest_report_per_order
from orderlens.plans.cleaning import cleaned_deliveries, cleaned_order_lines
from orderlens.sources.tables import read_table

WEEK_ANCHOR = dt.date(2021, 1, 1)


# --------------------------------------------------------------------------- courier sign-ups


def weekly_signups(couriers: DataFrame, label_offset: int = 4) -> DataFrame:
    """Sign-ups per Monday-to-Sunday week, labelled by Monday + ``label_offset`` days."""
    return couriers.groupBy(monday_week_label("registration_date", label_offset).alias("registration_week")).agg(
        F.count(F.lit(1)).alias("courier_count")
    )


def weekly_signups_anchored(couriers: DataFrame, anchor: dt.date = WEEK_ANCHOR) -> DataFrame:
    """Sign-ups per seven-day week starting on ``anchor`` and every seven days around it."""
    return couriers.groupBy(anchored_week_start("registration_date", anchor).alias("registration_week")).agg(
        F.count(F.lit(1)).alias("courier_count")
    )


# --------------------------------------------------------------------------- pickup times


def _pickup_pairs(lines: DataFrame, deliveries: DataFrame, with_courier: bool = False) -> DataFrame:
    """(order_id, [courier_id,] order_time, pickup_time, pairs, elapsed) for picked-up reports.

    ``pairs`` is the number of (line, report) pairs the row stands for.
    """
    line_times = lines.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("n_lines"))
    keys = ["order_id", "courier_id", "pickup_time"] if with_courier else ["order_id", "pickup_time"]
    picked = (
        deliveries.where(F.col("pickup_time").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    return line_times.join(picked, "order_id").select(
        *keys, "order_time",
        (F.col("n_lines") * F.col("n_reports")).alias("pairs"),
        elapsed_seconds("order_time", "pickup_time").alias("elapsed"),
    )


def avg_pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minute field of order-to-pickup time over distinct (order, minute) pairs, 3 places."""
    pairs = _pickup_pairs(lines, deliveries).select("order_id", minute_field(F.col("elapsed")).alias("m")).distinct()
    return pairs.agg(round_ratio(F.sum("m"), F.count("m"), 3).alias("avg_pickup_min"))


def avg_pickup_by_courier(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier, mean whole minutes from order to pickup over distinct (order, minutes) pairs."""
    pairs = (
        _pickup_pairs(lines, deliveries, with_courier=True)
        .select("courier_id", "order_id", whole_minutes(F.col("elapsed")).alias("m"))
        .distinct()
    )
    return pairs.groupBy("courier_id").agg(round_ratio(F.sum("m"), F.count("m"), 3).alias("avg_pickup_min"))


def _prep_time(lines: DataFrame, deliveries: DataFrame, minutes) -> DataFrame:
    return (
        _pickup_pairs(lines, deliveries)
        .groupBy("order_id", minutes(F.col("elapsed")).alias("prepare_min"))
        .agg(F.sum("pairs").cast("long").alias("item_count"))
    )


def prep_time_by_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Minute field of preparation time and joined units per (order, minute field), by order."""
    return _prep_time(lines, deliveries, minute_field).orderBy(F.asc("order_id"), F.asc_nulls_first("prepare_min"))


def prep_time_total_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Whole minutes of preparation time (75 stays 75) and joined units per (order, minutes)."""
    return _prep_time(lines, deliveries, whole_minutes)


def prep_time_correlation(prep: DataFrame) -> DataFrame:
    """Pearson correlation of units with preparation minutes; NULL if undefined."""
    rows = prep.where(F.col("prepare_min").isNotNull())
    x, y = F.col("item_count").cast("double"), F.col("prepare_min").cast("double")
    defined = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return rows.agg(F.count(F.lit(1)).alias("pairs"), F.when(defined, F.corr(x, y)).alias("correlation"))


def prep_time_linear_fit(prep: DataFrame) -> DataFrame:
    """Least-squares line prepare_min = intercept + slope * item_count, with r squared."""
    rows = prep.where(F.col("prepare_min").isNotNull())
    x, y = F.col("item_count").cast("double"), F.col("prepare_min").cast("double")
    defined = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0)
    return rows.agg(
        F.when(defined, F.regr_slope(y, x)).alias("slope"),
        F.when(defined, F.regr_intercept(y, x)).alias("intercept"),
        F.when(defined, F.regr_r2(y, x)).alias("r_squared"),
    )


# --------------------------------------------------------------------------- distances and speeds


def _order_distances(deliveries: DataFrame) -> DataFrame:
    """Per order with a picked-up report: summed and counted non-NULL distances."""
    return (
        deliveries.where(F.col("pickup_time").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(hundredths(F.col("distance"))).alias("sum_d"), F.count("distance").alias("cnt_d"))
    )


def avg_customer_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance per customer over (line, picked-up report) pairs: weighted by units."""
    per_order = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n_lines"))
    joined = per_order.join(_order_distances(deliveries), "order_id")
    return joined.groupBy("customer_id").agg(
        round_ratio(
            F.sum(F.col("n_lines") * F.col("sum_d")), F.sum(F.col("n_lines") * F.col("cnt_d")) * F.lit(100), 2
        ).alias("avg_distance")
    )


def avg_distance_per_trip(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance per customer, each (customer, order) trip once whatever its units."""
    trips = lines.select("customer_id", "order_id").distinct()
    joined = trips.join(_order_distances(deliveries), "order_id")
    return joined.groupBy("customer_id").agg(
        round_ratio(F.sum("sum_d"), F.sum("cnt_d") * F.lit(100), 2).alias("avg_distance")
    )


def duration_range(deliveries: DataFrame) -> DataFrame:
    """Longest minus shortest duration over all reports; NULL if none."""
    return deliveries.agg((F.max("duration") - F.min("duration")).alias("max_difference"))


def speed_kmh(distance: F.Column, duration: F.Column) -> F.Column:
    """distance * 60 / duration rounded to 1 place from the exact quotient; NULL for 0 minutes."""
    return round_ratio(hundredths(distance) * F.lit(60), hundredths(duration), 1)


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Speed and pickup hour for each report without a cancellation."""
    return deliveries.where(F.col("cancellation").isNull()).select(
        "order_id", "courier_id", hour_of_day("pickup_time").alias("hour_of_day"), "distance", "duration",
        speed_kmh(F.col("distance"), F.col("duration")).alias("avg_speed"),
    )


def _success_counts(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("courier_id").agg(
        F.count_if(F.col("pickup_time").isNotNull()).alias("p"), F.count(F.lit(1)).alias("n")
    )


def courier_success_rate(deliveries: DataFrame) -> DataFrame:
    """Share of a courier's reports that were picked up, truncated: 2 of 3 gives 66."""
    return _success_counts(deliveries).select(
        "courier_id", floor_ratio_long(F.col("p") * 100, F.col("n")).alias("successful_percentage")
    )


def courier_success_rate_rounded(deliveries: DataFrame) -> DataFrame:
    """Share of a courier's reports that were picked up, rounded: 2 of 3 gives 67."""
    return _success_counts(deliveries).select(
        "courier_id", round_ratio_long(F.col("p") * 100, F.col("n")).alias("successful_percentage")
    )


def courier_daily_scorecard(current: DataFrame) -> DataFrame:
    """Per courier and pickup day, from one cleaned current report per order.

    deliveries, total distance, mean duration and mean speed (reports with a
    distance and a positive duration), not rounded.
    """
    dist, dur = F.col("distance").cast("double"), F.col("duration").cast("double")
    speed = F.when(F.col("distance").isNotNull() & (F.col("duration") > 0), dist * 60 / dur)
    return (
        current.where(F.col("pickup_time").isNotNull())
        .groupBy("courier_id", F.to_date("pickup_time").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("distance").alias("total_distance"),
            F.avg(dur).alias("mean_duration"),
            F.avg(speed).alias("mean_speed"),
        )
    )


def courier_shift_load(current: DataFrame) -> DataFrame:
    """Per courier and pickup day, how much of the span from first pickup to last drop-off was spent delivering.

    Reads one cleaned current report per order.  A delivery runs from its
    pickup for its duration (whole seconds of ``duration`` minutes);
    ``span_minutes`` runs from the day's first pickup to its last drop-off,
    ``busy_minutes`` sums the durations and ``idle_minutes`` is the
    difference (negative when deliveries overlap).  Reports without a pickup
    or a duration are left out.
    """
    seconds = (F.col("duration") * F.lit(60)).cast("long")
    dropoff = F.col("pickup_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    rows = current.where(F.col("pickup_time").isNotNull() & F.col("duration").isNotNull())
    span = elapsed_seconds(F.min("pickup_time"), F.max("dropoff")) / F.lit(60.0)
    return (
        rows.withColumn("dropoff", dropoff)
        .groupBy("courier_id", F.to_date("pickup_time").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("pickup_time").alias("first_pickup"),
            F.max("dropoff").alias("last_dropoff"),
            span.alias("span_minutes"),
            F.sum("duration").cast("double").alias("busy_minutes"),
        )
        .withColumn("idle_minutes", F.col("span_minutes") - F.col("busy_minutes"))
    )


def courier_retention(couriers: DataFrame, deliveries: DataFrame, weeks: int = 8, label_offset: int = 4) -> DataFrame:
    """Per sign-up week, how many couriers picked up an order in each of their first ``weeks`` weeks.

    Sign-up weeks are labelled as in :func:`weekly_signups`.  Week 0 of a
    courier is the seven days from its registration date.  A courier is
    active in a week if one of its cleaned reports has a pickup on those days.
    Every cohort gets a row for each of weeks 0 to ``weeks - 1``.  Where the reports
    cover no day of the week for any of its couriers, nobody could be seen, and
    ``active`` and its share are NULL; otherwise a week without pickups counts 0.
    Couriers without a registration date are left out.
    """
    registered = couriers.where(F.col("registration_date").isNotNull()).select(
        "courier_id", "registration_date",
        monday_week_label("registration_date", label_offset).alias("registration_week"),
    )
    cohorts = registered.groupBy("registration_week").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.min("registration_date").alias("first_joined"), F.max("registration_date").alias("last_joined"),
    )
    first_day, last_day = deliveries.agg(F.to_date(F.min("pickup_time")), F.to_date(F.max("pickup_time"))).first()
    days = F.datediff(F.col("pickup_date"), F.col("registration_date"))
    # Distinct pickup days first: a busy courier reaches the join as at most one row per day.
    pickup_days = (
        deliveries.where(F.col("pickup_time").isNotNull() & F.col("courier_id").isNotNull())
        .select("courier_id", F.to_date("pickup_time").alias("pickup_date"))
        .distinct()
    )
    active = (
        pickup_days.join(registered, "courier_id")
        .where((days >= 0) & (days < 7 * weeks))
        .select("courier_id", "registration_week", F.floor(days / 7).cast("int").alias("week"))
        .distinct()
        .groupBy("registration_week", "week")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    grid = cohorts.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    covered = (F.date_add("last_joined", F.col("week") * 7 + 6) >= F.lit(first_day).cast("date")) & (
        F.date_add("first_joined", F.col("week") * 7) <= F.lit(last_day).cast("date")
    )
    seen = F.when(covered, F.coalesce("active", F.lit(0)))
    return grid.join(active, ["registration_week", "week"], "left").select(
        "registration_week", "week", "couriers", seen.cast("long").alias("active"),
        (seen / F.col("couriers")).alias("active_share"),
    )


def courier_first_pickup_lag(couriers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each registered courier's first pickup and the days from sign-up to it."""
    first = deliveries.groupBy("courier_id").agg(F.min("pickup_time").alias("first_pickup"))
    return couriers.join(first, "courier_id", "left").select(
        "courier_id", "registration_date", "first_pickup",
        F.datediff(F.to_date("first_pickup"), F.col("registration_date")).alias("days_to_first"),
    )


# --------------------------------------------------------------------------- jobs over the raw tables


def cleaned_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned order lines, cleaned delivery reports), lazily."""
    return (
        cleaned_order_lines(spark, data_dir),
        cleaned_deliveries(spark, data_dir),
    )


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_deliveries(spark, data_dir)


def weekly_signups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per Monday-to-Sunday week, labelled by Monday + ``label_offset`` days.

    Reads the raw tables under ``data_dir``.
    """
    return weekly_signups(read_table(spark, data_dir, "couriers"))


def weekly_signups_anchored_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per seven-day week starting on ``anchor`` and every seven days around it.

    Reads the raw tables under ``data_dir``.
    """
    return weekly_signups_anchored(read_table(spark, data_dir, "couriers"))


def avg_pickup_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minute field of order-to-pickup time over distinct (order, minute) pairs, 3 places.

    Reads the raw tables under ``data_dir``.
    """
    return avg_pickup_minutes(*cleaned_tables(spark, data_dir))


def avg_pickup_by_courier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier, mean whole minutes from order to pickup over distinct (order, minutes) pairs.

    Reads the raw tables under ``data_dir``.
    """
    return avg_pickup_by_courier(*cleaned_tables(spark, data_dir))


def prep_time_by_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute field of preparation time and joined units per (order, minute field), by order.

    Reads the raw tables under ``data_dir``.
    """
    return prep_time_by_order(*cleaned_tables(spark, data_dir))


def prep_time_total_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole minutes of preparation time (75 stays 75) and joined units per (order, minutes).

    Reads the raw tables under ``data_dir``.
    """
    return prep_time_total_minutes(*cleaned_tables(spark, data_dir))


def prep_time_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of units with preparation minutes; NULL if undefined.

    Reads the raw tables under ``data_dir``.
    """
    return prep_time_correlation(prep_time_total_minutes(*cleaned_tables(spark, data_dir)))


def prep_time_linear_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line prepare_min = intercept + slope * item_count, with r squared.

    Reads the raw tables under ``data_dir``.
    """
    return prep_time_linear_fit(prep_time_total_minutes(*cleaned_tables(spark, data_dir)))


def avg_customer_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per customer over (line, picked-up report) pairs: weighted by units.

    Reads the raw tables under ``data_dir``.
    """
    return avg_customer_distance(*cleaned_tables(spark, data_dir))


def avg_distance_per_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per customer, each (customer, order) trip once whatever its units.

    Reads the raw tables under ``data_dir``.
    """
    return avg_distance_per_trip(*cleaned_tables(spark, data_dir))


def duration_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest minus shortest duration over all reports; NULL if none. Reads the raw tables under ``data_dir``."""
    return duration_range(_deliveries(spark, data_dir))


def delivery_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and pickup hour for each report without a cancellation. Reads the raw tables under ``data_dir``."""
    return delivery_speed(_deliveries(spark, data_dir))


def courier_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a courier's reports that were picked up, truncated: 2 of 3 gives 66.

    Reads the raw tables under ``data_dir``.
    """
    return courier_success_rate(_deliveries(spark, data_dir))


def courier_success_rate_rounded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a courier's reports that were picked up, rounded: 2 of 3 gives 67.

    Reads the raw tables under ``data_dir``.
    """
    return courier_success_rate_rounded(_deliveries(spark, data_dir))


def courier_daily_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and pickup day, from one cleaned current report per order.

    Reads the raw tables under ``data_dir``.
    """
    current = clean_deliveries(latest_report_per_order(read_table(spark, data_dir, "delivery_reports")))
    return courier_daily_scorecard(current)


def courier_shift_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and pickup day, how much of the span from first pickup to last drop-off was spent delivering.

    Reads the raw tables under ``data_dir``.
    """
    current = clean_deliveries(latest_report_per_order(read_table(spark, data_dir, "delivery_reports")))
    return courier_shift_load(current)


def courier_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sign-up week, how many couriers picked up an order in each of their first ``weeks`` weeks.

    Reads the raw tables under ``data_dir``.
    """
    return courier_retention(read_table(spark, data_dir, "couriers"), _deliveries(spark, data_dir))


def courier_first_pickup_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered courier's first pickup and the days from sign-up to it.

    Reads the raw tables under ``data_dir``.
    """
    return courier_first_pickup_lag(read_table(spark, data_dir, "couriers"), _deliveries(spark, data_dir))


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests


def _measure_sql(c: str) -> str:
    stripped = f"trim(regexp_replace({c}, '[a-z]+', ''))"
    return (
        f"CASE WHEN {c} = 'null' THEN NULL "
        f"WHEN regexp_full_match({stripped}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({stripped} AS DECIMAL(12,2)) END"
    )


CLEAN_DELIVERIES_CTE = f"""
cd AS (
  SELECT order_id, courier_id,
         CASE WHEN pickup_time IN ('', 'null') THEN NULL
              WHEN regexp_full_match(pickup_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         {_measure_sql('distance')} AS distance,
         {_measure_sql('duration')} AS duration,
         CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation,
         reported_at
  FROM delivery_reports
)"""

CLEAN_LINES_CTE = """
cl AS (
  SELECT order_id, customer_id, item_id,
         CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
         order_time, ingested_at
  FROM order_lines
)"""

_PAIRS_CTE = """
pairs AS (
  SELECT l.order_id, d.courier_id, CAST(epoch(d.pickup_time) - epoch(l.order_time) AS BIGINT) AS e
  FROM cl l JOIN cd d ON l.order_id = d.order_id WHERE d.pickup_time IS NOT NULL
)"""

_MINUTE_FIELD = "CASE WHEN e < 0 THEN -(((-e) // 60) % 60) ELSE (e // 60) % 60 END"
_WHOLE_MINUTES = "CAST(floor(e / 60.0) AS BIGINT)"


def _round_sql(num: str, den: str, places: int) -> str:
    s = 10**places
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL "
        f"ELSE sign({num}) * ((2 * abs({num}) * {s} + ({den})) // (2 * ({den}))) / {s}.0 END"
    )


CLEAN_ORDER_LINES_SQL = "WITH" + CLEAN_LINES_CTE + "\nSELECT * FROM cl"

CLEAN_DELIVERIES_SQL = "WITH" + CLEAN_DELIVERIES_CTE + "\nSELECT * FROM cd"

WEEKLY_SIGNUPS_SQL = """
SELECT CAST(date_trunc('week', registration_date) AS DATE) + 4 AS registration_week, COUNT(*) AS courier_count
FROM couriers GROUP BY 1
"""

WEEKLY_SIGNUPS_ANCHORED_SQL = """
SELECT registration_date - CAST((((registration_date - DATE '2021-01-01') % 7) + 7) % 7 AS INTEGER) AS registration_week,
       COUNT(*) AS courier_count
FROM couriers GROUP BY 1
"""

AVG_PICKUP_MINUTES_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}, {_PAIRS_CTE},
m AS (SELECT DISTINCT order_id, {_MINUTE_FIELD} AS m FROM pairs)
SELECT {_round_sql('SUM(m)', 'COUNT(m)', 3)} AS avg_pickup_min FROM m
"""

AVG_PICKUP_BY_COURIER_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}, {_PAIRS_CTE},
m AS (SELECT DISTINCT courier_id, order_id, {_WHOLE_MINUTES} AS m FROM pairs)
SELECT courier_id, {_round_sql('SUM(m)', 'COUNT(m)', 3)} AS avg_pickup_min FROM m GROUP BY courier_id
"""

PREP_TIME_BY_ORDER_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}, {_PAIRS_CTE}
SELECT order_id, {_MINUTE_FIELD} AS prepare_min, COUNT(*) AS item_count FROM pairs GROUP BY 1, 2
ORDER BY order_id ASC, prepare_min ASC NULLS FIRST
"""

PREP_TIME_TOTAL_MINUTES_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}, {_PAIRS_CTE}
SELECT order_id, {_WHOLE_MINUTES} AS prepare_min, COUNT(*) AS item_count FROM pairs GROUP BY 1, 2
"""

PREP_TIME_CORRELATION_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}, {_PAIRS_CTE},
p AS (SELECT order_id, {_WHOLE_MINUTES} AS y, COUNT(*) AS x FROM pairs GROUP BY 1, 2)
SELECT COUNT(*) AS pairs,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM p WHERE y IS NOT NULL
"""

PREP_TIME_LINEAR_FIT_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}, {_PAIRS_CTE},
p AS (SELECT order_id, {_WHOLE_MINUTES} AS y, COUNT(*) AS x FROM pairs GROUP BY 1, 2)
SELECT CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r_squared
FROM p WHERE y IS NOT NULL
"""

AVG_CUSTOMER_DISTANCE_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE}
SELECT l.customer_id,
       {_round_sql('SUM(CAST(d.distance * 100 AS HUGEINT))', 'COUNT(d.distance) * 100', 2)} AS avg_distance
FROM cl l JOIN cd d ON l.order_id = d.order_id WHERE d.pickup_time IS NOT NULL GROUP BY l.customer_id
"""

AVG_DISTANCE_PER_TRIP_SQL = f"""
WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE},
t AS (SELECT DISTINCT customer_id, order_id FROM cl)
SELECT t.customer_id,
       {_round_sql('SUM(CAST(d.distance * 100 AS HUGEINT))', 'COUNT(d.distance) * 100', 2)} AS avg_distance
FROM t JOIN cd d ON t.order_id = d.order_id WHERE d.pickup_time IS NOT NULL GROUP BY t.customer_id
"""

DURATION_RANGE_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT MAX(duration) - MIN(duration) AS max_difference FROM cd
"""

DELIVERY_SPEED_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT order_id, courier_id, hour(pickup_time) AS hour_of_day, distance, duration,
       {_round_sql('CAST(distance * 100 AS HUGEINT) * 60', 'CAST(duration * 100 AS HUGEINT)', 1)} AS avg_speed
FROM cd WHERE cancellation IS NULL
"""

COURIER_SUCCESS_RATE_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT courier_id, CAST((100 * COUNT(pickup_time)) // COUNT(*) AS BIGINT) AS successful_percentage
FROM cd GROUP BY courier_id
"""

COURIER_SUCCESS_RATE_ROUNDED_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}
SELECT courier_id, CAST((2 * 100 * COUNT(pickup_time) + COUNT(*)) // (2 * COUNT(*)) AS BIGINT) AS successful_percentage
FROM cd GROUP BY courier_id
"""

_LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY order_id
      ORDER BY reported_at DESC NULLS LAST, pickup_time DESC NULLS LAST, cancellation DESC NULLS LAST,
               distance DESC NULLS LAST, duration DESC NULLS LAST, courier_id DESC NULLS LAST) AS rn
    FROM delivery_reports WHERE order_id IS NOT NULL
  ) t WHERE rn = 1
)"""

COURIER_DAILY_SCORECARD_SQL = "WITH" + _LATEST_SQL + "," + CLEAN_DELIVERIES_CTE.replace(
    "FROM delivery_reports", "FROM latest"
) + """
SELECT courier_id, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS deliveries,
       SUM(distance) AS total_distance, AVG(CAST(duration AS DOUBLE)) AS mean_duration,
       AVG(CASE WHEN distance IS NOT NULL AND duration > 0
                THEN CAST(distance AS DOUBLE) * 60 / CAST(duration AS DOUBLE) END) AS mean_speed
FROM cd WHERE pickup_time IS NOT NULL GROUP BY 1, 2
"""

COURIER_FIRST_PICKUP_LAG_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
f AS (SELECT courier_id, MIN(pickup_time) AS first_pickup FROM cd GROUP BY courier_id)
SELECT c.courier_id, c.registration_date, f.first_pickup,
       CAST(CAST(f.first_pickup AS DATE) - c.registration_date AS INTEGER) AS days_to_first
FROM couriers c LEFT JOIN f ON f.courier_id = c.courier_id
"""

COURIER_SHIFT_LOAD_SQL = "WITH" + _LATEST_SQL + "," + CLEAN_DELIVERIES_CTE.replace(
    "FROM delivery_reports", "FROM latest"
) + """,
t AS (
  SELECT courier_id, pickup_time, duration,
         pickup_time + to_seconds(CAST(duration * 60 AS BIGINT)) AS dropoff
  FROM cd WHERE pickup_time IS NOT NULL AND duration IS NOT NULL
)
SELECT courier_id, CAST(pickup_time AS DATE) AS pickup_date, COUNT(*) AS deliveries,
       MIN(pickup_time) AS first_pickup, MAX(dropoff) AS last_dropoff,
       (epoch(MAX(dropoff)) - epoch(MIN(pickup_time))) / 60.0 AS span_minutes,
       CAST(SUM(duration) AS DOUBLE) AS busy_minutes,
       (epoch(MAX(dropoff)) - epoch(MIN(pickup_time))) / 60.0 - CAST(SUM(duration) AS DOUBLE) AS idle_minutes
FROM t GROUP BY 1, 2
"""

COURIER_RETENTION_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
r AS (
  SELECT courier_id, registration_date,
         CAST(date_trunc('week', registration_date) AS DATE) + 4 AS registration_week
  FROM couriers WHERE registration_date IS NOT NULL
),
c AS (
  SELECT registration_week, COUNT(*) AS couriers, MIN(registration_date) AS first_joined,
         MAX(registration_date) AS last_joined
  FROM r GROUP BY 1
),
seen AS (SELECT CAST(MIN(pickup_time) AS DATE) AS first_day, CAST(MAX(pickup_time) AS DATE) AS last_day FROM cd),
a AS (
  SELECT registration_week, week, COUNT(*) AS active FROM (
    SELECT DISTINCT r.courier_id, r.registration_week,
           CAST(floor((CAST(d.pickup_time AS DATE) - r.registration_date) / 7) AS INTEGER) AS week
    FROM cd d JOIN r ON r.courier_id = d.courier_id
    WHERE d.pickup_time IS NOT NULL
      AND CAST(d.pickup_time AS DATE) - r.registration_date BETWEEN 0 AND 55
  ) t GROUP BY 1, 2
)
SELECT registration_week, week, couriers, CAST(active AS BIGINT) AS active, active / couriers AS active_share
FROM (
  SELECT c.registration_week, CAST(w.week AS INTEGER) AS week, c.couriers,
         CASE WHEN c.last_joined + CAST(w.week * 7 + 6 AS INTEGER) >= seen.first_day
               AND c.first_joined + CAST(w.week * 7 AS INTEGER) <= seen.last_day
              THEN COALESCE(a.active, 0) END AS active
  FROM c CROSS JOIN range(8) w(week) CROSS JOIN seen
  LEFT JOIN a ON a.registration_week = c.registration_week AND a.week = w.week
) t
"""
