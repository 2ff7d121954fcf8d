"""Deliveries on the road: how many a courier carries at once, and which of them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import hundredths
from orderlens.functions.time import elapsed_seconds
from orderlens.operators.busy import busy_hours
from orderlens.plans.marts import order_facts_job

# Shortest stretch of time, in tenths of a second, in which trips meet.
SHORTEST_BIN = 36_000


def trips(facts: DataFrame) -> DataFrame:
    """``order_id``, ``courier_id``, ``begin`` and ``end`` of each delivery with a pickup and a positive duration."""
    seconds = (hundredths(F.col("duration")) * 6 / 10).cast("decimal(18,6)")
    return facts.where(F.col("pickup_time").isNotNull() & (F.col("duration") > 0)).select(
        "order_id", "courier_id", F.col("pickup_time").alias("begin"),
        (F.col("pickup_time") + F.make_dt_interval(secs=seconds)).alias("end"), (hundredths(F.col("duration")) * 6).alias("tenths"),
    )


def courier_zone_load(facts: DataFrame) -> DataFrame:
    """Per courier and clock hour, the deliveries under way in it and the most at any instant."""
    return busy_hours(trips(facts), ["courier_id"]).select(
        "courier_id", "hour_start", F.col("in_all").alias("deliveries"), F.col("peak").alias("most_at_once")
    )


def courier_overlapping_trips(facts: DataFrame) -> DataFrame:
    """Each pair of orders that a courier carried at the same time, with the time that they share.

    Two trips overlap if one begins while the other is under way.  So a trip is listed
    in the stretches of time that it touches, and looked up where each trip begins.
    Stretches are longer than the trips in them, with a set for every doubling of
    length: a trip touches two at most, however long it is, and each pair meets once.
    """
    own = trips(facts).where(F.col("courier_id").isNotNull())
    began = elapsed_seconds(F.lit("1970-01-01").cast("timestamp_ntz"), "begin") * 10
    own = own.withColumn("began", began).withColumn("level", F.length(F.bin(F.floor(F.col("tenths") / SHORTEST_BIN))))
    longest = own.agg(F.coalesce(F.max("level"), F.lit(1))).first()[0]

    def bin_of(at: F.Column) -> F.Column:
        return F.floor(at / (F.lit(SHORTEST_BIN) * F.pow(F.lit(2.0), F.col("level")))).cast("long")

    listed = own.select(
        "courier_id", "level", F.explode(F.sequence(bin_of(F.col("began")), bin_of(F.col("began") + F.col("tenths")))).alias("bin"),
        F.col("order_id").alias("first"), F.col("begin").alias("first_begin"), F.col("end").alias("first_end"),
    )
    looked_up = (
        own.drop("level").withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(longest))))
        .select("courier_id", "level", bin_of(F.col("began")).alias("bin"), "order_id", "begin", "end")
    )
    # Of two trips that begin at the same instant, that with the smaller order id counts as the first.
    is_later = (F.col("begin") > F.col("first_begin")) | ((F.col("begin") == F.col("first_begin")) & (F.col("order_id") > F.col("first")))
    return (
        looked_up.join(listed, ["courier_id", "level", "bin"])
        .where(is_later & (F.col("begin") < F.col("first_end")))
        .select(
            "courier_id", F.least("first", "order_id").alias("order_a"), F.greatest("first", "order_id").alias("order_b"),
            F.col("begin").alias("overlap_from"), F.least("first_end", "end").alias("overlap_to"),
        )
    )


# --------------------------------------------------------------------------- jobs over the raw tables


def courier_zone_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deliveries each courier has under way per clock hour, to plan their zones."""
    return courier_zone_load(order_facts_job(spark, data_dir))


def courier_overlapping_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that a courier carried together, to study combined trips and spot wrong reports."""
    return courier_overlapping_trips(order_facts_job(spark, data_dir))


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests

_TRIPS_CTE = """
s AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY order_id
    ORDER BY reported_at DESC NULLS LAST, pickup_time DESC NULLS LAST, cancellation DESC NULLS LAST,
             distance DESC NULLS LAST, duration DESC NULLS LAST, courier_id DESC NULLS LAST) AS rn
  FROM delivery_reports WHERE order_id IS NOT NULL
),
c AS (
  SELECT order_id, courier_id, TRY_CAST(pickup_time AS TIMESTAMP) AS b,
         TRY_CAST(trim(regexp_replace(duration, '[a-z]+', '')) AS DECIMAL(12, 2)) AS minutes
  FROM s WHERE rn = 1 AND duration <> 'null'
),
t AS (SELECT order_id, courier_id, b, b + to_microseconds(CAST(minutes * 60000000 AS BIGINT)) AS e FROM c WHERE b IS NOT NULL AND minutes > 0)"""

COURIER_OVERLAPPING_TRIPS_SQL = f"""
WITH {_TRIPS_CTE}
SELECT x.courier_id, x.order_id AS order_a, y.order_id AS order_b, greatest(x.b, y.b) AS overlap_from, least(x.e, y.e) AS overlap_to
FROM t x JOIN t y ON x.courier_id = y.courier_id AND x.order_id < y.order_id AND x.b < y.e AND y.b < x.e
"""

COURIER_ZONE_LOAD_SQL = f"""
WITH {_TRIPS_CTE},
h AS (SELECT t.*, unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM t),
p AS (  -- trips under way at the instant at which each one begins, or at the start of the hour
  SELECT x.courier_id, x.hour_start, x.order_id, COUNT(*) AS n
  FROM h x JOIN h y ON x.courier_id IS NOT DISTINCT FROM y.courier_id AND x.hour_start = y.hour_start
   AND y.b <= greatest(x.b, x.hour_start) AND y.e > greatest(x.b, x.hour_start)
  GROUP BY ALL
)
SELECT courier_id, hour_start, COUNT(*) AS deliveries, MAX(n) AS most_at_once FROM p GROUP BY courier_id, hour_start
"""
