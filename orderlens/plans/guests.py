"""Restaurant guests over time: how many there were, what joining changes, and what each is worth next."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.tasks import spread, task_count
from orderlens.plans.marts import clean_purchases_job, first_joined, one_spelling
from orderlens.session import work_path
from orderlens.sources.loads import arrival_day, day_states
from orderlens.sources.tables import read_table
from orderlens.sources.versions import merge_into, publish, published, read_keyed, source_key

# Size of a sketch, as a power of two: its answers are off by 0.8 % on average.
SKETCH_BITS = 14
# Days before and after joining that are compared.
COMPARED_DAYS = 90
# Days ahead for which visits and spend are predicted.
NEXT_DAYS = 91

# --------------------------------------------------------------------------- distinct guests of any period


def daily_sketches(purchases: DataFrame) -> DataFrame:
    """One small summary of each day's customers."""
    dated = purchases.where(F.col("order_date").isNotNull())
    return dated.groupBy("order_date").agg(F.hll_sketch_agg(one_spelling(F.col("customer_id")), SKETCH_BITS).alias("guests"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("order_date").agg(F.hll_union_agg("guests").alias("guests"))


def update_sketches(purchases: DataFrame, root: str) -> DataFrame:
    """Add what has arrived since the last time to the summaries at ``root``, and return them all.

    Only purchases of arrival days that are new, or have got more rows, are read in full.
    They go into the summaries of their own order days; a customer who is in a summary
    already changes nothing, so a day can be added again after a stop.  Summaries lie in one
    part for each month of order dates.
    """
    spark = purchases.sparkSession
    ledger = published(spark, f"{root}/ledger")
    done = {} if ledger is None else {r.day: (r.n, r.digest) for r in ledger.collect()}
    now = day_states(purchases, "loaded_at")
    pending = [day for day, state in now.items() if done.get(day) != state]
    if pending:
        news = daily_sketches(purchases.where(arrival_day("loaded_at").isin(pending)))
        month = F.year("order_date") * 12 + F.month("order_date")
        merge_into(news, root, lambda _: month.cast("long"), lambda: 1, merged_sketches)
        states = [(day, *state) for day, state in (done | now).items()]
        publish(spark.createDataFrame(states, "day long, n long, digest long").coalesce(1), f"{root}/ledger")
    return read_sketches(spark, root)


def read_sketches(spark: SparkSession, root: str) -> DataFrame:
    return read_keyed(spark, root, daily_schema(spark))


def daily_schema(spark: SparkSession):
    return spark.createDataFrame([], "order_date date, guests binary").schema


def guests_between(sketches: DataFrame, first: dt.date, last: dt.date) -> int:
    """About how many different customers bought something from ``first`` to ``last``, both included."""
    days = sketches.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("guests"))).first()[0] or 0


def guests_by_period(sketches: DataFrame) -> DataFrame:
    """The answers for all periods of whole months, from the first month to the last."""
    monthly = sketches.groupBy(F.trunc("order_date", "month").alias("last_month")).agg(F.hll_union_agg("guests").alias("guests"))
    span = monthly.agg(F.min("last_month").alias("low"), F.max("last_month").alias("high")).where("low IS NOT NULL")
    months = span.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("last_month"), "low")
    # A month is part of every period that begins in it or before.
    starts = F.explode(F.sequence("low", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("first_month")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.select("last_month", starts).join(monthly, "last_month", "left")
        .withColumn("guests", F.hll_union_agg("guests").over(so_far))
        .select("first_month", "last_month", F.coalesce(F.hll_sketch_estimate("guests"), F.lit(0)).cast("long").alias("guests"))
    )


# --------------------------------------------------------------------------- what joining changes


def daily_spend(purchases: DataFrame) -> DataFrame:
    dated = spread(purchases, "customer_id", "order_date").where(F.col("order_date").isNotNull())
    return dated.groupBy("customer_id", "order_date").agg(F.sum("price").cast("long").alias("spent"))


def usual_changes(days: DataFrame, window: int = COMPARED_DAYS) -> DataFrame:
    """``visits``, ``day``, ``customers`` and ``change``: sums over all customers with so many visits before each day.

    For one customer, visits in the days before a day D and the change in spend around D stay
    the same until a purchase enters or leaves one of the two periods.  So only these steps are
    listed, some for each day of purchase, and added up by visits over time.
    """
    def step(at: int, visits: int, times: int):
        return F.struct(F.date_add("order_date", at).alias("day"), F.lit(visits).alias("visits"), (times * F.col("spent")).alias("change"))

    # The spend of a day counts for D from ``window - 1`` days ahead of it, and against D from the day after.
    # Steps of the same day may come in any order: what is between them is entered and left at once, and adds up to nothing.
    steps = days.select("customer_id", F.inline(F.array(step(1 - window, 0, 1), step(1, 1, -2), step(window + 1, -1, 1))))
    so_far = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select(
        "day", F.col("visits").alias("more"), F.col("change").alias("rise"),
        F.count(F.lit(1)).over(so_far).alias("at"), F.sum("visits").over(so_far).alias("visits"), F.sum("change").over(so_far).alias("change"),
    )

    def state(day, visits, change, customers):
        return F.struct(day.alias("day"), visits.alias("visits"), customers.cast("int").alias("customers"), change.alias("change"))

    # Before their first step all customers have no visits; each is counted there once.
    day, none = F.col("day"), F.lit(0).cast("long")
    start = state(F.lit("0001-01-01").cast("date"), none, none, F.lit(1))
    left = state(day, F.col("visits") - F.col("more"), F.col("rise") - F.col("change"), F.lit(-1))
    moves = F.array(left, state(day, F.col("visits"), F.col("change"), F.lit(1)))
    moves = states.select(F.inline(F.when(F.col("at") == 1, F.array_append(moves, start)).otherwise(moves)))
    summed = moves.groupBy("visits", "day").agg(F.sum("customers").alias("customers"), F.sum("change").alias("change"))
    by_day = Window.partitionBy("visits").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summed.select("visits", "day", F.sum("customers").over(by_day).alias("customers"), F.sum("change").over(by_day).alias("change"))


def membership_effect(purchases: DataFrame, members: DataFrame, window: int = COMPARED_DAYS) -> DataFrame:
    """By month of joining, how members' spend changed, and that of customers alike who never joined.

    ``purchases`` are clean ones.  Alike are customers with as many visits in the days
    before; what spend did anyway, by season or chance, shows in them.  Members whose two
    periods the purchases do not cover, or whom nobody is like, are left out.
    """
    tasks = task_count(purchases)
    days = daily_spend(purchases).repartition(tasks, "customer_id")
    joined = first_joined(members).repartition(tasks, "customer_id")
    span = purchases.agg(F.min("order_date"), F.max("order_date")).first()
    first, last = (F.lit(d).cast("date") for d in span)
    since = F.datediff("order_date", "join_date")
    before, after = since.between(-window, -1), since.between(0, window - 1)
    own = (
        days.join(joined, "customer_id")
        .where((F.date_sub("join_date", window) >= first) & (F.date_add("join_date", window - 1) <= last))
        .groupBy("customer_id", F.col("join_date").alias("day"))
        .agg(F.count_if(before).alias("visits"), F.sum(F.when(after, F.col("spent")).when(before, -F.col("spent")).otherwise(0)).alias("own_change"))
    )
    usual = usual_changes(days.join(joined, "customer_id", "left").where(F.col("join_date").isNull()), window)
    # The last step at or before the day of joining holds on it; there is a row for each number of visits and day, not for each customer.
    asked = own.groupBy("visits", "day").agg(F.count(F.lit(1)).alias("members"), F.sum("own_change").alias("own_change"))
    steps = usual.withColumn("state", F.struct("customers", "change")).select("visits", "day", "state")
    by_day = Window.partitionBy("visits").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    compared = (
        steps.join(asked, ["visits", "day"], "full")
        .withColumn("state", F.last("state", ignorenulls=True).over(by_day))
        .where(F.col("members").isNotNull() & (F.col("state.customers") > 0))
    )
    members, baseline = F.sum("members"), F.col("state.change") / F.col("state.customers")
    return (
        compared.groupBy(F.trunc("day", "month").alias("join_month"))
        .agg(
            members.alias("members"), (F.sum("own_change") / members).alias("mean_change"),
            (F.sum(F.col("members") * baseline) / members).alias("mean_baseline"),
        )
        .withColumn("effect", F.col("mean_change") - F.col("mean_baseline"))
    )


# --------------------------------------------------------------------------- what a customer is worth


def visit_spread(histogram: dict[int, int]) -> float:
    """How evenly customers visit, as the shape of a gamma distribution of their rates; likeliest for ``histogram``.

    ``histogram`` has the number of customers for each number of visits.  A customer's visits
    follow a Poisson distribution around an own rate, so all together are negative binomial.
    """
    customers = sum(histogram.values())
    mean = sum(v * n for v, n in histogram.items()) / customers

    def likelihood(shape: float) -> float:
        return sum(
            n * (math.lgamma(shape + v) - math.lgamma(shape) + shape * math.log(shape / (shape + mean)) + v * math.log(mean / (shape + mean)))
            for v, n in histogram.items()
        )

    low, high = math.log(1e-3), math.log(1e4)
    while high - low > 1e-6:  # the likelihood has one peak
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (a, high) if likelihood(math.exp(a)) < likelihood(math.exp(b)) else (low, b)
    return math.exp(low)


def customer_lifetime_value(purchases: DataFrame, next_days: int = NEXT_DAYS) -> DataFrame:
    """Visits and spend to expect of each customer in the last ``next_days`` days, from the purchases before them.

    Somebody who came often by chance will come less often, and the other way round.  How far
    to trust a customer's own rate is learnt from how all rates spread.
    """
    days = daily_spend(purchases)
    first, last = days.agg(F.min("order_date"), F.max("order_date")).first()
    start = last - dt.timedelta(days=next_days - 1) if last else None
    known = days.where(F.col("order_date") < F.lit(start).cast("date")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("spent").alias("spent")
    )
    histogram = {r.visits: r["count"] for r in known.groupBy("visits").count().collect()}
    if not histogram:
        return known.select("customer_id", F.lit(0.0).alias("expected_visits"), F.lit(0.0).alias("expected_spend"))
    mean = sum(v * n for v, n in histogram.items()) / sum(histogram.values())
    shape = visit_spread(histogram)
    visits = (F.col("visits") + shape) / (1 + shape / mean) * next_days / (start - first).days
    return known.select(
        "customer_id", visits.alias("expected_visits"), (visits * F.col("spent") / F.col("visits")).alias("expected_spend")
    )


# --------------------------------------------------------------------------- jobs over the raw tables


def guest_sketches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a small summary of each day's guests, and answer from them how many there were in any months."""
    root = work_path(spark, "state", f"guest_sketches-{source_key(data_dir)}")
    return guests_by_period(update_sketches(read_table(spark, data_dir, "restaurant_purchases"), root))


def membership_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much joining the loyalty programme changes what customers spend."""
    return membership_effect(clean_purchases_job(spark, data_dir), read_table(spark, data_dir, "loyalty_members"))


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and spend to expect of each restaurant customer in a quarter, to show who is worth most."""
    return customer_lifetime_value(clean_purchases_job(spark, data_dir))


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests

MEMBERSHIP_EFFECT_SQL = """
WITH p AS (
  SELECT translate(trim(r.customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c, r.order_date AS d, SUM(m.price) AS s
  FROM restaurant_purchases r JOIN menu_products m ON r.product_id = m.product_id WHERE r.order_date IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS c, MIN(join_date) AS day
  FROM loyalty_members WHERE join_date IS NOT NULL GROUP BY 1
),
k AS (SELECT c, j.day FROM (SELECT DISTINCT c FROM p) x LEFT JOIN j USING (c)),
q AS (  -- each member on the day of joining, and all others on each of these days
  SELECT c, day, TRUE AS member FROM k WHERE day IS NOT NULL
  UNION ALL SELECT k.c, d.day, FALSE FROM k CROSS JOIN (SELECT DISTINCT day FROM k WHERE day IS NOT NULL) d WHERE k.day IS NULL
),
v AS (
  SELECT q.c, q.day, q.member, COUNT(p.d) FILTER (WHERE p.d < q.day) AS visits,
         COALESCE(SUM(CASE WHEN p.d >= q.day THEN s ELSE -s END), 0) AS change
  FROM q LEFT JOIN p ON p.c = q.c AND p.d BETWEEN q.day - 90 AND q.day + 89
  WHERE q.day - 90 >= (SELECT MIN(d) FROM p) AND q.day + 89 <= (SELECT MAX(d) FROM p) GROUP BY ALL
),
b AS (SELECT day, visits, AVG(change) AS baseline FROM v WHERE NOT member GROUP BY ALL)
SELECT CAST(date_trunc('month', v.day) AS DATE) AS join_month, COUNT(*) AS members, AVG(change) AS mean_change,
       AVG(baseline) AS mean_baseline, AVG(change) - AVG(baseline) AS effect
FROM v JOIN b ON b.day = v.day AND b.visits = v.visits WHERE v.member GROUP BY 1
"""
