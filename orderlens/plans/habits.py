"""Habits of customers: how soon they order again, what they buy one after another, and hours that stand out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.time import elapsed_seconds, hour_start
from orderlens.operators.timeline import with_previous
from orderlens.plans.marts import clean_purchases_job, order_facts_job
from orderlens.session import fresh_path

DAY_SECONDS = 86_400
# Share of all customers that follow a sequence worth telling, in percent.
FOLLOWED_PERCENT = 30
# Distances from the usual number of orders, in usual distances, from which on an hour stands out.
UNUSUAL = 5
# Purchases that are laid out by visit and dish at a time.
PURCHASES_AT_ONCE = 100_000


def reorder_survival(facts: DataFrame) -> DataFrame:
    """For each number of days, the chance that a customer has ordered again by then.

    Every order starts a wait for the next one.  Customers who have not ordered again are
    still waiting: they count on each day up to the latest order of all, and no longer
    (Kaplan and Meier's estimate).  ``waiting`` and ``reordered`` are the waits that
    reach a day and those that end on it.
    """
    orders = facts.where(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull()).select(
        "order_id", "customer_id", "order_time"
    )
    latest = F.lit(orders.agg(F.max("order_time")).first()[0]).cast("timestamp_ntz")

    def days(start: str, end: F.Column | str, ended: int) -> list[F.Column]:
        return [F.floor(elapsed_seconds(start, end) / DAY_SECONDS).cast("long").alias("day"), F.lit(ended).alias("ended")]

    waits = with_previous(orders, "customer_id", "order_time", ["order_id"]).where(F.col("prev_time").isNotNull())
    open_ = orders.groupBy("customer_id").agg(F.max("order_time").alias("last"))
    lengths = waits.select(*days("prev_time", "order_time", 1)).unionAll(open_.select(*days("last", latest, 0)))
    counts = lengths.groupBy("day").agg(F.count(F.lit(1)).alias("waits"), F.sum("ended").alias("reordered"))
    every = counts.agg(F.max("day").alias("most")).where("most IS NOT NULL").select(F.explode(F.sequence(F.lit(0).cast("long"), "most")).alias("day"))
    # One row a day from here on, so the windows are short however many orders there are.
    from_here = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    table = every.join(counts, "day", "left").fillna(0, ["waits", "reordered"]).withColumn("waiting", F.sum("waits").over(from_here))
    return table.select(
        "day", "waiting", "reordered", (1 - F.product(1 - F.col("reordered") / F.col("waiting")).over(so_far)).alias("chance")
    )


def volume_anomalies(facts: DataFrame, unusual: float = UNUSUAL) -> DataFrame:
    """Clock hours with far more or fewer orders than that hour of the week usually has.

    Usual is the median, and the usual distance from it is a median too, so that the odd
    hours themselves hardly count.  Hours without orders take part.
    """
    placed = facts.where(F.col("order_time").isNotNull()).groupBy(hour_start("order_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    span = placed.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).where("first IS NOT NULL")
    nth = F.explode(F.sequence(F.lit(0), F.floor(elapsed_seconds("first", "last") / 3600).cast("int")))
    every = span.withColumn("nth", nth).select((F.col("first") + F.make_dt_interval(hours=F.col("nth"))).alias("hour_start"))
    week = ["weekday", "hour"]
    hours = every.join(placed, "hour_start", "left").fillna(0, ["orders"]).withColumns(
        {"weekday": F.dayofweek("hour_start"), "hour": F.hour("hour_start")}
    )
    usual = hours.join(hours.groupBy(*week).agg(F.median("orders").alias("usual_orders")), week)
    distance = F.abs(F.col("orders") - F.col("usual_orders"))
    spread = usual.groupBy(*week).agg(F.greatest(F.median(distance), F.lit(1.0)).alias("spread"))
    return usual.join(spread, week).where(distance > unusual * F.col("spread")).select("hour_start", "orders", "usual_orders", "spread")


def dish_sequences(purchases: DataFrame, percent: float = FOLLOWED_PERCENT) -> DataFrame:
    """Lists of dishes that at least ``percent`` of all customers bought one after another, on different days.

    Sequences grow by a dish at a time.  All parts of one that enough customers follow are
    followed by as many, so only pairs that overlap in all but a dish are joined and counted.
    Each customer is one row that holds all purchases, and is read once for each length: what is
    shuffled then are counts.  How many sequences there are depends on habits, not on customers.
    """
    spark = purchases.sparkSession
    dated = purchases.where(F.col("order_date").isNotNull())
    customers = dated.select("customer_id").distinct().count()
    buyers = dated.groupBy(F.col("product_name").alias("dish")).agg(F.count_distinct("customer_id").alias("customers"))
    usual = buyers.where(F.col("dish").isNotNull() & (F.col("customers") * 100 >= customers * F.lit(percent))).select("dish")
    menu = sorted(r.dish for r in usual.collect())
    numbers = spark.createDataFrame([(dish, n) for n, dish in enumerate(menu)], "product_name string, number int")
    code = F.unix_date("order_date").cast("long") * len(menu) + F.col("number")
    path = fresh_path(spark, "scratch", "bought")
    dated.where(F.col("customer_id").isNotNull()).join(F.broadcast(numbers), "product_name").groupBy("customer_id").agg(
        F.sort_array(F.collect_set(code)).alias("bought")
    ).select("bought").write.parquet(path)
    bought = spark.read.schema("bought array<bigint>").parquet(path)

    found: list[tuple[list[str], int]] = []
    longer = [(a, b) for a in range(len(menu)) for b in range(len(menu))]
    while longer:
        counted = [(longer[r.nth], r.customers) for r in followers(bought, longer, len(menu)).orderBy("nth").collect()]
        often = [dishes for dishes, n in counted if n * 100 >= customers * percent]
        found += [([menu[d] for d in dishes], n) for dishes, n in counted if n * 100 >= customers * percent]
        ends: dict[tuple[int, ...], list[int]] = {}
        for dishes in often:
            ends.setdefault(dishes[:-1], []).append(dishes[-1])
        longer = [(*dishes, last) for dishes in often for last in ends.get(dishes[1:], ())]
    return spark.createDataFrame(found, "dishes array<string>, customers bigint")


def followers(bought: DataFrame, sequences: list[tuple[int, ...]], menu: int) -> DataFrame:
    """``nth`` and ``customers``: how many rows of ``bought`` follow each of ``sequences``, which are in ascending order.

    ``bought`` has an ascending array of day * ``menu`` + dish for each customer.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sequences), np.int64)
        for batch in batches:
            column = batch.column(0)
            codes, edges = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
            cuts = np.unique(np.append(np.searchsorted(edges, np.arange(0, len(codes), PURCHASES_AT_ONCE)), len(edges) - 1))
            for low, high in zip(cuts, cuts[1:]):
                part = codes[edges[low] : edges[high]]
                starts, after = next_visits(part, edges[low:high] - edges[low], menu)
                # Of a customer's ways to follow a sequence the one that ends first counts: whatever can come later comes after it too.
                reached, last = [starts], ()
                for n, dishes in enumerate(sequences):
                    same = next(i for i in range(len(dishes)) if dishes[: i + 1] != last[: i + 1])
                    del reached[same + 1 :]
                    for dish in dishes[same:]:
                        reached.append(after[dish][reached[-1]])
                    counts[n] += np.count_nonzero(reached[-1] < after.shape[1] - 1)
                    last = dishes
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sequences))), pa.array(counts)], ["nth", "customers"])

    return bought.mapInArrow(count, "nth bigint, customers bigint").groupBy("nth").agg(F.sum("customers").alias("customers"))


def next_visits(codes: np.ndarray, firsts: np.ndarray, menu: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each customer starts, and for each dish and visit the customer's next visit with that dish.

    Visits are numbered through all customers, each of whom has an empty one to start from.
    The number behind the last visit stands for none.
    """
    days, dishes = np.divmod(codes, menu)
    new_customer = np.zeros(len(codes), bool)
    new_customer[firsts] = True
    new_visit = new_customer.copy()
    new_visit[1:] |= days[1:] != days[:-1]
    visit = np.cumsum(new_visit) + np.cumsum(new_customer) - 1
    starts = visit[firsts] - 1
    none = int(visit[-1]) + 1
    after = np.full((menu, none + 1), none, np.int32)
    after[dishes, visit - 1] = visit
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]
    ends = np.repeat(np.append(starts[1:], none), np.diff(np.append(starts, none)))
    after[:, :none][after[:, :none] >= ends] = none
    return starts, after


# --------------------------------------------------------------------------- jobs over the raw tables


def reorder_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a delivery customer has ordered again within n days."""
    return reorder_survival(order_facts_job(spark, data_dir))


def volume_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which unusually many or few delivery orders were placed."""
    return volume_anomalies(order_facts_job(spark, data_dir))


def dish_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes that restaurant customers often buy one after another, for timing offers."""
    return dish_sequences(clean_purchases_job(spark, data_dir))


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests

REORDER_SURVIVAL_SQL = """
WITH o AS (
  SELECT order_id, MIN(customer_id) AS c, MIN(order_time) AS t FROM order_lines WHERE order_id IS NOT NULL
  GROUP BY order_id HAVING MIN(customer_id) IS NOT NULL AND MIN(order_time) IS NOT NULL
),
n AS (SELECT t, LEAD(t) OVER (PARTITION BY c ORDER BY t) AS next FROM o),
w AS (SELECT CAST(floor((epoch(COALESCE(next, (SELECT MAX(t) FROM o))) - epoch(t)) / 86400) AS BIGINT) AS len, next IS NOT NULL AS ended FROM n),
d AS (SELECT unnest(range(0, (SELECT MAX(len) + 1 FROM w))) AS day),
k AS (
  SELECT day, (SELECT COUNT(*) FROM w WHERE len >= day) AS waiting, (SELECT COUNT(*) FROM w WHERE len = day AND ended) AS reordered FROM d
)
SELECT day, waiting, reordered, 1 - product(1 - reordered / waiting) OVER (ORDER BY day) AS chance FROM k
"""

VOLUME_ANOMALIES_SQL = """
WITH o AS (SELECT date_trunc('hour', MIN(order_time)) AS h FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING MIN(order_time) IS NOT NULL),
g AS (SELECT unnest(generate_series((SELECT MIN(h) FROM o), (SELECT MAX(h) FROM o), INTERVAL 1 HOUR)) AS hour_start),
n AS (SELECT hour_start, COUNT(o.h) AS orders FROM g LEFT JOIN o ON o.h = g.hour_start GROUP BY hour_start),
u AS (SELECT *, median(orders) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)) AS usual_orders FROM n),
s AS (SELECT *, greatest(median(abs(orders - usual_orders)) OVER (PARTITION BY dayofweek(hour_start), hour(hour_start)), 1.0) AS spread FROM u)
SELECT hour_start, orders, usual_orders, CAST(spread AS DOUBLE) AS spread FROM s WHERE abs(orders - usual_orders) > 5 * spread
"""
