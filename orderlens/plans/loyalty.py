"""Customer and loyalty analytics over restaurant purchases.

A purchase row is one unit sold; identical rows are separate units.  Purchases
match the menu on ``product_id`` (NULL or unknown ids drop out) and members on
the exact ``customer_id`` text.

Scale notes.  One walk-in account may hold a large share of all purchases.
Questions that only need totals first count units per (customer, date,
product): a map-side partial aggregate that collapses the hot account before
any shuffle, after which joins and sums handle a few hundred rows per
customer.  Ranks ("first date after joining", "rank among member purchases")
are computed from per-day totals instead of a window over all of a customer's
rows, so no customer's purchases are gathered into one task.  The menu is a
small fixed dimension; Spark broadcasts it because its size is known from the
file statistics, and falls back to a shuffle join if it ever grows past the
broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import null_safe_join, salted_join
from orderlens.operators.tasks import spread
from orderlens.session import checkpoint_root
from orderlens.sources.tables import read_table
from orderlens.sources.versions import snapshot

# Tasks that the purchases of one busy customer spread over when they meet the member rows, and what tells them apart.
MEMBER_JOIN_SALTS = 8
SALTED_BY = ("order_date", "product_id")

# Points rules of the programme.
BONUS_DISH = "nigiri set"
POINT_RATE = 10
BONUS_MULTIPLIER = 2
PROMO_CUTOFF = dt.date(2021, 2, 1)
PROMO_DAYS = 7
RFM_AS_OF = dt.date(2021, 7, 1)


# --------------------------------------------------------------------------- building blocks


def matched_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases with the menu name and price of their product; unmatched rows drop out."""
    return purchases.join(products.select("product_id", "product_name", "price"), "product_id")


def member_rows(members: DataFrame) -> DataFrame:
    """Membership rows with a join date (repeats kept: each gives its own ledger copy)."""
    return members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")


def membership_flag() -> F.Column:
    """'Y' when the purchase came on or after joining, else 'N' (also for a NULL date)."""
    return F.when(F.col("join_date") <= F.col("order_date"), F.lit("Y")).otherwise(F.lit("N"))


def unit_counts(purchases: DataFrame) -> DataFrame:
    """Units per (customer_id, order_date, product_id): the pre-aggregate for totals."""
    dealt = spread(purchases, "customer_id", "order_date")
    return dealt.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("units"))


def _units(df: DataFrame) -> F.Column:
    return F.col("units") if "units" in df.columns else F.lit(1)


def points_rate(bonus_products=(BONUS_DISH,), rate: int = POINT_RATE, multiplier: int = BONUS_MULTIPLIER) -> F.Column:
    """Points per unit of price: ``rate``, times ``multiplier`` for a bonus product."""
    return F.when(F.col("product_name").isin(*bonus_products), F.lit(rate * multiplier)).otherwise(F.lit(rate))


def member_ledger(purchases: DataFrame, products: DataFrame, members: DataFrame,
                  salts: int = MEMBER_JOIN_SALTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each matched purchase paired with every member row of its customer that has a join date.

    Customers who never joined are dropped; a customer with two member rows gets
    two copies of each purchase.  ``salts`` is the number of tasks that a busy
    customer spreads over; raise it with the number of executors.  Columns of the
    purchases named in ``keep`` stay.
    """
    return salted_join(
        matched_purchases(purchases, products), member_rows(members), ["customer_id"], "inner", salts, SALTED_BY
    ).select("customer_id", "order_date", "product_name", "price", "join_date", membership_flag().alias("membership"), *keep)


def counted_member_ledger(purchases: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`member_ledger` with identical purchases folded into a ``units`` column."""
    return (
        matched_purchases(unit_counts(purchases), products)
        .join(member_rows(members), "customer_id")
        .select(
            "customer_id", "order_date", "product_name", "price", "join_date", "units",
            membership_flag().alias("membership"),
        )
    )


# --------------------------------------------------------------------------- customer questions


def customer_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Total price of all matched units per customer."""
    return (
        matched_purchases(purchases, products)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("long").alias("total_spent"))
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer (0 if all dates are NULL)."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visiting_days"))


def first_purchase(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """The first product per customer: earliest date (NULL last), then lowest product_id.

    A ``min`` over a struct is an ordinary aggregate, so the hot account is
    reduced map-side instead of being sorted in one window partition.
    """
    first = F.min(
        F.struct(F.col("order_date").isNull(), F.col("order_date"), F.col("product_id"), F.col("product_name"))
    ).alias("first")
    return (
        matched_purchases(purchases.select("customer_id", "order_date", "product_id"), products)
        .groupBy("customer_id")
        .agg(first)
        .select("customer_id", F.col("first.product_name").alias("product_name"), F.lit(1).cast("long").alias("item_order"))
    )


def product_units(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units per menu product name (ids sharing a name merge)."""
    return (
        matched_purchases(purchases.select("product_id"), products)
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("total_purchases"))
    )


def top_product(purchases: DataFrame, products: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` best-selling product names; ties go to the name first by code points."""
    return product_units(purchases, products).orderBy(F.desc("total_purchases"), F.asc("product_name")).limit(k)


def favorite_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's most bought product names, every tie kept.

    The window runs over per-(customer, name) counts, at most one row per menu
    name for each customer, however many units the customer bought.
    """
    counts = (
        matched_purchases(purchases.select("customer_id", "product_id"), products)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("total_purchases"))
    )
    best = F.max("total_purchases").over(Window.partitionBy("customer_id"))
    return (
        counts.withColumn("best", best)
        .where(F.col("total_purchases") == F.col("best"))
        .select("customer_id", "product_name", "total_purchases")
    )


# --------------------------------------------------------------------------- member questions


def first_after_joining(ledger: DataFrame) -> DataFrame:
    """Every 'Y' ledger row on its customer's earliest 'Y' date (repeats and copies kept)."""
    members_rows = ledger.where(F.col("membership") == "Y")
    first_day = members_rows.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return members_rows.join(first_day, ["customer_id", "order_date"]).select(
        "customer_id", "product_name", "join_date", F.lit(1).cast("long").alias("item_rank")
    )


def last_before_joining(ledger: DataFrame) -> DataFrame:
    """Every 'N' ledger row on its customer's latest 'N' date; NULL dates rank first."""
    before = ledger.where(F.col("membership") == "N")
    # NULL sorts first in a descending order: prefer it when present.
    target = (
        before.groupBy("customer_id")
        .agg(F.max(F.struct(F.col("order_date").isNull().alias("is_null"), F.col("order_date"))).alias("t"))
        .select("customer_id", F.col("t.order_date").alias("order_date"))
    )
    return null_safe_join(before, target, ["customer_id", "order_date"]).select(
        "customer_id", "product_name", "join_date", F.lit(1).cast("long").alias("item_rank")
    )


def pre_membership_totals(ledger: DataFrame) -> DataFrame:
    """Units and spend of each member's 'N' rows; members without any are absent."""
    u = _units(ledger)
    return (
        ledger.where(F.col("membership") == "N")
        .groupBy("customer_id")
        .agg(F.sum(u).cast("long").alias("total_item"), F.sum(u * F.col("price")).cast("long").alias("total_spent"))
    )


def loyalty_points(ledger: DataFrame, bonus_products=(BONUS_DISH,), rate: int = POINT_RATE,
                   multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points per customer over every ledger row, before or after joining."""
    earned = _units(ledger) * F.col("price") * points_rate(bonus_products, rate, multiplier)
    return ledger.groupBy("customer_id").agg(F.sum(earned).cast("long").alias("total_points"))


def promo_points(ledger: DataFrame, bonus_products=(BONUS_DISH,), before: dt.date = PROMO_CUTOFF,
                 promo_days: int = PROMO_DAYS, rate: int = POINT_RATE, multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points up to ``before`` (exclusive); the first ``promo_days`` from joining earn double.

    Doublings do not stack: a bonus dish bought in the promotion week earns
    ``rate * multiplier`` once.  Sorted by points, descending.
    """
    in_promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    doubled = F.col("product_name").isin(*bonus_products) | in_promo
    per_unit = F.when(doubled, F.lit(rate * multiplier)).otherwise(F.lit(rate))
    return (
        ledger.where(F.col("order_date") < F.lit(before))
        .groupBy("customer_id")
        .agg(F.sum(_units(ledger) * F.col("price") * per_unit).cast("long").alias("points"))
        .orderBy(F.desc("points"), F.asc("customer_id"))
    )


def ranked_ledger(purchases: DataFrame, products: DataFrame, members: DataFrame,
                  salts: int = MEMBER_JOIN_SALTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every matched purchase of every customer, with membership and a rank among member purchases.

    Each purchase is paired with every member row of its customer (no row:
    NULL join date).  A 'Y' row's rank is 1 plus the number of the customer's
    'Y' rows on earlier dates (ties share a rank and leave gaps); 'N' rows get
    NULL.  The rank is computed from per-day 'Y' counts, then joined back.
    """
    all_members = members.select("customer_id", "join_date")
    ledger = salted_join(
        matched_purchases(purchases, products), all_members, ["customer_id"], "left", salts, SALTED_BY
    ).select("customer_id", "order_date", "product_name", "price", "join_date", membership_flag().alias("membership"), *keep)
    daily = (
        counted_member_ledger(purchases, products, members)
        .where(F.col("membership") == "Y")
        .groupBy("customer_id", "order_date")
        .agg(F.sum("units").alias("units"))
    )
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    ranks = daily.select(
        "customer_id", "order_date", (F.lit(1) + F.coalesce(F.sum("units").over(earlier), F.lit(0))).cast("long").alias("rank")
    )
    return ledger.join(ranks, ["customer_id", "order_date"], "left").select(
        "customer_id", "order_date", "product_name", "price", "join_date", "membership",
        F.when(F.col("membership") == "Y", F.col("rank")).alias("ranking"),
    )


def loyalty_points_all(purchases: DataFrame, products: DataFrame, members: DataFrame,
                       bonus_products=(BONUS_DISH,), rate: int = POINT_RATE,
                       multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points for every customer over the rows of :func:`ranked_ledger` (copies per member row)."""
    rows = matched_purchases(unit_counts(purchases), products).join(
        members.select("customer_id", "join_date"), "customer_id", "left"
    )
    return loyalty_points(rows, bonus_products, rate, multiplier)


def menu_price_history(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per dish name and price, with the ids that carried that price.

    Re-priced dishes keep their name under a new id, so a name can appear at
    several prices; purchases of unknown ids are left out.
    """
    return (
        matched_purchases(purchases.select("product_id", "order_date"), products)
        .groupBy("product_name", "price")
        .agg(
            F.array_sort(F.collect_set("product_id")).alias("product_ids"),
            F.count(F.lit(1)).alias("units"),
            (F.count(F.lit(1)) * F.col("price")).cast("long").alias("revenue"),
            F.min("order_date").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )


# --------------------------------------------------------------------------- membership data


def member_dedup(members: DataFrame) -> DataFrame:
    """One row per member: earliest join date, raw row count and distinct dates."""
    return (
        members.groupBy("customer_id")
        .agg(
            F.min("join_date").alias("join_date"),
            F.count(F.lit(1)).alias("member_rows"),
            F.count_distinct("join_date").alias("distinct_dates"),
        )
        .where(F.col("join_date").isNotNull())
    )


def customer_profile(purchases: DataFrame, products: DataFrame, members: DataFrame,
                     bonus_products=(BONUS_DISH,), rate: int = POINT_RATE,
                     multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """One row per purchasing customer: units, spend, visit days, membership and points.

    Purchases are summed by customer and day first, so that days need no distinct count.
    """
    price = F.col("price").cast("long")
    days = (
        spread(purchases, "customer_id", "order_date")
        .join(products.select("product_id", "product_name", "price"), "product_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count("price").alias("matched_units"),
            F.sum(price).alias("spent"),
            F.sum(price * points_rate(bonus_products, rate, multiplier)).alias("points"),
        )
    )
    stats = days.groupBy("customer_id").agg(
        F.sum("units").alias("units"),
        F.sum("matched_units").alias("matched_units"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("long").alias("total_spent"),
        F.count("order_date").alias("visiting_days"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
    )
    joined = member_dedup(members).select("customer_id", "join_date")
    return stats.join(joined, "customer_id", "left").select(
        "customer_id", "units", "matched_units", "total_spent", "visiting_days",
        F.col("join_date").isNotNull().alias("is_member"), "join_date", "points",
    )


def member_cohort_spend(purchases: DataFrame, products: DataFrame, members: DataFrame) -> DataFrame:
    """Per month of joining: members joined, spend before and spend after joining."""
    joined = member_dedup(members).select("customer_id", "join_date", F.trunc("join_date", "month").alias("join_month"))
    cohorts = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("members"))
    spent = F.col("units") * F.col("price")
    spend = (
        matched_purchases(unit_counts(purchases.where(F.col("order_date").isNotNull())), products)
        .join(joined, "customer_id")
        .groupBy("join_month")
        .agg(
            F.sum(F.when(F.col("order_date") < F.col("join_date"), spent).otherwise(0)).alias("spend_before"),
            F.sum(F.when(F.col("order_date") >= F.col("join_date"), spent).otherwise(0)).alias("spend_after"),
        )
    )
    return cohorts.join(spend, "join_month", "left").select(
        "join_month", "members",
        F.coalesce("spend_before", F.lit(0)).cast("long").alias("spend_before"),
        F.coalesce("spend_after", F.lit(0)).cast("long").alias("spend_after"),
    )


def rfm_scores(purchases: DataFrame, products: DataFrame, as_of: dt.date = RFM_AS_OF, buckets: int = 5) -> DataFrame:
    """Recency, frequency and spend per customer, each scored 1..``buckets`` by rank.

    A value's score is 1 + floor(buckets * (r - 1) / n), r being 1 plus the
    number of customers strictly worse (more days since the last visit, fewer
    visit days, less spend) and n the number of customers; ties share a score.

    Scores rise with the value, so it is enough to know from which value on each
    score is given.  These few bounds come from a histogram of the values, ranked
    slice by slice; no customer is joined or sorted.
    """
    checkpoint_root(purchases.sparkSession)
    per = (
        matched_purchases(spread(purchases, "customer_id", "order_date").where(F.col("order_date").isNotNull()), products)
        .groupBy("customer_id", "order_date").agg(F.sum("price").alias("spent"))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("spent").cast("long").alias("monetary"),
        )
        .checkpoint()
    )
    measures = {"r_score": -F.col("recency_days").cast("long"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    bounds = score_bounds(per, measures, buckets)
    scores = {
        name: F.lit(1) + sum((F.when(value >= bound, 1).otherwise(0) * F.lit(step) for bound, step in bounds[name]), F.lit(0))
        for name, value in measures.items()
    }
    return per.select("*", *[score.cast("int").alias(name) for name, score in scores.items()])


# Values that are ranked together in one task.
RANK_SLICE = 10_000


def score_bounds(rows: DataFrame, measures: dict[str, F.Column], buckets: int) -> dict[str, list[tuple[int, int]]]:
    """For each measure the values from which on the score by rank is higher, and by how much."""
    stacked = rows.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), v.alias("value")) for name, v in measures.items()]))
    )
    counts = stacked.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("slice", F.floor(F.col("value") / RANK_SLICE))
    whole = Window.partitionBy("measure")
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.groupBy("measure", "slice").agg(F.sum("n").alias("n")).select(
        "measure", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total")
    )
    lower = Window.partitionBy("measure", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    worse = F.col("before") + F.coalesce(F.sum("n").over(lower), F.lit(0))
    firsts = (
        counts.join(slices, ["measure", "slice"])
        .select("measure", "value", F.floor(F.lit(buckets) * worse / F.col("total")).alias("score"))
        .groupBy("measure", "score")
        .agg(F.min("value").alias("value"))
        .orderBy("measure", "score")
        .collect()
    )
    bounds: dict[str, list[tuple[int, int]]] = {name: [] for name in measures}
    reached = dict.fromkeys(measures, 0)
    for r in firsts:
        if r.score > reached[r.measure]:
            bounds[r.measure].append((r.value, r.score - reached[r.measure]))
            reached[r.measure] = r.score
    return bounds


# --------------------------------------------------------------------------- jobs over the raw tables


def restaurant_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(purchases, products, members) read with their declared schemas."""
    return (
        read_table(spark, data_dir, "restaurant_purchases"),
        read_table(spark, data_dir, "menu_products"),
        read_table(spark, data_dir, "loyalty_members"),
    )


def customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price of all matched units per customer. Reads the raw tables under ``data_dir``."""
    p, m, _ = restaurant_tables(spark, data_dir)
    return customer_spend(p, m)


def visit_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL purchase dates per customer (0 if all dates are NULL).

    Reads the raw tables under ``data_dir``.
    """
    return visit_days(read_table(spark, data_dir, "restaurant_purchases"))


def first_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first product per customer: earliest date (NULL last), then lowest product_id.

    Reads the raw tables under ``data_dir``.
    """
    p, m, _ = restaurant_tables(spark, data_dir)
    return first_purchase(p, m)


def top_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` best-selling product names; ties go to the name first by code points.

    Reads the raw tables under ``data_dir``.
    """
    p, m, _ = restaurant_tables(spark, data_dir)
    return top_product(p, m)


def favorite_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most bought product names, every tie kept. Reads the raw tables under ``data_dir``."""
    p, m, _ = restaurant_tables(spark, data_dir)
    return favorite_products(p, m)


def ledger_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member ledger of ``data_dir``, written once for all member questions until the raw files change."""
    tables = ["restaurant_purchases", "menu_products", "loyalty_members"]
    return snapshot(
        spark, "member_ledger", data_dir, tables, lambda: member_ledger(*restaurant_tables(spark, data_dir))
    )


def member_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase of a member with its price and whether it came on or after joining, as a snapshot."""
    return ledger_snapshot(spark, data_dir)


def first_after_joining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each member bought on the first day of purchase since joining. Reads the ledger snapshot."""
    return first_after_joining(ledger_snapshot(spark, data_dir))


def last_before_joining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each member bought on the last day of purchase before joining. Reads the ledger snapshot."""
    return last_before_joining(ledger_snapshot(spark, data_dir))


def pre_membership_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and spend of each member before joining. Reads the ledger snapshot."""
    return pre_membership_totals(ledger_snapshot(spark, data_dir))


def loyalty_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each member over all purchases, before or after joining. Reads the ledger snapshot."""
    return loyalty_points(ledger_snapshot(spark, data_dir))


def promo_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each member up to the cut-off, the first days from joining counting double. Reads the ledger snapshot."""
    return promo_points(ledger_snapshot(spark, data_dir))


def ranked_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched purchase of every customer, with membership and a rank among member purchases.

    Reads the raw tables under ``data_dir``.
    """
    return ranked_ledger(*restaurant_tables(spark, data_dir))


def loyalty_points_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for every customer over the rows of :func:`ranked_ledger` (copies per member row).

    Reads the raw tables under ``data_dir``.
    """
    return loyalty_points_all(*restaurant_tables(spark, data_dir))


def member_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member: earliest join date, raw row count and distinct dates.

    Reads the raw tables under ``data_dir``.
    """
    return member_dedup(read_table(spark, data_dir, "loyalty_members"))


def customer_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchasing customer: units, spend, visit days, membership and points.

    Reads the raw tables under ``data_dir``.
    """
    return customer_profile(*restaurant_tables(spark, data_dir))


def member_cohort_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of joining: members joined, spend before and spend after joining.

    Reads the raw tables under ``data_dir``.
    """
    return member_cohort_spend(*restaurant_tables(spark, data_dir))


def menu_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per dish name and price, with the ids that carried that price.

    Reads the raw tables under ``data_dir``.
    """
    p, m, _ = restaurant_tables(spark, data_dir)
    return menu_price_history(p, m)


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer, each scored 1..``buckets`` by rank.

    Reads the raw tables under ``data_dir``.
    """
    p, m, _ = restaurant_tables(spark, data_dir)
    return rfm_scores(p, m)


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests
# Each statement states the answer of the job of the same name over views named
# after the raw tables.  Tests run both and compare the results as multisets.

_LEDGER_SQL = """
ledger AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, l.join_date,
         CASE WHEN l.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS membership
  FROM restaurant_purchases p
  JOIN menu_products m ON p.product_id = m.product_id
  JOIN loyalty_members l ON l.customer_id = p.customer_id AND l.join_date IS NOT NULL
)"""

CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS BIGINT) AS total_spent
FROM restaurant_purchases p JOIN menu_products m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visiting_days
FROM restaurant_purchases GROUP BY customer_id
"""

FIRST_PURCHASE_SQL = """
SELECT customer_id, product_name, CAST(1 AS BIGINT) AS item_order FROM (
  SELECT p.customer_id, m.product_name,
         ROW_NUMBER() OVER (PARTITION BY p.customer_id ORDER BY p.order_date ASC NULLS LAST, p.product_id ASC) AS rn
  FROM restaurant_purchases p JOIN menu_products m ON p.product_id = m.product_id
) t WHERE rn = 1
"""

TOP_PRODUCT_SQL = """
SELECT m.product_name, COUNT(*) AS total_purchases
FROM restaurant_purchases p JOIN menu_products m ON p.product_id = m.product_id
GROUP BY m.product_name ORDER BY total_purchases DESC, m.product_name ASC LIMIT 1
"""

FAVORITE_PRODUCTS_SQL = """
WITH c AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS total_purchases
  FROM restaurant_purchases p JOIN menu_products m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name
)
SELECT customer_id, product_name, total_purchases FROM (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY total_purchases DESC) AS rk FROM c
) t WHERE rk = 1
"""

MEMBER_LEDGER_SQL = "WITH" + _LEDGER_SQL + "\nSELECT * FROM ledger"

FIRST_AFTER_JOINING_SQL = "WITH" + _LEDGER_SQL + """
SELECT customer_id, product_name, join_date, CAST(rk AS BIGINT) AS item_rank FROM (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS rk FROM ledger WHERE membership = 'Y'
) t WHERE rk = 1
"""

LAST_BEFORE_JOINING_SQL = "WITH" + _LEDGER_SQL + """
SELECT customer_id, product_name, join_date, CAST(rk AS BIGINT) AS item_rank FROM (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS FIRST) AS rk
  FROM ledger WHERE membership = 'N'
) t WHERE rk = 1
"""

PRE_MEMBERSHIP_TOTALS_SQL = "WITH" + _LEDGER_SQL + """
SELECT customer_id, COUNT(*) AS total_item, CAST(SUM(price) AS BIGINT) AS total_spent
FROM ledger WHERE membership = 'N' GROUP BY customer_id
"""

LOYALTY_POINTS_SQL = "WITH" + _LEDGER_SQL + """
SELECT customer_id,
       CAST(SUM(price * CASE WHEN product_name = 'nigiri set' THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM ledger GROUP BY customer_id
"""

PROMO_POINTS_SQL = "WITH" + _LEDGER_SQL + """
SELECT customer_id,
       CAST(SUM(price * CASE WHEN product_name = 'nigiri set'
                              OR order_date BETWEEN join_date AND join_date + 6 THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM ledger WHERE order_date < DATE '2021-02-01'
GROUP BY customer_id ORDER BY points DESC, customer_id ASC
"""

_ALL_LEDGER_SQL = """
all_ledger AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price, l.join_date,
         CASE WHEN l.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS membership
  FROM restaurant_purchases p
  JOIN menu_products m ON p.product_id = m.product_id
  LEFT JOIN loyalty_members l ON l.customer_id = p.customer_id
)"""

RANKED_LEDGER_SQL = "WITH" + _ALL_LEDGER_SQL + """
SELECT customer_id, order_date, product_name, price, join_date, membership,
       CAST(CASE WHEN membership = 'Y'
                 THEN RANK() OVER (PARTITION BY customer_id, membership ORDER BY order_date) END AS BIGINT) AS ranking
FROM all_ledger
"""

LOYALTY_POINTS_ALL_SQL = "WITH" + _ALL_LEDGER_SQL + """
SELECT customer_id,
       CAST(SUM(price * CASE WHEN product_name = 'nigiri set' THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM all_ledger GROUP BY customer_id
"""

MEMBER_DEDUP_SQL = """
SELECT customer_id, MIN(join_date) AS join_date, COUNT(*) AS member_rows, COUNT(DISTINCT join_date) AS distinct_dates
FROM loyalty_members GROUP BY customer_id HAVING MIN(join_date) IS NOT NULL
"""

CUSTOMER_PROFILE_SQL = """
WITH d AS (SELECT customer_id, MIN(join_date) AS join_date FROM loyalty_members GROUP BY customer_id),
s AS (
  SELECT p.customer_id, COUNT(*) AS units, COUNT(m.price) AS matched_units,
         CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS total_spent,
         COUNT(DISTINCT p.order_date) AS visiting_days,
         CAST(COALESCE(SUM(m.price * CASE WHEN m.product_name = 'nigiri set' THEN 20 ELSE 10 END), 0) AS BIGINT) AS points
  FROM restaurant_purchases p LEFT JOIN menu_products m ON p.product_id = m.product_id
  GROUP BY p.customer_id
)
SELECT s.customer_id, s.units, s.matched_units, s.total_spent, s.visiting_days,
       d.join_date IS NOT NULL AS is_member, d.join_date, s.points
FROM s LEFT JOIN d ON d.customer_id = s.customer_id
"""

MEMBER_COHORT_SPEND_SQL = """
WITH d AS (
  SELECT customer_id, MIN(join_date) AS join_date FROM loyalty_members
  GROUP BY customer_id HAVING MIN(join_date) IS NOT NULL
),
c AS (SELECT date_trunc('month', join_date)::DATE AS join_month, COUNT(*) AS members FROM d GROUP BY 1),
s AS (
  SELECT date_trunc('month', d.join_date)::DATE AS join_month,
         SUM(CASE WHEN p.order_date < d.join_date THEN m.price ELSE 0 END) AS spend_before,
         SUM(CASE WHEN p.order_date >= d.join_date THEN m.price ELSE 0 END) AS spend_after
  FROM restaurant_purchases p
  JOIN menu_products m ON p.product_id = m.product_id
  JOIN d ON d.customer_id = p.customer_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1
)
SELECT c.join_month, c.members,
       CAST(COALESCE(s.spend_before, 0) AS BIGINT) AS spend_before,
       CAST(COALESCE(s.spend_after, 0) AS BIGINT) AS spend_after
FROM c LEFT JOIN s ON s.join_month = c.join_month
"""

RFM_SCORES_SQL = """
WITH per AS (
  SELECT p.customer_id, CAST(DATE '2021-07-01' - MAX(p.order_date) AS INTEGER) AS recency_days,
         COUNT(DISTINCT p.order_date) AS frequency, CAST(SUM(m.price) AS BIGINT) AS monetary
  FROM restaurant_purchases p JOIN menu_products m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
  GROUP BY p.customer_id
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (RANK() OVER (ORDER BY recency_days DESC) - 1)) // COUNT(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY frequency ASC) - 1)) // COUNT(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY monetary ASC) - 1)) // COUNT(*) OVER () AS INTEGER) AS m_score
FROM per
"""

MENU_PRICE_HISTORY_SQL = """
SELECT m.product_name, m.price, list_sort(list_distinct(list(m.product_id))) AS product_ids,
       COUNT(*) AS units, CAST(COUNT(*) * m.price AS BIGINT) AS revenue,
       MIN(p.order_date) AS first_sold, MAX(p.order_date) AS last_sold
FROM restaurant_purchases p JOIN menu_products m ON p.product_id = m.product_id
GROUP BY m.product_name, m.price
"""
