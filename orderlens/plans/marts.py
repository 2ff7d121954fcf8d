"""Tables that reports and other jobs build on: clean purchases, order facts, sales by all subtotals, and what follows from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import CANCEL_REASONS
from orderlens.functions.time import elapsed_seconds
from orderlens.operators.busy import busy_hours
from orderlens.operators.cleaning import clean_deliveries
from orderlens.operators.latest import latest_report_per_order
from orderlens.operators.tasks import task_count
from orderlens.plans.loyalty import BONUS_DISH, BONUS_MULTIPLIER, POINT_RATE, PROMO_DAYS
from orderlens.session import work_path
from orderlens.sources.loads import source_key
from orderlens.sources.tables import read_table
from orderlens.sources.versions import publish, snapshot

LETTERS = "abcdefghijklmnopqrstuvwxyz"
HELD_OUT_DAYS = 28


def one_spelling(customer_id: Column) -> Column:
    """A customer id without spaces around it and with a-z in upper case."""
    return F.translate(F.trim(customer_id), LETTERS, LETTERS.upper())


# --------------------------------------------------------------------------- purchases


def clean_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase of a known product, priced, under one spelling of its customer."""
    return purchases.join(products, "product_id").select(
        one_spelling(F.col("customer_id")).alias("customer_id"),
        "order_date", "product_id", "product_name", "price", "loaded_at",
    )


def unknown_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """The purchases that :func:`clean_purchases` leaves out, unchanged."""
    return purchases.join(products, "product_id", "left_anti").select(*purchases.columns)


def first_joined(members: DataFrame) -> DataFrame:
    """The earliest join date of each member under one spelling; members without a date drop out."""
    joined = members.where(F.col("join_date").isNotNull())
    return joined.groupBy(one_spelling(F.col("customer_id")).alias("customer_id")).agg(F.min("join_date").alias("join_date"))


def sales_cube(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Units, revenue and customers by month, dish and membership, with every subtotal.

    Reads clean purchases.  A subtotal's customers are not the sum of those of its parts.  So
    each customer is marked once for every subtotal, in one of the finest rows below it, and
    the marks are added up like units.
    """
    shown, tasks = ["month", "product_name", "membership"], task_count(purchases)
    counted = (
        purchases.where(F.col("order_date").isNotNull()).repartition(tasks, "customer_id", "order_date")
        .groupBy("customer_id", "order_date", "product_name").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    )
    member = F.when(F.col("join_date") <= F.col("order_date"), "Y").otherwise("N")
    monthly = (
        counted.repartition(tasks, "customer_id").join(first_joined(members).repartition(tasks, "customer_id"), "customer_id", "left")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"), "product_name", member.alias("membership"))
        .agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"))
    )
    marks = {}
    for i in range(len(shown)):
        # Sorted like this, a customer's rows below one subtotal by the first columns follow one another.
        order = shown[i:] + shown[:i]
        before = F.lag(F.struct(*order)).over(Window.partitionBy("customer_id").orderBy(*order))
        same = F.when(F.col("before").isNull(), -1)  # how many of the first columns are as in the row before
        for k, c in enumerate(order):
            same = same.when(~F.col(c).eqNullSafe(F.col("before")[c]), k)
        monthly = monthly.withColumn("before", before).withColumn(f"same_{i}", same).drop("before")
        for k in range(len(shown) + 1):
            summed_over = sum(4 >> shown.index(c) for c in order[k:])  # as grouping_id() counts
            marks[summed_over] = F.count_if(F.col("customer_id").isNotNull() & (F.col(f"same_{i}") < k))
    finest = monthly.groupBy(*shown).agg(
        F.sum("n").alias("n"), F.sum("spent").alias("spent"), *[mark.alias(f"customers_{g}") for g, mark in marks.items()]
    )
    customers = F.array(*[F.sum(f"customers_{g}") for g in sorted(marks)])
    return finest.cube(*shown).agg(
        F.sum("n").cast("long").alias("units"), F.sum("spent").cast("long").alias("revenue"),
        customers[F.grouping_id()].alias("customers"),
    )


def dish_recommendations(purchases: DataFrame, dishes: int = 3) -> DataFrame:
    """For each customer the dishes not bought yet that fit best to those bought.

    Two dishes are as similar as their buyers: those of both over the geometric mean
    of those of each.  The menu is short, so every task gets the likeness of all pairs,
    and each customer is scored in one row.
    """
    bought = purchases.select("customer_id", "product_name").distinct()
    sets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_name")).alias("own"))
    pairs = sets.select(F.explode("own").alias("p"), "own").select("p", F.explode("own").alias("q")).groupBy("p", "q").count()
    buyers = pairs.where("p = q").select(F.col("p").alias("dish"), F.col("count").alias("n"))
    similar = (
        pairs.join(F.broadcast(buyers.withColumnsRenamed({"dish": "p", "n": "n_p"})), "p")
        .join(F.broadcast(buyers.withColumnsRenamed({"dish": "q", "n": "n_q"})), "q")
        .select("p", "q", (F.col("count") / F.sqrt(F.col("n_p") * F.col("n_q"))).alias("likeness"))
    )
    # For each dish its likeness to others by name; dishes that share no buyer are missing there and count 0.
    rows = similar.groupBy("q").agg(F.map_from_entries(F.collect_list(F.struct("p", "likeness"))).alias("likeness"))
    one = F.lit(1).alias("one")
    menu = rows.groupBy(one).agg(F.collect_list(F.struct("q", "likeness")).alias("menu"))

    def score(dish: Column) -> Column:
        fits = F.aggregate("own", F.lit(0.0), lambda s, p: s + F.coalesce(F.try_element_at(dish["likeness"], p), F.lit(0.0)))
        return F.struct((-F.round(fits, 6)).alias("cost"), dish["q"].alias("q"))

    left = F.filter("menu", lambda dish: ~F.array_contains("own", dish["q"]))
    best = F.slice(F.sort_array(F.transform(left, score)), 1, dishes)
    return (
        sets.select("customer_id", "own", one).join(F.broadcast(menu), "one")
        .select("customer_id", F.posexplode(best).alias("at", "dish"))
        .select("customer_id", (F.col("at") + 1).alias("position"), F.col("dish.q").alias("product_name"), (0.0 - F.col("dish.cost")).alias("score"))
    )


def member_statements(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Units, spend, points earned and balance of each member and month, from the first purchase on.

    Reads clean purchases.  Months without purchases count with zeros, up to the
    latest month in which anybody bought.
    """
    dated = purchases.where(F.col("order_date").isNotNull())
    last = dated.agg(F.trunc(F.max("order_date"), "month")).first()[0]
    doubled = (F.col("product_name") == BONUS_DISH) | F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", PROMO_DAYS - 1)
    )
    points = F.col("price") * POINT_RATE * F.when(doubled, BONUS_MULTIPLIER).otherwise(1)
    monthly = (
        dated.join(first_joined(members), "customer_id")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("spent"), F.sum(points).alias("points_earned"))
    )
    months = F.sequence(F.min("month"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = monthly.groupBy("customer_id").agg(months.alias("months")).select("customer_id", F.explode("months").alias("month"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["units", "spent", "points_earned"]
    return (
        grid.join(monthly, ["customer_id", "month"], "left")
        .select("customer_id", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
        .withColumn("closing_balance", F.sum("points_earned").over(so_far))
    )


# --------------------------------------------------------------------------- orders


def order_facts(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per order with what was ordered and how its delivery stands."""
    ordered = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("units"), F.size(F.collect_set("item_id")).cast("long").alias("item_kinds"),
    )
    current = clean_deliveries(latest_report_per_order(reports))
    minutes = F.floor(elapsed_seconds("order_time", "pickup_time") / 60).cast("long")
    return ordered.join(current, "order_id", "full").select(
        "order_id", "customer_id", "order_time",
        F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("item_kinds", F.lit(0)).alias("item_kinds"),
        "courier_id", "pickup_time", "distance", "duration", "cancellation", "reported_at", minutes.alias("prepare_min"),
    )


def kitchen_load_by_hour(facts: DataFrame) -> DataFrame:
    """Orders in preparation at the start of each clock hour, those placed in it, and the most at any instant."""
    open_ = facts.where(F.col("pickup_time") > F.col("order_time")).select(
        F.col("order_time").alias("begin"), F.col("pickup_time").alias("end")
    )
    return busy_hours(open_).select("hour_start", "open_at_start", "started", F.col("peak").alias("peak_open"))


def customer_basket_pairs(lines: DataFrame, reports: DataFrame, items: DataFrame) -> DataFrame:
    """For each pair of menu items the delivered orders that hold both.

    Orders with the same items are counted together first.  The menu is short, so
    few such baskets exist, and only these are taken apart into pairs.
    """
    delivered = F.col("cancellation").isNull() | ~F.col("cancellation").isin(*CANCEL_REASONS)
    baskets = (
        lines.select("order_id", "item_id")
        .join(reports.where(delivered).select("order_id"), "order_id", "left_semi")
        .join(items.select("item_id"), "item_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("held"))
        .groupBy("held")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = (
        baskets.select("held", "n", F.explode("held").alias("item_a"))
        .select("n", "item_a", F.explode("held").alias("item_b"))
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("orders"))
    )
    name = items.select("item_id", "item_name")
    return (
        pairs.join(name.withColumnsRenamed({"item_id": "item_a", "item_name": "name_a"}), "item_a")
        .join(name.withColumnsRenamed({"item_id": "item_b", "item_name": "name_b"}), "item_b")
        .select("item_a", "item_b", "name_a", "name_b", "orders")
    )


def item_demand_forecast(lines: DataFrame, items: DataFrame, held_out: int = HELD_OUT_DAYS) -> DataFrame:
    """Expected units of each menu item on each of the last ``held_out`` days, from the lines before them.

    The forecast lies halfway between the item's daily mean and its mean on that
    day of the week, which follows the weekly rhythm without chasing chance.
    """
    dates = lines.select("item_id", F.to_date("order_time").alias("day")).where(F.col("day").isNotNull())
    first, last = dates.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return items.select("item_id", F.lit(None).cast("date").alias("order_date"), F.lit(0.0).alias("forecast_units")).limit(0)
    start = last - dt.timedelta(days=held_out - 1)
    known = [first + dt.timedelta(days=i) for i in range((start - first).days)]
    weekdays = [sum(d.isoweekday() % 7 == w for d in known) for w in range(7)]  # Sunday is 0
    sold = dates.where(F.col("day") < F.lit(start)).groupBy("item_id", (F.dayofweek("day") - 1).alias("weekday")).count()
    per_item = sold.groupBy("item_id").agg(
        F.sum("count").alias("total"), F.map_from_entries(F.collect_list(F.struct("weekday", "count"))).alias("by_weekday")
    )
    days = F.array(*[F.lit(start + dt.timedelta(days=i)) for i in range(held_out)])
    weekday = F.dayofweek("order_date") - 1
    n_weekday = F.get(F.array(*[F.lit(n) for n in weekdays]), weekday)
    mean = F.coalesce(F.col("total"), F.lit(0)) / max(len(known), 1)
    on_weekday = F.when(n_weekday > 0, F.coalesce(F.try_element_at("by_weekday", weekday), F.lit(0)) / n_weekday).otherwise(mean)
    return (
        items.select("item_id").join(per_item, "item_id", "left")
        .withColumn("order_date", F.explode(days))
        .select("item_id", "order_date", ((mean + on_weekday) / 2).alias("forecast_units"))
    )


# --------------------------------------------------------------------------- jobs over the raw tables


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published purchases of unknown products."""
    tables = ["restaurant_purchases", "menu_products"]
    return snapshot(spark, "purchase_quarantine", data_dir, tables, lambda: unknown_purchases(*[read_table(spark, data_dir, t) for t in tables]))


def clean_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish priced purchases under one spelling of each customer, and set aside those of unknown products."""
    tables = ["restaurant_purchases", "menu_products"]

    def build() -> DataFrame:
        purchase_quarantine(spark, data_dir)
        return clean_purchases(*[read_table(spark, data_dir, t) for t in tables])

    return snapshot(spark, "clean_purchases", data_dir, tables, build)


def sales_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by dish and membership with every subtotal, for reports that drill down."""
    return sales_cube(clean_purchases_job(spark, data_dir), read_table(spark, data_dir, "loyalty_members"))


def dish_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three dishes for each customer to try next."""
    return dish_recommendations(clean_purchases_job(spark, data_dir))


def member_statement_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly statements of all members as the newest version of their table."""
    statements = member_statements(clean_purchases_job(spark, data_dir), read_table(spark, data_dir, "loyalty_members"))
    return publish(statements, work_path(spark, "runs", f"member_statements-{source_key(data_dir)}"))


def order_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per order with its lines and its delivery, for order and delivery questions."""
    tables = ["order_lines", "delivery_reports"]
    return snapshot(spark, "order_facts", data_dir, tables, lambda: order_facts(*[read_table(spark, data_dir, t) for t in tables]))


def kitchen_load_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders the kitchens had in preparation at once, for planning staff."""
    return kitchen_load_by_hour(order_facts_job(spark, data_dir))


def customer_basket_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which menu items are ordered together, and how often."""
    return customer_basket_pairs(*[read_table(spark, data_dir, t) for t in ("order_lines", "delivery_reports", "menu_items")])


def item_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected units of each menu item per day for four weeks, for planning stock."""
    return item_demand_forecast(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "menu_items"))


# --------------------------------------------------------------------------- answers stated in SQL (DuckDB), for tests

_CLEAN_CTE = """
p AS (
  SELECT translate(trim(r.customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id,
         r.order_date, r.product_id, m.product_name, m.price, r.loaded_at
  FROM restaurant_purchases r JOIN menu_products m ON r.product_id = m.product_id
),
j AS (
  SELECT translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id,
         MIN(join_date) AS join_date
  FROM loyalty_members WHERE join_date IS NOT NULL GROUP BY 1
)"""

CLEAN_PURCHASES_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM p"

SALES_CUBE_SQL = f"""
WITH {_CLEAN_CTE},
s AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, p.product_name,
         CASE WHEN j.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS membership, p.price, p.customer_id
  FROM p LEFT JOIN j ON p.customer_id = j.customer_id WHERE p.order_date IS NOT NULL
)
SELECT month, product_name, membership, COUNT(*) AS units, CAST(SUM(price) AS BIGINT) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM s GROUP BY CUBE (month, product_name, membership)
"""

DISH_RECOMMENDATIONS_SQL = f"""
WITH {_CLEAN_CTE},
b AS (SELECT DISTINCT customer_id, product_name FROM p),
n AS (SELECT product_name, COUNT(*) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_name AS own, y.product_name AS other, COUNT(*) AS n
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_name <> y.product_name GROUP BY 1, 2
),
open_dishes AS (
  SELECT c.customer_id, n.product_name FROM (SELECT DISTINCT customer_id FROM b) c CROSS JOIN n
  ANTI JOIN b ON b.customer_id = c.customer_id AND b.product_name = n.product_name
),
scores AS (
  SELECT o.customer_id, o.product_name, ROUND(COALESCE(SUM(pairs.n / sqrt(a.n * z.n)), 0), 6) AS score
  FROM open_dishes o JOIN b ON b.customer_id = o.customer_id
  LEFT JOIN pairs ON pairs.own = b.product_name AND pairs.other = o.product_name
  LEFT JOIN n a ON a.product_name = pairs.own LEFT JOIN n z ON z.product_name = pairs.other
  GROUP BY 1, 2
)
SELECT customer_id, CAST(position AS INTEGER) AS position, product_name, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS position FROM scores
) t WHERE position <= 3
"""

MEMBER_STATEMENTS_SQL = f"""
WITH {_CLEAN_CTE},
m AS (
  SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month, COUNT(*) AS units, SUM(p.price) AS spent,
         SUM(p.price * CASE WHEN p.product_name = 'nigiri set' OR p.order_date BETWEEN j.join_date AND j.join_date + 6
                            THEN 20 ELSE 10 END) AS points_earned
  FROM p JOIN j ON p.customer_id = j.customer_id WHERE p.order_date IS NOT NULL GROUP BY 1, 2
),
grid AS (
  SELECT customer_id, CAST(unnest(generate_series(MIN(month), (SELECT MAX(date_trunc('month', order_date)) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m GROUP BY customer_id
)
SELECT grid.customer_id, grid.month, CAST(COALESCE(units, 0) AS BIGINT) AS units, CAST(COALESCE(spent, 0) AS BIGINT) AS spent,
       CAST(COALESCE(points_earned, 0) AS BIGINT) AS points_earned,
       CAST(SUM(COALESCE(points_earned, 0)) OVER (PARTITION BY grid.customer_id ORDER BY grid.month) AS BIGINT) AS closing_balance
FROM grid LEFT JOIN m ON m.customer_id = grid.customer_id AND m.month = grid.month
"""

CUSTOMER_BASKET_PAIRS_SQL = """
WITH h AS (
  SELECT DISTINCT l.order_id, l.item_id, i.item_name
  FROM order_lines l JOIN menu_items i ON i.item_id = l.item_id
  WHERE l.order_id IN (
    SELECT order_id FROM delivery_reports
    WHERE cancellation IS NULL OR cancellation NOT IN ('Restaurant Cancellation', 'Customer Cancellation')
  )
)
SELECT a.item_id AS item_a, b.item_id AS item_b, a.item_name AS name_a, b.item_name AS name_b, COUNT(*) AS orders
FROM h a JOIN h b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL
"""
