"""The restaurant's books: sales by the month in which they are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.plans.marts import clean_purchases
from orderlens.session import work_path
from orderlens.sources.loads import arrival_day, day_states, source_key
from orderlens.sources.tables import read_table
from orderlens.sources.versions import merge_into, publish, published, read_keyed

# A month stays open for this many days of the next one.
OPEN_DAYS = 3
ENTRIES = "loaded_day long, booked_month date, sales_month date, units long, revenue long"


def entries(purchases: DataFrame) -> DataFrame:
    """Clean purchases summed by the day they were loaded, the month they are booked in and that of the sale."""
    oldest_open = F.trunc(F.date_sub(F.to_date("loaded_at"), OPEN_DAYS), "month")
    sold = F.trunc("order_date", "month")
    booked = F.when(sold.isNull(), F.trunc(F.to_date("loaded_at"), "month")).otherwise(F.greatest(sold, oldest_open))
    return purchases.groupBy(
        arrival_day("loaded_at").alias("loaded_day"), booked.alias("booked_month"), sold.alias("sales_month")
    ).agg(F.count(F.lit(1)).alias("units"), F.sum("price").cast("long").alias("revenue"))


def close_months(purchases: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Book what was loaded since the last run in the books at ``root``, and return units and revenue by month.

    The books keep a few sums for each day of loading.  Days that are new, or have got
    more rows, are summed and take the place of what the books hold of them; all other days
    stay as written, at the prices of their time.  The ledger of booked days is written
    last, so that a run after a stop books the open days again, and none twice.
    """
    spark = purchases.sparkSession
    ledger = published(spark, f"{root}/ledger")
    done = {} if ledger is None else {r.day: (r.n, r.digest) for r in ledger.collect()}
    now = day_states(purchases, "loaded_at")
    pending = [day for day, state in now.items() if done.get(day) != state]
    if pending:
        news = entries(clean_purchases(purchases.where(arrival_day("loaded_at").isin(pending)), products))
        merge_into(news, root, lambda _: F.col("loaded_day"), lambda: 1, lambda _: news)
        states = [(day, *state) for day, state in (done | now).items()]
        publish(spark.createDataFrame(states, "day long, n long, digest long").coalesce(1), f"{root}/ledger")
    books = read_keyed(spark, root, StructType.fromDDL(ENTRIES))
    return books.groupBy("booked_month", "sales_month").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


def month_close_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the books month by month: late purchases go to a later month, and closed months stay as they are."""
    root = work_path(spark, "state", f"books-{source_key(data_dir)}")
    return close_months(*[read_table(spark, data_dir, t) for t in ("restaurant_purchases", "menu_products")], root)


MONTH_CLOSE_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', r.order_date) AS DATE) AS sales_month, r.loaded_at, m.price
  FROM restaurant_purchases r JOIN menu_products m ON r.product_id = m.product_id
),
months AS (
  SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
loads AS (  -- for each time of loading the first month that has not closed
  SELECT l.loaded_at, MIN(m.month) AS open_month
  FROM (SELECT DISTINCT loaded_at FROM p) l JOIN months m ON l.loaded_at < m.month + INTERVAL 1 MONTH + INTERVAL 3 DAY
  GROUP BY l.loaded_at
)
SELECT CASE WHEN sales_month IS NULL THEN CAST(date_trunc('month', p.loaded_at) AS DATE)
            ELSE greatest(sales_month, open_month) END AS booked_month,
       sales_month, COUNT(*) AS units, CAST(SUM(price) AS BIGINT) AS revenue
FROM p JOIN loads USING (loaded_at) GROUP BY 1, 2
"""
