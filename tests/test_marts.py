"""Order facts, kitchen load, baskets and the demand forecast on small tables and by their laws."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from orderlens.plans import marts
from orderlens.sources.tables import read_table
from tests.seed import delivery_tables, ts


def test_order_facts(spark):
    lines, reports, _, _ = delivery_tables(spark)
    lonely = reports.where("order_id = 1").withColumn("order_id", F.lit(9).cast("long"))
    facts = {r.order_id: r for r in marts.order_facts(lines, reports.unionAll(lonely).unionAll(reports)).collect()}
    assert {o: (r.customer_id, r.units, r.item_kinds, r.courier_id, r.prepare_min) for o, r in facts.items()} == {
        1: (201, 1, 1, 11, 15), 2: (202, 2, 2, 11, 20), 3: (201, 2, 1, 12, 12), 4: (203, 1, 1, 12, None),
        5: (202, 1, 1, 12, 10), 6: (203, 3, 2, 13, 40), 9: (None, 0, 0, 11, None),
    }


def test_baskets(spark):
    """Orders 2 and 6 hold calzone and lasagne; the fourth order is cancelled."""
    lines, reports, _, items = delivery_tables(spark)
    assert [tuple(r) for r in marts.customer_basket_pairs(lines, reports, items).collect()] == [(1, 2, "Calzone", "Lasagne", 2)]


def test_kitchen_load(spark):
    """Three orders over two hours; the second is placed at the instant the first is picked up."""
    times = [("10:10", "10:30"), ("10:30", "12:00"), ("11:00", "11:05"), ("11:20", "11:20"), ("11:20", None)]
    rows = [(ts(f"2021-01-01 {a}:00"), b and ts(f"2021-01-01 {b}:00")) for a, b in times]
    facts = spark.createDataFrame(rows, "order_time timestamp_ntz, pickup_time timestamp_ntz")
    load = {r.hour_start.hour: (r.open_at_start, r.started, r.peak_open) for r in marts.kitchen_load_by_hour(facts).collect()}
    assert load == {10: (0, 2, 1), 11: (2, 1, 2)}


def test_kitchen_load_laws(spark, data_root):
    facts = marts.order_facts_job(spark, f"{data_root}/sf0.001")
    load = marts.kitchen_load_by_hour(facts)
    assert load.where("peak_open < open_at_start OR peak_open > open_at_start + started").isEmpty()
    assert load.agg(F.sum("started")).first()[0] == facts.where("pickup_time > order_time").count() > 0


def test_forecast_beats_its_bound(spark, data_root):
    """At most 1.1 times the error of forecasting each item's daily mean."""
    data_dir = f"{data_root}/sf0.01"
    lines, items = read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "menu_items")
    forecast = {(r.item_id, r.order_date): r.forecast_units for r in marts.item_demand_forecast(lines, items).collect()}
    sold = {(r.item_id, r.day): r["count"] for r in lines.groupBy("item_id", F.to_date("order_time").alias("day")).count().collect() if r.day}
    first, last = min(day for _, day in sold), max(day for _, day in sold)
    start = last - dt.timedelta(days=27)
    assert len(forecast) == 28 * items.count()
    assert min(day for _, day in forecast) == start
    error = plain = 0.0
    for (item, day), units in forecast.items():
        mean = sum(n for (i, d), n in sold.items() if i == item and d < start) / (start - first).days
        error += abs(units - sold.get((item, day), 0))
        plain += abs(mean - sold.get((item, day), 0))
        assert units >= 0
    assert error <= 1.1 * plain


def test_recommendations_score_a_customer_in_one_row(spark):
    """No join has a row for each customer and dish; a dish that shares no buyer with the customer's own fills the last place."""
    bought = [("A", "soup"), ("A", "rice"), ("B", "soup"), ("B", "tea"), ("C", "cake"), ("C", "cake")]
    found = marts.dish_recommendations(spark.createDataFrame(bought, "customer_id string, product_name string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "customer_id" in line]
    rows = [tuple(r) for r in found.where("customer_id = 'A'").orderBy("position").collect()]
    assert rows == [("A", 1, "tea", 0.707107), ("A", 2, "cake", 0.0)]


def test_sales_cube_counts_customers_once(spark):
    """A customer without an id counts for no subtotal, and the others once for each, whatever they bought."""
    jan, feb = dt.date(2021, 1, 5), dt.date(2021, 2, 5)
    rows = [("A", jan, "soup", 4), ("A", jan, "soup", 4), ("A", feb, "soup", 4), ("A", feb, "gyoza", 7), ("B", feb, "soup", 4), (None, jan, "gyoza", 7), ("B", None, "gyoza", 7)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_name string, price int")
    members = spark.createDataFrame([("A", feb), ("A", feb)], "customer_id string, join_date date")
    cube = marts.sales_cube(purchases, members)
    bought = [(c, d.replace(day=1), p, "Y" if (c, d) == ("A", feb) else "N", price) for c, d, p, price in rows if d]
    expected = {}
    for c, *keys, price in bought:
        for kept in itertools.product([True, False], repeat=3):
            units, revenue, customers = expected.setdefault(tuple(k if keep else None for k, keep in zip(keys, kept)), [0, 0, set()])
            expected[tuple(k if keep else None for k, keep in zip(keys, kept))] = [units + 1, revenue + price, customers | ({c} - {None})]
    found = [tuple(r) for r in cube.collect()]
    assert sorted(found, key=str) == sorted([(*k, u, r, len(c)) for k, (u, r, c) in expected.items()], key=str)
    # Rows are not multiplied by the subtotals while they hold customers.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_id" not in plan.split("Expand")[0] + plan.split("Expand")[1].split("\n")[0]
