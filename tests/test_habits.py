"""Sequences, waits, tickets and trips on rows made up for the tests, against plain loops."""

import datetime as dt
import itertools
import random
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderlens.plans import habits, kitchen, marts, trips
from orderlens.session import checkpoint_root
from orderlens.sources.schemas import schema_of
from orderlens.sources.versions import buckets
from tests.seed import ts

DAY = dt.date(2021, 3, 1)


def facts(spark, rows):
    """Order facts with the given (order, customer, courier, placed, picked up, minutes)."""
    schema = "order_id long, customer_id long, courier_id long, order_time timestamp_ntz, pickup_time timestamp_ntz, duration decimal(12,2)"
    return spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(str(r[-1]))) for r in rows], schema)


def test_sequences_match_a_search_over_all(spark):
    pick = random.Random(8)
    rows = [(f"C{pick.randint(1, 20)}", DAY + dt.timedelta(days=pick.randint(0, 9)), pick.choice("abcd")) for _ in range(150)]
    rows += [("C1", None, "a"), rows[0], rows[0]]
    found = habits.dish_sequences(spark.createDataFrame(rows, "customer_id string, order_date date, product_name string"), 40).collect()

    customers = {c for c, day, _ in rows if day}

    def follows(customer, dishes):
        last = dt.date.min
        for dish in dishes:
            later = [day for c, day, d in rows if c == customer and d == dish and day and day > last]
            if not later:
                return False
            last = min(later)
        return True

    expected = {}
    for size in range(2, 7):
        for dishes in itertools.product("abcd", repeat=size):
            n = sum(follows(c, dishes) for c in customers)
            if 100 * n >= 40 * len(customers):
                expected[dishes] = n
    assert {tuple(r.dishes): r.customers for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) > 2


def test_sequences_take_no_room_by_customer(spark):
    """What is kept on disk are purchases, not the many sequences that each customer follows."""
    def kept():
        return sum(f.stat().st_size for f in Path(urlparse(checkpoint_root(spark)).path).rglob("*") if f.is_file())

    rows = spark.range(3000).select(F.col("id").cast("string").alias("customer_id"), F.explode(F.sequence(F.lit(0), F.lit(5))).alias("n"))
    purchases = rows.select("customer_id", F.date_add(F.lit(DAY), F.col("n")).alias("order_date"), F.col("n").cast("string").alias("product_name"))
    before = kept()
    assert {r.customers for r in habits.dish_sequences(purchases).collect()} == {3000}
    assert kept() - before < 500_000


def test_waits_of_open_customers_count(spark):
    """Ended waits of 1, 1 and 3 days, and an open one of 2."""
    times = [(1, 5), (1, 6), (1, 9), (2, 6), (2, 7)]
    rows = [(i, c, None, dt.datetime(2021, 1, day, 12), None, None) for i, (c, day) in enumerate(times)]
    table = [tuple(r) for r in habits.reorder_survival(facts(spark, rows)).orderBy("day").collect()]
    # The first customer's last order is the latest of all, which adds an open wait of 0 days.
    assert table == [(0, 5, 0, 0.0), (1, 4, 2, 0.5), (2, 2, 0, 0.5), (3, 1, 1, 1.0)]
    assert habits.reorder_survival(facts(spark, [])).collect() == []


def test_planted_peak_is_found(spark):
    rows = [(w * 10 + i, 1, None, dt.datetime(2021, 1, 4, 12) + dt.timedelta(weeks=w), None, None) for w in range(9) for i in range(3)]
    rows += [(1000 + i, 1, None, dt.datetime(2021, 2, 1, 12, 30), None, None) for i in range(6)]
    assert [tuple(r) for r in habits.volume_anomalies(facts(spark, rows)).collect()] == [(dt.datetime(2021, 2, 1, 12), 9, 3.0, 1.0)]


def test_trips_of_any_length(spark):
    """A trip of three days meets all others of its courier; one that ends as the next begins does not overlap it."""
    day = dt.datetime(2021, 1, 1)
    rows = [
        (5, None, 7, None, day, 3 * 1440), (1, None, 7, None, day + dt.timedelta(hours=30), 10), (2, None, 7, None, day + dt.timedelta(hours=30, minutes=10), 5.5),
        (3, None, 7, None, day, 1), (4, None, 8, None, day, 1), (6, None, None, None, day, 1), (9, None, None, None, day, 1), (8, None, 7, None, day, 0),
    ]
    pairs = trips.courier_overlapping_trips(facts(spark, rows)).collect()
    assert sorted((r.order_a, r.order_b, (r.overlap_to - r.overlap_from).total_seconds()) for r in pairs) == [(1, 5, 600), (2, 5, 330), (3, 5, 60)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_that_clocks_skip(spark, zone):
    """In New York there was no 02:10 on 14 March 2021; the tables have no time zone."""
    spark.conf.set("spark.sql.session.timeZone", zone)
    rows = facts(spark, [(1, 1, 1, ts("2021-03-14 02:10:00"), ts("2021-03-14 02:30:00"), 61)])
    load = [tuple(r) for r in marts.kitchen_load_by_hour(rows).collect()]
    zones = sorted(r.hour_start.hour for r in trips.courier_zone_load(rows).collect())
    spark.conf.unset("spark.sql.session.timeZone")
    assert load == [(dt.datetime(2021, 3, 14, 2), 0, 1, 1)] and zones == [2, 3]


def test_tickets(spark):
    names = [(1, "Rocket"), (4, "Mozzarella"), (11, "San Marzano Base"), (12, "Sun-dried Tomato"), (14, "Smoked Pancetta")]
    lines = [
        (1, 1, "4", "14,1"), (1, 1, "4", "14,1"), (2, 1, "null", ""), (3, 1, " 99, x, 4 ,4", "4"), (4, 2, None, "1"), (5, None, "4", "1"), (6, 3, "4", "1"),
        (7, 1, "1,4,11,12", None),
    ]
    lines = spark.createDataFrame([(o, 1, i, x, e, None, None) for o, i, x, e in lines], schema_of("order_lines"))
    items = spark.createDataFrame([(1, "Classic Tomato"), (2, "Plain Crust")], schema_of("menu_items"))
    recipes = spark.createDataFrame([(1, "4, 11, 12, 1")], schema_of("item_recipes"))
    ingredients = spark.createDataFrame(names, schema_of("ingredients"))
    found = [tuple(r) for r in kitchen.kitchen_tickets(lines, items, recipes, ingredients).orderBy("order_id").collect()]
    first = (1, 1, "Classic Tomato - Exclude Mozzarella - Extra Rocket, Smoked Pancetta", "2x Rocket, San Marzano Base, Smoked Pancetta, Sun-dried Tomato")
    assert found == [
        first, first,
        (2, 1, "Classic Tomato", "Mozzarella, Rocket, San Marzano Base, Sun-dried Tomato"),
        (3, 1, "Classic Tomato - Exclude Mozzarella - Extra Mozzarella", "Mozzarella, Rocket, San Marzano Base, Sun-dried Tomato"),
        (4, 2, "Plain Crust - Extra Rocket", "Rocket"), (5, None, None, None), (6, 3, None, None),
        (7, 1, "Classic Tomato - Exclude Rocket, Mozzarella, San Marzano Base, Sun-dried Tomato", ""),
    ]


def test_tickets_leave_lines_where_they_are(spark):
    """Lines are not sent around by item, of which there are few."""
    tables = [spark.createDataFrame([], schema_of(t)) for t in ("menu_items", "item_recipes", "ingredients")]
    lines = spark.range(10).selectExpr("id AS order_id", "id AS item_id", "'' AS exclusions", "'' AS extras")
    menu = tables[0].unionByName(spark.range(2).selectExpr("id AS item_id", "'Soup' AS item_name"))
    plan = kitchen.kitchen_tickets(lines, menu, *tables[1:])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [item_id" in plan and "SortMergeJoin [item_id" not in plan.split("BroadcastExchange")[0]
