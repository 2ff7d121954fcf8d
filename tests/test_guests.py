"""Sketches against exact counts, the effect of joining on made-up customers, and predictions on held-out days."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from orderlens.plans import guests, marts
from orderlens.session import fresh_path
from orderlens.sources import versions
from orderlens.sources.schemas import schema_of
from orderlens.sources.tables import read_table


def exact_guests(purchases, first, last):
    end = F.last_day(F.lit(last))
    rows = purchases.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") <= end))
    return rows.select(marts.one_spelling(F.col("customer_id"))).distinct().count()


def test_sketches(spark, data_root):
    purchases = read_table(spark, f"{data_root}/sf0.01", "restaurant_purchases")
    root = fresh_path(spark, "test", "sketches")
    early = purchases.where(F.pmod(F.xxhash64("loaded_at"), F.lit(3)) > 0)
    guests.update_sketches(early, root)
    answers = [sorted(map(tuple, guests.guests_by_period(guests.update_sketches(purchases, root)).collect()))]
    assert len(answers[0]) == 12 * 13 / 2
    for first, last, n in answers[0][::11]:
        assert n == pytest.approx(exact_guests(purchases, first, last), rel=0.05)
    before = versions.buckets(spark, root)
    answers.append(sorted(map(tuple, guests.guests_by_period(guests.update_sketches(purchases.unionAll(purchases), root)).collect())))
    assert answers[0] == answers[1]
    assert guests.guests_between(guests.read_sketches(spark, root), dt.date(2020, 7, 1), dt.date(2020, 7, 31)) == answers[0][0][2]

    now = versions.buckets(spark, root)
    assert before.keys() == now.keys()
    late = spark.createDataFrame([("CUST-NEW", dt.date(2020, 8, 3), 1, dt.datetime(2022, 1, 1))], schema_of("restaurant_purchases"))
    guests.update_sketches(purchases.unionAll(purchases).unionAll(late), root)
    after = versions.buckets(spark, root)
    assert [b for b in now if now[b] != after[b]] == [2020 * 12 + 8]


def test_planted_effect_of_joining(spark):
    """Everybody made up here buys for 10 every tenth day; members spend 4 more from the day they join."""
    start = dt.date(2021, 1, 1)
    joins = {f"M{i}": start + dt.timedelta(days=100 + i) for i in range(40)}
    rows = []
    for c in [*joins, *(f"N{i}" for i in range(60))]:
        for day in range(int(c[1:]) % 10, 300, 10):
            date = start + dt.timedelta(days=day)
            rows.append((c, date, 10 + 4 * (c in joins and date >= joins[c])))
    rows += [("N0", start, 0), ("N0", start + dt.timedelta(days=299), 0)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, price int")
    members = spark.createDataFrame([*joins.items()] * 2, schema_of("loyalty_members"))
    found = guests.membership_effect(purchases, members).collect()
    assert sum(r.members for r in found) == 40
    assert all(r.effect == pytest.approx(36) for r in found)


def test_predictions_beat_the_plain_mean(spark, data_root):
    """The summed error of visits and of spend is at most 0.7 times that of predicting the mean for everyone."""
    purchases = marts.clean_purchases_job(spark, f"{data_root}/sf0.01").where(F.col("order_date").isNotNull())
    first, last = purchases.agg(F.min("order_date"), F.max("order_date")).first()
    start = last - dt.timedelta(days=90)
    sums = [F.count_distinct("order_date").alias("v"), F.sum("price").alias("s")]
    known = {r.customer_id: (r.v, r.s) for r in purchases.where(F.col("order_date") < F.lit(start)).groupBy("customer_id").agg(*sums).collect()}
    later = {r.customer_id: (r.v, r.s) for r in purchases.where(F.col("order_date") >= F.lit(start)).groupBy("customer_id").agg(*sums).collect()}
    found = {r.customer_id: (r.expected_visits, r.expected_spend) for r in guests.customer_lifetime_value(purchases).collect()}
    assert found.keys() == known.keys()
    for k in (0, 1):
        mean = sum(x[k] for x in known.values()) / len(known) * 91 / (start - first).days
        plain = sum(abs(later.get(c, (0, 0))[k] - mean) for c in known)
        assert sum(abs(later.get(c, (0, 0))[k] - found[c][k]) for c in known) <= 0.7 * plain
    assert guests.customer_lifetime_value(purchases.limit(0)).collect() == []


def test_tasks_of_the_joining_effect_follow_the_purchases(spark, monkeypatch):
    """Ten purchases to a task: the days of 400 purchases are summed in 40 tasks."""
    monkeypatch.setattr("orderlens.operators.tasks.TASK_ROWS", 10)
    day = F.date_add(F.lit(dt.date(2021, 1, 1)), F.col("id").cast("int"))
    purchases = spark.range(400).select((F.col("id") % 7).cast("string").alias("customer_id"), day.alias("order_date"), F.lit(5).alias("price"))
    members = spark.createDataFrame([("B", dt.date(2021, 6, 1))], schema_of("loyalty_members"))
    plan = guests.membership_effect(purchases, members)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\d+, order_date#\d+, 40\)", plan)
