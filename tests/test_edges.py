"""Edge cases the small seed tables do not reach."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import (
    UnparseableValues,
    clean_deliveries,
    quarantine_deliveries,
)
from orderlens.plans import delivery, loyalty, orders
from orderlens.plans.cleaning import publish_clean_deliveries_strict
from orderlens.session import fresh_path
from orderlens.sources.schemas import schema_of
from tests.seed import d, ts


def reports_df(spark, rows):
    return spark.createDataFrame([(*r, ts("2021-01-02 00:00:00")) for r in rows], schema_of("delivery_reports"))


def test_empty_tables(spark):
    lines = spark.createDataFrame([], schema_of("order_lines"))
    reports = spark.createDataFrame([], schema_of("delivery_reports"))
    assert orders.items_ordered(lines).collect()[0][0] == 0
    assert orders.unique_orders(lines).collect()[0][0] == 0
    assert orders.max_order_size(lines, reports).collect()[0][0] is None
    assert orders.both_changes(lines, reports).collect()[0][0] is None
    assert orders.max_order_size_ranked(lines, reports).count() == 0
    cd = clean_deliveries(reports)
    assert delivery.duration_range(cd).collect()[0][0] is None
    assert delivery.avg_pickup_minutes(lines, cd).collect()[0][0] is None


def test_unparseable_values_quarantined_and_strict_fails(spark):
    # Delivery reports made up for the test, with an unreadable distance.
    reports = reports_df(spark, [
        (1, 1, "2021-01-01 10:00:00", "", "20", None),
        (2, 1, "2021-01-01 11:00:00", "5KM", "0", None),
        (3, 2, "2021-01-01 12:00:00", "6.1km", "40 mins", None),
    ])
    cleaned = {r.order_id: r for r in clean_deliveries(reports).collect()}
    assert cleaned[1].distance is None and cleaned[2].distance is None
    q = {r.order_id: r.failed_columns for r in quarantine_deliveries(reports).collect()}
    assert q == {1: "distance", 2: "distance"}
    speeds = {r.order_id: r.avg_speed for r in delivery.delivery_speed(clean_deliveries(reports)).collect()}
    assert speeds == {1: None, 2: None, 3: 9.2}
    target = fresh_path(spark, "test", "strict")
    with pytest.raises(UnparseableValues):
        publish_clean_deliveries_strict(reports, target)
    assert not any(p.name.endswith(".parquet") for p in _files(target))
    good = reports.where(F.col("order_id") == 3)
    assert publish_clean_deliveries_strict(good, target).count() == 1


def _files(path):
    import pathlib

    p = pathlib.Path(path.removeprefix("file:"))
    return list(p.rglob("*")) if p.exists() else []


def test_repeated_report_inflates_join_not_semi(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, None, None, ts("2021-01-01 10:00:00"), ts("2021-01-01 10:00:00"))] * 2, schema_of("order_lines")
    )
    reports = reports_df(spark, [(1, 5, "2021-01-01 10:20:00", "3", "10", None)] * 2)
    items = spark.createDataFrame([(1, "Classic")], schema_of("menu_items"))
    assert orders.delivered_by_item(lines, reports, items).first()[1] == 4
    assert orders.delivered_by_item_semi(lines, reports, items).first()[1] == 2
    assert orders.change_counts(lines, reports).first()[2] == 4
    assert orders.change_counts_semi(lines, reports).first()[2] == 2


def test_unlisted_reason_counts_as_delivered(spark):
    reports = reports_df(spark, [
        (1, 5, "2021-01-01 10:20:00", "3", "10", "customer cancellation"),
        (2, 5, "null", "null", "null", "Customer Cancellation"),
        (3, 5, "2021-01-01 12:20:00", "3", "10", None),
    ])
    assert orders.courier_deliveries(reports).first()[1] == 2
    cd = clean_deliveries(reports)
    assert delivery.courier_success_rate(cd).first()[1] == 66
    assert delivery.courier_success_rate_rounded(cd).first()[1] == 67
    assert sorted(r.order_id for r in delivery.delivery_speed(cd).collect()) == [3]


def test_loyalty_edges(spark):
    products = spark.createDataFrame(
        [(1, "sushi", 10), (2, "curry", 15), (3, "curry", 20)], schema_of("menu_products")
    )
    rows = [
        ("A", "2021-01-07", 2), ("A", "2021-01-07", 2), ("A", "2021-01-13", 2), ("A", "2021-01-14", 2),
        ("A", "2021-01-08", 1), ("A", "2021-01-08", 3), ("A", "2021-01-20", 1), ("A", None, 1),
        ("B", "2021-01-01", 1), ("B", "2021-01-01", 2), ("b ", "2021-01-01", 1), ("B", "2021-01-02", 99),
    ]
    purchases = spark.createDataFrame(
        [(c, d(x) if x else None, p, ts("2021-03-01 00:00:00")) for c, x, p in rows], schema_of("restaurant_purchases")
    )
    members = spark.createDataFrame([("A", d("2021-01-07")), ("B", d("2021-01-05"))], schema_of("loyalty_members"))
    ledger = loyalty.member_ledger(purchases, products, members)
    first = loyalty.first_after_joining(ledger).where(F.col("customer_id") == "A").collect()
    assert [r.product_name for r in first] == ["curry", "curry"]
    last = loyalty.last_before_joining(ledger).where(F.col("customer_id") == "A").collect()
    assert len(last) == 1
    promo = dict(loyalty.promo_points(ledger, ("sushi",)).collect())
    # Day 0 and day 6 of the promotion double; day 7 does not; the NULL date does not count.
    assert promo["A"] == 20 * (15 + 15 + 15) + 10 * 15 + 20 * (10 + 20) + 20 * 10
    ranks = sorted(
        (r.order_date, r.ranking) for r in loyalty.ranked_ledger(purchases, products, members).collect()
        if r.customer_id == "A" and r.ranking is not None
    )
    assert [x for _, x in ranks] == [1, 1, 3, 3, 5, 6, 7]
    top = loyalty.top_product(purchases, products).collect()
    assert [tuple(r) for r in top] == [("curry", 6)]
    assert dict(loyalty.customer_spend(purchases, products).collect()) == {"A": 110, "B": 25, "b ": 10}
    assert loyalty.first_purchase(purchases, products).where(F.col("customer_id") == "A").first().product_name == "curry"
