"""Relations that must hold between answers, on the given tables."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_deliveries, clean_order_lines
from orderlens.operators.latest import latest_report_per_order
from orderlens.plans import delivery, orders
from orderlens.sources.tables import read_table
from tests.seed import delivery_tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    return read_table(spark, d, "order_lines"), read_table(spark, d, "delivery_reports"), read_table(spark, d, "menu_items")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_join_and_semi_agree_with_one_report_per_order(tables):
    lines, reports, items = tables
    single = latest_report_per_order(reports)
    assert rows(orders.delivered_by_item(lines, single, items)) == rows(orders.delivered_by_item_semi(lines, single, items))
    assert rows(orders.change_counts(lines, single)) == rows(orders.change_counts_semi(lines, single))


def test_volumes_add_up(tables):
    lines = tables[0]
    timed = lines.where(F.col("order_time").isNotNull()).count()
    assert orders.volume_by_hour(lines).agg(F.sum("total_items")).first()[0] == timed
    assert orders.volume_by_weekday(lines).agg(F.sum("total_items")).first()[0] == timed
    assert orders.hourly_weekday_volume(lines).agg(F.sum("total_items")).first()[0] == timed


def test_cleaning_keeps_every_row(tables):
    lines, reports, _ = tables
    assert clean_order_lines(lines).count() == lines.count()
    assert clean_deliveries(reports).count() == reports.count()


def test_ranked_max_order_equals_max(tables):
    lines, reports, _ = tables
    with_items = lines.where(F.col("item_id").isNotNull())
    single = latest_report_per_order(reports)
    top = orders.max_order_size(with_items, single).first()[0]
    assert {r.item_count for r in orders.max_order_size_ranked(with_items, single).collect()} == {top}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London"])
def test_delivery_answers_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        lines, reports, couriers, items = delivery_tables(spark)
        cl, cd = clean_order_lines(lines), clean_deliveries(reports)
        assert delivery.avg_pickup_minutes(cl, cd).first()[0] == 19.4
        prep = [r.prepare_min for r in delivery.prep_time_by_order(cl, cd).collect()]
        assert prep == [15, 20, 12, 10, 40]
        hours = dict((r.hour_of_day, r.total_items) for r in orders.volume_by_hour(lines).collect())
        assert hours == {12: 3, 18: 5, 20: 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
