"""States that are kept over time: histories of deliveries, and books that close."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.plans import books, history
from orderlens.plans.state import merge_reports
from orderlens.session import fresh_path
from orderlens.sources import versions
from orderlens.sources.schemas import schema_of
from tests.helpers import normalise
from tests.seed import ts


def reports(spark):
    """Made up for the test: one order is picked up, cancelled at noon, and then reported as picked up again."""
    rows = [("3km", None, 10), ("3km", None, 11), ("3km", "Customer Cancellation", 12), ("3km", None, 13), ("3km", None, 14)]
    return spark.createDataFrame(
        [(1, 7, "2021-01-01 09:50:00", km, "9 mins", why, ts(f"2021-01-01 {hour}:00:00")) for km, why, hour in rows],
        schema_of("delivery_reports"),
    )


def periods(df):
    return sorted((r.valid_from.hour, r.valid_to and r.valid_to.hour, r.cancellation) for r in df.collect())


def test_late_report_splits_a_past_period(spark):
    path, noon = fresh_path(spark, "test", "history"), F.hour("reported_at") == 12
    src = reports(spark)
    assert periods(history.merge_history(spark, path, src.where(~noon))) == [(10, None, None)]
    for _ in range(2):
        found = periods(history.merge_history(spark, path, src.where(noon)))
        assert found == [(10, 12, None), (12, 13, "Customer Cancellation"), (13, None, None)]


def test_merging_known_reports_again_writes_nothing(spark):
    path, src = fresh_path(spark, "test", "state"), reports(spark)
    merge_reports(spark, path, src)
    before = versions.files(spark, f"{path}/rows"), versions.files(spark, f"{path}/manifest")
    merge_reports(spark, path, src.where(F.hour("reported_at") < 12))
    assert (versions.files(spark, f"{path}/rows"), versions.files(spark, f"{path}/manifest")) == before


def purchases(spark, *rows):
    columns = "customer_id string, order_date date, product_id long, loaded_at timestamp_ntz"
    return spark.createDataFrame([("C", day and dt.date.fromisoformat(day), 1, ts(at)) for day, at in rows], columns)


def menu(spark, price):
    return spark.createDataFrame([(1, "soup", price)], "product_id long, product_name string, price int")


def test_late_purchases_are_booked_in_the_first_open_month(spark):
    rows = [
        ("2021-01-31", "2021-02-03 23:59:59"), ("2021-01-31", "2021-02-04 00:00:00"), ("2021-01-05", "2021-03-02 10:00:00"),
        (None, "2021-02-01 08:00:00"),
    ]
    root, day = fresh_path(spark, "test", "books"), dt.date
    january, february = day(2021, 1, 1), day(2021, 2, 1)
    first = books.close_months(purchases(spark, *rows[:1]), menu(spark, 5), root)
    assert [tuple(r) for r in first.collect()] == [(january, january, 1, 5)]
    # Prices have changed since: what is booked keeps the old one.
    expected = normalise([(january, january, 1, 5), (february, january, 2, 14), (february, None, 1, 7)])
    for price in (7, 9):
        assert normalise(books.close_months(purchases(spark, *rows), menu(spark, price), root).collect()) == expected


def test_books_after_a_stop_before_the_ledger(spark, monkeypatch):
    root, src = fresh_path(spark, "test", "books"), purchases(spark, ("2021-01-31", "2021-02-01 10:00:00"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(books, "publish", stop)
        try:
            books.close_months(src, menu(spark, 5), root)
        except KeyboardInterrupt:
            pass
    assert [r.units for r in books.close_months(src, menu(spark, 5), root).collect()] == [1]


def test_reports_count_from_their_own_instant(spark):
    """The first order is known to be cancelled from noon until one o'clock, and never at its own time."""
    times = {1: "10:00:00", 2: "10:00:00", 3: "11:59:59", 4: "12:00:00", 5: "12:59:59", 6: "13:00:00"}
    facts = spark.createDataFrame(
        [(order, 5, ts(f"2021-01-01 {at}"), 2) for order, at in times.items()],
        "order_id long, customer_id long, order_time timestamp_ntz, units long",
    )
    found = history.customer_history_at_order(facts, history.state_periods(history.report_per_instant(reports(spark))))
    assert {r.order_id: (r.earlier_orders, r.earlier_units, r.days_since_last, r.known_cancelled) for r in found.collect()} == {
        1: (0, 0, None, 0), 2: (0, 0, None, 0), 3: (2, 4, 0, 0), 4: (3, 6, 0, 1), 5: (4, 8, 0, 1), 6: (5, 10, 0, 0),
    }
