"""Boundaries of the courier retention and shift-load answers."""

import datetime as dt

from orderlens.operators.cleaning import clean_deliveries
from orderlens.plans import delivery
from orderlens.sources.schemas import schema_of
from tests.seed import ts


def reports(spark, rows):
    return spark.createDataFrame(
        [(o, c, p, dist, dur, None, ts("2021-04-01 00:00:00")) for o, c, p, dist, dur in rows], schema_of("delivery_reports")
    )


def test_retention_weeks(spark):
    # Made-up couriers: one signed up on Monday 2021-01-04, one without a date.
    couriers = spark.createDataFrame([(1, dt.date(2021, 1, 4)), (2, None)], schema_of("couriers"))
    rows = [
        (1, 1, "2021-01-04 09:00:00", "3", "10"),   # day 0 -> week 0
        (2, 1, "2021-01-04 18:00:00", "3", "10"),   # same week again
        (3, 1, "2021-02-28 09:00:00", "3", "10"),   # day 55 -> week 7
        (4, 1, "2021-03-01 09:00:00", "3", "10"),   # day 56 -> outside the eight weeks
        (5, 1, "2021-01-03 09:00:00", "3", "10"),   # before sign-up
        (6, 2, "2021-01-05 09:00:00", "3", "10"),   # courier without a sign-up date
    ]
    out = {r.week: r for r in delivery.courier_retention(couriers, clean_deliveries(reports(spark, rows))).collect()}
    assert sorted(out) == list(range(8))
    assert {w for w, r in out.items() if r.active} == {0, 7}
    assert all(r.couriers == 1 and r.registration_week == dt.date(2021, 1, 8) for r in out.values())
    assert out[0].active_share == 1.0 and out[3].active_share == 0.0


def test_shift_load(spark):
    rows = [
        (1, 7, "2021-01-04 09:00:00", "3km", "30 mins"),
        (2, 7, "2021-01-04 10:00:00", "5km", "15 mins"),
        (3, 7, "null", "null", "null"),
    ]
    r = delivery.courier_shift_load(clean_deliveries(reports(spark, rows))).collect()
    assert len(r) == 1
    day = r[0]
    assert day.deliveries == 2 and day.last_dropoff == dt.datetime(2021, 1, 4, 10, 15)
    assert (day.span_minutes, day.busy_minutes, day.idle_minutes) == (75.0, 45.0, 30.0)
