"""Answers on the small tables of tests.seed, worked out by hand."""

import datetime as dt

import pytest

from orderlens.operators.cleaning import clean_deliveries, clean_order_lines
from orderlens.plans import delivery, loyalty, orders
from tests.seed import delivery_tables, restaurant

BONUS = ("nigiri",)


def as_dict(df, key="customer_id"):
    rows = df.collect()
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in rows}


@pytest.fixture(scope="module")
def rest(spark):
    return restaurant(spark)


@pytest.fixture(scope="module")
def deliv(spark):
    return delivery_tables(spark)


def test_customer_questions(rest):
    p, m, _ = rest
    assert as_dict(loyalty.customer_spend(p, m)) == {"Mia": (73,), "Noor": (70,), "Ola": (48,)}
    assert as_dict(loyalty.visit_days(p)) == {"Mia": (5,), "Noor": (4,), "Ola": (1,)}
    assert as_dict(loyalty.first_purchase(p, m)) == {"Mia": ("soba", 1), "Noor": ("tempura", 1), "Ola": ("soba", 1)}
    assert [tuple(r) for r in loyalty.top_product(p, m).collect()] == [("soba", 8)]
    assert sorted(map(tuple, loyalty.favorite_products(p, m).collect())) == [
        ("Mia", "soba", 3), ("Noor", "nigiri", 2), ("Noor", "soba", 2), ("Noor", "tempura", 2), ("Ola", "soba", 3)
    ]


def test_member_questions(rest):
    p, m, mem = rest
    ledger = loyalty.member_ledger(p, m, mem)
    flags = sorted((r.customer_id, r.membership) for r in ledger.collect())
    assert flags == [("Mia", "N")] * 3 + [("Mia", "Y")] * 3 + [("Noor", "N")] * 3 + [("Noor", "Y")] * 3
    first = sorted((r.customer_id, r.product_name) for r in loyalty.first_after_joining(ledger).collect())
    assert first == [("Mia", "tempura"), ("Noor", "soba"), ("Noor", "tempura")]
    last = sorted((r.customer_id, r.product_name) for r in loyalty.last_before_joining(ledger).collect())
    assert last == [("Mia", "nigiri"), ("Noor", "nigiri"), ("Noor", "nigiri")]
    assert as_dict(loyalty.pre_membership_totals(ledger)) == {"Mia": (3, 37), "Noor": (3, 29)}
    # Ten points a unit of price and ten more for nigiri: 730 + 180 and 700 + 180.
    assert as_dict(loyalty.loyalty_points(ledger, BONUS)) == {"Mia": (910,), "Noor": (880,)}
    assert as_dict(loyalty.loyalty_points_all(p, m, mem, BONUS)) == {"Mia": (910,), "Noor": (880,), "Ola": (480,)}
    # Mia: 280 + 180 + 220 + 180 + 160; Noor, without April: 110 + 360 + 220 + 280.
    promo = loyalty.promo_points(ledger, BONUS, before=dt.date(2021, 4, 1))
    assert [tuple(r) for r in promo.collect()] == [("Mia", 1020), ("Noor", 970)]


def test_ranked_ledger_ranks_with_gaps(rest):
    rows = loyalty.ranked_ledger(*rest).collect()
    ranks = {c: sorted(r.ranking for r in rows if r.customer_id == c and r.ranking) for c in ("Mia", "Noor", "Ola")}
    assert ranks == {"Mia": [1, 2, 3], "Noor": [1, 1, 3], "Ola": []}
    assert sum(r.ranking is None for r in rows) == 9


def test_customer_tables(rest):
    p, m, mem = rest
    again = mem.unionAll(mem.where("customer_id = 'Mia'")).unionAll(mem.selectExpr("'Mia'", "DATE '2021-03-30'").limit(1))
    assert as_dict(loyalty.member_dedup(again)) == {"Mia": (dt.date(2021, 3, 5), 3, 2), "Noor": (dt.date(2021, 3, 10), 1, 1)}
    assert as_dict(loyalty.customer_profile(p, m, mem, BONUS)) == {
        "Mia": (6, 6, 73, 5, True, dt.date(2021, 3, 5), 910),
        "Noor": (6, 6, 70, 4, True, dt.date(2021, 3, 10), 880),
        "Ola": (3, 3, 48, 1, False, None, 480),
    }
    # Before joining 37 + 29, after it 36 + 41.
    assert as_dict(loyalty.member_cohort_spend(p, m, mem), "join_month") == {dt.date(2021, 3, 1): (2, 66, 77)}
    history = {(r.product_name, r.price): (r.product_ids, r.units, r.revenue) for r in loyalty.menu_price_history(p, m).collect()}
    assert history == {
        ("nigiri", 9): ([1], 4, 36), ("soba", 14): ([2], 3, 42), ("soba", 16): ([4], 5, 80), ("tempura", 11): ([3], 3, 33)
    }


def test_rfm_scores_by_rank(rest, monkeypatch):
    """Of three customers the worst scores 1, the next 1 + 5 // 3 = 2 and the best 1 + 10 // 3 = 4."""
    for slice_ in (loyalty.RANK_SLICE, 3):
        monkeypatch.setattr(loyalty, "RANK_SLICE", slice_)
        found = as_dict(loyalty.rfm_scores(rest[0], rest[1], as_of=dt.date(2021, 4, 5)))
        assert found == {"Mia": (16, 5, 73, 2, 4, 4), "Noor": (3, 4, 70, 4, 2, 2), "Ola": (32, 1, 48, 1, 1, 1)}


def test_order_metrics(deliv):
    lines, reports, _, items = deliv
    assert orders.items_ordered(lines).first()[0] == 10
    assert orders.unique_orders(lines).first()[0] == 6
    assert as_dict(orders.courier_deliveries(reports), "courier_id") == {11: (2,), 12: (2,), 13: (1,)}
    by_item = {"Calzone": (4,), "Lasagne": (3,), "Focaccia": (2,)}
    assert as_dict(orders.delivered_by_item(lines, reports, items), "item_name") == by_item
    assert as_dict(orders.delivered_by_item_semi(lines, reports, items), "item_name") == by_item
    assert as_dict(orders.customer_item_pivot(lines, [1, 2, 3])) == {201: (1, 0, 2), 202: (1, 2, 0), 203: (2, 2, 0)}
    assert orders.max_order_size(lines, reports).first()[0] == 3
    assert [r[0] for r in orders.max_order_size_ranked(lines, reports).collect()] == [3]
    # As stored, only NULL means no change; cleaned, the empty and the 'null' text do too.
    raw = {201: (1, 2), 202: (3, 0), 203: (3, 0)}
    assert as_dict(orders.change_counts(lines, reports)) == raw
    assert as_dict(orders.change_counts_semi(lines, reports)) == raw
    clean = clean_order_lines(lines)
    assert as_dict(orders.change_counts(clean, reports)) == {201: (0, 3), 202: (2, 1), 203: (3, 0)}
    assert orders.both_changes(lines, reports).first()[0] == 6
    assert orders.both_changes(clean, reports).first()[0] == 1
    assert as_dict(orders.volume_by_hour(lines), "hour_of_day") == {12: (3,), 18: (5,), 20: (2,)}
    assert [tuple(r) for r in orders.volume_by_weekday(lines).collect()] == [("Monday", 6), ("Tuesday", 2), ("Friday", 2)]


def test_delivery_performance(deliv):
    lines, reports, couriers, _ = deliv
    cl, cd = clean_order_lines(lines), clean_deliveries(reports)
    weeks = as_dict(delivery.weekly_signups(couriers), "registration_week")
    assert weeks == {dt.date(2021, 2, 5): (2,), dt.date(2021, 2, 12): (2,)}
    # Minutes from order to pickup: 15, 20, 12, 10 and 40.
    assert delivery.avg_pickup_minutes(cl, cd).first()[0] == 19.4
    assert as_dict(delivery.avg_pickup_by_courier(cl, cd), "courier_id") == {11: (17.5,), 12: (11.0,), 13: (40.0,)}
    prep = [(r.order_id, r.prepare_min, r.item_count) for r in delivery.prep_time_by_order(cl, cd).collect()]
    assert prep == [(1, 15, 1), (2, 20, 2), (3, 12, 2), (5, 10, 1), (6, 40, 3)]
    # By line 14 / 3 and 27 / 3 kilometres, by trip 10 / 2 and 18.5 / 2.
    assert as_dict(delivery.avg_customer_distance(cl, cd)) == {201: (4.67,), 202: (9.0,), 203: (7.5,)}
    assert as_dict(delivery.avg_distance_per_trip(cl, cd))[201] == (5.0,)
    assert float(delivery.duration_range(cd).first()[0]) == 13.0
    speeds = sorted((r.order_id, r.avg_speed) for r in delivery.delivery_speed(cd).collect())
    assert speeds == [(1, 20.0), (2, 25.5), (3, 20.0), (5, 24.0), (6, 30.0)]
    assert as_dict(delivery.courier_success_rate(cd), "courier_id") == {11: (100,), 12: (66,), 13: (100,)}
    assert as_dict(delivery.courier_success_rate_rounded(cd), "courier_id") == {11: (100,), 12: (67,), 13: (100,)}


def test_courier_tables(deliv):
    _, reports, couriers, _ = deliv
    cd = clean_deliveries(reports)
    card = {(r.courier_id, r.pickup_date.day): (r.deliveries, float(r.total_distance), r.mean_duration, r.mean_speed)
            for r in delivery.courier_daily_scorecard(cd).collect()}
    assert card == {(11, 3): (2, 14.5, 19.0, 22.75), (12, 4): (1, 4.0, 12.0, 20.0), (12, 7): (1, 10.0, 25.0, 24.0), (13, 10): (1, 7.5, 15.0, 30.0)}
    lags = {c: days for c, (_, _, days) in as_dict(delivery.courier_first_pickup_lag(couriers, cd), "courier_id").items()}
    assert lags == {11: 91, 12: 90, 13: 89, 14: None}
    # Reports cover 3 to 10 May.  The first cohort's weeks 12 and 13 reach into them, weeks 0 to 11 do not.
    seen = {(r.registration_week.day, r.week): r.active for r in delivery.courier_retention(couriers, cd, weeks=14).collect()}
    assert [seen[5, w] for w in (0, 11, 12, 13)] == [None, None, 1, 2]
