"""Previous events and running totals against a brute-force sort."""

import datetime as dt
import random

from orderlens.operators import timeline
from orderlens.operators.timeline import with_previous, with_totals_so_far


def test_previous_event_matches_sorted_lag(spark):
    rng = random.Random(11)
    start = dt.datetime(2021, 1, 1)
    rows = []
    # Made-up events: a hot key spread over many hours, a quiet key, a NULL key, and ties on time.
    for key, n in ((1, 400), (2, 5), (None, 30)):
        for i in range(n):
            t = start + dt.timedelta(minutes=rng.randrange(0, 60 * 72))
            rows.append((key, i, t))
    rows.append((1, 10_000, rows[0][2]))
    df = spark.createDataFrame(rows, "k bigint, seq bigint, t timestamp_ntz")
    got = {(r.k, r.seq): r.prev_time for r in with_previous(df, "k", "t", ["seq"]).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        prev = None
        for r in ordered:
            expected[(key, r[1])] = prev
            prev = r[2]
    assert got == expected


def test_totals_so_far_match_a_count_by_hand(spark, monkeypatch):
    """A busy key that is cut into days, a quiet one and a NULL key, with several events at one time."""
    monkeypatch.setattr(timeline, "BUSY_ROWS", 50)
    rng, start = random.Random(12), dt.datetime(2021, 1, 1)
    rows = [
        (key, i, start + dt.timedelta(hours=rng.randrange(0, 24 * 9)), rng.choice([None, -1, 2]))
        for key, n in ((1, 300), (2, 5), (None, 30)) for i in range(n)
    ]
    df = spark.createDataFrame([(*r, r[2]) for r in rows], "k bigint, seq bigint, t timestamp_ntz, n bigint, last timestamp_ntz")
    expected = {}
    for k, seq, t, _ in rows:
        earlier = [r for r in rows if r[0] == k and r[2] < t]
        expected[k, seq] = sum(r[3] or 0 for r in earlier), max((r[2] for r in earlier), default=None)
    for counted in (None, df.where("k = 2")):  # with the second, no key counts as busy
        found = with_totals_so_far(df, "k", "t", ["n"], ["last"], counted=counted)
        assert {(r.k, r.seq): (r.n, r.last) for r in found.collect()} == expected
