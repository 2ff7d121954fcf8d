"""Sessions against a brute-force walk over each customer's sorted lines."""

import datetime as dt
import random

from orderlens.plans.orders import customer_order_sessions
from orderlens.sources.schemas import schema_of


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for key in {r[1] for r in rows}:
        lines = sorted((r for r in rows if r[1] == key and r[5] is not None), key=lambda r: r[5])
        session = []
        for line in lines:
            if session and line[5] - session[-1][5] >= gap:
                out.append(_summary(key, session))
                session = []
            session.append(line)
        if session:
            out.append(_summary(key, session))
    return sorted(out, key=lambda s: (s[0] is None, s[0] or 0, s[1]))


def _summary(key, session):
    return (key, session[0][5], session[-1][5], len({r[0] for r in session}), len(session))


def test_sessions_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2021, 3, 1, 23, 0)
    rows = []
    order_id = 0
    # Made-up order lines: a busy customer across hours and midnight, a quiet one, a NULL customer,
    # gaps of exactly 30 minutes, repeated lines and a line without an order time.
    for customer, n in ((1, 300), (2, 6), (None, 20)):
        t = base
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 1, 7, 29, 30, 31, 45, 90]))
            order_id += 1
            for _ in range(rng.randint(1, 3)):
                rows.append((order_id, customer, 1, None, None, t, t))
    rows.append((order_id + 1, 1, 1, None, None, None, base))
    df = spark.createDataFrame(rows, schema_of("order_lines"))
    got = sorted(
        (tuple(r) for r in customer_order_sessions(df).collect()),
        key=lambda s: (s[0] is None, s[0] or 0, s[1]),
    )
    assert got == brute_force(rows)
