"""The measurement parser against a plain-Python statement of its rule, on random text."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from orderlens.functions.text import parse_measure

PIECES = ["4", "12", "0", "7.5", "23.45", "3.456", "0.005", ".5", "5.", "-2.25", "+8", "1e3", "99999999999",
          "km", "KM", " km", "mins", "minutes", " minute", "x", " ", "\t", "", ".", "-", "null", "NULL"]


def expected(text):
    """Drop the first run of lower-case letters, trim, read a plain decimal, round half up to 2 places."""
    if text is None or text == "null":
        return None
    rest = re.sub(r"[a-z]+", "", text, count=1).strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", rest):
        return None
    value = Decimal(rest).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return None if abs(value) >= Decimal(10) ** 10 else value


def test_parse_measure_matches_rule(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 3))) for _ in range(600)] + [None, "null"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_measure("v")).collect()]
    mismatches = [(t, g, expected(t)) for t, g in zip(texts, got) if g != expected(t)]
    assert not mismatches, mismatches[:10]
