"""Column expressions: missing values, units, id lists, time and rounding."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_ratio, round_ratio_long
from orderlens.functions.text import id_list, parse_measure, parse_timestamp_text, sentinel_to_null
from orderlens.functions.time import anchored_week_start, elapsed_seconds, minute_field, monday_week_label, whole_minutes


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [("", None), ("null", None), (None, None), ("NULL", "NULL"), (" ", " "), (" 4", " 4")])
def test_sentinels_exact(spark, raw, expected):
    assert one(spark, sentinel_to_null("v"), raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("20km", Decimal("20.00")), ("23.4 km", Decimal("23.40")), ("4.4", Decimal("4.40")), ("25mins", Decimal("25.00")),
        ("15 minute", Decimal("15.00")), ("10minutes", Decimal("10.00")), ("0", Decimal("0.00")),
        ("4.455", Decimal("4.46")), ("null", None), (None, None), ("", None), ("5KM", None), ("km", None),
    ],
)
def test_parse_measure(spark, raw, expected):
    assert one(spark, parse_measure("v"), raw) == expected


def test_parse_timestamp(spark):
    assert one(spark, parse_timestamp_text("v"), "2020-01-03 00:12:37") == dt.datetime(2020, 1, 3, 0, 12, 37)
    for bad in ("", "null", "2020-02-30 10:00:00", "2020-01-03T00:12:37", None):
        assert one(spark, parse_timestamp_text("v"), bad) is None


@pytest.mark.parametrize(
    "raw, expected",
    [("2, 6", [2, 6]), ("2,6", [2, 6]), (" 1 , 3 ", [1, 3]), ("1,,1", [1]), ("null", []), ("", []), (None, []),
     ("x, 7", [7]), ("4,14 ,20, 21", [4, 14, 20, 21])],
)
def test_id_list(spark, raw, expected):
    assert one(spark, id_list("v"), raw) == expected


def test_elapsed_and_minutes(spark):
    # A 75-minute wait, and the same wait backwards.
    df = spark.createDataFrame(
        [(dt.datetime(2021, 3, 28, 0, 30), dt.datetime(2021, 3, 28, 1, 45, 5))], "a timestamp_ntz, b timestamp_ntz"
    )
    e = elapsed_seconds("a", "b")
    r = df.select(minute_field(e).alias("f"), whole_minutes(e).alias("w"),
                  minute_field(-e).alias("nf"), whole_minutes(-e).alias("nw")).first()
    assert (r.f, r.w, r.nf, r.nw) == (15, 75, -15, -76)


def test_elapsed_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        df = spark.createDataFrame(
            [(dt.datetime(2021, 3, 28, 0, 30), dt.datetime(2021, 3, 28, 1, 45))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(elapsed_seconds("a", "b")).first()[0] == 75 * 60
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_week_buckets(spark):
    assert one(spark, monday_week_label("v"), dt.date(2021, 1, 4), "v date") == dt.date(2021, 1, 8)
    assert one(spark, anchored_week_start("v"), dt.date(2021, 1, 4), "v date") == dt.date(2021, 1, 1)
    assert one(spark, anchored_week_start("v"), dt.date(2020, 12, 31), "v date") == dt.date(2020, 12, 25)
    assert one(spark, anchored_week_start("v"), dt.date(2021, 1, 8), "v date") == dt.date(2021, 1, 8)


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(61000, 4000, 2, 3, -5, 2)], "n long, d long, p long, q long, m long, k long")
    r = df.select(
        round_ratio(F.col("n") * 60, F.col("d") * 100, 1).alias("speed"),
        round_ratio_long(F.col("p") * 100, F.col("q")).alias("pct"),
        round_ratio(F.col("m"), F.col("k"), 0).alias("neg"),
        round_ratio(F.col("m"), F.lit(0), 0).alias("zero"),
    ).first()
    # 6.1 km in 40 minutes is exactly 9.15 km/h.
    assert (r.speed, r.pct, r.neg, r.zero) == (9.2, 67, -3.0, None)
