"""Join helpers give the same rows as plain joins."""

import pytest

from orderlens.operators.joins import null_safe_join, salted_join
from tests.helpers import normalise


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up purchases: one hot customer with most rows, repeated rows, a customer without a member row.
    big = spark.createDataFrame(
        [("HOT", i % 5, i % 3) for i in range(400)] + [("A", 1, 1)] * 3 + [("NOJOIN", 2, 2)],
        "customer_id string, day int, product int",
    )
    small = spark.createDataFrame([("HOT", 10), ("HOT", 11), ("A", 12)], "customer_id string, join_day int")
    got = salted_join(big, small, ["customer_id"], how, salts=8)
    plain = big.join(small, ["customer_id"], how)
    assert got.columns == plain.columns
    assert normalise(got.collect()) == normalise(plain.collect())


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), (2, 2)], "k bigint, a int")
    right = spark.createDataFrame([(None, "x"), (2, "y")], "k bigint, b string")
    rows = {r.a: (r.k, r.b) for r in null_safe_join(left, right, ["k"]).collect()}
    assert rows == {1: (None, "x"), 2: (2, "y")}
