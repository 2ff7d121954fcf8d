"""Laws of the learned models and error bounds of the approximate aggregates."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_deliveries
from orderlens.plans import approx, models
from orderlens.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_segments_are_stable_kmeans(spark, data_dir):
    seg = models.customer_segments_kmeans_job(spark, data_dir).cache()
    lines = read_table(spark, data_dir, "order_lines")
    feats = models.customer_features(lines)
    stats = feats.agg(*[F.avg(f).alias(f"m{f}") for f in models.FEATURES],
                      *[F.stddev_pop(f).alias(f"s{f}") for f in models.FEATURES]).first()
    z = feats.select("customer_id", *[((F.col(f) - stats[f"m{f}"]) / stats[f"s{f}"]).alias(f) for f in models.FEATURES])
    rows = z.join(seg, "customer_id").collect()
    assert len(rows) == feats.count()
    centres = {r.segment: (r.c_orders, r.c_items, r.c_recency) for r in rows}
    assert sorted(centres) == [0, 1, 2, 3]
    for s, c in centres.items():
        members = [r for r in rows if r.segment == s]
        for i, f in enumerate(models.FEATURES):
            assert math.isclose(sum(r[f] for r in members) / len(members), c[i], abs_tol=1e-6)
    for r in rows:
        own = sum((r[f] - centres[r.segment][i]) ** 2 for i, f in enumerate(models.FEATURES))
        best = min(sum((r[f] - c[i]) ** 2 for i, f in enumerate(models.FEATURES)) for c in centres.values())
        assert own <= best + 1e-9


def test_duration_model_beats_median(spark, data_dir):
    pred = models.delivery_duration_model_job(spark, data_dir)
    rows = models.duration_training_rows(read_table(spark, data_dir, "delivery_reports")).where(models.held_out())
    median = rows.agg(F.percentile("label", 0.5)).first()[0]
    mae, base = pred.join(rows, "order_id").agg(
        F.avg(F.abs(F.col("predicted_duration") - F.col("label"))), F.avg(F.abs(F.lit(median) - F.col("label")))
    ).first()
    assert pred.count() == rows.count()
    assert mae <= 0.75 * base


def test_cancellation_model_ranks_risk(spark, data_dir):
    risk = models.cancellation_risk_model_job(spark, data_dir)
    labels = models.cancellation_rows(
        read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "delivery_reports")
    ).where(models.held_out()).select("order_id", "label")
    scored = risk.join(labels, "order_id")
    assert scored.count() == labels.count()
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.6


def test_distinct_counts_within_five_percent(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    exact = dict(
        lines.where(F.col("order_time").isNotNull()).groupBy(F.to_date("order_time"))
        .agg(F.count_distinct("customer_id")).collect()
    )
    got = dict(approx.approx_daily_customers(lines).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    purchases = read_table(spark, data_dir, "restaurant_purchases")
    exact = dict(
        purchases.where(F.col("order_date").isNotNull()).groupBy(F.trunc("order_date", "month"))
        .agg(F.count_distinct("customer_id")).collect()
    )
    got = dict(approx.approx_monthly_guests(purchases).collect())
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_duration_quantile_ranks(spark, data_dir):
    cd = clean_deliveries(read_table(spark, data_dir, "delivery_reports"))
    got = {r.courier_id: r for r in approx.approx_courier_duration_quantiles(cd).collect()}
    values = {}
    for r in cd.where(F.col("pickup_time").isNotNull() & F.col("duration").isNotNull()).select("courier_id", "duration").collect():
        values.setdefault(r.courier_id, []).append(float(r.duration))
    assert got.keys() == values.keys()
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[k].median_duration), (0.9, got[k].p90_duration)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(rk - target) <= tol for rk in ranks)


def test_top_customers(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    top = approx.top_customers(lines).collect()
    exact = sorted(
        lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count().collect(),
        key=lambda r: -r["count"],
    )
    assert len(top) == 20
    assert [r.units for r in top] == [r["count"] for r in exact[:20]]
