"""Learned models: customer segments, delivery duration and cancellation risk.

Training uses Spark ML, whose fitting runs as distributed aggregations; only
model parameters (a handful of numbers) reach the Spark driver.  Orders with
``order_id % 5 == 0`` are held out for evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import CANCEL_REASONS
from orderlens.operators.cleaning import clean_deliveries
from orderlens.operators.latest import latest_report_per_order
from orderlens.session import checkpoint_root
from orderlens.sources.tables import read_table

SEGMENT_AS_OF = dt.date(2022, 1, 1)
HOLD_OUT_MODULUS = 5
FEATURES = ("orders", "items", "recency_days")


def held_out(order_id: Column | str = "order_id") -> Column:
    return (F.col(order_id) if isinstance(order_id, str) else order_id) % HOLD_OUT_MODULUS == 0


# --------------------------------------------------------------------------- customer segments


def customer_features(lines: DataFrame, as_of: dt.date = SEGMENT_AS_OF) -> DataFrame:
    """Orders, lines and days since the latest order date, per delivery customer."""
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").cast("double").alias("orders"),
            F.count(F.lit(1)).cast("double").alias("items"),
            F.datediff(F.lit(as_of), F.max(F.to_date("order_time"))).cast("double").alias("recency_days"),
        )
    )


def _nearest(centres: list[list[float]], cols: list[Column]) -> Column:
    """Index of the nearest centre (squared Euclidean distance), as a column expression."""
    dists = [sum((c - F.lit(v)) * (c - F.lit(v)) for c, v in zip(cols, centre)) for centre in centres]
    best = F.least(*dists)
    expr = F.lit(len(centres) - 1)
    for i in range(len(centres) - 2, -1, -1):
        expr = F.when(dists[i] == best, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def customer_segments(lines: DataFrame, k: int = 4, as_of: dt.date = SEGMENT_AS_OF, seed: int = 7) -> DataFrame:
    """k-means segments over standardised orders, items and recency.

    Spark ML's k-means|| picks the starting centres; Lloyd rounds then run
    until no customer changes segment, so every centre is the mean of its
    members and every customer's centre is its nearest.  Assignment is a
    column expression over k literal centres, evaluated inside the tasks, so a
    round writes nothing.  Each round brings customers closer to their centres, so
    no assignment comes back and the rounds end by themselves.
    """
    feats = customer_features(lines, as_of)
    stats = feats.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    z_cols = []
    for f in FEATURES:
        sd = stats[f"s_{f}"] or 0.0
        z = (F.col(f) - F.lit(stats[f"m_{f}"] or 0.0)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        z_cols.append(z.alias(f"z_{f}"))
    z = feats.select("customer_id", *z_cols).checkpoint(eager=True)
    names = [f"z_{f}" for f in FEATURES]
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50, tol=0.0).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    cols = [F.col(n) for n in names]
    moved = True
    while moved:
        rows = z.groupBy(_nearest(centres, cols).alias("segment")).agg(*[F.avg(n).alias(n) for n in names]).collect()
        means = {r["segment"]: [float(r[n]) for n in names] for r in rows}
        before, centres = centres, [means.get(i, centres[i]) for i in range(len(centres))]
        moved = centres != before and not z.where(_nearest(centres, cols) != _nearest(before, cols)).isEmpty()
    assigned = z.withColumn("segment", _nearest(centres, cols))
    lookup = F.create_map(*[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(v) for v in c]))])
    centre = lookup[F.col("segment")]
    return assigned.select(
        "customer_id", "segment",
        centre[0].alias("c_orders"), centre[1].alias("c_items"), centre[2].alias("c_recency"),
    )


# --------------------------------------------------------------------------- delivery duration


def duration_training_rows(reports: DataFrame) -> DataFrame:
    """Current report per order, cleaned, with a pickup, a distance and a positive duration."""
    current = clean_deliveries(latest_report_per_order(reports))
    return current.where(
        F.col("pickup_time").isNotNull() & F.col("distance").isNotNull() & (F.col("duration") > 0)
    ).select(
        "order_id",
        F.col("distance").cast("double").alias("distance"),
        F.hour("pickup_time").cast("double").alias("hour"),
        (F.dayofweek("pickup_time") - 1).cast("double").alias("weekday"),
        F.col("duration").cast("double").alias("label"),
    )


def _encoded_pipeline(categorical: list[str], numeric: list[str], estimator) -> Pipeline:
    enc = OneHotEncoder(inputCols=categorical, outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features")
    return Pipeline(stages=[enc, assembler, estimator])


def delivery_duration_model(reports: DataFrame) -> DataFrame:
    """Predict held-out delivery durations from distance, pickup hour and weekday."""
    checkpoint_root(reports.sparkSession)
    rows = duration_training_rows(reports).checkpoint()  # every fitting step reads them
    pipeline = _encoded_pipeline(["hour", "weekday"], ["distance"], LinearRegression(regParam=0.0))
    model = pipeline.fit(rows.where(~held_out()))
    return model.transform(rows.where(held_out())).select("order_id", F.col("prediction").alias("predicted_duration"))


# --------------------------------------------------------------------------- cancellation risk


def cancellation_rows(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Per order with lines and a report: cancelled label from its current report, line features."""
    label = F.col("cancellation").isin(*cancel_reasons).cast("double")
    current = latest_report_per_order(reports).select("order_id", F.coalesce(label, F.lit(0.0)).alias("label"))
    feats = lines.groupBy("order_id").agg(
        F.min("order_time").alias("first_time"), F.count(F.lit(1)).cast("double").alias("lines")
    )
    return feats.join(current, "order_id").select(
        "order_id", "label", "lines",
        F.coalesce(F.hour("first_time"), F.lit(24)).cast("double").alias("hour"),
        F.coalesce(F.dayofweek("first_time") - 1, F.lit(7)).cast("double").alias("weekday"),
    )


def cancellation_risk_model(lines: DataFrame, reports: DataFrame, cancel_reasons=CANCEL_REASONS) -> DataFrame:
    """Score held-out orders with the probability of cancellation."""
    checkpoint_root(lines.sparkSession)
    rows = cancellation_rows(lines, reports, cancel_reasons).checkpoint()  # every fitting step reads them
    pipeline = _encoded_pipeline(["hour", "weekday"], ["lines"], LogisticRegression(maxIter=100, regParam=0.0))
    model = pipeline.fit(rows.where(~held_out()))
    return model.transform(rows.where(held_out())).select(
        "order_id", vector_to_array("probability")[1].alias("risk")
    )


# --------------------------------------------------------------------------- jobs


def customer_segments_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segments over standardised orders, items and recency. Reads the raw tables under ``data_dir``."""
    return customer_segments(read_table(spark, data_dir, "order_lines"))


def delivery_duration_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out delivery durations from distance, pickup hour and weekday.

    Reads the raw tables under ``data_dir``.
    """
    return delivery_duration_model(read_table(spark, data_dir, "delivery_reports"))


def cancellation_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out orders with the probability of cancellation. Reads the raw tables under ``data_dir``."""
    return cancellation_risk_model(read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "delivery_reports"))
