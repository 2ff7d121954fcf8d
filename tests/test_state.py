"""Restartable and order-independent writes: batch append, current-state upsert, streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.plans.ingest import append_delivery_reports
from orderlens.plans.state import merge_reports, read_state
from orderlens.session import fresh_path
from orderlens.sources import loads, versions
from orderlens.sources.schemas import schema_of
from tests.helpers import normalise
from tests.seed import ts


def reports(spark):
    rows = [
        (1, 7, "2021-01-01 10:10:00", "3km", "12 mins", None, "2021-01-01 10:30:00"),
        (1, 7, "2021-01-01 10:10:00", "3km", "12 mins", None, "2021-01-01 10:30:00"),
        (1, 7, "null", "null", "null", None, "2021-01-01 10:00:00"),
        (2, 8, "2021-01-02 09:00:00", "5", "20", "", "2021-01-02 09:30:00"),
        (2, 9, "2021-01-02 09:00:00", "6", "20", "", "2021-01-02 09:30:00"),
        (3, None, "null", "null", "null", "Customer Cancellation", "2021-01-05 08:00:00"),
    ]
    return spark.createDataFrame([(*r[:-1], ts(r[-1])) for r in rows], schema_of("delivery_reports"))


def test_append_is_restartable(spark):
    src = reports(spark)
    target = fresh_path(spark, "test", "append")
    first = src.where(F.to_date("reported_at") <= F.lit(dt.date(2021, 1, 1)))
    append_delivery_reports(first, target, batches_per_commit=1)
    out = append_delivery_reports(src, target, batches_per_commit=1)
    again = append_delivery_reports(src, target, batches_per_commit=1)
    assert normalise(out.collect()) == normalise(src.collect())
    assert normalise(again.collect()) == normalise(src.collect())


def test_append_takes_dates_that_arrive_late(spark):
    """Dates 1 and 5 January first, then all: 2 January lies before the last committed date and still counts."""
    src = reports(spark)
    target = fresh_path(spark, "test", "append")
    append_delivery_reports(src.where(F.to_date("reported_at") != F.lit(dt.date(2021, 1, 2))), target)
    for _ in range(2):
        out = append_delivery_reports(src, target)
        assert normalise(out.collect()) == normalise(src.collect())


def test_append_takes_more_rows_of_a_committed_date(spark):
    """A report at 09:00, then one of 18:00 the same day, then nothing new."""
    target, src = fresh_path(spark, "test", "append"), reports(spark)
    append_delivery_reports(src.where(F.hour("reported_at") != 10), target)
    for _ in range(2):
        assert normalise(append_delivery_reports(src, target).collect()) == normalise(src.collect())


@pytest.mark.parametrize("writes", range(6))
def test_append_goes_on_after_a_stop_at_any_write(spark, monkeypatch, writes):
    """The run ends at one of its writes, and leaves half a table behind there."""
    target, src = fresh_path(spark, "test", "append"), reports(spark)
    publish, left = versions.publish, [writes]

    def stop(df, root):
        left[0] -= 1
        if left[0] < 0:
            df.write.parquet(f"{root}/{versions.new_version()}/_temporary/0")
            raise KeyboardInterrupt
        return publish(df, root)

    with monkeypatch.context() as m:
        m.setattr(versions, "publish", stop)
        m.setattr(loads, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            append_delivery_reports(src, target, batches_per_commit=1)
    assert normalise(append_delivery_reports(src, target, batches_per_commit=1).collect()) == normalise(src.collect())


def test_upsert_is_order_independent(spark):
    src = reports(spark)
    one = fresh_path(spark, "test", "state")
    whole = merge_reports(spark, one, src).collect()
    other = fresh_path(spark, "test", "state")
    merge_reports(spark, other, src.where(F.col("reported_at") >= F.lit(ts("2021-01-02 00:00:00"))))
    merge_reports(spark, other, src.where(F.col("reported_at") < F.lit(ts("2021-01-02 00:00:00"))))
    replay = merge_reports(spark, other, src).collect()
    assert normalise(whole) == normalise(replay)
    best = {r.order_id: r for r in whole}
    assert best[1].pickup_time == "2021-01-01 10:10:00"
    assert best[2].courier_id == 9


def _land(df, path):
    df.write.mode("overwrite").parquet(path)


def late_report(spark):
    """A later report for order 3, made up for the test."""
    row = (3, 4, "2021-01-06 10:00:00", "2", "9", None, ts("2021-01-06 10:30:00"))
    return spark.createDataFrame([row], schema_of("delivery_reports"))


def test_upsert_rewrites_only_touched_ranges(spark):
    path = fresh_path(spark, "test", "state")
    merge_reports(spark, path, reports(spark), orders_per_range=1)
    before = versions.buckets(spark, path)
    state = {r.order_id: r for r in merge_reports(spark, path, late_report(spark)).collect()}
    after = versions.buckets(spark, path)
    assert len(before) > 1 and before.keys() == after.keys()
    assert sum(before[b] != after[b] for b in before) == 1
    assert state[3].courier_id == 4 and state[1].pickup_time == "2021-01-01 10:10:00" and len(state) == 3


def test_stopped_merge_loses_nothing(spark, monkeypatch):
    path = fresh_path(spark, "test", "state")
    state = merge_reports(spark, path, reports(spark))
    expected = normalise(state.collect())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_reports(spark, path, late_report(spark))
    assert normalise(read_state(spark, path).collect()) == expected
    merged = {r.order_id: r.courier_id for r in merge_reports(spark, path, late_report(spark)).collect()}
    assert merged[3] == 4 and len(merged) == 3
    # The frame of the first merge still reads the rows it was made from.
    assert normalise(state.collect()) == expected


def test_each_range_has_few_files(spark):
    rows = reports(spark).select(*[c for c in schema_of("delivery_reports").fieldNames() if c != "order_id"]).crossJoin(
        spark.range(0, 5000, numPartitions=8).withColumnRenamed("id", "order_id")
    )
    path = fresh_path(spark, "test", "state")
    merge_reports(spark, path, rows, orders_per_range=10_000)
    held = versions.buckets(spark, path)
    assert 1 < len(held) < 10
    for bucket, (version, _) in held.items():
        files = versions.files(spark, f"{path}/rows/{version}/{versions.BUCKET}={bucket}")
        assert len([f for f in files if f[0].startswith("part-")]) == 1
