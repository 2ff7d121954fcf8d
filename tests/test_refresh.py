"""Refresh of the published tables day by day, against the tables made from all rows at once."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_deliveries, clean_order_lines
from orderlens.operators.latest import latest_report_per_order
from orderlens.plans import refresh
from orderlens.plans.loyalty import first_after_joining_job, member_ledger
from orderlens.plans.marts import order_facts, order_facts_job
from orderlens.session import fresh_path
from orderlens.sources import versions
from orderlens.sources.tables import read_table
from tests.helpers import normalise

SOURCES = (*refresh.ARRIVALS, "menu_products", "loyalty_members")


def whole(spark, data_dir):
    t = {s: read_table(spark, data_dir, s) for s in SOURCES}
    lines, reports = t["order_lines"], t["delivery_reports"]
    return {
        "clean_order_lines": clean_order_lines(lines),
        "clean_deliveries": clean_deliveries(reports),
        "delivery_status_upsert": latest_report_per_order(reports),
        "order_facts": order_facts(lines, reports),
        "member_ledger": member_ledger(t["restaurant_purchases"], t["menu_products"], t["loyalty_members"]),
    }


def land(spark, source, data_dir, part):
    """Add the rows of ``source`` for which ``part`` holds; menu and members are there from the start."""
    for name in SOURCES:
        rows = read_table(spark, source, name)
        if name in refresh.ARRIVALS:
            rows = rows.where(part(F.xxhash64(F.to_date(refresh.ARRIVALS[name])), F.xxhash64(*rows.columns)))
            rows.write.mode("append").parquet(f"{data_dir}/{name}.parquet")
        elif not versions.files(spark, f"{data_dir}/{name}.parquet"):
            rows.write.parquet(f"{data_dir}/{name}.parquet")


def assert_up_to_date(spark, data_dir, root):
    commit = versions.read_commit(spark, root)
    for name, expected in whole(spark, data_dir).items():
        found = versions.committed(spark, root, commit, name).select(*expected.columns)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), name


def test_days_in_any_order_and_rows_that_come_late(spark, data_root):
    """A third of the days, then most of the others, then rows that were missing from days already applied."""
    source, data_dir, root = f"{data_root}/odd", fresh_path(spark, "test", "landed"), fresh_path(spark, "test", "refresh")
    for part in (
        lambda day, row: (F.pmod(day, F.lit(3)) == 0) & (F.pmod(row, F.lit(5)) > 0),
        lambda day, row: (F.pmod(day, F.lit(3)) > 0) & (F.pmod(row, F.lit(5)) > 0),
        lambda day, row: F.pmod(row, F.lit(5)) == 0,
    ):
        land(spark, source, data_dir, part)
        counts = refresh.refresh_tables(spark, data_dir, root, orders_per_range=300)
        assert dict(map(tuple, counts.collect())) == {t: df.count() for t, df in whole(spark, data_dir).items()}
        assert_up_to_date(spark, data_dir, root)
    before = versions.latest(spark, f"{root}/commits")
    refresh.refresh_tables(spark, data_dir, root, orders_per_range=300)
    assert versions.latest(spark, f"{root}/commits") == before


def test_first_run_takes_ranges_from_what_it_writes(spark, data_root, monkeypatch):
    """Only later runs read the arrived rows once more, to find the parts that they replace."""
    data_dir, root, looked_up = f"{data_root}/sf0.001", fresh_path(spark, "test", "refresh"), []
    distinct = type(spark.range(1)).distinct
    monkeypatch.setattr(type(spark.range(1)), "distinct", lambda rows: looked_up.append(rows.columns) or distinct(rows))
    refresh.refresh_tables(spark, data_dir, root)
    assert not looked_up
    assert_up_to_date(spark, data_dir, root)


@pytest.mark.parametrize("stop_at", ["order_facts", "member_ledger", "commit"])
def test_stopped_run_changes_nothing(spark, data_root, monkeypatch, stop_at):
    source, data_dir, root = f"{data_root}/odd", fresh_path(spark, "test", "landed"), fresh_path(spark, "test", "refresh")
    land(spark, source, data_dir, lambda day, row: F.pmod(day, F.lit(2)) == 0)
    before = normalise(refresh.refresh_tables(spark, data_dir, root).collect())
    land(spark, source, data_dir, lambda day, row: F.pmod(day, F.lit(2)) == 1)
    write = refresh.write_buckets

    def stop(*args):
        if stop_at == "commit" or stop_at in args[1]:
            raise KeyboardInterrupt
        return write(*args)

    with monkeypatch.context() as m:
        m.setattr(refresh, "write_commit" if stop_at == "commit" else "write_buckets", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_tables(spark, data_dir, root)
    commit = versions.read_commit(spark, root)
    assert normalise((t, versions.committed(spark, root, commit, t).count()) for t in refresh.TABLES) == before
    refresh.refresh_tables(spark, data_dir, root)
    assert_up_to_date(spark, data_dir, root)


def test_new_members_change_the_whole_ledger_and_questions_read_it(spark, data_root):
    data_dir = fresh_path(spark, "test", "landed")
    land(spark, f"{data_root}/odd", data_dir, lambda day, row: F.lit(True))
    refresh.nightly_refresh_run_job(spark, data_dir)
    buyer = read_table(spark, data_dir, "restaurant_purchases").select("customer_id").first()[0]
    joined = spark.createDataFrame([(buyer,)], "customer_id string").withColumn("join_date", F.lit("2020-07-01").cast("date"))
    joined.write.mode("append").parquet(f"{data_dir}/loyalty_members.parquet")
    refresh.nightly_refresh_run_job(spark, data_dir)
    root = versions.refresh_root(spark, data_dir)
    assert_up_to_date(spark, data_dir, root)
    assert buyer in {r.customer_id for r in first_after_joining_job(spark, data_dir).collect()}
    assert all(root in f for f in order_facts_job(spark, data_dir).inputFiles())
