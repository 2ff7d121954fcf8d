"""Typed reads and loads."""

import datetime as dt

import pytest

from orderlens.plans.cleaning import clean_order_lines_job
from orderlens.plans.loyalty import first_after_joining_job, loyalty_points_job, member_ledger_job
from orderlens.session import fresh_path
from orderlens.sources.loads import load_tables
from orderlens.sources.tables import SchemaMismatch, read_table
from orderlens.sources.versions import publish, published


def test_declared_schema_is_enforced(spark, tmp_path):
    # Files made up for the test: a member table with a text join date, and one missing it.
    spark.createDataFrame([("CUST-1", "2021-01-01")], "customer_id string, join_date string").write.parquet(
        str(tmp_path / "bad" / "loyalty_members.parquet")
    )
    spark.createDataFrame([("CUST-1",)], "customer_id string").write.parquet(
        str(tmp_path / "short" / "loyalty_members.parquet")
    )
    with pytest.raises(SchemaMismatch, match="join_date is string"):
        read_table(spark, str(tmp_path / "bad"), "loyalty_members")
    with pytest.raises(SchemaMismatch, match="join_date is missing"):
        load_tables(spark, str(tmp_path / "short"), ["loyalty_members"], fresh_path(spark, "test", "typed"))


def test_load_keeps_every_row(spark, data_root):
    data_dir = f"{data_root}/odd"
    target = fresh_path(spark, "test", "typed")
    counts = {r.table_name: (r.rows_read, r.rows_written) for r in load_tables(
        spark, data_dir, ["restaurant_purchases", "loyalty_members"], target).collect()}
    for name, (read, written) in counts.items():
        raw = spark.read.parquet(f"{data_dir}/{name}.parquet")
        assert read == written == raw.count()
        typed = published(spark, f"{target}/{name}")
        assert typed.exceptAll(raw).count() == 0
        assert raw.exceptAll(typed).count() == 0


def test_every_state_of_a_file_is_checked(spark, tmp_path):
    """A file that is replaced by one without a column fails the next load, which then writes nothing."""
    source, target = str(tmp_path), fresh_path(spark, "test", "typed")
    members = spark.createDataFrame([("CUST-1", dt.date(2021, 1, 1))], "customer_id string, join_date date")
    members.write.parquet(f"{source}/loyalty_members.parquet")
    load_tables(spark, source, ["loyalty_members"], target)
    members.drop("join_date").write.mode("overwrite").parquet(f"{source}/loyalty_members.parquet")
    with pytest.raises(SchemaMismatch, match="join_date is missing"):
        load_tables(spark, source, ["loyalty_members"], target)
    assert published(spark, f"{target}/loyalty_members").first().join_date == dt.date(2021, 1, 1)


def test_published_tables_stay_readable(spark, data_root):
    """Frames from two folders, and of two versions of one table, can be read side by side."""
    small, odd = (member_ledger_job(spark, f"{data_root}/{d}") for d in ("sf0.001", "odd"))
    lines = clean_order_lines_job(spark, f"{data_root}/sf0.001")
    assert clean_order_lines_job(spark, f"{data_root}/odd").count() != lines.count() > 0
    assert small.count() != odd.count() > 0
    root = fresh_path(spark, "test", "table")
    first = publish(spark.range(3), root)
    second = publish(spark.range(5), root)
    assert (first.count(), second.count(), published(spark, root).count()) == (3, 5, 5)


def test_member_questions_read_the_snapshot(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    files = set(member_ledger_job(spark, data_dir).inputFiles())
    assert files and set(loyalty_points_job(spark, data_dir).inputFiles()) == files
    assert set(first_after_joining_job(spark, data_dir).inputFiles()) == files
