"""Typed loads and batch-by-batch appends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.sources.tables import read_table
from orderlens.sources.versions import merge_into, part_states, publish, published, read_keyed, source_key

__all__ = ["append_in_batches", "arrival_day", "cast_by_name", "day_states", "load_tables", "source_key"]

NO_DAY = -(10**6)

def load_tables(spark: SparkSession, data_dir: str, names, dest_root: str) -> DataFrame:
    """Read each raw table with its declared schema and publish it as a typed table under ``dest_root``.

    Fails before writing anything if a file lacks a declared column or stores
    it with another type.  Rows are copied as they are: repeats, NULLs,
    sentinels and unknown ids included.  Returns (table_name, rows_read,
    rows_written) per table.
    """
    frames = {name: read_table(spark, data_dir, name) for name in names}
    rows = [(name, df.count(), publish(df, f"{dest_root}/{name}").count()) for name, df in frames.items()]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target columns by name, cast to the target types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def arrival_day(time: str) -> Column:
    """The day of a column ``time`` in days since 1970; rows without a time form a day before all others."""
    return F.coalesce(F.unix_date(F.to_date(time)), F.lit(NO_DAY)).cast("long")


def day_states(rows: DataFrame, time: str) -> dict[int, tuple[int, int]]:
    """For each arrival day the number of rows and a digest of them, whatever their order."""
    return part_states(rows, arrival_day(time))


def append_in_batches(rows: DataFrame, target: str, schema: StructType, time: str,
                      batches_per_commit: int = 128) -> DataFrame:
    """Bring the table at ``target`` up to date with ``rows``, the source as it stands now, batch by batch.

    A batch holds the rows of one day of the column ``time``.  The ledger beside the
    table has the number and a digest of each committed batch's rows.  A batch that is
    new, or has got more rows since, is written and takes the place of what the table
    held of that day; all others are left alone.  So no row is lost or added twice, late
    days and late rows included.  Repeated input rows stay as often as they occur.

    Several batches share one write job (``batches_per_commit``).  A table counts by its
    newest complete version, and so does the ledger, which is written last: after a stop
    at any point the next run takes the open batches up again.
    """
    spark = rows.sparkSession
    source = cast_by_name(rows, schema)
    ledger = published(spark, f"{target}/ledger")
    done = {} if ledger is None else {r.day: (r.n, r.digest) for r in ledger.collect()}
    now = day_states(source, time)
    pending = sorted(day for day, state in now.items() if done.get(day) != state)
    for start in range(0, len(pending), batches_per_commit):
        group = pending[start : start + batches_per_commit]
        part = source.where(arrival_day(time).isin(group))
        merge_into(part, target, lambda _: arrival_day(time), lambda: 1, lambda _: part)
        done |= {day: now[day] for day in group}
        states = [(day, *state) for day, state in done.items()]
        publish(spark.createDataFrame(states, "day long, n long, digest long").coalesce(1), f"{target}/ledger")
    return read_keyed(spark, target, schema)
