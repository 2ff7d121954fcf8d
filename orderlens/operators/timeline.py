"""Previous events and running totals per key without gathering a key's whole history in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import null_safe_join

# A key with more rows than a window keeps in memory by itself is busy.  Few keys are, so every task can get a list of them.
BUSY_ROWS = 4096
# The shortest time between two timestamps.
INSTANT = "INTERVAL '0.000001' SECOND"


def with_previous(events: DataFrame, key: str, time: str, tiebreak: Sequence[str] = (), bucket: str = "hour",
                  out: str = "prev_time") -> DataFrame:
    """Add ``out``: the time of the key's previous event, ordered by ``time`` then ``tiebreak``.

    A window per key would put a busy key's whole history in one task.  Events
    are instead cut into ``bucket``-long slices of ``time``: the lag inside a
    (key, slice) is a window over that slice only, and the first event of a
    slice takes the last time of the key's previous non-empty slice, found by a
    window over per-slice summaries (one row per busy slice).  NULL keys form
    one key; rows with a NULL time are not expected.
    """
    order = [F.col(time), *[F.col(c) for c in tiebreak]]
    sliced = events.withColumn("_slice", F.date_trunc(bucket, time))
    in_slice = Window.partitionBy(key, "_slice").orderBy(*order)
    local = sliced.withColumn("_prev_in", F.lag(time).over(in_slice))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    summary = (
        local.groupBy(key, "_slice")
        .agg(F.max(time).alias("_last"))
        .select(key, "_slice", F.lag("_last").over(by_slice).alias("_prev_slice_last"))
    )
    return (
        null_safe_join(local, summary, [key, "_slice"])
        .withColumn(out, F.coalesce("_prev_in", "_prev_slice_last"))
        .drop("_slice", "_prev_in", "_prev_slice_last")
    )


def with_totals_so_far(events: DataFrame, key: str, time: str, sums: Sequence[str], latest: Sequence[str] = (),
                       bucket: str = "day", counted: DataFrame | None = None) -> DataFrame:
    """Replace each column of ``sums`` by its sum, and of ``latest`` by its maximum, over the key's events before this one.

    Events at the same ``time`` do not count for one another.  A window sees all events of a
    key, so that these are shuffled only once.  Busy keys are cut into ``bucket``-long slices
    of ``time``, and each slice opens with a row that holds the totals of those before it.  How
    busy a key is shows in its rows in ``counted``, or else in its events.  A sum
    without values is 0; rows with a NULL time are not expected.
    """
    totals = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(latest, "max")}
    rows = (events if counted is None else counted).groupBy(key).count()
    busy = rows.where(F.col("count") > BUSY_ROWS).select(key, F.lit(True).alias("_busy"))
    sliced = (
        null_safe_join(events, F.broadcast(busy), [key], "left")
        .withColumn("_slice", F.when(F.col("_busy"), F.date_trunc(bucket, time))).drop("_busy")
    )
    earlier_slices = f"PARTITION BY {key} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    earlier = f"PARTITION BY {key}, _slice ORDER BY {time} RANGE BETWEEN UNBOUNDED PRECEDING AND {INSTANT} PRECEDING"
    opening = (
        sliced.where(F.col("_slice").isNotNull()).groupBy(key, "_slice").agg(*[F.expr(f"{f}({c}) AS {c}") for c, f in totals.items()])
        .select(key, "_slice", *[F.expr(f"{f}({c}) OVER ({earlier_slices}) AS {c}") for c, f in totals.items()])
    )
    return (
        sliced.unionByName(opening, allowMissingColumns=True)  # without a time, and so before all others
        .withColumns({c: F.expr(f"{f}({c}) OVER ({earlier})") for c, f in totals.items()})
        .where(F.col(time).isNotNull())
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in sums}).select(*events.columns)
    )
