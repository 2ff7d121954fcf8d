"""How many things go on at once, by clock hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import hour_start


def busy_hours(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and clock hour: intervals under way at its start, begun in it, and in all, and the most at any instant.

    ``intervals`` has ``begin`` and ``end``, zone-free timestamps, ``end`` after ``begin`` and
    not part of the interval.  The result has ``hour_start``, ``open_at_start``, ``started``,
    ``in_all`` and ``peak`` for every hour that an interval touches.  Each interval adds one
    when it begins and takes it away when it ends.  These changes are summed per hour and
    instant before they are put in order, so an hour has at most a row for each of its
    instants, however many intervals it sees.  A NULL key is a key like any other.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = hour_start("begin"), hour_start(F.col("end") - F.expr("INTERVAL 0.000001 SECOND"))
    # Hours are counted in whole numbers, as clocks that jump in some time zones play no part.
    apart = F.floor((last - first).cast("long") / 3600).cast("int")
    hours = intervals.withColumn("first", first).withColumn("nth", F.explode(F.sequence(F.lit(0), apart)))
    hours = hours.withColumn("hour_start", F.col("first") + F.make_dt_interval(hours=F.col("nth")))
    new = (F.col("nth") == 0).cast("int")
    begin = F.struct(F.greatest("begin", "hour_start").alias("at"), F.lit(1).alias("change"), new.alias("new"))
    end = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("new"))
    changes = (
        hours.select(
            *keys, "hour_start",
            F.inline(F.when(F.col("end") < F.col("hour_start") + hour, F.array(begin, end)).otherwise(F.array(begin))),
        )
        .groupBy(*keys, "hour_start", "at")
        .agg(F.sum("change").alias("change"), F.sum("new").alias("started"), F.count_if(F.col("change") > 0).alias("in_all"))
    )
    so_far = Window.partitionBy(*keys, "hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    at_start = F.when(F.col("at") == F.col("hour_start"), F.col("change"))
    return (
        changes.withColumn("open", F.sum("change").over(so_far))
        .groupBy(*keys, "hour_start")
        .agg(
            F.coalesce(F.sum(at_start), F.lit(0)).alias("open_at_start"), F.sum("started").alias("started"),
            F.sum("in_all").alias("in_all"), F.max("open").alias("peak"),
        )
    )
