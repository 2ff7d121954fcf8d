"""How many tasks share the rows of a table that is grouped or sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task gets: few enough to group or sort them in a few hundred MB.
TASK_ROWS = 1_500_000


def task_count(rows: DataFrame) -> int:
    """Number of tasks for ``rows``: it rises with them, so the memory of one task stays the same.

    Counting a stored table reads only the footers of its files.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt over :func:`task_count` tasks, equal ``keys`` to the same one."""
    return rows.repartition(task_count(rows), *keys)
