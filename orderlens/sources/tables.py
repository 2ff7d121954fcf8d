"""Read raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import DECLARED, schema_of
from orderlens.sources.versions import source_state


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of ``name``, failing on a missing or mistyped column."""
    declared = schema_of(name)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name} is missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


# States of files already checked against their declared schema, per Spark application.
_CHECKED: set[tuple[str, str, str]] = set()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check it against the declared schema.

    The check reads a Parquet footer, which takes about a tenth of a second, so it
    is made once for each state of the file: a file that was replaced or added to
    is checked again.  Only metadata is touched here; the scan stays lazy so that
    Catalyst can push filters and prune columns into it.
    """
    if name not in DECLARED:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(data_dir, name)
    key = (spark.sparkContext.applicationId, path, source_state(spark, data_dir, [name]))
    if key in _CHECKED:
        return spark.read.schema(schema_of(name)).parquet(path)
    checked = check_schema(spark.read.parquet(path), name)
    _CHECKED.add(key)
    return checked
