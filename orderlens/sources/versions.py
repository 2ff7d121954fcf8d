"""Tables that change by adding a version: nothing that a reader may hold is ever deleted.

A version is a folder of its own.  It counts once Spark has written its success
marker, so a job that stops half-way leaves the table as it was, and frames that
read an older version stay readable.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import work_path


def files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of a file or of what a folder holds; empty if there is neither."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(target):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in system.listStatus(target))


def new_version() -> str:
    """A name that sorts behind all earlier ones."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version under ``root``."""
    for name in sorted((f[0] for f in files(spark, root) if f[0].startswith("v")), reverse=True):
        if any(f[0] == "_SUCCESS" for f in files(spark, f"{root}/{name}")):
            return f"{root}/{name}"
    return None


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``root`` and read it back."""
    path = f"{root.rstrip('/')}/{new_version()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of the table at ``root``, or None if there is none."""
    path = latest(spark, root.rstrip("/"))
    return None if path is None else spark.read.parquet(path)


def source_key(data_dir: str) -> str:
    """Short stable key of a source folder, used to keep per-source targets apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def source_state(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Short key of a source folder and the files that its tables have just now."""
    found = [(t, files(spark, f"{data_dir.rstrip('/')}/{t}.parquet")) for t in sorted(tables)]
    return hashlib.sha1(repr((data_dir.rstrip("/"), found)).encode()).hexdigest()[:16]


def snapshot(
    spark: SparkSession, name: str, data_dir: str, tables: Iterable[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """A table derived from raw tables: written once for each state of their files, then read by all who ask.

    If a refresh has brought the table up to that state, its rows are read and nothing is written.
    """
    state = source_state(spark, data_dir, tables)
    root = work_path(spark, "tables", f"{name}-{state}")
    found = published(spark, root)
    if found is None:
        group = refresh_root(spark, data_dir)
        commit = read_commit(spark, group)
        found = committed(spark, group, commit, name) if commit.made_from.get(name) == state else None
    return publish(build(), root) if found is None else found


# --------------------------------------------------------------------------- tables with keys

BUCKET = "_bucket"


def buckets(spark: SparkSession, root: str) -> dict[int, tuple[str, int]]:
    """For each bucket of a keyed table the version that holds its rows, and the table's bucket width."""
    current = published(spark, f"{root}/manifest")
    return {} if current is None else {r.bucket: (r.version, r.width) for r in current.collect()}


def read_buckets(spark: SparkSession, root: str, held: dict[int, tuple[str, int]], schema: StructType) -> DataFrame:
    paths = [f"{root}/rows/{version}/{BUCKET}={bucket}" for bucket, (version, _) in held.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, root: str, version: str, bucket: Column) -> list[int]:
    """Write ``rows`` as parts of the keyed table at ``root``, in few files each, and return the buckets that have any."""
    path = f"{root}/rows/{version}"
    rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
    return [int(f[0].split("=")[1]) for f in files(rows.sparkSession, path) if f[0].startswith(f"{BUCKET}=")]


def part_states(rows: DataFrame, part: Column) -> dict[int, tuple[int, int]]:
    """For each ``part`` the number of its rows and a digest of them, whatever their order."""
    digest = F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(2**32)))
    found = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))
    return {r.part: (r.n, r.digest) for r in found.collect()}


def merge_into(
    updates: DataFrame, root: str, bucket: Callable[[int], Column], width: Callable[[], int],
    combine: Callable[[DataFrame], DataFrame], skip_unchanged: bool = False,
) -> None:
    """Merge ``updates`` into the keyed table at ``root``.

    ``bucket`` places a row by its key, given the width that the table's first
    merge has got from ``width``.  Only the buckets that the updates touch are read,
    put through ``combine`` together with them and written anew, in few files each.
    The manifest that names the current version of every bucket is written last: a
    merge that stops before leaves the table unchanged.  One job merges at a time.

    With ``skip_unchanged`` the merged rows are compared with the stored ones first, and
    buckets in which they are the same stay as they are.  That pays if updates often repeat.
    """
    spark, schema = updates.sparkSession, updates.schema
    held = buckets(spark, root)
    size = next(iter(held.values()))[1] if held else width()
    touched = [r[0] for r in updates.select(bucket(size)).distinct().collect()]
    if not touched:
        return
    stored = read_buckets(spark, root, {b: held[b] for b in touched if b in held}, schema)
    merged = combine(stored.unionByName(updates))
    if skip_unchanged and any(b in held for b in touched):
        before, after = part_states(stored, bucket(size)), part_states(merged.select(*stored.columns), bucket(size))
        touched = [b for b in touched if before.get(b) != after.get(b)]
        if not touched:
            return
        merged = merged.where(bucket(size).isin(touched))
    version = new_version()
    write_buckets(merged, root, version, bucket(size))
    write_manifest(spark, root, held | {b: (version, size) for b in touched})


def write_manifest(spark: SparkSession, root: str, held: dict[int, tuple[str, int]]) -> None:
    """Make ``held`` the current buckets of the keyed table at ``root``."""
    rows = [(b, v, w) for b, (v, w) in held.items()]
    publish(spark.createDataFrame(rows, "bucket long, version string, width long").coalesce(1), f"{root}/manifest")


def replace_bucket(rows: DataFrame, root: str, bucket: int) -> None:
    """Make ``rows`` all that one bucket of the keyed table at ``root`` holds.

    Each task writes the rows that it has, so a large bucket never passes through a single task.
    """
    spark, version = rows.sparkSession, new_version()
    rows.write.parquet(f"{root}/rows/{version}/{BUCKET}={bucket}")
    write_manifest(spark, root, buckets(spark, root) | {bucket: (version, 1)})


def read_keyed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All current rows of a keyed table; what it costs does not depend on the number of merges."""
    return read_buckets(spark, root, buckets(spark, root), schema)


# Batches that wait beside a keyed table before they are merged into it together.
WAITING_BATCHES = 64


def add_batch(updates: DataFrame, root: str, merge: Callable[[DataFrame], None], most: int = WAITING_BATCHES) -> None:
    """Add ``updates`` to the keyed table at ``root`` at the cost of their own rows, however large the table is.

    They wait beside the table, and :func:`read_with_waiting` gives both.  Once ``most`` batches
    wait, ``merge`` merges the rows of all into the table.  A stop at any point can leave rows in
    both places or twice, so what combines them must not mind repeated rows.
    """
    spark, version = updates.sparkSession, new_version()
    updates.write.parquet(f"{root}/batches/{version}")
    waiting = [*waiting_batches(spark, root), version]
    if len(waiting) >= most:
        merge(read_waiting(spark, root, waiting, updates.schema))
        waiting = []
    publish(spark.createDataFrame([(v,) for v in waiting], "version string").coalesce(1), f"{root}/waiting")


def waiting_batches(spark: SparkSession, root: str) -> list[str]:
    current = published(spark, f"{root}/waiting")
    return [] if current is None else sorted(r.version for r in current.collect())


def read_waiting(spark: SparkSession, root: str, waiting: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{root}/batches/{version}" for version in waiting])


def read_with_waiting(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a keyed table and of the batches that wait beside it, not yet combined."""
    waiting, stored = waiting_batches(spark, root), read_keyed(spark, root, schema)
    return stored.unionByName(read_waiting(spark, root, waiting, schema)) if waiting else stored


def latest_of(keys: list[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Combine rows by keeping for each key the one with the greatest ``order``."""

    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*keys, order)]
        best = F.max(F.struct(order, *others)).alias("best")
        return rows.groupBy(*keys).agg(best).select(*[c if c in keys else F.col(f"best.{c}").alias(c) for c in rows.columns])

    return combine


# --------------------------------------------------------------------------- keyed tables that change together

# Day on which a row arrived, in days since 1970; no column of the tables that readers see.
ARRIVED = "_arrived"
COMMIT_COLUMNS = "kind string, name string, number long, version string, size long, digest long"


@dataclass
class Commit:
    """What a group of keyed tables holds at one instant, and from what it was made."""

    held: dict[str, dict[int, tuple[str, int]]] = field(default_factory=dict)  # by table and bucket: version and bucket width
    applied: dict[tuple[str, int], tuple[int, int]] = field(default_factory=dict)  # by source and day: rows and their digest
    made_from: dict[str, str] = field(default_factory=dict)  # by table: state of its source files


def refresh_root(spark: SparkSession, data_dir: str) -> str:
    """Where the tables that are refreshed from ``data_dir`` live."""
    return work_path(spark, "refresh", source_key(data_dir))


def read_commit(spark: SparkSession, root: str) -> Commit:
    """The newest complete commit of the group at ``root``; an empty one if there is none."""
    commit, rows = Commit(), published(spark, f"{root}/commits")
    for r in rows.collect() if rows is not None else ():
        if r.kind == "bucket":
            commit.held.setdefault(r.name, {})[r.number] = (r.version, r.size)
        elif r.kind == "day":
            commit.applied[r.name, r.number] = (r.size, r.digest)
        else:
            commit.made_from[r.name] = r.version
    return commit


def write_commit(spark: SparkSession, root: str, commit: Commit) -> None:
    """Make ``commit`` the newest state of all tables of the group, at one instant."""
    rows = [("bucket", t, b, v, w, None) for t, held in commit.held.items() for b, (v, w) in held.items()]
    rows += [("day", source, day, None, n, digest) for (source, day), (n, digest) in commit.applied.items()]
    rows += [("state", t, None, state, None, None) for t, state in commit.made_from.items()]
    publish(spark.createDataFrame(rows, COMMIT_COLUMNS).coalesce(1), f"{root}/commits")


def committed(spark: SparkSession, root: str, commit: Commit, table: str) -> DataFrame | None:
    """All rows of a table of the group as of ``commit``, or None if it has none."""
    paths = [f"{root}/{table}/rows/{version}/{BUCKET}={bucket}" for bucket, (version, _) in commit.held.get(table, {}).items()]
    return spark.read.parquet(*paths).drop(ARRIVED) if paths else None
