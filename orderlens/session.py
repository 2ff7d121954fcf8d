"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this folder lives on shared storage, so tables written below it
    survive the loss of any executor.  When the session names none and runs in
    local mode (tests, a laptop), a fresh local folder is set; on a cluster an
    unset folder is an error, because a machine-local path would not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and written tables"
        )
    root = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. ``work_path(spark, "tables", "x")``."""
    return "/".join([checkpoint_root(spark), "orderlens", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path` but unique per call, for scratch output of one run."""
    *head, last = parts or ("run",)
    return work_path(spark, *head, f"{last}-{uuid.uuid4().hex[:12]}")
