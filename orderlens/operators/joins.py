"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Used where a NULL key forms a group of its own (for example a NULL
    customer_id).  Spark plans ``<=>`` conditions as ordinary hash or sort-merge
    join keys, so this costs the same as a plain equi-join.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", salts: int = 8,
                salt_from: Sequence[str] | None = None) -> DataFrame:
    """Equi-join a large side whose keys may be hot with a side holding few rows per key.

    Each row of ``big`` gets a salt in ``0 .. salts - 1`` from a hash of its
    own columns (``salt_from``, default all non-key columns), and ``small`` is
    repeated once per salt; the join then runs on (keys, salt), so one hot key
    spreads over ``salts`` tasks even when adaptive skew handling is off.  The
    hash is deterministic, so a recomputed task assigns the same salts.  The
    result equals the plain join for ``inner`` and ``left`` joins.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if salts <= 1:
        return big.join(small, list(keys), how)
    columns = list(salt_from) if salt_from else [c for c in big.columns if c not in keys]
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*columns), F.lit(salts)))
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(spread, [*keys, "_salt"], how).drop("_salt")
