"""Find stretches of text that an earlier document holds too, without pairing documents.

The texts are shuffled once into groups of a few megabytes.  A group boils what it
has to ask down to keys and posts them to buckets; there the keys of all groups
meet, and each group gets back those that matter to it.  So only hashes travel,
each at most once a group however many documents share it, and every task works
on a group or a bucket of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rolling import Texts, first_of_each, found_in

GROUP_BYTES = 4_000_000
BUCKET_KEYS = 3_000_000

POSTS = "bucket int, part int, kind int, keys binary, ids binary"
ANSWERS = "part int, kind int, keys binary"
NO_KEYS = np.zeros(0, np.uint64)
# The kind of keys of single windows; the first round uses others.
WINDOWS = 9


@dataclass
class Post:
    """Keys of one kind, the document id of each if the answer depends on it, and hashes that pick their buckets."""

    kind: int
    keys: np.ndarray
    ids: np.ndarray | None
    picks: np.ndarray


def grouped(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` with ``part``, the group of each document, and the bytes of all texts.

    The text counts for the group too, so that rows with one id, or none, do not all meet.
    """
    texts = docs.select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_BYTES))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int")
    return texts.withColumn("part", part).repartition("part"), total


def as_rows(posts: list[Post], part: int, buckets: int) -> pa.Table:
    """Rows of :data:`POSTS`: one for each kind and bucket that gets keys."""
    columns: list[list] = [[], [], [], [], []]
    for post in posts:
        bucket = (post.picks % np.uint64(buckets)).astype(np.int32)
        # Equal ids in a row compress to next to nothing.
        order = np.argsort(bucket, kind="stable") if post.ids is None else np.lexsort((post.ids, bucket))
        found, first = np.unique(bucket[order], return_index=True)
        keys = post.keys[order]
        ids = None if post.ids is None else post.ids[order]
        for at, start, end in zip(found, first, [*first[1:], len(order)]):
            row = (at, part, post.kind, keys[start:end].tobytes(), b"" if ids is None else ids[start:end].tobytes())
            for column, value in zip(columns, row):
                column.append(value)
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "part", "kind", "keys", "ids"])


def answers(rows: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Rows of :data:`ANSWERS` from (part, kind, keys), without those that have no keys."""
    rows = [r for r in rows if len(r[2])]
    return pa.table(
        [
            pa.array([r[0] for r in rows], pa.int32()),
            pa.array([r[1] for r in rows], pa.int32()),
            pa.array([r[2].tobytes() for r in rows], pa.binary()),
        ],
        ["part", "kind", "keys"],
    )


def arrays(table: pa.Table, column: str, kind: int, dtype: type = np.uint64) -> list[np.ndarray]:
    """The numbers in each row of one kind."""
    rows = zip(table.column("kind").to_pylist(), table.column(column).to_pylist())
    return [np.frombuffer(value, dtype) for k, value in rows if k == kind]


def parts(table: pa.Table, kind: int) -> list[int]:
    return [p for k, p in zip(table.column("kind").to_pylist(), table.column("part").to_pylist()) if k == kind]


def told_keys(table: pa.Table, kind: int, dtype: type = np.uint64) -> np.ndarray:
    """The keys of one kind that came back to a group, in ascending order."""
    return np.sort(np.concatenate([np.zeros(0, dtype), *arrays(table, "keys", kind, dtype)]))


def known_earlier(table: pa.Table, kind: int) -> list[tuple[int, int, np.ndarray]]:
    """For each group, its keys that a document of another group with a smaller id holds."""
    keys, ids = arrays(table, "keys", kind), arrays(table, "ids", kind, np.int64)
    if not keys:
        return []
    distinct, first, _ = first_of_each(np.concatenate(keys), np.concatenate(ids))
    return [
        (part, kind, k[i > first[np.searchsorted(distinct, k)]]) for part, k, i in zip(parts(table, kind), keys, ids)
    ]


def repeated_earlier(keys: np.ndarray, ids: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which keys a document with a smaller id holds too, in this group or, as told, ``elsewhere``."""
    if not len(keys):
        return np.zeros(0, bool)
    distinct, first, _ = first_of_each(keys, ids)
    if len(elsewhere):
        first = np.where(found_in(distinct, elsewhere), np.iinfo(np.int64).min, first)
    return ids > first[np.searchsorted(distinct, keys)]


def remove_repeats(
    docs: DataFrame,
    ask: Callable[[Texts], list[Post]],
    answer: Callable[[pa.Table], pa.Table],
    ask_windows: Callable[[Texts, pa.Table], tuple[np.ndarray, np.ndarray]],
    cut: Callable[[Texts, pa.Table], pa.Table],
    schema: str,
    keys_per_byte: float,
) -> DataFrame:
    """Run two rounds of questions and then ``cut`` on every group.

    ``ask`` gives the keys of the first round and ``answer`` settles a bucket of
    them; with that, ``ask_windows`` names the windows still in doubt as (keys,
    ids), and ``cut`` makes the rows of ``schema`` from a group's texts and all
    its answers.  ``keys_per_byte`` is how many keys ``ask`` posts, about.
    """
    texts, total = grouped(docs)
    buckets = max(1, math.ceil(total * keys_per_byte / BUCKET_KEYS))

    def post(table: pa.Table) -> pa.Table:
        return as_rows(ask(Texts(table)), table.column("part")[0].as_py(), buckets)

    def post_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        keys, ids, _ = first_of_each(*ask_windows(Texts(table), told))
        return as_rows([Post(WINDOWS, keys, ids, keys)], table.column("part")[0].as_py(), buckets)

    def settle_windows(table: pa.Table) -> pa.Table:
        return answers(known_earlier(table, WINDOWS))

    def finish(table: pa.Table, told: pa.Table) -> pa.Table:
        return cut(Texts(table), told)

    by_part = texts.groupBy("part")
    first = by_part.applyInArrow(post, POSTS).groupBy("bucket").applyInArrow(answer, ANSWERS)
    second = by_part.cogroup(first.groupBy("part")).applyInArrow(post_windows, POSTS)
    second = second.groupBy("bucket").applyInArrow(settle_windows, ANSWERS)
    return by_part.cogroup(first.unionAll(second).groupBy("part")).applyInArrow(finish, schema)
