"""Periodic runs: find stretches of a text that say one phrase again and again, and keep the phrase once.

A run is a longest possible stretch of words in which words of a fixed distance, the
period, are equal.  Periods differ by orders of magnitude, so every text is laid out in
overlapping tiles once for each octave of periods, with tiles as long as that octave
needs.  A run with a period of the octave has the middle of a tile inside it, and two
Z-functions from there, one forward and one backward, tell how far each period holds.
What a tile finds of a run ends at the tile's edges; the fragments are then shuffled by
document and period and stitched together.

Tiles whose middle matches nothing at any distance of their octave hold no run.  Hashes
of short windows rule them out, which leaves few tiles of ordinary text to solve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.llm.near_dedup import slices
from orderlens.llm.rolling import Hashes, Texts, covered

MIN_WORDS = 12
MIN_REPEATS = 2
# The first octave is longer than the others and holds all periods below twice this number.
FIRST_SCALE = 4


def z_function(words: list) -> list[int]:
    """For each position, how many words from there on equal those from the start on."""
    n = len(words)
    same = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, same[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        same[i] = k
        if i + k > right:
            left, right = i, i + k
    return same


def solve_tile(words: list, middle: int, scale: int) -> list[tuple[int, int, int]]:
    """(period, first, last + 1) of the runs around ``middle`` with a period of this octave, within the tile.

    A stretch that a shorter period explains too is left to that one.
    """
    most = min(2 * scale - 1, len(words) - middle)
    ahead = z_function(words[middle:])
    back = z_function([*reversed(words[:middle]), None, *reversed(words[: middle + most])])
    found: dict[tuple[int, int], int] = {}
    for period in range(1, most + 1):
        before = back[middle + 1 + most - period]
        behind = ahead[period] if middle + period < len(words) else 0
        stretch = middle - before, middle + period + behind
        if before + behind >= period and stretch[1] - stretch[0] >= MIN_WORDS:
            found.setdefault(stretch, period)
    lowest = 1 if scale == FIRST_SCALE else scale
    return [(period, *stretch) for stretch, period in found.items() if period >= lowest]


def tile_middles(codes: np.ndarray, scale: int) -> np.ndarray:
    """Middles of the tiles that can hold a run with a period of this octave.

    Before or behind the middle, such a run goes on for at least half its period.
    There a window of that length has its equal one period further on, which is in the
    next row when all windows are laid out in rows of ``scale``.
    """
    size = max(MIN_WORDS // 4, scale // 2)
    hashes = Hashes(codes).windows(size)
    hit = np.zeros(len(codes) // scale + 2, bool)
    for shift in (0, size):  # windows that start at the middle, and those that end there
        rows = np.zeros(len(hit) * scale, np.uint64)
        rows[shift : shift + len(hashes)] = hashes[: len(rows) - shift]
        rows = rows.reshape(-1, scale)
        middle = rows[:, :1]
        hit[:-1] |= ((rows[1:] == middle[:-1]) & (middle[:-1] != 0)).any(1)
        if scale == FIRST_SCALE:
            hit |= ((rows[:, 1:] == middle) & (middle != 0)).any(1)
    return np.flatnonzero(hit) * scale


def fragments(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(document, period, first, last + 1) of all that the tiles of some documents hold."""
    lengths = np.diff(offsets)
    # The longest documents come first, so those that an octave concerns are at the front.
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] >= MIN_WORDS]
    if not len(order):
        return
    codes = np.concatenate([codes[offsets[i] : offsets[i + 1]] for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths[order])])
    scale = FIRST_SCALE
    while scale == FIRST_SCALE or MIN_REPEATS * scale <= lengths[order[0]]:
        concerned = np.count_nonzero(lengths[order] >= MIN_REPEATS * scale)
        part = codes[: starts[concerned]]
        reach = max(2 * scale, MIN_WORDS)
        for middle in tile_middles(part, scale):
            if middle >= len(part):
                break
            at = np.searchsorted(starts, middle, "right") - 1
            low, high = max(starts[at], middle - reach), min(starts[at + 1], middle + reach + 2 * scale)
            for period, first, end in solve_tile(part[low:high].tolist(), int(middle - low), scale):
                yield order[at], period, low + first - starts[at], low + end - starts[at]
        scale *= 2


def tiled(rows: DataFrame) -> DataFrame:
    """``id``, ``digest``, ``period``, ``first`` and ``end`` of each fragment, from ``id``, ``digest`` and ``text``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in slices(batch):
                texts = Texts(table.select(["text"]).append_column("doc_id", pa.nulls(table.num_rows, pa.int64())))
                found = np.array(list(fragments(*texts.words())), np.int64).reshape(-1, 4)
                owners = table.select(["id", "digest"]).take(pa.array(found[:, 0])).combine_chunks()
                columns = [*owners.columns, *[pa.chunked_array([pa.array(found[:, k])]) for k in (1, 2, 3)]]
                yield from pa.table(columns, ["id", "digest", "period", "first", "end"]).to_batches()

    return rows.mapInArrow(find, f"id {dict(rows.dtypes)['id']}, digest bigint, period bigint, first bigint, end bigint")


def stitched(found: DataFrame) -> DataFrame:
    """``runs`` of each document, by start and period, from the fragments of its tiles.

    Two fragments belong to one run if they share at least one period.
    """
    key = ["id", "digest", "period"]
    by_place = Window.partitionBy(*key).orderBy("first", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    run = F.struct("first", "period", (F.col("end") - F.col("first")).alias("length"))
    return (
        found.distinct()
        .withColumn("new", F.coalesce((F.col("first") > reached - F.col("period")).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("new").over(by_place))
        .groupBy(*key, "run")
        .agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .groupBy("id", "digest")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )


@F.pandas_udf(StringType())
def without_repeats(texts: pd.Series, firsts: pd.Series, lengths: pd.Series) -> pd.Series:
    """The words of each text, joined by one space, without the stretches given by first word and length."""

    def rest(text: str | None, first: np.ndarray | None, length: np.ndarray | None) -> str:
        words = (text or "").encode().split()
        if first is not None and len(first):
            gone = covered(np.asarray(first), np.asarray(length), len(words))
            words = [word for word, drop in zip(words, gone) if not drop]
        return b" ".join(words).decode()

    return pd.Series([rest(*row) for row in zip(texts, firsts, lengths)], dtype=object)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` added.

    - ``runs``: array of (first, period, length) in words from 0 on, by first word and
      period.  A run is at least 12 words and two periods long, and its period is the smallest.
    - ``collapsed``: the text's words, joined by one space, without those that a run
      holds after its first period.

    Words stand between ASCII white space.  NULL, empty and short texts have no runs;
    NULL collapses to ''.  Rows with the same id and text get the same result.  Columns of
    ``docs`` with the name of an added one are replaced; all others stay, whatever their names.
    """
    rows = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"), "text",
        F.struct(*[c for c in docs.columns if c not in ("text", "runs", "collapsed")]).alias("row"),
    )
    runs = stitched(tiled(rows.select("id", "digest", "text"))).withColumnsRenamed({"id": "of", "digest": "of_digest"})
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("of_digest")), "left")
    repeats = F.transform("runs", lambda r: r["first"] + r["period"]), F.transform("runs", lambda r: r["length"] - r["period"])
    none = F.array().cast("array<struct<first:bigint,period:bigint,length:bigint>>")
    kept = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("runs", "collapsed")]
    return joined.select(
        *kept, F.coalesce("runs", none).alias("runs"), without_repeats("text", *repeats).alias("collapsed")
    )


def run_report(docs: DataFrame) -> DataFrame:
    """How repetitive every document is: its number of runs, the longest one, and digests of all runs and of what is left."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "longest", F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["first"], r["period"])))
    )
    line = F.transform("runs", lambda r: F.concat_ws(",", r["first"], r["length"], r["period"]))
    lines = F.array_join(F.transform(line, lambda text: F.concat(text, F.lit("\n"))), "")
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.first").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
