"""Line dedup: delete runs of lines that stand earlier in the corpus.

Single lines repeat everywhere by chance, so only runs of at least three lines or
fifty words count.  Their shortest forms, the windows, hold three lines at most.  The
line with the smallest hash in a window is its fingerprint, as in winnowing: equal
windows have equal fingerprints, so a repeat of any length holds one at least.

One row is kept for each selected line and its position.  Most of them stand nowhere
else and drop out.  The others are extended to both sides by the windows around
them, each matched with the first place of its content; what neighbouring matches
cover together is the longest repeated run.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root

MIN_LINES = 3
MIN_WORDS = 50
# Parts into which the rows of one line or run are split, as some stand in every document.
SALTS = 8


def long_enough(lines: list[Column]) -> Column:
    return F.lit(len(lines) >= MIN_LINES) | (reduce(add, [x["words"] for x in lines], F.lit(0)) >= MIN_WORDS)


def window(before: int, after: int) -> Column:
    """The window from ``before`` lines above to ``after`` below, or NULL if it is none or has another fingerprint."""
    lines = [F.col(f"line{n}") for n in range(-before, after + 1)]
    own = F.col("line0")["hash"]
    # Of equal lines the last one is selected.
    smallest = [x["hash"] >= own for x in lines[:before]] + [x["hash"] > own for x in lines[before + 1 :]]
    # Two shorter windows may cover the same lines, and then match wherever this one does.
    needed = long_enough(lines) & ~(long_enough(lines[1:]) & long_enough(lines[:-1]))
    content = F.xxhash64(*[x["hash"] for x in lines])
    found = F.struct(lines[0]["at"].alias("first"), lines[-1]["at"].alias("last"), content.alias("content"))
    return F.when(reduce(and_, smallest, needed), found)


def selected_lines(docs: DataFrame) -> DataFrame:
    """The fingerprints of every text: ``digest`` of the text, ``place``, ``fingerprint`` and its ``windows``."""

    def line(text: Column, at: Column) -> Column:
        words = F.regexp_count(text, F.lit("[^ \\t-\\r]+"))
        return F.struct(at.alias("at"), F.xxhash64(text).alias("hash"), words.alias("words"))

    reach = range(1 - MIN_LINES, MIN_LINES)

    def neighbours(_: Column, at: Column) -> Column:
        return F.struct(*[F.get("lines", at + n).alias(f"line{n}") for n in reach])

    around = [window(size - 1 - after, after) for size in range(1, MIN_LINES + 1) for after in range(size)]
    return (
        docs.select("doc_id", F.xxhash64("text").alias("digest"), F.transform(F.split("text", "\n"), line).alias("every"))
        .select("doc_id", "digest", F.filter("every", lambda x: x["words"] > 0).alias("lines"))
        .select("doc_id", "digest", F.inline(F.transform("lines", neighbours)))
        .select(
            "doc_id", "digest", F.xxhash64("doc_id", "digest", "line0.at").alias("place"),
            F.col("line0.hash").alias("fingerprint"), F.array_compact(F.array(*around)).alias("windows"),
        )
        .where(F.size("windows") > 0)
    )


def join_split(rows: DataFrame, keys: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with the distinct ``keys``; the rows of a key are spread over several tasks by their place."""
    split = keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod("place", F.lit(SALTS)).cast("int")).join(split, [on, "salt"], how).drop("salt")


def repeated_fingerprints(selected: DataFrame) -> DataFrame:
    """The rows of ``selected`` whose line is selected in more than one place."""
    places = selected.groupBy("fingerprint").agg(F.min("place").alias("one"), F.max("place").alias("other"))
    return join_split(selected, places.where("one < other").select("fingerprint"), "fingerprint", "left_semi")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``gone``, the line numbers to delete, by ``doc_id`` and ``digest`` of the text."""
    checkpoint_root(docs.sparkSession)
    selected = selected_lines(docs).checkpoint()
    matched = repeated_fingerprints(selected).select("doc_id", "digest", "place", F.inline("windows"))
    document = F.struct(F.isnull("doc_id").alias("unknown"), F.col("doc_id").alias("id"), F.col("digest").alias("text"))
    matched = matched.withColumn("document", document)
    earliest = matched.groupBy("content").agg(
        F.min(F.struct("document", "first", "last")).alias("earliest"), F.count("*").alias("times")
    ).where("times > 1").drop("times")
    # In the same document a repeat starts behind the end of the first run.
    same = F.col("document") == F.col("earliest.document")
    later = (F.col("document") > F.col("earliest.document")) | (same & (F.col("first") > F.col("earliest.last")))
    return (
        join_split(matched, earliest, "content")
        .where(later)
        .groupBy("doc_id", "digest")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated runs of lines, with ``n_lines`` and ``n_removed`` added.

    A run is repeated if it stands in a document with a smaller ``doc_id``, or
    further up in the same one.  Lines without words neither start nor end a run.
    NULL and empty texts stay as they are, with one line, or none for NULL.  Of different
    texts that share an id either may count as the earlier one, the same in every run; equal rows are
    treated alike.  Rows without an id are later than all others.  Columns of ``docs``
    with the name of an added one are replaced.
    """
    runs = repeated_runs(docs.select("doc_id", "text"))
    # The columns of the table travel in one, so that their names cannot clash with those used here.
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    rows = docs.select(doc, F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_digest"))
    joined = rows.join(runs, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_digest") == F.col("digest")), "left")
    joined = joined.select("doc", "gone", F.split("doc.text", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    columns = {c: F.col("doc").getField(c) for c in docs.columns if c not in ("n_lines", "n_removed")}
    columns |= {
        "text": F.when(F.isnull("gone"), F.col("doc.text")).otherwise(text),
        "n_lines": F.when(F.isnull("doc.text"), 0).otherwise(F.size("lines")).cast("long"),
        "n_removed": F.when(F.isnull("gone"), 0).otherwise(F.size("gone")).cast("long"),
    }
    return joined.select(*[column.alias(name) for name, column in columns.items()])


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_removed", "text")
