"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint keeps the ``SIZE`` smallest of the hashes of all runs of five words.
Those are a fair sample of the runs, so two fingerprints tell how much two texts
share, how much of one the other contains, and how many different runs a text has.
Fingerprints of the parts of a text merge into that of the whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root

SIZE = 128
SHINGLE_WORDS = 5
HASHES = 2.0**64
# Ids in one ordered run when neighbours are looked up.
RUN_ROWS = 100_000


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text``: an ascending array of at most ``size`` hashes.

    Words lie between ASCII white space.  A text with fewer than
    ``shingle_words`` words is one shingle; one without words, or NULL, has none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")
    # Wrapped in an array, the words are split once and not for every shingle.
    shingles = F.transform(
        F.array(words),
        lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - shingle_words + 1, F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, shingle_words)),
        ),
    )
    nothing = F.xxhash64(F.array().cast("array<string>"))
    return F.array_remove(smallest(F.element_at(shingles, 1), size), nothing)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without any."""
    union = merge(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles; exact below ``size``."""
    reach = (F.element_at(a, size).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal numbers with commas between them."""
    return F.array_join(F.transform(a, lambda h: F.hex(h)), ",")


def next_ids(ids: DataFrame) -> DataFrame:
    """Add ``next_id`` to distinct ``doc_id``: the next smaller id, and for the smallest the largest.

    The ids are cut into ordered runs, so no task sees more than one of them; the
    last id of a run finds its neighbour in a table with one row for each run.
    """
    checkpoint_root(ids.sparkSession)
    runs = max(1, math.ceil(ids.count() / RUN_ROWS))
    # Written down, so that both uses below see the same runs.
    ranged = ids.repartitionByRange(runs, "doc_id").withColumn("run", F.spark_partition_id()).checkpoint()
    downwards = Window.orderBy("run")
    largest = ranged.groupBy("run").agg(F.max("doc_id").alias("largest"))
    ends = largest.select(
        F.col("run").alias("at"),
        F.coalesce(F.lag("largest").over(downwards), F.max("largest").over(Window.partitionBy())).alias("after"),
    )
    in_run = Window.partitionBy("run").orderBy(F.desc("doc_id"))
    return (
        ranged.withColumn("below", F.lead("doc_id").over(in_run))
        .join(F.broadcast(ends), F.col("run") == F.col("at"))
        .withColumn("next_id", F.coalesce("below", "after"))
        .drop("run", "at", "below", "after")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one whose second half comes from the next document.

    Needs ``doc_id`` and ``text``.  The next document is the one with the next
    smaller id, and the largest follows the smallest; if rows share that id, the
    first of their texts counts.  A NULL text is empty, and a row without an id
    has an empty next document.  Every row stays, repeated ones too.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    halves = known.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).cast("int").alias("half"))
    neighbours = next_ids(halves).select(F.col("doc_id").alias("before"), "half", F.col("next_id").alias("doc_id"))
    # Both joins read the same shuffled texts.
    placed = known.repartition("doc_id")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    heads = (
        placed.withColumn("nth", first)
        .where("nth = 1")
        .join(neighbours, "doc_id")
        .select(
            F.col("before").alias("doc_id"), F.left("text", F.col("half")).alias("head"),
            fingerprint(F.col("text")).alias("next"),
        )
    )
    alone = texts.where("doc_id IS NULL").select("*", F.lit("").alias("head"), F.array().cast("array<bigint>").alias("next"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("head", half))
    return (
        placed.join(heads, "doc_id")
        .unionByName(alone)
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), "next")
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next",
            fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other"),
        )
        .select(
            "doc_id", "n_chars", "edited_sha256",
            as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
            resemblance(F.col("own"), F.col("other")).alias("near_edited"),
            resemblance(F.col("own"), F.col("next")).alias("near_next"),
        )
    )


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how far they tell an edited text from another document."""
    return compare_with_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
