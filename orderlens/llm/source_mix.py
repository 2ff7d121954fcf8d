"""Mix text sources to target weights with a low-discrepancy schedule.

Each source gets a target in words.  The points of the golden-ratio sequence, laid
over the cumulated targets, say whose turn it is in each slot of the mix: every
stretch of the mix then holds the sources in nearly the right proportions.  The
documents of a source, in random order and repeated as often as its target needs,
are cut into blocks of equal length, and its n-th slot takes its n-th block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GOLDEN = (math.sqrt(5) - 1) / 2
WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in the order of their names, again and again
SHARE = 1.5  # words of the mix for each word of the documents
MOST_PASSES = 2  # times that a source can be repeated at most
BLOCK_WORDS = 512
# Rows of one ordered run; longer sequences are split into such runs and joined by their totals.
RUN_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, least_passes: float = 0.0
) -> DataFrame:
    """Add ``weight`` and ``target`` to ``sizes``, which has ``source_size`` words for each ``source``.

    The targets follow the weights and sum to ``share`` of all words.  None is
    below ``least_passes`` or above :data:`MOST_PASSES` times the source's size;
    what these bounds leave over or lack is shared among the others by weight.
    A source without words has its place in the order of weights, but no target.
    Such a target is ``level * weight`` within its bounds.  As the level rises,
    the sum grows along a line that bends where a source leaves its lower bound
    or meets its upper one, so the right level lies behind the last bend at which
    the sum is not yet too large.  All windows here hold one or two rows a source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", "change", F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    low, high = F.col("source_size") * float(least_passes), F.col("source_size") * float(MOST_PASSES)
    bends = F.array(
        F.struct((low / F.col("weight")).alias("level"), F.col("weight").alias("change")),
        F.struct((high / F.col("weight")).alias("level"), (-F.col("weight")).alias("change")),
    )
    wanted = F.sum(F.when(F.col("change") > 0, F.col("source_size"))).over(everything) * share
    lowest = F.sum(F.when(F.col("change") > 0, low)).over(everything)
    behind = F.when(F.col("slope") > 1e-9, (F.col("wanted") - F.col("reached")) / F.col("slope")).otherwise(0.0)
    return (
        sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .where("source_size > 0")
        .select("source", "source_size", "weight", F.inline(bends))
        .withColumn("slope", F.sum("change").over(by_level.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("rise", F.lag("slope").over(by_level) * (F.col("level") - F.lag("level").over(by_level)))
        .withColumn("reached", lowest + F.coalesce(F.sum("rise").over(by_level.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
        .withColumn("wanted", wanted)
        .withColumn("bend", F.row_number().over(by_level))
        .withColumn(
            "found",
            F.max(F.when(F.col("reached") <= F.col("wanted"), F.struct("bend", (F.col("level") + behind).alias("level"))))
            .over(everything),
        )
        .where(F.col("change") > 0)
        .select(
            "source", "source_size", "weight",
            F.greatest(low, F.least(high, F.coalesce("found.level", F.lit(0.0)) * F.col("weight"))).alias("target"),
        )
    )


def schedule(targets: DataFrame, words: float, sources: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source`` and ``turn``, the slot's number within its source.

    ``words`` is the sum of all targets and ``sources`` their number.  Slot n goes
    to the source in whose part of the cumulated targets the fraction of n times
    the golden ratio falls.  Besides, every source has a slot before the first
    one, so that none is too small to occur.
    """
    spark = targets.sparkSession
    cells = 2 * sources  # so that only a few sources share a cell, whatever their number
    total = Window.orderBy(F.col("source").asc_nulls_last())
    parts = (
        targets.where("target >= 1")
        .withColumn("end", F.sum("target").over(total) / F.lit(words))
        .withColumn("start", F.lag("end", 1, 0.0).over(total))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("start") * cells), F.floor(F.col("end") * cells))))
        .select("source", "start", "end", "cell")
    )
    slots = spark.range(math.ceil(words / block_words)).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("point")
    )
    slots = (
        slots.withColumn("cell", F.floor(F.col("point") * cells))
        .join(parts, "cell")
        .where("start <= point AND point < end")
        .select("slot", "source")
        .unionAll(targets.where("target >= 1").select(F.lit(-1).cast("long"), "source"))
        .withColumn("run", F.floor(F.col("slot") / RUN_ROWS))
    )
    in_source = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = slots.groupBy("source", "run").count()
    runs = runs.select(
        F.col("source").alias("of"), F.col("run").alias("at"),
        F.coalesce(F.sum("count").over(in_source), F.lit(0)).alias("before"),
    )
    in_run = Window.partitionBy("source", "run").orderBy("slot")
    return slots.join(runs, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at"))).select(
        "slot", "source", (F.col("before") + F.row_number().over(in_run) - 1).alias("turn")
    )


def lined_up(
    docs: DataFrame, weights: tuple[float, ...], share: float, least_passes: float, block_words: int
) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the shuffled source, and the slots of the mix.

    ``docs`` has ``doc_id``, ``source`` and ``_size``, its words.  Added are
    ``_target`` and ``_source_size`` of the source, ``_slots`` and ``_block``, its
    slots and the mean words of one, and ``_start``, the words of the source in front of the document.
    A source of any size is lined up in runs, each behind the total of those
    before, so that no task has to hold more than one run.
    """
    rows, words, sources = docs.agg(
        F.count("*"), F.coalesce(F.sum("_size"), F.lit(0)),
        F.count_distinct(F.coalesce("source", F.lit("")), F.isnull("source")),
    ).first()
    docs = docs.withColumn("_order", F.xxhash64(F.lit("mix"), "doc_id"))
    docs = docs.withColumn("_run", F.pmod("_order", F.lit(max(1, math.ceil(rows / RUN_ROWS)))))

    runs = docs.groupBy("source", "_run").agg(F.sum("_size").alias("_words"))
    sizes = runs.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, share, least_passes)
    slots = schedule(targets, max(1.0, words * share), max(1, sources), block_words)
    blocks = slots.groupBy(F.col("source").alias("_slots_of")).agg(F.count("*").alias("_slots"))
    plan = (
        sizes.join(targets.select(F.col("source").alias("_of"), "target"), F.col("source").eqNullSafe(F.col("_of")), "left")
        .join(blocks, F.col("source").eqNullSafe(F.col("_slots_of")), "left")
        .select(
            F.col("source").alias("_of"), F.col("source_size").alias("_source_size"),
            F.coalesce("target", F.lit(0.0)).alias("_target"),
            (F.floor("target") / F.col("_slots")).alias("_block"), "_slots",
        )
    )
    before = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        runs.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("_of")))
        .select("_of", F.col("_run").alias("_at"), "_before", "_source_size", "_target", "_block", "_slots")
    )
    in_run = Window.partitionBy("source", "_run").orderBy("_order", "doc_id")
    ahead = F.sum("_size").over(in_run.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    lined = (
        docs.join(parts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_run") == F.col("_at")))
        .withColumn("_place", F.row_number().over(in_run))
        .withColumn("_start", F.col("_before") + ahead)
        .drop("_of", "_at", "_before", "_order")
    )
    return lined, slots


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, least_passes: float = 0.0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Slices of documents that make up the mix, with a row for each document that has none.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words.  The result adds
    ``source_size``, ``target``, ``run`` and ``place``, which tell rows apart,
    ``slot`` (NULL if the document is not taken) and ``words``, how many of its
    words stand in that slot.  Ordered by ``slot`` the rows are the mix.
    NULL is a source like any other; documents without words are never taken, and
    repeated rows are documents of their own.
    """
    sized = docs.select("doc_id", "source", F.col("size").alias("_size"))
    lined, slots = lined_up(sized, weights, share, least_passes, block_words)
    # Each pass over the source offers the document once; words behind the target are not taken.
    start = F.col("_start") + F.col("_pass") * F.col("_source_size")
    end = F.least(start + F.col("_size"), F.floor("_target"))
    offered = lined.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)))).withColumns(
        {"_from": start, "_to": end}
    )
    # One block more than the division says, as a block starts at a whole word; it can be empty.
    touched = F.when(
        F.col("_from") < F.col("_to"),
        F.sequence(F.floor(F.col("_from") / F.col("_block")), F.floor((F.col("_to") - 1) / F.col("_block")) + 1),
    )

    def first_word(turn: Column) -> Column:
        return F.when(turn >= F.col("_slots"), F.floor("_target")).otherwise(F.floor(turn * F.col("_block")))

    # Where there is no turn, the document lies behind the target and none of its words are taken.
    inside = F.least("_to", first_word(F.col("_turn") + 1)) - F.greatest("_from", first_word(F.col("_turn")))
    slices = offered.withColumn("_turn", F.explode_outer(touched)).withColumn("_inside", F.when(F.col("_turn").isNotNull(), inside))
    slices = slices.where("_inside > 0 OR (_turn IS NULL AND _pass = 0)")
    return slices.join(
        slots.select("slot", F.col("source").alias("_slot_of"), "turn"),
        F.col("source").eqNullSafe(F.col("_slot_of")) & (F.col("_turn") == F.col("turn")),
        "left",
    ).select(
        "doc_id", "source", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_run").alias("run"), F.col("_place").alias("place"), "slot",
        F.coalesce("_inside", F.lit(0)).alias("words"),
    )


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, least_passes: float = 0.0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` in the order of the mix: each row as often as the mix takes it, whole, at the first slot it has there.

    Only the last document of a source can be taken in part, and stands whole here.
    The partitions follow each other in the mix, and so do the rows in each of them.
    """
    # Places are found without the texts, which are many times larger.  Equal rows are told apart by a number.
    row = ["doc_id", "_size", "_hash"]
    docs_by_row = docs.withColumns({"_size": word_count(F.col("text")), "_hash": F.xxhash64("source", "text")})
    numbered = docs_by_row.withColumn("_nth", F.row_number().over(Window.partitionBy(*row).orderBy("source")))
    lined, slots = lined_up(docs_by_row.select("source", *row), weights, share, least_passes, block_words)
    passes = F.ceil((F.floor("_target") - F.col("_start")) / F.col("_source_size")).cast("int")
    copies = F.when((F.col("_size") > 0) & (passes > 0), F.sequence(F.lit(0), passes - 1))
    lined = lined.withColumn("_nth", F.row_number().over(Window.partitionBy(*row).orderBy("source", "_run", "_place")))
    taken = lined.withColumn("_pass", F.explode(copies)).withColumn(
        "_from", F.col("_start") + F.col("_pass") * F.col("_source_size")
    )
    # As a block starts at a whole word, the first word of a document can lie in the block after the one that the division says.
    block = F.floor(F.col("_from") / F.col("_block"))
    behind = (F.col("_from") >= F.floor((block + 1) * F.col("_block"))).cast("long")
    turns = slots.select(F.col("slot").alias("_slot"), F.col("source").alias("_slot_of"), F.col("turn").alias("_slot_turn"))
    placed = taken.withColumn("_turn", F.least(block + behind, F.col("_slots") - 1)).join(
        turns, F.col("source").eqNullSafe(F.col("_slot_of")) & (F.col("_turn") == F.col("_slot_turn")), "left"
    ).select(F.col("doc_id").alias("_id"), F.col("_hash").alias("_of"), F.col("_size").alias("_words"), F.col("_nth").alias("_at"), "_slot", "_from")
    same = (F.col("_hash") == F.col("_of")) & (F.col("_size") == F.col("_words")) & (F.col("_nth") == F.col("_at"))
    found = numbered.join(placed, same & F.col("doc_id").eqNullSafe(F.col("_id")))
    # Many small sources can share the slot before the first one, so more than the slot deals out the rows.
    order = ["_slot", F.xxhash64("source"), "_from"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def words_taken(slices: DataFrame) -> DataFrame:
    """One row per document with ``taken``, its words in the mix, repeats counted."""
    return slices.groupBy("run", "place", "doc_id", "source", "size", "source_size", "target").agg(
        F.sum("words").alias("taken")
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, to check the mix before it is written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return words_taken(mix(sized)).select("doc_id", "size", "source_size", "target", "taken", "source")
