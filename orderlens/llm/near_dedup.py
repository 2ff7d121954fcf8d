"""Near-duplicate documents by MinHash signatures, confirmed on the full shingle sets.

Two texts are linked if their sets of word shingles overlap by 80 % or more, and
documents connected by links form a group, of which the smallest id is kept.

1. A signature has the smallest hash of a text's shingles under many random orders.
   Each coordinate of two signatures agrees with the probability of their overlap.
2. Documents are posted under the values of some coordinates.  Linked ones agree in
   at least ``MATCHES`` of them, so it is enough to look under each document's
   rarest values, all but the ``MATCHES - 1`` most frequent.  Values that occur once
   lead nowhere; a document with fewer shared values than ``MATCHES`` drops out.
3. Under each value a longer sketch of the signature tells which documents can be
   linked.  They are merged into clusters on the spot, so a list of n documents
   gives n - 1 pairs and not n * n.
4. Within its cluster every document is compared by its full shingle set.

A text and its exact copies are one entry throughout.  Both thresholds lie far below
what linked texts reach: one link in some ten million is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components, written
from orderlens.llm.rolling import Hashes, Texts

OVERLAP_PERCENT = 80
COORDINATES = 128
POSTED = 24  # coordinates that documents are posted under
MATCHES = 8  # of these, in which linked documents agree at least
SKETCH_MATCHES = 76  # of all coordinates
# Documents under one value that are compared by sketch; more than that go to one cluster as they are.
LONG_LIST = 20_000
SLICE_BYTES = 1_000_000
BUCKET_ROWS = 50_000
# Shingles that one task compares, and documents that are compared with all parts of a larger cluster.
BLOCK_SHINGLES = 1_000_000
PIVOTS = 64

FACTORS = np.random.default_rng(23).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batch: pa.RecordBatch | pa.Table) -> Iterator[pa.Table]:
    """Consecutive rows with texts of a megabyte together, or a single longer one."""
    table = pa.table(batch) if isinstance(batch, pa.Table) else pa.Table.from_batches([batch])
    sizes = pc.binary_length(table.column("text")).fill_null(0).to_numpy()
    group = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), table.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield table.slice(start, end - start)


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a shorter text is one shingle, one without words has none."""
    words, offsets = texts.words()
    hashes = Hashes(words)
    rolling = hashes.windows(size)
    short = hashes.stretches(offsets[:-1], offsets[1:])
    counts = np.diff(offsets)
    return [
        np.unique(rolling[start : start + n - size + 1]) if n >= size else short[i : i + (n > 0)]
        for i, (start, n) in enumerate(zip(offsets, counts))
    ]


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the shingle set, posted ``values`` and the ``sketch`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in slices(batch):
                sets = shingle_sets(Texts(table, lower=True), shingle_words)
                sizes = np.array([len(s) for s in sets])
                rows = np.flatnonzero(sizes)
                every = np.concatenate([*sets, np.zeros(0, np.uint64)])
                starts = (np.cumsum(sizes) - sizes)[rows]
                lowest = np.zeros((len(sets), COORDINATES), np.uint64)
                digest = np.zeros((len(sets), 2), np.uint64)
                if len(rows):
                    for k, factor in enumerate(FACTORS):
                        lowest[rows, k] = np.minimum.reduceat(every * factor, starts)
                    digest[rows, 0] = np.add.reduceat(every, starts)
                    digest[rows, 1] = np.add.reduceat(every * (every >> np.uint64(17) | np.uint64(1)), starts)
                sketch = (lowest >> np.uint64(48)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        table.column("doc_id").combine_chunks(), pa.array(sizes),
                        pa.array([d.tobytes() for d in digest], pa.binary()),
                        pa.array(list(lowest[:, :POSTED].view(np.int64)), pa.list_(pa.int64())),
                        pa.array([s.tobytes() for s in sketch], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "values", "sketch"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_shingles bigint, digest binary, values array<bigint>, sketch binary"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def rare_values(texts: DataFrame) -> DataFrame:
    """``value``, ``times``, ``node`` and ``sketch``: each text under its rarest values, if it shares enough."""
    posted = texts.select("node", F.explode("values").alias("value"))
    times = posted.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    # Values of its own are a text's rarest, so they use up the places first.
    places = POSTED - MATCHES + 1 - (POSTED - F.size("shared"))
    return (
        posted.join(times, "value")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("shared"))
        .where(F.size("shared") >= MATCHES)
        .withColumn("shared", F.slice("shared", 1, places))
        .join(texts.select("node", "sketch"), "node")
        .select("node", "sketch", F.inline("shared"))
    )


def alike(sketches: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all rows whose sketches agree often enough, directly or by others."""
    pairs, open_ = [], np.arange(len(sketches))
    while len(open_):
        todo, open_ = [open_[0]], open_[1:]
        while todo and len(open_):
            one = todo.pop()
            near = np.count_nonzero(sketches[open_] == sketches[one], axis=1) >= SKETCH_MATCHES
            todo += list(open_[near])
            pairs += [(one, other) for other in open_[near]]
            open_ = open_[~near]
    return pairs


def candidates(listed: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that put all texts which can be linked into one component."""
    long = listed.where(F.col("times") > LONG_LIST)
    heads = long.groupBy("value").agg(F.min("node").alias("a"))
    buckets = max(1, math.ceil(listed.count() / BUCKET_ROWS))
    kind = dict(listed.dtypes)["node"]

    def compare(table: pa.Table) -> pa.Table:
        values, nodes = table.column("value").to_numpy(), table.column("node").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        order = np.lexsort((nodes, values))
        edges = [0, *(np.flatnonzero(np.diff(values[order])) + 1), len(order)]
        pairs = set()
        for start, end in zip(edges, edges[1:]):
            rows = order[start:end]
            pairs.update((nodes[rows[i]], nodes[rows[j]]) for i, j in alike(sketches[rows]))
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, table.schema.field("node").type), "b": pa.array(b, table.schema.field("node").type)})

    short = listed.where(F.col("times") <= LONG_LIST).withColumn("bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    found = short.select("bucket", "value", "node", "sketch").groupBy("bucket").applyInArrow(compare, f"a {kind}, b {kind}")
    return found.unionAll(long.join(heads, "value").select("a", F.col("node").alias("b")))


def links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of sets that overlap enough: not all of them, but as many as connect what they connect."""
    sizes = np.array([len(s) for s in sets])
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(terms, kind="stable")
    lists = owners[order]  # by shingle, the sets that hold it
    starts = np.searchsorted(terms[order], np.arange(terms.max() + 2))
    first = np.cumsum(sizes) - sizes
    pairs, open_ = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed] = False
        todo = [seed]
        while todo and open_.any():
            one = todo.pop()
            own = terms[first[one] : first[one] + sizes[one]]
            lengths = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(lists[at], minlength=len(sets))
            linked = open_ & (100 * shared >= OVERLAP_PERCENT * (sizes[one] + sizes - shared))
            found = np.flatnonzero(linked)
            open_[found] = False
            todo += list(found)
            pairs += [(one, other) for other in found]
    return pairs


def confirmed(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Links (``a``, ``b``) among the texts of each ``cluster`` and ``block``, by their full shingle sets."""
    kind = dict(texts.dtypes)["doc_id"]

    def compare(table: pa.Table) -> pa.Table:
        sets = [s for part in slices(table.select(["doc_id", "text"])) for s in shingle_sets(Texts(part, lower=True), shingle_words)]
        rows = [i for i, s in enumerate(sets) if len(s)]
        pairs = links([sets[i] for i in rows]) if len(rows) > 1 else []
        ids = table.column("doc_id").combine_chunks()
        return pa.table({
            "a": ids.take(pa.array([rows[i] for i, _ in pairs], pa.int64())),
            "b": ids.take(pa.array([rows[j] for _, j in pairs], pa.int64())),
        })

    return texts.groupBy("cluster", "block").applyInArrow(compare, f"a {kind}, b {kind}")


def unconnected_blocks(now: DataFrame) -> DataFrame:
    """``doc_id``, ``cluster`` and ``block``, so that all documents of a cluster that are not connected yet meet.

    ``now`` has ``doc_id``, ``n`` shingles, ``cluster`` and ``component``.  Of two documents
    not connected yet, one lies outside the cluster's largest component.  Those outside and
    those inside are cut into parts, and each part outside meets every other part in a block
    of its own: however many lie outside, no block holds more than two parts.
    """
    largest = now.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max(F.struct("count", "component")).getField("component").alias("largest")
    )
    now = now.select("doc_id", "n", "cluster", "component").join(largest, "cluster")
    now = now.withColumn("outside", F.col("component") != F.col("largest"))
    parts = now.groupBy("cluster").agg(
        *(F.ceil(F.sum(F.when(F.col("outside") == side, F.col("n")).otherwise(0)) / BLOCK_SHINGLES).alias(name)
          for name, side in (("outer", True), ("inner", False)))
    ).where("outer > 0")
    outer, inner, part = F.col("outer"), F.col("inner"), F.col("part")

    def numbers(count: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), count - 1)

    with_inner = F.transform(numbers(inner), lambda other: part * inner + other)
    with_outer = F.transform(
        F.filter(numbers(outer), lambda other: other != part),
        lambda other: outer * inner + F.least(part, other) * outer + F.greatest(part, other),
    )
    from_inside = F.transform(numbers(outer), lambda other: other * inner + part)
    return (
        now.join(parts, "cluster")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.when(F.col("outside"), outer).otherwise(inner)))
        .select("doc_id", "cluster", F.explode(F.when(F.col("outside"), F.concat(with_inner, with_outer)).otherwise(from_inside)).alias("block"))
    )


def groups(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words lie between ASCII white space, with A-Z in lower case.  ``component_id``
    is the smallest id that links lead to, and ``kept`` marks the document with
    that id.  Texts without words, NULL included, are linked with nothing.  Rows
    that share an id are one document, linked by the texts of all of them; rows
    without an id are never linked, and kept.
    """
    signed = written(signatures(docs, shingle_words), "signatures")
    same = ["n_shingles", "digest"]
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    texts = known.groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.first("values").alias("values"), F.first("sketch").alias("sketch")
    )
    texts = written(texts, "texts")
    clusters = written(connected_components(candidates(written(rare_values(texts), "lists"))), "clusters")
    sizes = texts.groupBy("node").agg(F.sum("n_shingles").alias("n"))
    members = clusters.join(sizes, "node").select(F.col("node").alias("doc_id"), "n", F.col("component").alias("cluster"))
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"), F.count("*").alias("members")
    )
    placed = written(members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "blocks")

    # Some documents of a cluster in several blocks meet all others and so connect the blocks.
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit("pivot"), "doc_id"), "members") < PIVOTS)
    spread = placed.withColumn("block", F.explode(F.when(pivot, everywhere).otherwise(F.array("block"))))
    source = docs.select("doc_id", "text")
    spread = spread.select("doc_id", "cluster", "block")
    found = written(confirmed(source.join(spread, "doc_id"), shingle_words), "links")

    large = placed.where("blocks > 1")
    if not large.isEmpty():
        now = connected_components(found)
        now = large.join(now, large["doc_id"] == now["node"], "left").withColumn("component", F.coalesce("component", "doc_id"))
        again = written(unconnected_blocks(now), "again")
        found = found.unionAll(confirmed(source.join(again, "doc_id"), shingle_words))

    # Exact copies share an entry, and rows with one id can stand in several entries.
    copies = known.join(texts.select(*same, "node"), same).select("doc_id", "node")
    several = copies.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    connected = connected_components(found.unionAll(several.select("a", "b")))
    node = texts.select(*same, "node")
    return (
        signed.select("doc_id", *same)
        .join(node, same, "left")
        .join(connected, "node", "left")
        .withColumn("component_id", F.when(F.isnotnull("doc_id"), F.coalesce("component", "node", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    return groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
