"""How likely texts are under a language model learnt from the same corpus.

A gated recurrent network (:mod:`orderlens.llm.gated_network`) reads whole documents and
predicts each word in two steps: its class, and the word within the class.  It knows the
most frequent words one by one.  All others fall into classes by their last character, and
share a class's probability by how often the corpus holds them.

Learning is spread over all tasks: each starts from the same weights and learns from its own
documents, and the mean of all is where the next round starts.  Every document takes part in
one round.  Word counts cover the whole corpus and stay in a table: tasks get those of
frequent words, and counts of rare ones are joined to the documents that hold them.
Hashes of 64 bits stand for words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import written
from orderlens.llm.gated_network import GatedNetwork
from orderlens.llm.near_dedup import slices
from orderlens.llm.rolling import Texts

# Words whose counts every task gets, at most, and those of them that the network knows.
COMMON_WORDS = 2**18
NETWORK_WORDS = 1000
WORD_CLASSES = 32
# Sixteenths of the documents at which a round of learning ends.
ROUNDS = (1, 4, 16)
# Tokens that a task lays out side by side, and sets of weights that are averaged in one task.
TOKENS_AT_ONCE = 2_000_000
LEARN_AT_ONCE = 500_000
MEANS_AT_ONCE = 64

# Stand for the end of a document among words, where no space can be, and among their hashes.
DOCUMENT_END, END = b" ", np.uint64(0x5851F42D4C957F2D)
# Classes of words by their last byte: a letter, a digit, a full stop, a comma, another sign, or part of another letter.
KINDS = 32
KIND_OF = np.full(256, 29, np.int32)
KIND_OF[ord("a") : ord("z") + 1] = np.arange(26)
KIND_OF[ord("0") : ord("9") + 1] = 26
KIND_OF[[ord("."), ord(",")]] = 27, 28
KIND_OF[128:] = 30 + np.arange(128) % 2


class Numbers(dict):
    """Numbers words in the order in which they are asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Tokens:
    """Many documents as numbers of their different words, the first of which stands for a document's end."""

    rows: pa.Table  # the documents without their texts
    numbers: np.ndarray
    offsets: np.ndarray
    words: np.ndarray  # a hash of each different word
    kinds: np.ndarray


def tokens_of(batches: Iterator[pa.RecordBatch], at_once: int = TOKENS_AT_ONCE) -> Iterator[Tokens]:
    """The documents of a task, about ``at_once`` tokens at a time; A-Z count as lower-case."""

    def together() -> Tokens:
        table = pa.table({"text": pa.array(list(numbers)[1:], pa.binary()), "doc_id": pa.nulls(len(numbers) - 1, pa.int64())})
        texts = Texts(table)
        return Tokens(
            pa.concat_tables(rows), np.concatenate(found), np.cumsum([0, *map(len, found)]),
            np.insert(texts.words()[0], 0, END), np.insert(KIND_OF[texts.data[texts.offsets[1:] - 1]], 0, 0),
        )

    numbers, found, rows, size = Numbers({DOCUMENT_END: 0}), [], [], 0
    for batch in batches:
        for table in slices(batch):
            for text in table.column("text").cast(pa.large_binary()).to_pylist():
                words = (text or b"").lower().split()
                words.append(DOCUMENT_END)
                found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
            rows.append(table.drop_columns(["text"]))
            if size >= at_once:
                yield together()
                numbers, found, rows, size = Numbers({DOCUMENT_END: 0}), [], [], 0
    if found:
        yield together()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``kind`` and ``times`` for every word of the texts, and for their ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in tokens_of(batches):
            columns = [docs.words.view(np.int64), docs.kinds, np.bincount(docs.numbers, minlength=len(docs.words))]
            yield from pa.table([pa.array(c) for c in columns], ["word", "kind", "times"]).to_batches(max_chunksize=50_000)

    counted = docs.select("text").mapInArrow(count, "word bigint, kind int, times bigint")
    return counted.groupBy("word").agg(F.max("kind").alias("kind"), F.sum("times").alias("times"))


@dataclass
class Vocabulary:
    """What tasks know of the words: counts of the common ones, and which of them are words of the network."""

    tokens: int
    different: int
    words: np.ndarray  # hashes of the common words, ascending
    times: np.ndarray
    units: np.ndarray  # the network's number of each, or -1
    mass: np.ndarray  # how often each unit occurs, its words never seen included
    classes: np.ndarray
    end: int


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read the common words of ``counts``: as many of the most frequent as fit, those of about the same frequency together."""
    level = F.floor(F.log2("times") * 8)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    lowest, taken = math.inf, 0
    for row in levels:
        taken += row["count"]
        if taken > COMMON_WORDS:
            break
        lowest = row.level
    is_end = F.col("word") == int(END.view(np.int64))  # always known, as the network predicts it
    common = counts.where((level >= F.lit(float(lowest))) | is_end).toPandas().sort_values(["times", "word"], ascending=[False, True])
    by_kind = np.zeros(KINDS)
    tokens = different = 0
    for row in counts.groupBy("kind").agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect():
        by_kind[row.kind] = row.times + row.words
        tokens, different = tokens + row.times, different + row.words

    words = common["word"].to_numpy(np.int64).view(np.uint64)
    times, kinds = common["times"].to_numpy(np.int64), common["kind"].to_numpy(np.int64)
    others = np.flatnonzero(words != END)[: NETWORK_WORDS - 1]
    by_kind -= np.bincount(kinds[others], times[others] + 1, KINDS)
    ends = int(times[words == END].sum())
    by_kind[0] -= ends + (ends > 0)
    # The end of a document takes its place among the words, which are in order of frequency.
    end = int(np.count_nonzero(times[others] > ends))
    mass = np.concatenate([np.insert(times[others], end, ends) + 1.0, by_kind + 1])
    known = mass[: len(others) + 1]
    share = np.cumsum(known) / known.sum()
    edges = np.searchsorted(share, np.arange(WORD_CLASSES) / WORD_CLASSES)
    units = np.full(len(words), -1)
    units[others] = np.arange(len(others)) + (np.arange(len(others)) >= end)
    units[words == END] = end
    order = np.argsort(words)
    return Vocabulary(
        tokens, different, words[order], times[order], units[order], mass, np.unique([0, *edges, len(known)]), end,
    )


def units_of(docs: Tokens, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each different word its unit in the network, its count, and whether that count is at hand."""
    units, times, common = (words.classes[-1] + docs.kinds).astype(np.int32), np.zeros(len(docs.words), np.int64), np.zeros(len(docs.words), bool)
    if len(words.words):
        at = np.minimum(np.searchsorted(words.words, docs.words), len(words.words) - 1)
        common = words.words[at] == docs.words
        times = np.where(common, words.times[at], 0)
        units = np.where(common & (words.units[at] >= 0), words.units[at], units).astype(np.int32)
    units[0] = words.end
    return units, times, common


def mean_weights(found: DataFrame, like: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
    """The mean of all sets of weights, each counting by its tokens; few sets meet in any one task."""
    schema = "task int, tokens bigint, weights binary"

    def mean(tokens: list[int], weights: list[bytes]) -> np.ndarray:
        total = sum(n * np.frombuffer(w, np.float32).astype(float) for n, w in zip(tokens, weights))
        return (total / sum(tokens)).astype(np.float32)

    def merge(table: pa.Table) -> pa.Table:
        tokens = table.column("tokens").to_pylist()
        one = mean(tokens, table.column("weights").to_pylist()).tobytes()
        return pa.table({"task": table.column("task").slice(0, 1), "tokens": [sum(tokens)], "weights": pa.array([one], pa.binary())})

    sets = found.count()
    while sets > MEANS_AT_ONCE:
        sets = math.ceil(sets / MEANS_AT_ONCE)
        found = found.groupBy(F.pmod(F.xxhash64("task"), F.lit(sets)).alias("group")).applyInArrow(merge, schema)
    rows = sorted(found.collect(), key=lambda r: r.task)
    if not rows:
        return None
    flat, out, at = mean([r.tokens for r in rows], [r.weights for r in rows]), {}, 0
    for name, w in like.items():
        out[name] = flat[at : at + w.size].reshape(w.shape)
        at += w.size
    return out


def learnt(docs: DataFrame, words: Vocabulary) -> GatedNetwork:
    """A network that has learnt from all of ``docs``, in rounds over more and more of them."""
    network = GatedNetwork(words.mass, words.classes, words.end)
    part = F.pmod(F.xxhash64("text"), F.lit(ROUNDS[-1]))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = 0
        for docs in tokens_of(batches, LEARN_AT_ONCE):
            network.learn(units_of(docs, words)[0][docs.numbers], docs.offsets)
            tokens += len(docs.numbers)
        if tokens:
            weights = b"".join(w.tobytes() for w in network.weights.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([tokens]), pa.array([weights], pa.binary())],
                ["task", "tokens", "weights"],
            )

    for start, end in zip((0, *ROUNDS), ROUNDS):
        now = docs.where((part >= start) & (part < end)).select("text")
        found = written(now.mapInArrow(learn, "task int, tokens bigint, weights binary"), "weights")
        network.weights = mean_weights(found, network.weights) or network.weights
    return network


SCORED = (
    "row bigint, doc_id {}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, "
    "rare array<struct<word:bigint,times:bigint>>"
)


def scored(docs: DataFrame, words: Vocabulary, network: GatedNetwork) -> DataFrame:
    """Both scores of every document but for the counts of its ``rare`` words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in tokens_of(batches):
            units, times, common = units_of(part, words)
            n = part.rows.num_rows
            # A word's count decides its part of the base score and, if the network doesn't know it, its share of its class.
            count = np.log10(times + 1.0)
            inside = np.where(units < words.classes[-1], 0, count - np.log10(words.mass[units]))
            starts, lengths = part.offsets[:-1], np.diff(part.offsets)
            base, others, known = (np.add.reduceat(v[part.numbers], starts) for v in (count, inside, common.astype(np.int64)))
            base -= lengths * math.log10(words.tokens + words.different + 1)
            scores = network.score(units[part.numbers], part.offsets) / math.log(10) + others

            open_ = np.flatnonzero(~common[part.numbers])
            owner = np.searchsorted(part.offsets, open_, "right") - 1
            keys, repeats = np.unique(owner * len(common) + part.numbers[open_], return_counts=True)
            edges = np.searchsorted(keys, np.arange(n + 1) * len(common)).astype(np.int32)
            word = part.words[keys % len(common)].view(np.int64)
            rare = pa.StructArray.from_arrays([pa.array(word), pa.array(repeats.astype(np.int64))], ["word", "times"])
            columns = [
                pa.array(np.arange(row, row + n)), *[part.rows.column(c).combine_chunks() for c in ("doc_id", "held_out")],
                pa.array(lengths), pa.array(known), pa.array(base), pa.array(scores), pa.ListArray.from_arrays(pa.array(edges), rare),
            ]
            names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"]
            yield from pa.table(columns, names).to_batches(max_chunksize=10_000)
            row += n

    return docs.mapInArrow(score, SCORED.format(dict(docs.dtypes)["doc_id"]))


def likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents by what the rest, those not ``held_out``, teaches.

    Tokens are the text's words between ASCII white space, A-Z lower-cased, and one for its
    end, so a NULL or empty text has one.  ``n_known`` of them occur in the documents learnt
    from, which hold ``train_tokens``.  ``base_score`` is the sum of their log10
    frequencies, with one added to each count and one word more for all unseen ones.
    ``score`` is the log10 probability that the network gives the text, read as a whole.
    A NULL in ``held_out`` counts as false.  Repeated rows are learnt from and scored one by one.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    taught = rows.where(~F.col("held_out"))
    counts = written(word_counts(taught), "word_counts")
    words = vocabulary(counts)
    found = written(scored(rows, words, learnt(taught, words)), "scores")
    rare = (
        found.select("row", F.inline("rare"))
        .join(counts.select("word", F.log10(F.col("times") + 1.0).alias("count")), "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("count")).alias("counts"), F.sum("times").alias("seen"))
    )
    counted = F.coalesce("counts", F.lit(0.0))
    return found.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base") + counted).alias("base_score"),
        (F.col("score") + counted).alias("score"),
    )


def likelihoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, a seventh of them never learnt from, to find texts unlike the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return likelihoods(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
