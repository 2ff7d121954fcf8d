"""Quality rules: countable faults of a text, and an isolation forest over them.

Fixed rules reject texts that are too short or mostly repeat themselves.  Odd
texts that no single rule names are found by an isolation forest: random splits
of the rule statistics separate an unusual document from the rest after a few
steps, so a short path marks an anomaly.  How short is learnt from all documents with
a quality label, and so is how many rows end at each leaf.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import written

WORD_BREAKS = "\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Counts that only the forest reads.
TRAITS = ["n_upper", "n_marks", "n_top_word", "n_lone_marks", "n_lines"]

# The forest's trees, and the rows that the splits of one tree separate.
TREES = 150
TREE_ROWS = 256
# Of a tree's rows, the part taken from documents labelled bad: few, so that they are isolated early.
BAD_SHARE = 0.08
# Cost of rejecting a good document, in bad ones kept.
GOOD_LOSS = 25.0
# Thresholds that are compared, evenly spread over all scores.
CUTS = 10_000

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?;:()[]{}\"'/\\=+-_~^`@"
ODD = np.random.default_rng(5).integers(0, 2**63, REPEAT_WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more, the first time included."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:n] * ODD[0]
    for k in range(1, size):
        windows = windows + codes[k : k + n] * ODD[k]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int32)
    at = np.flatnonzero(np.isin(windows, twice))
    edges[at] += 1
    edges[at + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of :data:`RULES` and :data:`TRAITS` for one text; all 0 for NULL."""
    if not text:
        return (0,) * (len(RULES) + len(TRAITS))
    raw = text.encode()
    words = raw.split()
    seen: set[str] = set()
    repeated_lines = 0
    lines = text.split("\n")
    for line in lines:
        if line in seen:
            repeated_lines += 1
        elif line.strip(WORD_BREAKS):
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WORD_BREAKS)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        repeated_lines,
        repeated_words(words),
        len(raw) - len(raw.translate(None, UPPER)),
        len(raw) - len(raw.translate(None, MARKS)),
        max(Counter(words).values(), default=0),
        raw.count(b" | "),
        len(lines),
    )


def statistics(counts: np.ndarray) -> np.ndarray:
    """What the forest splits on: counts by word or character, so that length alone is no anomaly."""
    n, chars, symbols, dup, repeat, upper, marks, top, lone, lines = counts.astype(float).T
    words = np.maximum(n, 1)
    # A short text gets a few average words on top, or chance would decide its shares.
    return np.column_stack([
        symbols / (words + 20),
        np.maximum(repeat - 10, 0) / (words + 20),
        upper / (np.maximum(chars, 1) + 200),
        marks / (words + 40),
        np.maximum(top - 3, 0) / (words + 20),
        np.maximum(dup - 1, 0) / (lines + 10),
        np.clip((chars + 100) / (words + 20), 2, 20) / 10,
        lone / (words + 20),
    ])


class IsolationForest:
    """Trees of random splits; :meth:`score` is near 1 for rows that few splits isolate, below 0.5 for usual ones.

    A tree splits few rows, other ones each time if there are enough.  :meth:`weigh` then tells it
    how all rows spread over its leaves.
    """

    def __init__(self, good: np.ndarray, bad: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        n_bad = min(len(bad), round(TREE_ROWS * BAD_SHARE))
        n_good = min(len(good), TREE_ROWS - n_bad)
        self.parts = n_good, n_bad
        self.usual = float(self.mean_depth(n_good + n_bad))
        self.trees = []
        good, bad = random.permutation(good), random.permutation(bad)
        for tree in range(TREES if n_good + n_bad > 1 else 0):
            rows = np.vstack([self._own(part, n, tree, random) for part, n in ((good, n_good), (bad, n_bad)) if n])
            self.trees.append(self._grow(rows, random))

    @staticmethod
    def _own(rows: np.ndarray, n: int, tree: int, random: np.random.Generator) -> np.ndarray:
        """``n`` rows for one tree, none of which another tree has if they suffice."""
        return rows[tree * n : (tree + 1) * n] if TREES * n <= len(rows) else rows[random.choice(len(rows), n, replace=False)]

    @staticmethod
    def mean_depth(n: np.ndarray | float) -> np.ndarray:
        """Mean depth at which a search for a missing key ends in a random tree of ``n`` rows."""
        n = np.asarray(n, float)
        many = np.maximum(n, 2)
        return np.where(n <= 2, np.maximum(n - 1, 0), np.maximum(2 * (np.log(many - 1) + 0.5772156649) - 2 * (many - 1) / many, 1))

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Arrays by node: feature (-1 for a leaf), split value, left child (the right one follows), depth."""
        most = int(np.ceil(np.log2(len(rows)))) + 4
        feature, value, child, depth = [-1], [0.0], [0], [0.0]
        todo = [(0, rows, 0)]
        while todo:
            node, part, level = todo.pop()
            low, high = part.min(0), part.max(0)
            wide = np.flatnonzero(high > low)
            if level >= most or not len(wide):
                depth[node] = level + float(self.mean_depth(len(part)))
                continue
            f = int(random.choice(wide))
            cut = random.uniform(low[f], high[f])
            left = part[:, f] <= cut
            feature[node], value[node], child[node] = f, cut, len(feature)
            for side in (part[left], part[~left]):
                todo.append((len(feature), side, level + 1))
                feature.append(-1), value.append(0.0), child.append(0), depth.append(0.0)
        return np.array(feature), np.array(value), np.array(child), np.array(depth)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree the leaf that every row ends at."""
        for feature, value, child, _ in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (open_ := feature[at] >= 0).any():
                i = np.flatnonzero(open_)
                node = at[i]
                at[i] = child[node] + (rows[i, feature[node]] > value[node])
            yield at

    def weigh(self, reached: list[np.ndarray]) -> None:
        """Correct the depth of each leaf by how many of all good and bad rows end there: for each tree, counts by quality and node."""
        for tree, counts in enumerate(reached):
            feature, value, child, depth = self.trees[tree]
            level = np.zeros(len(feature))
            for node in np.flatnonzero(feature >= 0):  # children come after their parent
                level[child[node] : child[node] + 2] = level[node] + 1
            total = counts.sum(1)
            rows = sum(n * counts[q] / max(total[q], 1) for q, n in ((1, self.parts[0]), (0, self.parts[1])))
            self.trees[tree] = feature, value, child, np.where(feature < 0, level + self.mean_depth(rows), 0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        if not self.trees or not len(rows):
            return np.zeros(len(rows))
        total = np.zeros(len(rows))
        for (*_, depth), at in zip(self.trees, self.leaves(rows)):
            total += depth[at]
        return 2 ** (-total / len(self.trees) / self.usual)


def calibrate(good: np.ndarray, bad: np.ndarray) -> float:
    """The score from which rows are rejected, at the least cost over both groups, counted by :data:`CUTS` steps of their score.

    Rejecting all good rows costs :data:`GOOD_LOSS` times as much as keeping all
    bad ones.  Without bad rows nothing is rejected.
    """
    if not bad.sum():
        return float("inf")
    below = [np.append(0, np.cumsum(counts)) / max(counts.sum(), 1) for counts in (good, bad)]
    cost = (1 - below[0]) * GOOD_LOSS * bool(good.sum()) + below[1]
    best = int(np.argmin(cost))
    if cost[best] >= 1:
        return float("inf")
    worse = np.flatnonzero(cost[best:] > cost[best])
    last = best + int(worse[0]) - 1 if len(worse) else best
    return (best + last) / 2 / CUTS


COUNTS_SCHEMA = ", ".join(f"{c} long" for c in [*RULES, *TRAITS])


def counts_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_counts(t) for t in texts], np.int64).reshape(len(texts), len(RULES) + len(TRAITS))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float]:
    """Fit the forest and its threshold on all labelled documents.

    Each tree gets its splits from few documents, taken in the order of a hash of their id, so
    the choice is random and the same in every run.  What its leaves count for, and the
    threshold, come from every labelled document.  ``labels`` holds doc_id and quality, 1 for
    good and 0 for bad; rows with NULL in either are left out.
    """
    names = [*RULES, *TRAITS]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(counts_of(batch["text"]), columns=names).assign(doc_id=batch["doc_id"])

    # Texts are counted where they are, and only the counts meet the labels.
    counted = docs.select("doc_id", "text").mapInPandas(count, f"{COUNTS_SCHEMA}, doc_id {dict(docs.dtypes)['doc_id']}")
    usable = labels.select("doc_id", F.col("quality").cast("int")).where("quality IN (0, 1)").dropna().distinct()
    # Shorter ones never reach the forest.
    labelled = written(counted.where(F.col("n_words") >= MIN_WORDS).join(usable, "doc_id"), "labelled")

    def some(quality: int) -> np.ndarray:
        chosen = labelled.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id", *names)
        return statistics(chosen.select(*names).limit(TREES * TREE_ROWS).toPandas().to_numpy())

    forest = IsolationForest(some(1), some(0))

    def add_up(of: Callable[[np.ndarray], Iterator[np.ndarray]]) -> dict[int, pd.DataFrame]:
        """By number of the array, how many good and bad documents have each of its values."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                quality = batch["quality"].to_numpy()
                for nth, values in enumerate(of(statistics(batch[names].to_numpy()))):
                    found, times = np.unique(values * 2 + quality, return_counts=True)
                    yield pd.DataFrame({"nth": nth, "value": found // 2, "quality": found % 2, "times": times})

        sums = labelled.mapInPandas(count, "nth int, value long, quality int, times long").groupBy("nth", "value", "quality")
        return {nth: part for nth, part in sums.agg(F.sum("times").alias("times")).toPandas().groupby("nth")}

    def table(part: pd.DataFrame | None, size: int) -> np.ndarray:
        counts = np.zeros((2, size))
        if part is not None:
            counts[part["quality"], part["value"]] = part["times"]
        return counts

    reached = add_up(forest.leaves)
    forest.weigh([table(reached.get(nth), len(tree[0])) for nth, tree in enumerate(forest.trees)])
    scores = add_up(lambda rows: iter([np.minimum(forest.score(rows) * CUTS, CUTS - 1).astype(np.int64)]))
    bad, good = table(scores.get(0), CUTS)
    return forest, calibrate(good, bad)


def judge(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add to ``docs`` the rule counts, ``anomaly``, ``base_failed`` and ``kept``.

    - ``base_failed``: fewer than 10 words, or more than a fifth of the words in
      windows of five words that the text repeats.
    - ``anomaly``: score of the isolation forest, 0 to 1.
    - ``kept``: neither failed nor an anomaly.

    A NULL or empty text has no words and fails.  Repeated rows are judged alike.
    Columns of ``docs`` with the name of an added one are replaced.  Without
    labels the fixed rules decide alone.
    """
    forest, threshold = fit(docs.withColumn("text", F.col(text)), labels)
    added = f"{COUNTS_SCHEMA}, anomaly double"

    @F.pandas_udf(f"struct<{added.replace(' ', ':').replace(',:', ',')}>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = counts_of(texts)
            out = pd.DataFrame(counts, columns=[*RULES, *TRAITS])
            out["anomaly"] = forest.score(statistics(counts))
            yield out

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        docs.withColumn("_found", judged(F.col(text)))
        .withColumns({c: F.col(f"_found.{c}") for c in [*RULES, "anomaly"]})
        .drop("_found")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < threshold))
    )


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, to see what a quality filter would remove and why."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge(docs.select("doc_id", "text"), labels).select("doc_id", *RULES, "base_failed", "kept", "anomaly")
