"""Ranked search by words: the documents that fit best to each of many items, best first.

1. Every document is read once and boiled down to how often it holds the words that any
   item asks for.  From these rows come the numbers of documents per word that its weight
   needs.
2. Each task turns its documents, a block at a time, into lists by word, each with its
   greatest impact on a score.  For words that items ask for together the task also walks
   through the documents that hold both, and stores the greatest joint impact.
3. An item's words are added up from the rarest on.  Once what the rest can add at most is
   below the score that a document needs to be among the best, documents that hold only
   the rest are skipped.  A pair's joint impact is often far less than the sum of both
   maxima, as few documents hold both words often; so this point comes sooner.

The scores to beat are carried from block to block.  A task reports its best documents for
each item, and the best of these are the answer.  Hashes of 64 bits stand for words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.components import written
from orderlens.llm.near_dedup import slices
from orderlens.llm.rolling import UNKNOWN_ID, Texts

BEST = 20
# Bytes of items that are searched for at once, and tasks that the best documents of an item are first ranked in.
ITEM_BYTES = 4_000_000
RANKERS = 64

# a-z, digits and all bytes of other letters to themselves, A-Z to a-z, and the rest to a space.
WORD_BYTES = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)], np.uint8)


def terms_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts, and the number of words before each text and after the last."""
    texts = Texts(table)
    texts.data = WORD_BYTES[texts.data]
    return texts.words()


@dataclass
class Query:
    """An item's words from the rarest to the most frequent, with the times it holds each."""

    terms: list[int]
    times: list[int]
    best: list[tuple[int, int]] = field(default_factory=list)  # (-score, document id), best first


def asked_terms(texts: list[str | None]) -> tuple[np.ndarray, list[Counter]]:
    """All words of the items in ascending order, and for each item how often it holds which of them."""
    table = pa.table({"text": pa.array(texts, pa.string()), "doc_id": pa.nulls(len(texts), pa.int64())})
    codes, offsets = terms_of(table)
    vocabulary, at = np.unique(codes, return_inverse=True)
    return vocabulary, [Counter(at[start:end].tolist()) for start, end in zip(offsets, offsets[1:])]


def counted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` words, and the numbers of ``terms`` of the vocabulary with their ``times``; documents without words drop out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in slices(batch):
                codes, offsets = terms_of(table.set_column(0, "doc_id", pa.nulls(table.num_rows, pa.int64())))
                at = np.minimum(np.searchsorted(vocabulary, codes), max(len(vocabulary) - 1, 0))
                known = vocabulary[at] == codes if len(vocabulary) else np.zeros(len(codes), bool)
                owner = np.repeat(np.arange(table.num_rows), np.diff(offsets))
                keys, times = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                edges = np.searchsorted(keys, np.arange(table.num_rows + 1) * len(vocabulary)).astype(np.int32)
                terms = (keys % max(len(vocabulary), 1)).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [
                        table.column("doc_id").combine_chunks(), pa.array(np.diff(offsets).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(terms)),
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(times.astype(np.int32))),
                    ],
                    ["doc_id", "n", "terms", "times"],
                )
                yield rows.filter(pa.array(np.diff(offsets) > 0))

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


class Block:
    """The lists of some documents: for each word the documents that hold it and what it adds to their scores."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, words: int):
        rows = table.combine_chunks()
        lists = rows.column("terms").combine_chunks()
        lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
        terms = lists.flatten().to_numpy()
        times = np.concatenate([c.flatten().to_numpy() for c in rows.column("times").chunks]).astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
        self.ids = rows.column("doc_id").fill_null(UNKNOWN_ID).to_numpy()
        length = 75 + 25 * rows.column("n").to_numpy() * documents // words
        order = np.argsort(terms, kind="stable")
        self.owner = owner[order]
        self.impact = (weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[owner])))[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.joint: dict[tuple, int] = {}

    def held(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.owner[part], self.impact[part]

    def most(self, term: int) -> int:
        return int(self.held(term)[1].max(initial=0))

    def most_together(self, a: int, b: int, times_a: int, times_b: int) -> int:
        """The most that two words add to the score of one document, whether it holds one or both; stored for all items."""
        key = (a, b, times_a, times_b)
        if key not in self.joint:
            (docs_a, add_a), (docs_b, add_b) = self.held(a), self.held(b)
            both = np.zeros(len(self.ids), np.int64)
            both[docs_a] = times_a * add_a
            both[docs_b] += times_b * add_b
            self.joint[key] = int(both.max(initial=0))
        return self.joint[key]

    def bounds(self, query: Query) -> list[int]:
        """The most that the words from each place on add to a score, paired from the most frequent on."""
        n = len(query.terms)
        rest = [0] * (n + 1)
        for i in range(n - 1, -1, -1):
            if (n - i) % 2:
                rest[i] = rest[i + 1] + query.times[i] * self.most(query.terms[i])
            else:
                rest[i] = rest[i + 2] + self.most_together(*query.terms[i : i + 2], *query.times[i : i + 2])
        return rest

    def search(self, query: Query, best: int) -> None:
        """Put the documents of this block that belong there among the query's best."""
        needed = -query.best[-1][0] if len(query.best) == best else 1
        rest = self.bounds(query)
        if rest[0] < needed:
            return
        scores = np.zeros(len(self.ids), np.int64)
        i = 0
        while i < len(query.terms) and rest[i] >= needed:
            docs, add = self.held(query.terms[i])
            scores[docs] += query.times[i] * add
            i += 1
            if len(scores) > best:  # what some documents have by now is the least that the best will have
                needed = max(needed, int(np.partition(scores, -best)[-best]))
        open_ = np.flatnonzero((scores > 0) & (scores + rest[i] >= needed))
        for at in range(i, len(query.terms)):
            docs, add = self.held(query.terms[at])
            if len(docs) and len(open_):
                place = np.minimum(np.searchsorted(docs, open_), len(docs) - 1)
                scores[open_] += np.where(docs[place] == open_, query.times[at] * add[place], 0)
            open_ = open_[scores[open_] + rest[at + 1] >= needed]
        found = zip((-scores[open_]).tolist(), self.ids[open_].tolist())
        query.best = sorted([*query.best, *found])[:best]


def ranked_by_task(index: DataFrame, queries: list[Query], weights: np.ndarray, documents: int, words: int, best: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of the best documents for each query among those of each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Query(q.terms, q.times) for q in queries]
        for batch in batches:
            block = Block(pa.Table.from_batches([batch]), weights, documents, words)
            for query in own:
                block.search(query, best)
        rows = [(i, None if doc == UNKNOWN_ID else doc, -score) for i, query in enumerate(own) for score, doc in query.best]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return index.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def item_blocks(items: DataFrame) -> Iterator[DataFrame]:
    """The distinct items in parts of about :data:`ITEM_BYTES`, so that a part fits in every task."""
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / ITEM_BYTES))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item, highest score first.

    A word is a run of ASCII letters and digits and any other letters; only A-Z are
    lower-cased.  Rare words weigh more, repeats of a word in a document add less and less,
    and long documents need more of them.  Equal scores rank by ``doc_id``, NULL last.
    Documents that share no word with an item are not listed, so items without text have
    no rows.  Repeated items are searched for once; repeated documents are ranked one by one.
    """
    spark = docs.sparkSession
    found = None
    for part in item_blocks(items):
        rows = part.orderBy("item_id", "text").collect()
        vocabulary, asked = asked_terms([r.text for r in rows])
        index = written(counted(docs, vocabulary), "word_counts")
        documents, words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        queries = []
        for times in asked:
            terms = sorted(times, key=lambda t: (holders[t], t))
            queries.append(Query(terms, [times[t] for t in terms]))
        ranked = ranked_by_task(index, queries, weights, documents, words, best)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        for keys in (["item", "ranker"], ["item"]):
            ranked = ranked.withColumn("ranker", F.pmod(F.xxhash64("doc_id", "score"), F.lit(RANKERS)))
            ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            ranked = ranked.where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {dict(items.dtypes)['item_id']}")
        named = ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
        found = named if found is None else found.unionAll(named)
    return found


def best_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest in wording to each benchmark item, to see where a benchmark may have leaked into a corpus."""
    return search(*[spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")])
