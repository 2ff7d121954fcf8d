"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from orderlens.llm import lexical_search


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, best=20):
    """(item, rank, document, score), scoring every document for every item."""
    counts = [(i, Counter(words_of(text))) for i, text in docs if words_of(text)]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in words_of(text)
            )
            if score:
                scores.append((-score, doc is None, doc))
        rows += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scores)[:best])]
    return rows


@pytest.mark.parametrize("rows_at_once", ["10000", "37"])
def test_matches_scores_of_all_documents(spark, rows_at_once):
    """Made-up words of very unequal frequency, many ties and repeats; in one block, and in blocks of a few documents."""
    pick = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "naïve", "X9"]
    docs = [(i, " ".join(words[min(int(pick.expovariate(0.09)), 62)] for _ in range(pick.randint(0, 40)))) for i in range(900)]
    docs += [(1000 + i, docs[i % 7][1].upper() + "!") for i in range(60)]
    items = [(i, "-".join(pick.choices(words, k=pick.randint(1, 25)))) for i in range(40)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_at_once)
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == ranked(docs, items)


def test_items_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 30)
    docs = [(i, f"a{i % 5} b{i % 7} c") for i in range(50)]
    items = [(i, f"a{i} b{i} nothing else") for i in range(6)]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3
    )
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 3)


def test_odd_rows(spark):
    docs = [(1, None, 0), (2, "", 0), (3, "?! --", 0), (None, "some words", 0), (4, "some words", 1), (4, "some words", 1), (5, "other " * 50_000, 1)]
    items = [("a", "Some WORDS", 1), ("a", "Some WORDS", 1), ("b", None, 1), ("c", "", 1), (None, "other", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item long")
    items = spark.createDataFrame(items, "item_id string, text string, score int")
    found = lexical_search.search(docs, items).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(None, 1, 5), ("a", 1, 4), ("a", 2, 4), ("a", 3, None)]
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
