"""Text likelihoods: counts against a plain recount, probabilities that sum to one, and accuracy on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import gated_network, text_likelihood
from orderlens.llm.gated_network import GatedNetwork


def plain_counts(docs):
    """(tokens, known tokens, base score) by document, and all tokens learnt from."""
    def tokens(text):
        return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    seen = Counter(t for _, text, held in docs if not held for t in tokens(text))
    total = sum(seen.values())
    return {
        i: (len(tokens(text)), sum(t in seen for t in tokens(text)), sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens(text)))
        for i, text, _ in docs
    }, total


@pytest.mark.parametrize("common", [text_likelihood.COMMON_WORDS, 20, 0])
def test_counts(spark, monkeypatch, common):
    """With the counts of all words in every task, those of few, and those of none."""
    monkeypatch.setattr(text_likelihood, "COMMON_WORDS", common)
    pick = random.Random(4)
    docs = [(i, " ".join(f"W{int(pick.expovariate(0.05))}{pick.choice('é,.x')}" for _ in range(pick.randint(0, 60))), i % 3 == 0) for i in range(200)]
    docs += [(200, None, False), (201, "", True), (202, "new words only", True), (203, "\t\n", None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, apart boolean")
    expected, total = plain_counts(docs)
    found = text_likelihood.likelihoods(frame, F.col("apart")).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_tokens, r.n_known, r.base_score) == pytest.approx(expected[r.doc_id])
        assert r.train_tokens == total and r.held_out == bool(docs[r.doc_id][2]) and r.score < 0


def test_held_out_texts_are_likelier_than_by_frequency(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    apart = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    base, score = text_likelihood.likelihoods(docs, apart).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.97 * base


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, row int, word int")
    assert text_likelihood.likelihoods(empty, F.lit(False)).collect() == []
    same = spark.createDataFrame([(None, "a b", 1, 1)] * 3 + [(1, "long " * 60_000, 1, 1)], empty.schema)
    found = text_likelihood.likelihoods(same, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(3, 0, 0)] * 3 + [(60_001, 0, 0)]


def test_network():
    """Chances of all next units sum to one, errors fall along the gradient, and an alternating text is learnt."""
    random_ = np.random.default_rng(1)
    network = GatedNetwork(np.arange(12.0, 0, -1), np.array([0, 2, 5, 9]), end=1, hidden=4)
    for name, w in network.weights.items():
        network.weights[name] = random_.standard_normal(w.shape) * 0.5
    start = np.array([3, 9, 4])
    last = np.array([network.score(np.append(start, u), np.array([0, 4]))[0] for u in range(12)])
    assert np.exp(last - network.score(start, np.array([0, 3]))[0]).sum() == pytest.approx(1)

    units, offsets = random_.integers(0, 12, 20), np.array([0, 5, 8, 16, 20])
    gradients = {}
    network.update = gradients.update
    network.learn(units[:16], offsets[:4])
    for name, w in network.weights.items():
        at = tuple(random_.integers(0, n) for n in w.shape)
        w[at] += 1e-3
        more = network.score(units[:16], offsets[:4]).sum()
        w[at] -= 2e-3
        less = network.score(units[:16], offsets[:4]).sum()
        w[at] += 1e-3
        assert (less - more) / 2e-3 / 16 == pytest.approx(gradients[name][at], rel=1e-2, abs=1e-5)  # states are 32-bit numbers

    network = GatedNetwork(np.ones(12), np.array([0, 2, 5, 9]), end=1)
    texts, edges = np.tile([3, 8, 10, 1], 4000), np.arange(0, 16001, 40)
    before = network.score(texts, edges).sum()
    for _ in range(20):
        network.learn(texts, edges)
    assert network.score(texts, edges).sum() > 0.2 * before


def test_every_window_is_learnt_from():
    network = GatedNetwork(np.ones(12), np.array([0, 2, 5, 9]), end=1)
    learnt, gradients = [], network.gradients
    network.gradients = lambda units, places, *rest: learnt.extend(places[places >= 0]) or gradients(units, places, *rest)
    tokens = 3 * gated_network.WINDOW * gated_network.LANES
    network.learn(np.tile([3, 8, 10, 1], tokens // 4), np.arange(0, tokens + 1, 4))
    assert sorted(learnt) == list(range(tokens))
