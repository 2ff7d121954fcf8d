"""Periodic runs against a search over all periods and places."""

import hashlib
import random

import pytest

from orderlens.llm import periodic_runs


def runs_of(words):
    """All longest stretches of at least 12 words and two periods, under their smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((first, period, end - first) for (first, end), period in found.items())


def collapsed(words, runs):
    gone = {i for first, period, length in runs for i in range(first + period, first + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Texts made up for the test: few different words, phrases in phrases, and runs of all lengths."""
    pick = random.Random(5)
    texts = [" ".join(pick.choices("ab", k=pick.randint(0, 90))) for _ in range(150)]
    for _ in range(150):
        words = []
        while len(words) < pick.randint(1, 400):
            phrase = pick.choices("abcdefghij", k=pick.choice([1, 2, 3, 5, 8, 17, 40, 90]))
            words += (phrase * pick.randint(1, 6))[: pick.randint(1, 300)]
        texts.append(" ".join(words))
    return texts


def test_runs_match_a_search_over_all_periods(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (sorted(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        runs = runs_of(text.split())
        assert found[i] == (runs, collapsed(text.split(), runs)), text


def test_odd_rows(spark):
    long_text = "so " * 70_000 + "it goes"
    rows = [(1, None, "x", 0), (1, "", "x", 0), (None, "a b " * 8, "y", 1), (None, "a b " * 8, "y", 1), (2, " \n\t", "z", 2), (3, long_text, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, digest int")
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "id", "digest", "runs", "collapsed"]
    got = sorted(((r.doc_id, r.id, r.digest, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=repr)
    assert got == sorted([
        (1, "x", 0, [], ""), (1, "x", 0, [], ""), (2, "z", 2, [], ""), (3, None, 3, [(0, 1, 70_000)], "so it goes"),
        (None, "y", 1, [(0, 2, 16)], "a b"), (None, "y", 1, [(0, 2, 16)], "a b"),
    ], key=repr)
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def test_report(spark):
    rows = [(1, "x " + "a b c " * 5 + "y " + "d " * 15), (2, "plain words")]
    first, second = periodic_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert first[:6] == (1, 2, 1, 15, 3, 5000)
    assert first.runs_sha256 == hashlib.sha256(b"1,15,3\n17,15,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b c y d").hexdigest()
    assert second[:6] == (2, 0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("text", ["abab", "aaaa", "abcabcab", ""])
def test_z_function(text):
    expected = [0] + [next((k for k in range(len(text) - i) if text[i + k] != text[k]), len(text) - i) for i in range(1, len(text))]
    assert periodic_runs.z_function(list(text)) == (expected if text else [])
