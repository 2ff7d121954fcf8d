"""Source mixing against its targets, and fingerprints against full shingle sets."""

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlens.llm import fingerprints, source_mix


def targets_by_rounds(sizes, weights, share, most):
    """Share out by weight, cap, and share the excess again until none is above its bound."""
    left, open_, targets = share * sum(sizes.values()), dict(sizes), {}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: level * weight[s] for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_mix_meets_its_targets(spark):
    sizes = {f"s{i:02}": n for i, n in enumerate([50_000, 900, 3000, 10, 7000, 7000, 400, 1, 20_000])}
    docs = [(s, n // 10 + (k < n % 10)) for s, n in sizes.items() for k in range(10)]
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(docs)], "doc_id long, source string, size long")
    slices = source_mix.mix(docs, block_words=64)
    taken = source_mix.words_taken(slices)
    expected = targets_by_rounds(sizes, source_mix.WEIGHTS, source_mix.SHARE, source_mix.MOST_PASSES)
    found = {r.source: r for r in taken.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert {s: r.target for s, r in found.items()} == pytest.approx(expected)
    assert all(abs(r.taken - r.target) <= 1 for r in found.values())
    assert taken.count() == docs.count()
    assert taken.where("taken > 2 * size").isEmpty()
    # Every tenth of the mix holds the largest source in about its share.
    slots = slices.where("slot >= 0").groupBy("slot").agg(F.first("source").alias("source"))
    n = slots.count()
    tenths = slots.where("source = 's00'").groupBy(F.floor(F.col("slot") * 10 / n)).count().collect()
    share = expected["s00"] / sum(expected.values())
    assert all(abs(r["count"] - share * n / 10) <= 0.1 * n / 10 for r in tenths)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (2, "a", 0), (3, "b", 100), (4, "b", 1), (5, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = source_mix.words_taken(source_mix.mix(docs)).collect()
    assert sorted((r.doc_id, r.size) for r in found) == sorted((i, n) for i, _, n in rows)
    assert all(r.taken <= 2 * r.size for r in found)
    assert source_mix.mix(docs.limit(0)).collect() == []


def test_source_without_words_keeps_its_weight(spark):
    """Of sources a to d, which weigh 3, 1, 2 and 3, the first has no words."""
    docs = spark.createDataFrame([(i, "abcd"[i % 4], 100 * (i % 4 > 0)) for i in range(400)], "doc_id long, source string, size long")
    taken = source_mix.words_taken(source_mix.mix(docs, share=0.6)).groupBy("source").agg(F.first("target"), F.sum("taken")).collect()
    assert {s: (target, n) for s, target, n in taken} == {"a": (0, 0), "b": (3000, 3000), "c": (6000, 6000), "d": (9000, 9000)}


def test_mixed_documents_stay_whole(spark):
    rows = [(i, f"w{i} " * (i % 7), "ab"[i % 2], "x") for i in range(60)] + [(99, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = source_mix.mixed_documents(docs, least_passes=1.0)
    assert found.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()}
    assert copies.keys() == {i for i, text, *_ in rows if text}
    assert set(copies.values()) <= {1, 2}


def test_mixed_documents_keep_equal_rows(spark):
    rows = [(None, "a b", None, 1), (None, "a b", None, 2), (1, "a b", "s", 3), (1, "a b", "s", 3), (1, "a b", "t", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = [tuple(r) for r in source_mix.mixed_documents(docs, least_passes=1.0).collect()]
    assert set(found) == set(rows)
    assert found.count(rows[2]) >= 2


def test_mixed_documents_stand_in_the_order_of_the_slots(spark):
    """One large source and three small ones: rows follow the first slots that the mix gives their copies."""
    rows = [(i, f"w{i} " * (i % 23 + 1), "a" if i % 10 < 7 else "bcd"[i % 10 - 7]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [(r.doc_id, r.source) for r in source_mix.mixed_documents(docs, least_passes=1.0, block_words=16).collect()]
    sized = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    slots = {}
    for r in source_mix.mix(sized, least_passes=1.0, block_words=16).where("words > 0").orderBy("slot").collect():
        slots.setdefault(r.doc_id, []).append(r.slot)
    seen, order = set(), []
    for i, _ in found:
        if i not in seen:
            order.append(slots[i][0])
        seen.add(i)
    assert seen == {i for i, *_ in rows}
    assert order == sorted(order)
    # Every tenth of the table holds the large source in about its share.
    share = sum(s == "a" for _, s in found) / len(found)
    size = len(found) // 10
    assert all(abs(sum(s == "a" for _, s in found[k : k + size]) / size - share) < 0.15 for k in range(0, 10 * size, size))


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    pairs = texts.join(texts.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("more")), "doc_id")
    # A text against itself with another one behind it: much is shared, and the first is contained in full.
    pairs = pairs.withColumn("more", F.concat_ws("\n", "text", "more"))
    a, b = fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(F.col("more"))
    found = pairs.select("text", "more", a.alias("a"), b.alias("b")).select(
        "text", "more", fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"),
        fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
        fingerprints.distinct_shingles(F.col("b")).alias("n"),
    )
    near, inside = [], []
    for r in found.collect():
        one, both = shingles(r.text), shingles(r.more)
        near.append(abs(r.near - len(one & both) / len(one | both)))
        # A text much shorter than the other has few hashes in the common sample.
        if len(one) > len(both) / 4:
            inside.append(abs(r.inside - len(one & both) / len(one)))
        assert r.n == pytest.approx(len(both), rel=0.4)
    assert max(near) < 0.2
    assert sum(near) / len(near) < 0.05
    assert max(inside) < 0.4
    assert sum(inside) / len(inside) < 0.1


def test_parts_merge_into_the_whole(spark):
    text = " ".join(f"w{i}" for i in range(1000))
    halves = [" ".join(text.split()[a:b]) for a, b in ((0, 504), (500, 1000))]
    row = spark.createDataFrame([(text, *halves)], "whole string, a string, b string")
    a, b, whole = (fingerprints.fingerprint(F.col(c)) for c in ("a", "b", "whole"))
    assert row.select((fingerprints.merge(a, b) == whole).alias("same")).first().same


def test_next_document(spark, monkeypatch):
    """Each second half comes from the text with the next smaller id, across runs of ids."""
    monkeypatch.setattr(fingerprints, "RUN_ROWS", 7)
    rows = [(i * i, f"t{i:03}" * 2) for i in range(50)]
    halves = spark.createDataFrame([(i, 4) for i, _ in rows], "doc_id long, half int")
    ids = [i for i, _ in rows]
    assert {r.doc_id: r.next_id for r in fingerprints.next_ids(halves).collect()} == dict(zip(ids, [ids[-1], *ids]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edited = {i: text[:4] + before[:4] for (i, text), (_, before) in zip(rows, [rows[-1], *rows])}
    found = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_with_edited(docs).collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in edited.items()}


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None), (1, "a b"), (None, "x y z w v u"), (3, ""), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS half", "2 AS next")
    found = fingerprints.compare_with_edited(docs).collect()
    assert sorted((r.n_chars for r in found)) == [0, 0, 0, 3, 11]
    assert all(0 <= x <= 1 for r in found for x in (r.near_edited, r.near_next))
    assert fingerprints.compare_with_edited(docs.limit(0)).collect() == []
