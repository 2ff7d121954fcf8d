"""Near-duplicate groups against a comparison of all pairs, and components against union-find."""

import random

import pytest

from orderlens.llm import components, near_dedup
from orderlens.llm.components import connected_components


def groups_by_pairs(rows, size):
    """(id, shingles, smallest connected id, kept) by comparing every two texts."""
    sets = {}
    for i, text in rows:
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in sets)


@pytest.fixture
def texts():
    """Families of texts made up for the test, each with a few words changed, some at the edge of the threshold."""
    pick = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = pick.choices(words, k=pick.choice([3, 6, 40, 120]))
        for _ in range(pick.choice([1, 2, 25])):
            own = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 30))):
                own[pick.randrange(len(own))] = pick.choice(words)
            rows.append((pick.randrange(10**9), pick.choice([" ", "\n "]).join(own).upper() if family % 2 else " ".join(own)))
    return rows


@pytest.mark.parametrize("limits", [{}, {"BLOCK_SHINGLES": 500, "PIVOTS": 1, "LONG_LIST": 10, "BUCKET_ROWS": 100}])
def test_groups(spark, texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near_dedup, name, value)
    found = near_dedup.groups(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=4)
    assert sorted(map(tuple, found.collect())) == groups_by_pairs(texts, 4)


def test_a_family_without_links_is_not_compared_in_one_block(spark, monkeypatch):
    """Texts made up from one template, three quarters alike: one cluster, but nothing in it is linked."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(near_dedup, "PIVOTS", 1)
    compare, sizes = near_dedup.confirmed, []

    def confirmed(texts, shingle_words):
        sizes.append(max(r["count"] for r in texts.groupBy("cluster", "block").count().collect()))
        return compare(texts, shingle_words)

    monkeypatch.setattr(near_dedup, "confirmed", confirmed)
    template = " ".join(f"w{i}" for i in range(60))
    rows = [(i, " ".join([template, *(f"own{i}x{k}" for k in range(9))])) for i in range(300)]
    found = near_dedup.groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert all(r.kept for r in found)
    assert len(sizes) == 2
    assert max(sizes) < 100


def test_odd_rows(spark):
    rows = [(1, None), (1, "a b c d e f"), (2, "A b c\td e f"), (3, ""), (3, ""), (None, "a b c d e f"), (4, "X y"), (6, "x Y"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS cluster", "2 AS node")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_dedup.groups(docs).collect()), key=str)
    assert found == sorted(
        [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (3, 3, True), (None, None, True), (4, 4, True), (6, 4, False), (7, 7, True)],
        key=str,
    )
    assert near_dedup.groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("few", [components.FEW, 0, 20])
def test_components_of_chains_and_stars(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW", few)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5), (3, 2), (2, 3)], "a long, b long"))
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {2: 2, 3: 2}
    assert dict(map(tuple, found.collect())) == expected
