"""Removal of repeated passages, strings and lines against plain loops over all windows."""

import hashlib
import random

import pytest

from orderlens.llm import line_dedup, passage_dedup, repeats, suffix_dedup

ODD_ROWS = [
    (1, None), (1, "a b " * 40), (2, "a b " * 40), (3, ""), (3, ""), (None, "a b " * 26), (4, " a\n" * 70), (5, "é" * 60),
]


def made_up_texts(seed: int, rows: int, parts: list[str]) -> list[tuple[int, str]]:
    """Texts made up for the test from a few parts, so that they share many stretches."""
    pick = random.Random(seed)
    return [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 9)))) for i in range(rows)]


def without_windows(rows, split, size):
    """(id, all, removed, spans, rest) with every window of ``size`` gone that starts in a row with a smaller id."""
    first = {}
    pieces = {i: split((text or "").encode()) for i, text in rows}
    for i, own in pieces.items():
        for at in range(len(own) - size + 1):
            key = tuple(own[at : at + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, own in pieces.items():
        gone = [False] * len(own)
        for at in range(len(own) - size + 1):
            if first[tuple(own[at : at + size])] < i:
                gone[at : at + size] = [True] * size
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(own), sum(gone), spans, [p for p, g in zip(own, gone) if not g]))
    return sorted(out)


@pytest.fixture(params=[repeats.GROUP_BYTES, 3000])
def group_bytes(request, monkeypatch):
    """All texts in one group, and spread over many."""
    monkeypatch.setattr(repeats, "GROUP_BYTES", request.param)
    monkeypatch.setattr(repeats, "BUCKET_KEYS", request.param)


def test_passages(spark, group_bytes):
    words = random.Random(3)
    parts = [" ".join(words.choices("abcdefgh", k=k)) + " " for k in (3, 10, 25, 49, 50, 60, 80)] + ["\n", "x " * 70]
    rows = made_up_texts(1, 80, parts)
    found = passage_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [
        (i, n, gone, hashlib.sha256(b" ".join(rest)).hexdigest(), b" ".join(rest).decode())
        for i, n, gone, _, rest in without_windows(rows, bytes.split, 50)
    ]
    assert sorted(map(tuple, found)) == expected
    assert any(row[2] for row in expected)


def test_strings(spark, group_bytes):
    letters = random.Random(4)
    parts = ["ab", "a" * 49, "a" * 70, "é", "xyz" * 20] + ["".join(letters.choices("abc", k=k)) for k in (10, 30, 50, 90)]
    rows = made_up_texts(2, 80, parts)
    found = suffix_dedup.remove_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [
        (i, n, gone, spans, hashlib.sha256(bytes(rest)).hexdigest(), bytes(rest))
        for i, n, gone, spans, rest in without_windows(rows, bytes, 50)
    ]
    assert sorted((*r[:5], bytes(r[5])) for r in found) == expected
    assert any(row[2] for row in expected)


@pytest.mark.parametrize("remove", [passage_dedup.remove_passages, suffix_dedup.remove_strings])
def test_odd_rows(spark, remove):
    rows = spark.createDataFrame(ODD_ROWS, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS keys")
    removed = {}
    for r in remove(rows).collect():
        removed.setdefault(r.doc_id, []).append(r.n_removed)
    counts = {i: sorted(n > 0 for n in found) for i, found in removed.items()}
    # The copy goes, and so does the row without an id; equal ids are not earlier than each other.
    assert counts == {1: [False, False], 2: [True], 3: [False, False], None: [True], 4: [False], 5: [False]}
    assert remove(rows.limit(0)).collect() == []


@pytest.mark.parametrize("remove", [passage_dedup.remove_passages, suffix_dedup.remove_strings])
def test_texts_shorter_than_a_window(spark, remove):
    rows = [(1, "a b"), (2, "a b"), (3, ""), (4, None), (5, "x" * 49), (6, "x" * 49)]
    found = remove(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(i, 0) for i, _ in rows]


def test_rows_without_an_id_are_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 1000)
    rows = [(None, f"{i} " * 30) for i in range(100)]
    texts, _ = repeats.grouped(spark.createDataFrame(rows, "doc_id long, text string"))
    assert max(r["count"] for r in texts.groupBy("part").count().collect()) < len(rows) / 2


def lines_left(rows):
    """(id, lines, removed, text) by a loop over all runs of three lines or fifty words and more."""
    first, runs = {}, []
    for i, text in sorted(rows):
        lines = [(at, line, len(line.split())) for at, line in enumerate(text.split("\n")) if line.split()]
        for k in range(len(lines)):
            for n in range(1, len(lines) - k + 1):
                run = lines[k : k + n]
                if n >= 3 or sum(w for _, _, w in run) >= 50:
                    content = tuple(line for _, line, _ in run)
                    runs.append((i, run[0][0], run[-1][0], content))
                    first.setdefault(content, runs[-1])
    gone = {}
    for i, start, end, content in runs:
        before = first[content]
        if i > before[0] or (i == before[0] and start > before[2]):
            gone.setdefault(i, set()).update(range(start, end + 1))
    out = []
    for i, text in rows:
        lines = text.split("\n")
        out.append((i, len(lines), len(gone.get(i, ())), "\n".join(x for k, x in enumerate(lines) if k not in gone.get(i, ()))))
    return sorted(out)


def test_short_lines_at_the_end_of_a_run(spark):
    run = "long " * 60 + "\n" + "five " * 5 + "\n" + "more " * 5
    docs = spark.createDataFrame([(1, f"{run}\nx\ny"), (2, f"{run}\nz\nw")], "doc_id long, text string")
    found = line_dedup.remove_repeated_lines(docs).where("doc_id = 2").first()
    assert (found.n_removed, found.text) == (3, "z\nw")


def test_lines(spark):
    parts = ["a\n", "b c\n", "\n", "d\n", "long " * 50 + "\n", "half " * 25 + "\n", "a\nb c\nd\n"]
    rows = made_up_texts(5, 120, parts)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = lines_left(rows)
    assert sorted(map(tuple, found.select("doc_id", "n_lines", "n_removed", "text").collect())) == expected
    assert any(row[2] for row in expected)


def test_lines_that_repeat_nowhere_leave_no_fingerprint(spark):
    # Windows overlap, so that a line is often the smallest of several; it still stands in one place only.
    rows = [(i, "\n".join(f"line {i} {k}" for k in range(200))) for i in range(50)]
    selected = line_dedup.selected_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert selected.count() > 1000
    assert line_dedup.repeated_fingerprints(selected).count() == 0


def test_columns_named_like_those_of_the_join(spark):
    names = ["doc", "gone", "lines", "digest", "id", "place", "salt"]
    rows = [(1, "a\nb\nc", *names), (2, "a\nb\nc\nd", *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert (found[1].text, found[2].text) == ("a\nb\nc", "d")
    assert [found[2][name] for name in names] == names


def test_different_texts_with_one_id(spark):
    rows = [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc"), (1, "y\na\nb\nc")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in found) in (["a\nb\nc\nx", "y", "y"], ["x", "y\na\nb\nc", "y\na\nb\nc"])


def test_lines_of_odd_rows(spark):
    rows = [(1, None), (1, "a\nb\nc"), (2, "x\na\n\nb\nc\ny"), (3, ""), (3, ""), (None, "a\nb\nc"), (4, "a\n" * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS digest", "9 AS n_lines")
    found = line_dedup.remove_repeated_lines(docs)
    texts = sorted(((r.doc_id, r.text, r.digest) for r in found.collect()), key=str)
    assert texts == sorted(
        [(1, None, "kept"), (1, "a\nb\nc", "kept"), (2, "x\ny", "kept"), (3, "", "kept"), (3, "", "kept"), (None, "", "kept"), (4, "a\na\na\n", "kept")],
        key=str,
    )
    assert line_dedup.remove_repeated_lines(docs.limit(0)).collect() == []
