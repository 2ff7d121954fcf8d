"""License scans, quality rules and URL verdicts."""

import random
import re
import time
from re import _parser

import pytest
from pyspark.sql import functions as F

from orderlens.llm import licenses, text_quality, url_filter


def test_plain_phrases_match_a_search_by_words(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    texts += ["GNU general-public LICENSE, cc by cc by", "MIT license", "mitlicense", "", "apache\nlicense é apache license"]
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)
        places = [
            (at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.decode().split()
        ]
        starts = [at for at, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places}))
        assert licenses.scan_text(text)[:5] == expected


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("GNU Lesser General Public License v2.1 or later", ["lgpl-2.1-or-later"]),
        ("released under GPL-3.0-or-later", ["gpl-3-or-later"]),
        ("GPL version 2, or (at your option) any later version", ["gpl-2-or-later"]),
        ("GPL 3 and Mozilla Public License 2.0 parts are listed later", ["gpl-3", "mpl-2.0"]),
        ("Licensed under CC BY-NC 4.0", ["cc-by", "cc-by-nc-4.0"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa-4.0"]),
        ("three-clause BSD", ["bsd-3-clause"]),
        ("Unauthorized copying of this file is strictly prohibited", ["proprietary"]),
        ("The software is provided 'as is', without warranty of any kind, express or implied", ["mit"]),
        ("GPLlicense 3", ["gpl-3"]),
        ("nothing of the kind, apart from a permit", []),
        (None, []),
    ],
)
def test_signatures(text, labels):
    assert licenses.scan_text(text)[5] == labels


def texts_of(parts) -> list[str]:
    """Texts that a parsed expression matches: every alternative, and repeated parts as rarely as allowed and once more."""
    texts = [""]
    for kind, value in parts:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            more = [chr(x) for k, x in value if str(k) == "LITERAL"] or ["1"]
        elif name == "ANY":
            more = ["x"]
        elif name == "BRANCH":
            more = [text for branch in value[1] for text in texts_of(branch)]
        elif name == "SUBPATTERN":
            more = texts_of(value[-1])
        elif name in ("MAX_REPEAT", "MIN_REPEAT"):
            low, high, inner = value
            more = [text * n for n in {low, min(low + 1, high)} for text in texts_of(inner)]
        else:
            assert name in ("ASSERT", "ASSERT_NOT", "AT")
            more = [""]
        texts = [a + b for a in texts for b in dict.fromkeys(more)]
    return texts


def test_keywords_are_in_all_that_rules_match():
    for r in licenses.rules():
        for text in texts_of(_parser.parse(r.pattern.pattern.decode())):
            assert r.keyword.decode() in text.split(), r


def test_stronger_detections_hide_those_inside():
    """Against a comparison of all pairs, on texts made up from many overlapping mentions."""
    pick = random.Random(6)
    parts = ["gpl", "gnu general public license", "version 2", "or later", "mit license", "cc by", "sa 4.0", "apache 2.0", "spdx license identifier mit", "x"]
    for _ in range(60):
        words = " ".join(pick.choices(parts, k=30)).encode().translate(licenses.TO_WORDS).split()
        line = b" " + b" ".join(words) + b" "
        found = set()
        for r in licenses.rules():
            for m in r.pattern.finditer(line) if r.keyword in words else ():
                start = line[: m.start()].count(b" ") - 1
                found.add(licenses.Detection(r.label, start, start + m.group().count(b" ") + 1, r.priority))
        kept = []
        for d in sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start, d.label)):
            if not any(k.start <= d.start and d.end <= k.end and k.label != d.label for k in kept):
                kept.append(d)
        assert licenses.detect(line, words) == kept


def test_license_table(spark):
    """Odd rows, and a text with a hundred thousand mentions."""
    rows = [(1, None, 1), (1, None, 1), (2, "", 1), (None, "GPL-3.0", 1), (3, "plain \n words", 1), (4, "MIT license, gpl 2 " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels int")
    started = time.monotonic()
    found = docs.select("doc_id", "labels", licenses.scan(F.col("text")).alias("found")).collect()
    assert time.monotonic() - started < 60
    assert sorted(((r.doc_id, r.found.n_words, r.found.n_base, r.found.labels) for r in found), key=repr) == sorted([
        (1, 0, 0, []), (1, 0, 0, []), (2, 0, 0, []), (None, 3, 0, ["gpl-3"]), (3, 2, 0, []), (4, 200_000, 50_000, ["gpl-2", "mit"]),
    ], key=repr)
    assert docs.limit(0).select(licenses.scan(F.col("text"))).collect() == []


def test_hundreds_of_rules():
    assert len(licenses.rules()) > 300


def test_repeated_words_match_a_search_by_windows():
    for text in ["a b c d e a b c d e", "a a a a a a a", "a b c d e f g", "", "x " * 4, "a b c d e x a b c d e y a b c d e"]:
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert text_quality.repeated_words(words) == len(inside)


def test_quality_on_held_out_labels(spark, data_root):
    """Fitted on the labels of even ids, the rules tell good from bad documents with odd ids."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = text_quality.judge(docs.where("doc_id % 2 = 1"), labels.where("doc_id % 2 = 0")).select("doc_id", "kept")
    # The forest needs labelled texts, so it is fitted on all documents.
    forest, threshold = text_quality.fit(docs, labels.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1").join(labels, "doc_id").select("text", "quality").toPandas()
    counts = text_quality.counts_of(held_out["text"])
    long_enough = counts[:, 0] >= text_quality.MIN_WORDS
    odd = forest.score(text_quality.statistics(counts)) >= threshold
    good, bad = (held_out["quality"] == 1) & long_enough, (held_out["quality"] == 0) & long_enough
    assert odd[good].mean() < 0.01
    assert odd[bad].mean() > 0.85
    # Without labels for its documents the fixed rules decide alone.
    assert found.where("kept").count() > 0


def test_all_labels_count_for_the_threshold(spark, monkeypatch):
    """More documents of each quality than all trees split together."""
    monkeypatch.setattr(text_quality, "TREES", 5)
    compared, calibrate = [], text_quality.calibrate
    monkeypatch.setattr(text_quality, "calibrate", lambda good, bad: compared.append((good.sum(), bad.sum())) or calibrate(good, bad))
    docs = spark.range(11_000).selectExpr("id AS doc_id", "concat(repeat('some words ', 6), if(id < 6000, 'more', '#### !!!! ####'), id) AS text")
    forest, threshold = text_quality.fit(docs, docs.selectExpr("doc_id", "int(doc_id < 6000) AS quality"))
    assert compared == [(6000, 5000)] and 0 < threshold < 1


def test_quality_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "one two three four five six seven eight nine ten"), (3, "a " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "5 AS n_words")
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    found = text_quality.judge(docs, labels)
    assert sorted((r.doc_id, r.n_words, r.n_repeat_words, r.kept) for r in found.collect()) == [
        (1, 0, 0, False), (2, 0, 0, False), (3, 10, 0, True), (3, 30, 30, False)
    ]
    assert text_quality.judge(docs.limit(0), labels.limit(0)).collect() == []


def test_url_rules(spark):
    urls = {
        "HTTP://A.ORG/x?y": ("a.org", "/x", "org/", "allow"),
        "http://news.example.org/es/1#top": ("news.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://shop.com/fr/": ("shop.com", "/fr/", "com/fr/", "allow"),
        "https://shop.com/de/a": ("shop.com", "/de/a", "com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_url_model_tells_hosts_apart(spark):
    """The model learns from ruled URLs and judges others of the same kind."""
    rules = (url_filter.Rule("allow", "good.net"), url_filter.Rule("block", "bad.net"))
    seen = [(i, f"http://{'garden' if i % 2 else 'casino'}{i}.{'good' if i % 2 else 'bad'}.net/") for i in range(200)]
    fresh = [(1000 + i, f"http://{'garden' if i % 2 else 'casino'}{i}.info/") for i in range(40)]
    found = url_filter.judge(spark.createDataFrame(seen + fresh, "page_id long, url string"), rules).where("page_id >= 1000")
    right = [(r.verdict == "allow") == bool(r.page_id % 2) for r in found.collect()]
    assert len(right) == 40
    assert sum(right) >= 36


def test_odd_urls(spark):
    rows = [(1, None), (2, ""), (3, "no address"), (4, "http://"), (8, "a://b://c/d"), (8, "a://b://c/d"), (None, "x" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS score")
    found = url_filter.judge(pages).collect()
    assert sorted(((r.page_id, r.host, r.path) for r in found), key=str) == sorted(
        [(1, "", ""), (2, "", ""), (3, "", ""), (4, "", ""), (8, "b:", "//c/d"), (8, "b:", "//c/d"), (None, "", "")], key=str
    )
    assert {r.verdict for r in found} <= {"allow", "block"}
    assert url_filter.judge(pages.limit(0)).collect() == []
