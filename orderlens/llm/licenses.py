"""License scans: which licenses a text names, where, and how sure that is.

A text is reduced to lower-case words, so punctuation, case and line breaks do
not matter.  Ordered signature rules then look for names, version numbers, short
identifiers and typical sentences.  A rule runs only if its keyword is among the
words of the text, which spares most texts all of them.  Where detections
overlap, one that lies inside another of at least its priority is dropped: in
"GNU Lesser General Public License" only the longer name counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that count wherever their words follow each other, and the label of each.
PHRASES = {
    b"gnu general public license": "gpl",
    b"apache license": "apache",
    b"cc by": "cc-by",
    b"mit license": "mit",
}

# Words are runs of ASCII letters and digits and of anything outside ASCII.
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


@dataclass(frozen=True)
class Family:
    """A license with its names as they read in lower-case words."""

    label: str
    keyword: str  # a word that every name holds
    names: str  # regular expression
    versions: tuple[str, ...] = ()


FAMILIES = [
    Family("gpl", "gpl", "(?:gnu )?gpl", ("1", "2", "3")),
    Family("gpl", "general", "gnu general public licen[cs]e", ("1", "2", "3")),
    Family("lgpl", "lgpl", "(?:gnu )?lgpl", ("2", "2.1", "3")),
    Family("lgpl", "lesser", "(?:gnu )?lesser general public licen[cs]e", ("2.1", "3")),
    Family("lgpl", "library", "(?:gnu )?library general public licen[cs]e", ("2",)),
    Family("agpl", "agpl", "(?:gnu )?agpl", ("1", "3")),
    Family("agpl", "affero", "(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    Family("gfdl", "gfdl", "(?:gnu )?gfdl", ("1.1", "1.2", "1.3")),
    Family("gfdl", "documentation", "gnu free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    Family("apache", "apache", "apache(?: software)? licen[cs]e", ("1.0", "1.1", "2.0")),
    Family("apache", "apache", "apache", ("1.1", "2.0")),
    Family("mpl", "mpl", "mpl", ("1.0", "1.1", "2.0")),
    Family("mpl", "mozilla", "mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    Family("epl", "eclipse", "eclipse public licen[cs]e", ("1.0", "2.0")),
    Family("epl", "epl", "epl", ("1.0", "2.0")),
    Family("cddl", "cddl", "cddl", ("1.0", "1.1")),
    Family("cddl", "distribution", "common development and distribution licen[cs]e", ("1.0", "1.1")),
    Family("eupl", "eupl", "eupl", ("1.0", "1.1", "1.2")),
    Family("eupl", "european", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    Family("cecill", "cecill", "cecill(?: [bc])?", ("1", "2", "2.1")),
    Family("artistic", "artistic", "(?:perl )?artistic licen[cs]e", ("1.0", "2.0")),
    Family("osl", "open", "open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0")),
    Family("afl", "academic", "academic free licen[cs]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    Family("bsl", "boost", "boost software licen[cs]e", ("1.0",)),
    Family("busl", "business", "business source licen[cs]e", ("1.1",)),
    Family("sspl", "server", "server side public licen[cs]e", ("1",)),
    Family("ofl", "font", "(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    Family("ofl", "ofl", "ofl", ("1.0", "1.1")),
    Family("python", "python", "python software foundation licen[cs]e", ("2", "2.0")),
    Family("php", "php", "php licen[cs]e", ("3.0", "3.01")),
    Family("zpl", "zope", "zope public licen[cs]e", ("1.1", "2.0", "2.1")),
    Family("odbl", "odbl", "odbl", ("1.0",)),
    Family("odbl", "database", "open database licen[cs]e", ("1.0",)),
    Family("odc-by", "attribution", "open data commons attribution licen[cs]e", ("1.0",)),
    Family("unicode", "unicode", "unicode licen[cs]e(?: agreement)?", ("3",)),
    Family("mit", "mit", "mit licen[cs]e"),
    Family("mit", "expat", "expat licen[cs]e"),
    Family("isc", "isc", "isc licen[cs]e"),
    Family("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    Family("wtfpl", "wtfpl", "wtfpl"),
    Family("unlicense", "unlicense", "(?:the )?unlicense"),
    Family("bsd-2-clause", "bsd", "bsd 2 clause(?: licen[cs]e)?|simplified bsd licen[cs]e|(?:2|two) clause bsd"),
    Family("bsd-3-clause", "bsd", "bsd 3 clause(?: licen[cs]e)?|(?:new|revised) bsd licen[cs]e|(?:3|three) clause bsd"),
    Family("bsd-4-clause", "bsd", "bsd 4 clause(?: licen[cs]e)?|original bsd licen[cs]e|(?:4|four) clause bsd"),
    Family("bsd", "bsd", "bsd licen[cs]e"),
    Family("public-domain", "domain", "(?:in|into|to) the public domain|public domain dedication"),
    Family("proprietary", "reserved", "all rights reserved"),
    Family("proprietary", "confidential", "proprietary and confidential|confidential and proprietary"),
]

# Creative Commons: the parts of a name as letters and in words.
CREATIVE_COMMONS = {
    "cc-by": ("by", "attribution"),
    "cc-by-sa": ("by sa", "attribution share ?alike"),
    "cc-by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# What follows a version that later ones can replace.  Only these words: a span over others would hide what they name.
OR_LATER = "(?:or|and) (?:at your (?:option|choice|discretion) )?(?:any |a |all )?(?:later|newer|above)"

# Sentences of license texts: label, keyword (a word of every match), expression.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "warranty", "the software is provided as is without warranty of any kind express or implied"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "neither the name of .{1,80}? nor the names of its contributors may be used to endorse"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "lesser", "modify it under the terms of the gnu lesser general public license"),
    ("agpl", "affero", "modify it under the terms of the gnu affero general public license"),
    ("apache", "compliance", "you may not use this file except in compliance with the license"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("wtfpl", "fuck", "do what the fuck you want to(?: public license)?"),
    ("cc0", "waived", "waived all copyright and related or neighboring rights"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|use) .{0,60}?(?:strictly )?prohibited"),
]


@dataclass(frozen=True)
class Rule:
    """One signature; of overlapping detections the one with the higher priority stays."""

    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int


# Priorities with the confidence that a detection of that kind gives.
IDENTIFIER, SENTENCE, LATER, VERSION, NAME = 5, 4, 3, 2, 1
CONFIDENCE = {IDENTIFIER: 1.0, SENTENCE: 0.95, LATER: 0.9, VERSION: 0.85, NAME: 0.6}


def version_words(version: str) -> str:
    """How a version reads in words; a final ".0" can be missing: "2.0" is "2 0" or "2"."""
    major, _, minor = version.partition(".")
    return f"{major}(?: 0)?" if minor in ("", "0") else f"{major} {minor}"


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All signature rules, the most specific first."""
    made: dict[tuple[str, str, str], int] = {}

    def rule(label: str, keyword: str, expression: str, priority: int) -> None:
        made.setdefault((label, keyword, expression), priority)

    for f in FAMILIES:
        rule(f.label, f.keyword, f"(?:{f.names})", NAME)
        for v in f.versions:
            # The name can be one word with "license", which is then the keyword.
            for keyword, license in ((f.keyword, "(?: licen[cs]e)?"), *((f.keyword + x, x) for x in ("license", "licence"))):
                if keyword != f.keyword and not f.names.endswith(f.keyword):
                    continue
                number = rf"(?:{f.names}){license} (?:version |v ?)?{version_words(v)}"
                rule(f"{f.label}-{v}", keyword, rf"{number}(?: only)?(?! \d)", VERSION)
                rule(f"{f.label}-{v}-or-later", keyword, f"{number} {OR_LATER}", LATER)
    for label, (letters, words) in CREATIVE_COMMONS.items():
        for keyword, name in (("cc", f"cc {letters}"), ("commons", f"creative commons {words}")):
            rule(label, keyword, f"{name}(?! (?:sa|nc|nd|share|non|no)\\b)", NAME)
            for v in CC_VERSIONS:
                between = r"(?: (?:international|unported|generic|licen[cs]e))? (?:version |v ?)?"
                rule(f"{label}-{v}", keyword, f"{name}{between}{version_words(v)}", VERSION)
        for v in CC_VERSIONS:
            rule(f"{label}-{v}", "creativecommons", f"creativecommons org licenses {letters} {version_words(v)}", IDENTIFIER)
    rule("cc0", "cc0", "cc0(?: 1 0)?", VERSION)
    rule("cc0", "zero", "creative commons zero", VERSION)
    for label, keyword, expression in SENTENCES:
        rule(label, keyword, expression, SENTENCE)
    for label in dict.fromkeys(f.label for f in FAMILIES):
        name = label.replace("-", " ")
        rule(label, "spdx", rf"spdx license identifier {name}(?: \d+)*(?: only| or later)?", IDENTIFIER)
    ordered = sorted(made.items(), key=lambda x: -x[1])
    return tuple(
        Rule(label, keyword.encode(), re.compile(rf"(?<= ){expression}(?= )".encode()), priority)
        for (label, keyword, expression), priority in ordered
    )


@lru_cache(maxsize=1)
def rules_by_keyword() -> dict[bytes, list[Rule]]:
    found: dict[bytes, list[Rule]] = {}
    for r in rules():
        found.setdefault(r.keyword, []).append(r)
    return found


@dataclass(frozen=True)
class Detection:
    label: str
    start: int  # word, counted from 0
    end: int  # word after the last one
    priority: int


def phrase_starts(line: bytes, phrase: bytes) -> list[int]:
    """Words at which ``phrase`` starts in ``line``, words with single spaces between and around them."""
    starts, word, seen = [], 0, 0
    at = line.find(b" %s " % phrase)
    while at >= 0:
        word += line.count(b" ", seen, at)
        starts.append(word)
        seen = at
        at = line.find(b" %s " % phrase, at + 1)
    return starts


class Covered:
    """Stretches of words by their first word, to ask whether one of another label reaches over a given stretch.

    Place i of the tree answers for the stretches that start at some of the places up to i:
    the farthest end with its label, and the farthest end under any other label.
    """

    def __init__(self, places: int):
        self.reach: list[tuple[int, str | None, int]] = [(-1, None, -1)] * (places + 1)

    def add(self, place: int, end: int, label: str) -> None:
        while place < len(self.reach):
            far, own, other = self.reach[place]
            if label == own:
                self.reach[place] = max(far, end), own, other
            elif end > far:
                self.reach[place] = end, label, far
            else:
                self.reach[place] = far, own, max(other, end)
            place += place & -place

    def holds(self, place: int, end: int, label: str) -> bool:
        while place > 0:
            far, own, other = self.reach[place]
            if (other if own == label else far) >= end:
                return True
            place -= place & -place
        return False


def detect(line: bytes, words: list[bytes]) -> list[Detection]:
    """Detections of all rules whose keyword occurs, without those that lie inside a stronger one."""
    gates = rules_by_keyword()
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    found = set()
    for keyword in gates.keys() & set(words):
        for r in gates[keyword]:
            spans = np.array([m.span() for m in r.pattern.finditer(line)], np.int64).reshape(-1, 2)
            starts, ends = (np.searchsorted(blanks, spans) - [1, 0]).T.tolist()
            found.update(Detection(r.label, start, end, r.priority) for start, end in zip(starts, ends))
    place = {start: i + 1 for i, start in enumerate(sorted({d.start for d in found}))}
    covered, kept = Covered(len(place)), []
    for d in sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start, d.label)):
        if not covered.holds(place[d.start], d.end, d.label):
            covered.add(place[d.start], d.end, d.label)
            kept.append(d)
    return kept


KEYWORDS_OF_PHRASES = frozenset(p.split()[-1] for p in PHRASES)


def scan_text(text: str | None) -> tuple:
    """One row of :data:`SCAN_SCHEMA`."""
    words = (text or "").encode().translate(TO_WORDS).split()
    if (rules_by_keyword().keys() | KEYWORDS_OF_PHRASES).isdisjoint(words):
        return len(words), 0, None, None, [], [], 0.0
    line = b" " + b" ".join(words) + b" "
    starts = {label: s for phrase, label in PHRASES.items() if (s := phrase_starts(line, phrase))}
    places = [s for found in starts.values() for s in found]
    detections = detect(line, words)
    score = max([CONFIDENCE[d.priority] for d in detections] + [CONFIDENCE[NAME]] * bool(places), default=0.0)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        sorted(starts),
        sorted(starts.keys() | {d.label for d in detections}),
        score,
    )


SCAN_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, "
    "base_labels array<string>, labels array<string>, score double"
)


def scan(text: Column) -> Column:
    """License findings of ``text`` as a struct of :data:`SCAN_SCHEMA`.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the plain
    phrases; ``labels`` adds what the signature rules found; ``score`` is the
    confidence in the best detection, 0 without any.  NULL counts as an empty text.
    """

    @F.pandas_udf(f"struct<{SCAN_SCHEMA.replace(' long', ':long').replace(' array', ':array').replace(' double', ':double')}>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCAN_SCHEMA.split(", ")]
        for texts in batches:
            rows = pd.DataFrame([scan_text(t) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(text)


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License mentions of every document, to keep or drop texts by the terms they state."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
