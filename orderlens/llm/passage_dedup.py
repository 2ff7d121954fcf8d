"""Substring dedup by words: remove passages that a document with a smaller id holds too.

Every document is cut into blocks of half a window that do not overlap, and these
form the index.  Any window of a passage that two documents share holds a whole
block of either one.  So every document probes the index with all its stretches of
a block's length, and only windows around a hit can be repeats.  Those windows are
compared in full; together they make up the longest repeated passages.
"""

from __future__ import annotations

import hashlib
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import repeats
from orderlens.llm.repeats import Post
from orderlens.llm.rolling import Hashes, Texts, covered, first_of_each, found_in, whole_windows

WINDOW = 50
BLOCK = WINDOW // 2
BLOCKS, PROBES = 0, 1
RESULT = "doc_id {id}, n_words bigint, n_removed bigint, kept_sha256 string"


def short(hashes: np.ndarray) -> np.ndarray:
    """Half of a hash, to send less; the other half picks the bucket.  A false hit only costs a comparison."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def ask(texts: Texts) -> list[Post]:
    """Blocks and probes of a group, each once."""
    words, offsets = texts.words()
    rolling = Hashes(words).windows(BLOCK)
    whole = whole_windows(offsets, BLOCK)
    start = np.repeat(offsets[:-1], np.diff(offsets))[: len(rolling)]
    aligned = whole & ((np.arange(len(rolling)) - start) % BLOCK == 0)
    blocks, probes = np.unique(rolling[aligned]), np.unique(rolling[whole])
    return [Post(BLOCKS, short(blocks), None, blocks), Post(PROBES, short(probes), None, probes)]


def answer(table: pa.Table) -> pa.Table:
    """Tell each group which of its probes hit a block of another group."""
    blocks = repeats.arrays(table, "keys", BLOCKS, np.uint32)
    if not blocks:
        return repeats.answers([])
    groups = np.repeat(repeats.parts(table, BLOCKS), [len(b) for b in blocks])
    keys = np.concatenate(blocks)
    distinct, low, _ = first_of_each(keys, groups)
    high = -first_of_each(keys, -groups)[1]
    found = []
    for part, probes in zip(repeats.parts(table, PROBES), repeats.arrays(table, "keys", PROBES, np.uint32)):
        probes = probes[found_in(probes, distinct)]
        at = np.searchsorted(distinct, probes)
        found.append((part, PROBES, probes[(low[at] != part) | (high[at] != part)]))
    return repeats.answers(found)


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, word offsets, and key, id and start of every window."""
    words, offsets = texts.words()
    at = np.flatnonzero(whole_windows(offsets, WINDOW))
    keys = Hashes(words).windows(WINDOW)[at]
    return words, offsets, keys, np.repeat(texts.ids, np.diff(offsets))[at], at


def ask_windows(texts: Texts, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The windows around a hit."""
    words, _, keys, ids, at = windows(texts)
    hits = found_in(short(Hashes(words).windows(BLOCK)), repeats.told_keys(told, PROBES, np.uint32))
    before = np.concatenate([[0], np.cumsum(hits)])
    near = before[at + WINDOW - BLOCK + 1] > before[at]
    return keys[near], ids[near]


def cut(texts: Texts, told: pa.Table, with_rest: bool) -> pa.Table:
    """Remove the words in repeated windows; one row per document."""
    words, offsets, keys, ids, at = windows(texts)
    late = repeats.repeated_earlier(keys, ids, repeats.told_keys(told, repeats.WINDOWS))
    gone = covered(at[late], WINDOW, len(words))
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
    kept = []
    for i in range(len(texts)):
        own = texts.text(i).split()
        if removed[i]:
            own = compress(own, ~gone[offsets[i] : offsets[i + 1]])
        kept.append(b" ".join(own))
    found = {
        "doc_id": texts.doc_ids, "n_words": np.diff(offsets), "n_removed": removed.astype(np.int64),
        "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
    }
    return pa.table(found | ({"kept_text": pa.array(kept, pa.binary()).cast(pa.string())} if with_rest else {}))


def remove_passages(docs: DataFrame, with_rest: bool = True) -> DataFrame:
    """Remove every word that lies in a window of 50 words which also starts in a document with a smaller id.

    Needs ``doc_id`` and ``text`` and returns, for every row, the number of words,
    how many were removed, a digest of the rest joined by single spaces and,
    ``with_rest``, that text as ``kept_text``.  Windows are compared as they stand in
    the input.  A NULL text has no words; rows that share an id are not earlier than
    each other; a NULL id is later than all others.
    """
    schema = RESULT.format(id=dict(docs.dtypes)["doc_id"]) + ", kept_text string" * with_rest
    return repeats.remove_repeats(
        docs, ask, answer, ask_windows, partial(cut, with_rest=with_rest), schema, keys_per_byte=0.17
    )


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed, as a digest."""
    return remove_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), with_rest=False)
