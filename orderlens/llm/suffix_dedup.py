"""Suffix dedup by bytes: remove strings that a document with a smaller id holds too.

A suffix array of all texts would put equal strings next to each other, but it
takes many times their size.  Induced sorting shows a shorter way: it sorts a sample
of the suffixes and derives the order of the others from them.  Here the sample of a
text are the positions with the smallest hash in some window.  Equal windows have the
same sample position, so each one stands for all windows around it:

1. Tuples of a sampled suffix and the stretch its windows cover are shuffled and
   sorted by the suffix.  If an earlier document has the same stretch, all its
   windows are repeats, and nothing more is asked about them.
2. Where the same text surrounds a sampled suffix in different stretches, the common
   part can still be long enough.  Only there the suffixes are compared one by one.

Shuffles sort and spill in place of the disk-backed queues of a single machine.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import repeats
from orderlens.llm.repeats import Post
from orderlens.llm.rolling import BYTE_CODES, Hashes, Texts, covered, first_of_each, found_in, whole_windows

WINDOW = 50
PREFIX = 20  # bytes of a suffix that decide whether it is sampled
CHOICES = WINDOW - PREFIX + 1  # positions among which a window samples one
# A window around a sampled suffix reaches at least this far beyond it, to the left or to the right.
MARGIN = (WINDOW - PREFIX) // 2
STRETCHES, DOUBTS = 0, 1
# A stretch, and half the hashes of its sampled suffix with the margin on either side.
TUPLE = np.dtype([("stretch", np.uint64), ("left", np.uint32), ("right", np.uint32)])
RESULT = "doc_id {id}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


class Sample:
    """Runs of windows that share their sampled position."""

    def __init__(self, texts: Texts):
        self.hashes = Hashes(BYTE_CODES[texts.data])
        prefixes = self.hashes.windows(PREFIX)
        whole = np.flatnonzero(whole_windows(texts.offsets, WINDOW))
        if not len(whole):
            self.starts = self.ends = whole
            self.at, self.suffixes = whole, repeats.NO_KEYS
            self.keys = repeats.NO_KEYS
            self.ids = texts.ids[:0]
            return
        # The position in the low bits breaks ties and tells which one is smallest.
        bits = np.uint64(int(len(prefixes)).bit_length())
        least = (prefixes >> bits << bits) + np.arange(len(prefixes), dtype=np.uint64)
        reach = 1
        while reach < CHOICES:
            step = min(reach, CHOICES - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        at = (least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (whole[1:] != whole[:-1] + 1)]))
        self.starts = whole[new]  # the first window of each run
        self.ends = np.append(whole[new[1:] - 1], whole[-1]) + 1  # behind the last one
        self.at = at[new]
        self.suffixes = prefixes[self.at]
        self.keys = self.hashes.stretches(self.starts, self.ends + WINDOW - 1)
        self.ids = texts.ids[np.searchsorted(texts.offsets, self.starts, side="right") - 1]

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Key, document id and start of every window in the chosen runs."""
        starts, sizes = self.starts[runs], (self.ends - self.starts)[runs]
        first = np.cumsum(sizes) - sizes
        at = np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)
        return self.hashes.stretches(at, at + WINDOW), np.repeat(self.ids[runs], sizes), at


def ask(texts: Texts) -> list[Post]:
    """The stretches of a group, each once, sent to where their sampled suffix meets its equals."""
    sample = Sample(texts)
    keys, ids, one = first_of_each(sample.keys, sample.ids)
    at, first, last = sample.at[one], sample.starts[one], sample.ends[one] - 1
    tuples = np.empty(len(keys), TUPLE)
    tuples["stretch"] = keys
    # Where no window reaches that far, the stretch's own hash stands in and matches nothing.
    for side, starts, reaches in (("left", at - MARGIN, first <= at - MARGIN), ("right", at, last >= at - MARGIN)):
        around = keys.copy()
        around[reaches] = sample.hashes.stretches(starts[reaches], starts[reaches] + PREFIX + MARGIN)
        tuples[side] = around >> np.uint64(32)
    return [Post(STRETCHES, tuples, ids, sample.suffixes[one])]


def shared(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def answer(table: pa.Table) -> pa.Table:
    """Tell each group which stretches are repeats, and which resemble another stretch around their suffix."""
    tuples = repeats.arrays(table, "keys", STRETCHES, TUPLE)
    ids = repeats.arrays(table, "ids", STRETCHES, np.int64)
    if not tuples:
        return repeats.answers([])
    every = np.concatenate(tuples)
    distinct, first, one = first_of_each(every["stretch"], np.concatenate(ids))
    doubts = shared(every["left"][one]) | shared(every["right"][one])
    found = []
    for part, own, own_ids in zip(repeats.parts(table, STRETCHES), tuples, ids):
        at = np.searchsorted(distinct, own["stretch"])
        late = own_ids > first[at]
        found.append((part, STRETCHES, own["stretch"][late]))
        found.append((part, DOUBTS, own["stretch"][~late & doubts[at]]))
    return repeats.answers(found)


def doubtful(sample: Sample, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which runs are repeats as a whole, and which hold windows that must be compared."""
    late = repeats.repeated_earlier(sample.keys, sample.ids, repeats.told_keys(told, STRETCHES))
    return late, ~late & found_in(sample.keys, repeats.told_keys(told, DOUBTS))


def ask_windows(texts: Texts, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sample = Sample(texts)
    keys, ids, _ = sample.windows(np.flatnonzero(doubtful(sample, told)[1]))
    return keys, ids


def cut(texts: Texts, told: pa.Table, with_rest: bool) -> pa.Table:
    """Remove the bytes in repeated windows; one row per document."""
    sample = Sample(texts)
    late, doubts = doubtful(sample, told)
    keys, ids, at = sample.windows(np.flatnonzero(doubts))
    single = repeats.repeated_earlier(keys, ids, repeats.told_keys(told, repeats.WINDOWS))
    starts = np.concatenate([sample.starts[late], at[single]])
    sizes = np.concatenate([(sample.ends - sample.starts)[late] + WINDOW - 1, np.full(int(single.sum()), WINDOW)])
    gone = covered(starts, sizes, len(texts.data))
    opens = gone & ~np.concatenate([[False], gone[:-1]]) if len(gone) else gone
    border = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens[border] = gone[border]  # spans end with their document
    removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, opens))
    kept = [
        texts.data[a:b][~gone[a:b]].tobytes() if n else texts.data[a:b].tobytes()
        for a, b, n in zip(texts.offsets[:-1], texts.offsets[1:], removed)
    ]
    found = {
        "doc_id": texts.doc_ids, "n_bytes": np.diff(texts.offsets), "n_removed": removed.astype(np.int64),
        "n_spans": spans.astype(np.int64), "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
    }
    return pa.table(found | ({"kept": pa.array(kept, pa.binary())} if with_rest else {}))


def remove_strings(docs: DataFrame, with_rest: bool = True) -> DataFrame:
    """Remove every byte that lies in a string of 50 bytes which also starts in a document with a smaller id.

    Needs ``doc_id`` and ``text``, whose UTF-8 bytes count, and returns for every
    row the number of bytes, how many were removed and in how many spans, a digest
    of the remaining bytes and, ``with_rest``, these bytes as ``kept``; a cut can
    fall inside a character.  Strings are compared as they stand in the input.  A
    NULL text is empty; rows that share an id are not earlier than each other; a
    NULL id is later than all others.
    """
    schema = RESULT.format(id=dict(docs.dtypes)["doc_id"]) + ", kept binary" * with_rest
    return repeats.remove_repeats(
        docs, ask, answer, ask_windows, partial(cut, with_rest=with_rest), schema, keys_per_byte=0.07
    )


def strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once strings of earlier documents are removed, as a digest."""
    return remove_strings(spark.read.parquet(f"{data_dir}/documents.parquet"), with_rest=False)
