"""SentencePiece BPE encoding and decoding with a prefix table.

Byte-pair encoding with a trained vocabulary leaves exactly one possible last
token for every prefix of a text.  The encoder fills a table of those last
tokens from left to right: an automaton lists the pieces that end at each
position, and a piece is the right one if it can stand next to the last token of
the prefix before it.  Walking the table backwards then gives the ids.  The work
is linear in the text, whatever the number of merges.

Pieces never reach across the start of a word, so a text is cut into words
first, and each worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A word with the spaces before it, or spaces that no word follows.
SPACED_WORDS = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Words that a worker remembers before it sets aside those it has, and the longest of them.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 40
SLICE_ROWS = 500
NEVER = float("inf")
# Instead of a last token: an unknown character, and the start of a word.
NONE, START = -1, -2


class PieceTable:
    """The vocabulary of a BPE model, ready to encode words and decode ids."""

    def __init__(self, model_path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown = model.unk_id()
        # A better score means an earlier merge.
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.ids = {self.pieces[i]: i for i in plain}
        texts = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        texts[self.unknown] = " ⁇ ".encode()
        for value, i in self.byte_ids.items():
            texts[i] = bytes([value])
        # Once more for the start of a text, without the space put before every text.
        self.texts = pa.array(texts + [t if i == self.unknown else t.removeprefix(b" ") for i, t in enumerate(texts)], pa.binary())
        self.starts: dict[str, list[tuple[str, float]]] = {}
        self.ends: dict[str, list[tuple[str, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.rank, key=len):
            if self._add_spines(piece):
                self.automaton.add_word(piece, (len(piece), self.ids[piece]))
        self.automaton.make_automaton()
        self.lengths = [len(p) for p in self.pieces]
        self.neighbours = {p[i : i + 2] for p in self.rank for i in range(len(p) - 1)}
        self.fits: dict[int, bool] = {}
        self.bare, self.spaced = Remembered(self), Remembered(self, SPACE)
        self.line_break = self.encode_word("\n")

    def _add_spines(self, piece: str) -> bool:
        """Store the parts that stand at the piece's two edges while it is being merged.

        Each part comes with the rank of the merge that swallows it.  False if
        merging the piece's characters does not end in the piece itself.
        """
        parts = list(piece)
        first, last = [parts[0]], [parts[-1]]
        swallowed_first, swallowed_last = [], []
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if parts[0] != first[-1]:
                first.append(parts[0])
                swallowed_first.append(rank)
            if parts[-1] != last[-1]:
                last.append(parts[-1])
                swallowed_last.append(rank)
        self.starts[piece] = list(zip(first, [*swallowed_first, NEVER]))
        self.ends[piece] = list(zip(last, [*swallowed_last, NEVER]))
        return True

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their texts stand side by side.

        Follows the parts next to the border while both tokens are merged.  They
        stay apart if no merge across the border is ever due before the next
        merge on either side; of equal merges the one further left goes first.
        """
        a, b = self.ends[left], self.starts[right]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.rank.get(x + y, NEVER)
            if across < x_ends and across <= y_ends and across != NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """The ids of a word as 32-bit numbers, its leading spaces written as :data:`SPACE`."""
        last = [NONE] * (len(word) + 1)
        last[0] = START
        fits, size = self.fits, len(self.pieces)
        for end, (length, piece) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before >= 0:
                    fit = fits.get(before * size + piece)
                    if fit is None:
                        fit = self.compatible(self.pieces[before], self.pieces[piece])
                        fits[before * size + piece] = fit
                    if not fit:
                        continue
                last[end + 1] = piece
        ids = array("i")
        end = len(word)
        while end:
            piece = last[end]
            if piece < 0:  # not in the vocabulary: its bytes stand for it
                ids.extend(self.byte_ids.get(b, self.unknown) for b in reversed(word[end - 1].encode()))
                end -= 1
            else:
                ids.append(piece)
                end -= self.lengths[piece]
        ids.reverse()
        return ids.tobytes()

    def separate(self, word: str) -> list[str]:
        """Cut a word where no piece holds the two characters next to each other."""
        parts, start = [], 0
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in self.neighbours:
                parts.append(word[start:i])
                start = i
        return [*parts, word[start:]]

    def forget(self) -> None:
        """Drop the remembered words, as the worker can live on and do other work."""
        for words in (self.bare, self.spaced):
            words.clear()
            words.older.clear()
        self.fits.clear()

    def encode_bytes(self, text: str | None) -> bytes:
        if not text:
            return b""
        if SPACE in text:
            text = text.replace(SPACE, " ")
        lines, first = [], self.spaced
        for line in text.split("\n"):
            words = line.split(" ")
            if "" in words:  # spaces in a row can be one token, or join the next word
                line = (SPACE if first is self.spaced else "") + line.replace(" ", SPACE)
                lines.append(b"".join(map(self.bare.__getitem__, SPACED_WORDS.findall(line))))
            else:
                lines.append(first[words[0]] + b"".join(map(self.spaced.__getitem__, words[1:])))
            first = self.bare
        return self.line_break.join(lines)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text, as lists of int32."""
        rows = [self.encode_bytes(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
        ids = np.frombuffer(b"".join(rows), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        rows = rows.fill_null([]) if rows.null_count else rows
        ids = rows.flatten().to_numpy(zero_copy_only=False).copy()
        lengths = pc.list_value_length(rows).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        ids[ends[:-1][lengths > 0]] += len(self.pieces)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.texts.take(pa.array(ids))), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode(errors="replace") for t in joined], pa.string())


class Remembered(dict):
    """Encodes words that it does not hold; when full, it forgets those not used for longest."""

    def __init__(self, table: PieceTable, prefix: str = ""):
        super().__init__()
        self.table, self.prefix, self.older = table, prefix, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            if not word.isalpha() and len(parts := self.table.separate(self.prefix + word)) > 1:
                first = self[parts[0].removeprefix(self.prefix)] if parts[0] != self.prefix else self[""]
                return first + b"".join(map(self.table.bare.__getitem__, parts[1:]))
            ids = self.table.encode_word(self.prefix + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def load_table(model_path: str) -> PieceTable:
    """The table of a model file, built once per worker."""
    return PieceTable(model_path)


def in_slices(convert: Callable[[pa.Array], pa.Array], rows: pa.Array) -> pa.Array:
    """Convert a few rows at a time, as the steps between take several times the memory of the result."""
    return pa.concat_arrays([convert(rows.slice(i, SLICE_ROWS)) for i in range(0, max(len(rows), 1), SLICE_ROWS)])


def encode(text: Column, model_path: str) -> Column:
    """The token ids of ``text`` as an array of int, without begin or end ids.

    NULL and empty texts give an empty array.  Every worker reads ``model_path``.
    """

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_table(model_path)
        for texts in batches:
            yield in_slices(table.encode, texts)
        table.forget()

    return encoded(text)


def encode_checked(text: Column, model_path: str) -> Column:
    """The token ids of ``text`` as ``ids``, and as ``exact`` whether they decode to the same text again.

    A worker decodes what it has just encoded, a few texts at a time, so the check takes no second worker.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("exact", pa.bool_())])

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_table(model_path)

        def convert(texts: pa.Array) -> pa.Array:
            ids = table.encode(texts)
            exact = pc.equal(table.decode(ids), texts.cast(pa.string()).fill_null(""))
            return pa.StructArray.from_arrays([ids, exact], fields=list(kind))

        for texts in batches:
            yield in_slices(convert, texts)
        table.forget()

    return encoded(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that an array of token ids stands for; NULL gives an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = load_table(model_path)
        for rows in batches:
            yield in_slices(table.decode, rows)

    return decoded(ids)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text and decode it again; one row per document with counts and digests."""
    encoded = docs.select("doc_id", encode(F.col("text"), model_path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), model_path), 256).alias("decoded_sha256"),
    )


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, to verify a tokenised corpus against its texts."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_model())
