"""Encoding and decoding against the sentencepiece library."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orderlens.llm import piece_tokens

ALPHABETS = ["etaoinshr ", "aàéß .,!12\n\t▁", "  a\n", "👍ﬁ①\x00é漢字 日本", "ABCabc0123..--__//::  "]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    made = ["".join(pick.choices(pick.choice(ALPHABETS), k=pick.randint(0, 40))) for _ in range(5000)]
    return [*made, "", " ", "\n", "word " * 30_000, "x" * 20_000, "<s> </s> <0x41>"]


def test_round_trip(texts):
    model = piece_tokens.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    table = piece_tokens.load_table(model)
    ids = table.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert table.decode(ids).to_pylist() == library.decode(library.encode(texts))


def test_ids_that_are_no_text():
    model = piece_tokens.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [[258], [200, 201, 400], [0, 1, 2, 300], []]
    assert piece_tokens.load_table(model).decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == library.decode(rows)


def test_columns(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b")], "doc_id long, text string")
    model = piece_tokens.default_model()
    found = docs.withColumn("ids", piece_tokens.encode(F.col("text"), model))
    found = found.withColumn("again", piece_tokens.decode(F.col("ids"), model)).collect()
    assert sorted((r.doc_id, len(r.ids), r.again) for r in found) == [(1, 0, ""), (2, 0, ""), (3, 2, "a b"), (3, 2, "a b")]
    assert piece_tokens.token_digests(docs.limit(0), model).collect() == []
