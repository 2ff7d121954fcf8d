"""The corpus pipeline from documents to tokens."""

from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import piece_tokens


def test_stages_in_turn(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        assert docs.columns == columns, name
        if name != "source_mix":
            assert docs.count() <= before
            before = docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert tokens.count() == docs.count() >= before
    text = piece_tokens.decode(F.col("ids"), piece_tokens.default_model())
    decoded = tokens.select("doc_id", text.alias("text")).distinct()
    assert decoded.exceptAll(docs.select("doc_id", "text").distinct()).isEmpty()
    assert tokens.where("NOT exact OR n_tokens = 0").isEmpty()


def test_tokens_are_checked_against_their_text(spark):
    """The sign for a space in the vocabulary decodes to a space, so a text that holds it does not come back."""
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a▁b", "x"), (3, None, "x")], "doc_id long, text string, source string")
    found = corpus_pipeline.encode_texts(spark, docs, "")
    assert {r.doc_id: r.exact for r in found.collect()} == {1: True, 2: False, 3: True}


def test_run(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 100
