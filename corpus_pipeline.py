"""From raw documents to training tokens, stage by stage.

Each stage takes what the one before has kept, so that later and dearer stages see
fewer documents.  ``run`` writes the result of every stage to the shared folder of
the session and reads it again: a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import line_dedup, near_dedup, piece_tokens, source_mix, text_quality
from orderlens.session import fresh_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return text_quality.judge(docs, labels).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that stand earlier; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    something = (F.col("n_removed") == 0) | F.col("text").rlike("[^ \\t-\\r]")
    return cut.where(something).withColumn("n_chars", F.length("text")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    kept = near_dedup.groups(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources stand in their target proportions; none is left out."""
    return source_mix.mixed_documents(docs, least_passes=1.0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text again."""
    encoded = piece_tokens.encode_checked(F.col("text"), piece_tokens.default_model())
    encoded = docs.select("doc_id", "source", encoded.alias("encoded"))
    return encoded.select("doc_id", "source", F.size("encoded.ids").alias("n_tokens"), "encoded.exact", "encoded.ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
