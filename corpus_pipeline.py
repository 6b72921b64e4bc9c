"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the stage before it kept and returns them with the same
columns; the last one returns encoded texts.  Every stage's result is written to the shared
work folder and read back, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse.llm.line_quality import clean_lines
from layerhouse.llm.ngram_join import join_similar
from layerhouse.llm.piece_encoding import encode_texts
from layerhouse.llm.queries import piece_model
from layerhouse.llm.secret_scan import find_secrets, mask_secrets
from layerhouse.llm.source_mixing import length_odds, mix_sources
from layerhouse.llm.staging import limit_batches, small, stored


def _opened(docs: DataFrame) -> DataFrame:
    """What the operators read, and all columns but the text in one that they leave alone."""
    return docs.select("doc_id", "source", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_row"))


def _closed(changed: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return changed.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, and bad lines from the others."""
    limit_batches(spark)
    return _closed(clean_lines(_opened(docs)).where("quality.kept"), docs, "quality.cleaned")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    It is the one with the smallest id.  Ids tell documents apart; those without one stay.
    """
    limit_batches(spark)
    repeats = join_similar(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(small(stored(repeats, "repeats")), "doc_id", "left_anti").select(docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets; every document stays."""
    limit_batches(spark)
    return _closed(mask_secrets(find_secrets(_opened(docs))), docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Where a source gives only a part of its documents, long ones are likelier to stay.
    """
    mixed = mix_sources(_opened(docs), odds_ratio=length_odds(F.col("text")))
    return _closed(mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies")))), docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as pieces of the tokenizer's vocabulary."""
    limit_batches(spark)
    return encode_texts(docs.select("doc_id", "source", "lang", "text"), piece_model()).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("secret scans", secret_scan),
    ("source mixing", source_mix),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
