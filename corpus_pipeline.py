"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, works on all of
them, and writes its result before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm import mixing, packing, pii, quality, simhash
from eventhouse.llm.queries import quality_model
from eventhouse.session import stage

LEAST_QUALITY = 0.3


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_score(docs, model, "_quality").filter(F.col("_quality") >= LEAST_QUALITY).select(docs.columns)


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def packed_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents in pieces, each with its place in a training sequence, where it never meets its copy."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), copies_apart=True)


STAGES = [("quality", good_text), ("near duplicates", distinct_text), ("personal data", without_personal_data),
          ("source mix", mixed_sources), ("packing", packed_text)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs, _ = stage(function(spark, docs, sf_dir), spark, name.replace(" ", "_"))
    return docs
