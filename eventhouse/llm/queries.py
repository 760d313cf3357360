"""Corpus jobs over a folder of tables: each reads its whole table and returns one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventhouse.llm import alignment, maintext, mixing, packing, pii, quality, repeats, simhash, tokenfiles, topk
from eventhouse.session import checkpoint_root, scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in sequences of at most 1024 tokens."""
    return packing.packed_sequences(_table(spark, folder, "documents"), _tokenizer(), with_ids=False)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from token files written for all documents."""
    path = scratch_path(spark, "token_files")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), path, _tokenizer())
    return tokenfiles.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of largest inner product with every fiftieth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the fixed patterns, and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(pii.joined(fixed), 256).alias("base_sha256"), pii.joined(F.col("spans")).alias("spans"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier fitted on the labelled documents that aren't held out."""
    return quality.fit(docs, labels.filter(~_held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, whether it was held out from fitting, and the label predicted."""
    docs = _table(spark, folder, "documents")
    scored = quality.with_score(docs.select("doc_id", "text"), quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    checkpoint_root(spark)
    docs = mixing.measured(_table(spark, folder, "documents"), ["doc_id"]).checkpoint()
    return mixing.mix(docs).filter(F.coalesce("copy", F.lit(1)) == 1) \
        .select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go as repeats of an earlier one, and the checksum of the rest."""
    kept = repeats.without_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level BPE tokenizer and a sentencepiece model cut each document, and how well their tokens are linked."""
    return alignment.aligned(_table(spark, folder, "documents"), _tokenizer(), _tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = maintext.with_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
