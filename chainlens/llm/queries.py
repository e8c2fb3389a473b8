"""The corpus operators applied to whole tables, each a function of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    decontamination,
    divergence,
    exact_dedup,
    html_text,
    license_notices,
    near_dedup,
    packing,
    passages,
    quality,
    sharding,
    similar_vectors,
    toxicity,
)
from chainlens.sources.tables import read_table


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in each document."""
    return license_notices.license_notices(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents")).drop("text_key")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with equally many documents."""
    return sharding.sharded(read_table(spark, root, "documents"), shards=8)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(read_table(spark, root, "documents"), tokenizer)


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return read_table(spark, root, "labels").filter(F.col("quality") == 1).select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's perplexity and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents")
    return quality.quality(docs, trusted_documents(spark, root)).drop("text_key")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, from a model that never saw a fifth of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that repeat earlier documents, with their offsets."""
    return passages.repeated_passages(read_table(spark, root, "documents")).drop("text_key")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents")).drop("text_key")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return decontamination.contaminated(docs, benchmark).drop("text_key")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings that point in nearly the same direction, and the one of each group that stays."""
    return similar_vectors.similar_vectors(read_table(spark, root, "embeddings"), cosine=0.98)


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in the terms they use, and in which."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
