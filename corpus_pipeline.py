"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a stored table,
and returns those that it keeps; the last returns the documents' places in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.decontamination import contaminated
from chainlens.llm.exact_dedup import without_copies
from chainlens.llm.near_dedup import near_duplicates
from chainlens.llm.packing import packed
from chainlens.llm.quality import quality
from chainlens.llm.queries import trusted_documents
from chainlens.llm.rows import keep_rows
from chainlens.session import staged
from chainlens.sources.tables import read_table

#: Benchmark items with fewer words occur in ordinary text, so they don't prove a leak.
MIN_LEAK_WORDS = 8


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is improbable under a model of trusted text."""
    judged = quality(docs, trusted_documents(spark, sf_dir))
    return keep_rows(docs, staged(judged.filter("not kept"), "poor-text"), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths or more of shared shingles."""
    return keep_rows(docs, staged(near_duplicates(docs, percent=80).filter("not kept"), "near-copies"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    telling = benchmark.filter(F.size(F.split(F.trim("text"), r"\s+")) >= MIN_LEAK_WORDS)
    leaks = contaminated(docs, telling)
    return keep_rows(docs, staged(leaks, "leaks"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 4096 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
