"""Find passages that repeat across documents, and remove all but the first.

Texts are cut into clauses, which end at a line break or a punctuation mark. Clauses are compared after
normalisation (lower case, single spaces) by a 128-bit digest. Digests are grouped over all documents; the occurrence
in the document with the smallest id, and the first within it, stays. Short clauses repeat by chance,
so neighbouring repeats are joined, and only those that are long enough as a whole are a passage. A passage
may therefore begin and end anywhere in a line. It is reported with its offsets in the original text, and can be cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from struct import unpack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows, text_key
from chainlens.session import staged

#: A clause with its punctuation and the space after it, so that the next one begins where it ends.
CLAUSE = re.compile(r"[^\n.!?,;:。！？，；：]+[\n.!?,;:。！？，；：\s]*")

#: Words that a passage has at least. Half a clause may be lost at either end, so passages of 50 words are found.
MIN_WORDS = 30

#: Characters that count as a word in text without spaces.
LONG_WORD = 12


def _clauses(docs: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for clause in CLAUSE.finditer(text or ""):
                    words = clause.group().lower().split()
                    if words:
                        plain = " ".join(words)
                        digest = unpack("<qq", blake2b(plain.encode("utf-8", "replace"), digest_size=16).digest())
                        rows.append((doc_id, key, *clause.span(), max(len(words), len(plain) // LONG_WORD), *digest))
            yield rows

    schema = "doc_id long, text_key long, start int, end int, n_words int, digest0 long, digest1 long"
    return map_rows(docs.select("doc_id", text_key().alias("text_key"), "text"), schema, split)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of ``docs (doc_id, text)`` of at least ``min_words`` words whose clauses all occur earlier.

    ``start`` and ``end`` are its character offsets in the original text, with the space after it;
    ``first_doc_id`` and ``first_start`` name the occurrence of its first clause that stays. A null
    id ranks before all others. Where a whole row is repeated, the repeats count as one. Null and empty texts have no passages.
    """
    clauses, digest = staged(_clauses(docs), "clauses"), ["digest0", "digest1"]
    groups = clauses.groupBy(*digest).agg(F.min(F.struct("doc_id", "start", "text_key")).alias("first"), F.count("*").alias("n"))
    first = [F.col(f"first.{c}").alias(f"first_{c}") for c in ("doc_id", "start", "text_key")]
    repeated = staged(groups.filter("n > 1").select(*digest, *first), "repeated")
    stays = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in ("doc_id", "start", "text_key")))
    later = clauses.join(repeated, digest).filter(~stays).drop(*digest, "first_text_key")
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    once = later.withColumn("before", F.lag("start").over(in_text)).filter(~F.col("before").eqNullSafe(F.col("start")))
    # A passage begins wherever the clause before isn't repeated, and so isn't here.
    begins = F.when(F.lag("end").over(in_text) == F.col("start"), 0).otherwise(1)
    runs = once.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_text)).groupBy("doc_id", "text_key", "run")
    passages = runs.agg(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
        F.sum("n_words").alias("n_words"),
        F.min(F.struct("start", "first_doc_id", "first_start")).alias("head"),
    )
    return passages.filter(F.col("n_words") >= min_words).select(
        "doc_id",
        "start",
        "end",
        "n_words",
        "head.first_doc_id",
        F.col("head.first_start").cast("long").alias("first_start"),
        "text_key",
    )


def without_passages(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` without the ``repeated`` passages of :func:`repeated_passages`.

    Returns ``doc_id``, the remaining ``text`` and ``spans``: for each remaining
    stretch its offsets in the original text. Stretches are joined as they are. A null text stays null.
    """
    cuts = repeated.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    cuts = cuts.withColumnsRenamed({"doc_id": "cut_id", "text_key": "cut_key"})
    same = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (text_key() == F.col("cut_key"))
    rows = docs.select("doc_id", "text").join(cuts, same, "left").select("doc_id", "text", "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                spans, at = [], 0
                for c in found or []:
                    if c["start"] > at:
                        spans.append({"start": at, "end": c["start"]})
                    at = c["end"]
                if text is not None and at < len(text):
                    spans.append({"start": at, "end": len(text)})
                rest = None if text is None else "".join(text[s["start"] : s["end"]] for s in spans)
                rows.append((doc_id, rest, spans))
            yield rows

    return map_rows(rows, "doc_id long, text string, spans array<struct<start: long, end: long>>", cut)
