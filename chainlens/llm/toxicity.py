"""Score texts for toxicity with a linear classifier over character n-grams.

A text's features are the character n-grams it holds, hashed to a fixed number
of buckets. Each is scaled by its naive Bayes log-count ratio: how much more
often it occurs in toxic than in other labelled texts. A logistic regression
then weighs the scaled features.

The model is fitted on a bounded sample of the labelled rows (``max_rows`` of
each label), and the bias is then set right for the labels' balance in all of
them; scores read every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows
from chainlens.session import staged

BITS = 20
#: Lengths of the n-grams.
SHORTEST, LONGEST = 3, 6
#: Rows of each label that the model is fitted on at most.
MAX_ROWS = 4000
#: Standard errors by which a feature's share must differ between the labels, and texts it must be in.
MIN_Z, MIN_TEXTS = 3.0, 3


def ngram_buckets(text: str | None, known: np.ndarray | None = None) -> np.ndarray:
    """The buckets of a text's character n-grams, each once; with ``known`` only those that it marks."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    chars = chars * np.uint64(0x9E3779B97F4A7C15)
    rolling, found = np.zeros(len(chars), np.uint64), []
    for n in range(1, LONGEST + 1):
        if len(chars) < n:
            break
        rolling = rolling[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :]
        if n >= SHORTEST:
            mixed = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            buckets = (mixed >> np.uint64(64 - BITS)).view(np.int64)
            found.append(buckets if known is None else buckets[known.take(buckets)])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


@dataclass
class ToxicityModel:
    """Weights by bucket (most are 0) and the bias."""

    weights: np.ndarray
    bias: float

    @cached_property
    def known(self) -> np.ndarray:
        """Marks the buckets that have a weight; small enough to stay in a processor's cache."""
        return self.weights != 0

    def score(self, text: str | None) -> float:
        """The estimated probability that a text is toxic."""
        total = self.weights[ngram_buckets(text, self.known)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _telling(totals: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """``bucket, ratio`` of the features that one label's texts hold clearly more often, by bucket.

    ``ratio`` is the naive Bayes log-count ratio. There is one row per bucket at most, whatever the data.
    """
    p, q = F.col("toxic"), F.col("clean")
    both = (p + q) / (n_clean + n_toxic)
    z = (p / n_toxic - q / n_clean) / F.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_clean) + 1e-12)
    ratio = F.log((p + 0.5) / (n_toxic + 1)) - F.log((q + 0.5) / (n_clean + 1))
    telling = ((z > MIN_Z) & (p >= MIN_TEXTS)) | ((z < -MIN_Z) & (q >= MIN_TEXTS))
    return totals.filter(telling).select("bucket", ratio.alias("ratio")).orderBy("bucket")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks 0 or 1.

    At most ``max_rows`` labels of each kind are used, chosen by a hash of the
    id. Null ids and labels are left out. Without texts of both kinds the model
    knows no feature and gives every text the share of toxic ones.
    """
    ids = labels.filter("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    clean, toxic = (
        ids.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for label in (0, 1)
    )
    sample = staged(clean.unionByName(toxic), "labels-chosen")  # 2 * max_rows rows at most
    held = [F.sum((F.col("toxic") == label).cast("long")) for label in (0, 1)]
    every, chosen = ids.agg(*held).first(), sample.agg(*held).first()
    # The sample's odds are the true odds times the ratio of the labels' sampling rates.
    excess = float(np.log(chosen[1] / every[1]) - np.log(chosen[0] / every[0])) if every[0] and every[1] else 0.0
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled-texts")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        n = [0, 0]
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic][ngram_buckets(text)] += 1
                n[toxic] += 1
        held = np.flatnonzero(counts.sum(0))
        yield [(-1, *n), *zip(held.tolist(), *counts[:, held].tolist())]

    counts = map_rows(texts, "bucket int, clean long, toxic long", counted).groupBy("bucket")
    totals = staged(counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "ngram-texts")
    n_clean, n_toxic = totals.filter("bucket = -1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("clean", "toxic"))).first()
    weights = np.zeros(1 << BITS)
    table = _telling(totals.filter("bucket >= 0"), n_clean, n_toxic).toArrow() if n_clean and n_toxic else []
    if not len(table):
        return ToxicityModel(weights, float(np.log((n_toxic + 0.5) / (n_clean + 0.5))) - excess)
    buckets, ratios = (c.to_numpy() for c in table.columns)
    column = np.full(1 << BITS, -1, np.int32)
    column[buckets] = np.arange(len(buckets))

    @F.udf(VectorUDT())
    def features(text):
        found = column[ngram_buckets(text)]
        found = found[found >= 0]
        return SparseVector(len(ratios), found, ratios[found])

    rows = texts.select(features("text").alias("features"), F.col("toxic").cast("double").alias("label"))
    fitted = LogisticRegression(regParam=1 / (n_clean + n_toxic), standardization=False).fit(rows)
    weights[buckets] = fitted.coefficients.toArray() * ratios
    return ToxicityModel(weights, fitted.intercept - excess)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: ``score`` from 0 to 1, and ``predicted`` 1 from 0.5 on.

    A null text counts as empty and gets the score of a text without any
    known feature. Other columns are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8 MB whatever the data

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            scores = [shared.value.score(t) for t in texts]
            yield [(i, s, int(s >= 0.5)) for i, s in zip(ids, scores)]

    return map_rows(docs.select("doc_id", "text"), "doc_id long, score double, predicted int", scored)
