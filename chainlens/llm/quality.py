"""Reject documents that a language model of trusted text finds improbable.

The model is an interpolated modified Kneser-Ney model of character n-grams. All characters are
told apart: an n-gram is its UTF-16 units side by side in 64 bits. The counts over all trusted
text are gathered, discounted and joined with the totals of their contexts as sharded tables, order by
order. The model holds every n-gram of trusted text or of a document, so it grows with them. Each document's distinct
n-grams are joined with it. The most used n-grams would be most rows of that join by far, so they
are broadcast and summed where the text is read; all others are shuffled to their part of the model.

How probable ordinary text is differs between languages. So the limit for each
language comes from quantiles of its own trusted documents that the model hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows, text_key
from chainlens.session import staged

#: Characters of an n-gram, and the bits of each.
ORDER, UNIT = 4, 16
#: Characters of the texts that are counted together.
BLOCK = 1 << 22
#: At most this many n-grams are broadcast, in 12 bytes each.
HEAD = 1 << 19
#: Parts of a bit that information is counted in.
PARTS = 1 << 20
#: A document is rejected beyond the median of trusted documents by this many times the distance to their 99th percentile.
SLACK = 2.0
#: Trusted documents of a language that weigh as much as what is usual in its documents and in other languages.
FEW = 50
#: The mean over fewer characters than these varies more, and the distance allowed grows with its standard error.
STEADY = 300


def ngrams(text: str | None) -> np.ndarray:
    """The n-gram that ends at each character of a text, as if after a line's end. Different n-grams have different numbers."""
    padded = "\n" * (ORDER - 1) + (text or "")
    units = np.frombuffer(padded.encode("utf-16-le", "surrogatepass"), "<u2").astype(np.int64)
    code = np.zeros(len(units) - ORDER + 1, np.int64)
    for i in range(ORDER):
        code = code << UNIT | units[i : i + len(code)]
    return code


def _taken(arrays: Iterator[np.ndarray], size: int) -> list[np.ndarray]:
    """The next arrays, until they have ``size`` entries."""
    taken = []
    for array in arrays:
        taken.append(array)
        size -= len(array)
        if size <= 0:
            break
    return taken


def ngram_counts(texts: DataFrame) -> DataFrame:
    """``code, n``: how often each n-gram occurs in ``texts (text)``, in one row or more."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in batch["text"].to_pylist())
        while found := _taken(map(ngrams, texts), BLOCK):
            codes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    return texts.select("text").mapInArrow(counted, "code long, n long")


def fit_ngrams(trusted: DataFrame, docs: DataFrame) -> DataFrame:
    """``code, bits, uses``: the information of each n-gram of ``trusted (text)`` or ``docs (text)`` after its context, and its uses in ``docs``.

    The model is fitted on ``trusted`` alone; without any text there all characters of ``docs`` are equally likely.
    """
    none = F.lit(0).cast("long")
    asked = ngram_counts(docs).select("code", none.alias("n"), F.col("n").alias("uses"))
    counts = ngram_counts(trusted).withColumn("uses", none).unionByName(asked).groupBy("code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    levels = []
    for order in range(ORDER, 0, -1):
        counts = staged(counts, f"ngrams-{order}")
        used = counts if order == ORDER else used
        ones, twos, threes, fours = counts.select(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
        rate = ones / (ones + 2 * twos) if ones else 0.0
        # Something is always taken, so n-grams that trusted text lacks stay possible.
        discounts = [
            min(k, max(0.1, k - (k + 1) * rate * more / some if some else rate))
            for k, some, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))
        ]
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        shorter = F.col("code").bitwiseAND(F.lit((1 << UNIT * (order - 1)) - 1))
        rows = counts.select("code", "n", F.shiftrightunsigned("code", UNIT).alias("context"), shorter.alias("shorter"), taken.alias("taken"))
        totals = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("freed"))
        share = F.coalesce(F.try_divide(F.col("n") - F.col("taken"), "total"), F.lit(0.0))
        backoff = F.coalesce(F.try_divide("freed", "total"), F.lit(1.0))
        levels.append(rows.join(totals, "context").select("code", "shorter", share.alias("share"), backoff.alias("backoff")))
        # A lower order counts in how many different contexts an n-gram occurs.
        if order > 1:
            counts = counts.groupBy(shorter.alias("code")).agg(F.count_if(F.col("n") > 0).alias("n"))
    chance = F.col("share") + F.col("backoff") * F.col("lower")
    model = levels.pop().withColumn("lower", F.lit(1 / max(counts.count(), 1))).select("code", chance.alias("p"))
    while levels:
        lower = model.select(F.col("code").alias("shorter"), F.col("p").alias("lower"))
        model = levels.pop().join(lower, "shorter").select("code", chance.alias("p"))
    return staged(model.join(used, "code").select("code", (-F.log2("p")).alias("bits"), "uses"), "ngram-model")


def _head(model: DataFrame, size: int) -> F.Column:
    """Which n-grams of the model are the most used ones, ``size`` at most."""
    rank = F.floor(8 * F.log2(F.col("uses") + 1))
    room, least = size, None
    for row in model.groupBy(rank.alias("rank")).agg(F.count("*").alias("n")).orderBy(F.desc("rank")).collect():
        room -= row["n"]
        if room < 0:
            break
        least = row["rank"]
    return F.lit(False) if least is None else rank >= least


def perplexities(docs: DataFrame, model: DataFrame, head: int = HEAD) -> DataFrame:
    """``doc_id, lang, text_key, n_chars, perplexity`` for each row of ``docs (doc_id, text, lang)``.

    The perplexity is 2 to the mean information of a text's characters; an empty text has none. ``model`` comes from
    :func:`fit_ngrams`; its ``head`` most used n-grams are broadcast.
    """
    # Whole parts of a bit give the same sum in any order.
    rated = model.withColumn("parts", F.round(F.col("bits") * PARTS).cast("long"))
    frequent = _head(model, head)
    known = rated.filter(frequent).select("code", F.col("parts").cast("int")).orderBy("code").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("code", "parts")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, parts = shared.value
        for batch in batches:
            own = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                held, n = np.unique(ngrams(text), return_counts=True)
                place = np.searchsorted(codes, held)
                found = np.zeros(len(held), bool)
                inside = place < len(codes)
                found[inside] = codes[place[inside]] == held[inside]
                own.append((doc_id, key, key, 0, int(n.sum()), int(n[found] @ parts[place[found]].astype(np.int64))))
                yield [(doc_id, key, code, times, 0, 0) for code, times in zip(held[~found].tolist(), n[~found].tolist())]
            # A document's own row has all that is known already; its code only spreads these rows.
            yield own

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    found = map_rows(rows, "id long, key long, code long, n long, length long, known long", looked_up)
    sums = (
        found.join(rated.filter(~frequent).select("code", "parts"), "code", "left")
        .groupBy("id", "key")
        .agg(F.sum("length").alias("length"), F.sum(F.col("known") + F.col("n") * F.coalesce("parts", F.lit(0))).alias("parts"))
    )
    # A repeated row counts twice in both sums, so its mean stays the same.
    means = sums.select("id", "key", F.pow(F.lit(2.0), F.try_divide(F.col("parts") / PARTS, "length")).alias("perplexity"))
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    keyed = docs.select("doc_id", "lang", text_key().alias("text_key"), n_chars)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return keyed.join(means, same, "left").select("doc_id", "lang", "text_key", "n_chars", "perplexity")


def quality(docs: DataFrame, trusted: DataFrame, slack: float = SLACK) -> DataFrame:
    """One row per row of ``docs (doc_id, text, lang)``: its ``perplexity``, its language's ``limit`` and ``kept``.

    ``trusted (doc_id)`` names the documents whose text is trusted: half of them fit the model, the others set the limits. A language
    with few of those is drawn towards the median of all its documents and the spread of all languages; without trusted text nothing
    is improbable. A null language is a language of its own. An empty or null
    text has no perplexity and is not kept.
    """
    ids = trusted.select("doc_id", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("fitted")).distinct()
    fitted = ids.filter("fitted").select("doc_id").hint("shuffle_hash")
    model = fit_ngrams(docs.select("doc_id", "text").join(fitted, "doc_id", "left_semi"), docs)
    scores = staged(perplexities(docs, model), "perplexities")
    scored = scores.withColumns({"of_lang": F.coalesce("lang", F.lit("")), "bits": F.log2("perplexity")})
    # Text that the model was fitted on looks better than it is, so only the other half sets limits.
    known = scored.join(ids.filter("not fitted"), "doc_id", "left_semi")
    quantile = lambda q: F.percentile_approx("bits", q, 10_000)
    usual = scored.groupBy("of_lang").agg(quantile(0.5).alias("usual"))
    found = known.groupBy("of_lang").agg(F.count("bits").alias("n"), quantile(0.5).alias("median"), quantile(0.99).alias("high"))
    drawn = lambda own, prior: (F.col("n") * F.coalesce(own, prior) + FEW * prior) / (F.col("n") + FEW)
    limits = usual.join(found, "of_lang", "left").na.fill(0, ["n"]).withColumn("middle", drawn(F.col("median"), F.col("usual")))
    limits = staged(limits, "limits")  # a row per language: small enough to be broadcast by its size
    spread = known.join(limits, "of_lang").agg(F.percentile_approx(F.col("bits") - F.col("middle"), 0.99, 10_000)).first()[0]
    far = F.lit(float("inf") if spread is None else float(spread))
    limited = scored.join(limits, "of_lang", "left")
    median = F.when(far == float("inf"), far).otherwise(F.col("middle"))
    distance = slack * drawn(F.col("high") - F.col("median"), far) * F.greatest(F.lit(1.0), F.sqrt(STEADY / F.greatest("n_chars", F.lit(1))))
    bound = F.when(median == float("inf"), median).otherwise(F.pow(F.lit(2.0), median + distance))
    return limited.select(
        "doc_id",
        "lang",
        "perplexity",
        bound.alias("limit"),
        F.coalesce(F.col("perplexity") <= bound, F.lit(False)).alias("kept"),
        "text_key",
    )
