"""Find documents that contain passages of a benchmark, word substitutions allowed.

Seeds are taken at every word of both sides with fixed masks: a mask looks at
some of the next words and ignores the others, so a substituted word
spoils only the seeds that look at it. Equal seeds are joined, which lines a
document up with a benchmark item. There, the words around the hit are compared one by
one, and a passage counts if enough of any window's words are equal.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import text_key
from chainlens.session import staged

#: Offsets of the words that each mask looks at, by the fewest words of the items that take them.
#: However a passage's allowed substitutions lie, one of its masks looks at none of them.
MASKS = {
    1: ((0,),),
    2: ((0, 1),),
    3: ((0, 1, 2),),
    4: ((0, 1, 2, 3),),
    5: ((0, 1, 2), (0, 1, 3)),
    7: ((0, 1, 2, 3), (0, 1, 2, 4)),
    9: ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 5, 6)),
    10: ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7)),
    15: ((0, 1, 2, 4, 7, 8), (0, 2, 3, 5, 6, 9), (0, 1, 5, 7, 8)),
}
#: Words of a window that is compared, and how many must be equal.
WINDOW, EQUAL = 15, 12
#: Benchmark seeds that may be broadcast (8 bytes each); more are joined by a shuffle.
MAX_BROADCAST = 5_000_000


def words(text: str) -> Column:
    """Lower-case runs of letters and digits; text that starts or ends otherwise has an empty word there."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")


def _seed_rows(rows: DataFrame, key: str, text: str, at: str, masks: Iterable[tuple[int, ...]]) -> DataFrame:
    """``(key, at, seed)`` for each mask and each word from which it fits.

    The word hashes are laid side by side, shifted by the masks' offsets, so the seeds are computed
    in compiled code, row by row.
    """
    offsets = sorted({k for mask in masks for k in mask})
    hashed = rows.select(key, F.transform(words(text), lambda w: F.xxhash64(w)).alias("h"))
    shifted = F.arrays_zip(*(F.slice("h", k + 1, F.greatest(F.size("h") - k, F.lit(0))).alias(f"w{k}") for k in offsets))
    beside = hashed.select(key, F.posexplode(shifted).alias(at, "w")).select(key, at, "w.*")
    seeds = [
        F.when(F.col(f"w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *(f"w{k}" for k in mask)))
        for mask in masks
    ]
    return beside.select(key, at, F.explode(F.array(*seeds)).alias("seed")).filter("seed is not null")


def _passages(item: Column, doc: Column, shift: Column) -> Column:
    """The windows of an item that lie equally enough in a document, as numbers of their first word."""
    size = F.least(F.size(item), F.lit(WINDOW))
    equal = F.transform(
        item, lambda w, i: F.when(F.get(doc, i + shift).eqNullSafe(w) & (i + shift >= 0), 1).otherwise(0)
    )
    starts = F.sequence(F.lit(0), F.size(item) - size)
    return F.filter(
        starts,
        lambda s: F.aggregate(F.slice(equal, s + 1, size), F.lit(0), lambda a, x: a + x) * WINDOW >= size * EQUAL,
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose passage it contains.

    Of ``docs (doc_id, text)`` and ``benchmark (item_id, text)``; one row per
    pair and alignment, with the first and the last word of the passage in the
    document (from 0) and the number of words between. A window of 15 words (or the whole
    item if shorter) must have four fifths of its words equal. Items of one to
    four words must be there exactly. Null and empty texts match nothing.
    """
    items = staged(
        benchmark.select("item_id", F.filter(words("text"), lambda w: w != "").alias("item")).dropDuplicates(), "items"
    )
    fewest = F.array_max(F.filter(F.array(*map(F.lit, MASKS)), lambda n: n <= F.size("item")))
    sized = items.select("item_id", F.array_join("item", " ").alias("text"), fewest.alias("fewest"))
    # Documents take only the masks that some item needs.
    needed = [r["fewest"] for r in sized.filter("fewest is not null").select("fewest").distinct().collect()] or [max(MASKS)]
    seeds = reduce(
        DataFrame.unionByName,
        (_seed_rows(sized.filter(F.col("fewest") == n), "item_id", "text", "item_at", MASKS[n]) for n in needed),
    )
    seeds = staged(seeds, "seeds")
    if seeds.count() <= MAX_BROADCAST:
        seeds = F.broadcast(seeds)
    keyed = docs.select(F.struct("doc_id", text_key().alias("text_key")).alias("doc"), "text")
    hits = (
        _seed_rows(keyed, "doc", "text", "doc_at", sorted({mask for n in needed for mask in MASKS[n]}))
        .join(seeds, "seed")
        .select("doc.*", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    hits = staged(hits, "hits")
    # Only documents with a hit are read again.
    texts = docs.select(F.col("doc_id").alias("id"), text_key().alias("key"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    lined_up = texts.join(hits.select("doc_id", "text_key").distinct(), same, "left_semi")
    split = lined_up.select("id", "key", words("text").alias("words")).dropDuplicates(["id", "key"])
    found = (
        hits.join(split, same)
        .join(items, "item_id")
        .withColumn("starts", _passages(F.col("item"), F.col("words"), F.col("shift")))
        .filter(F.size("starts") > 0)
    )
    first = F.greatest(F.element_at("starts", 1) + F.col("shift"), F.lit(0))
    last = F.element_at("starts", -1) + F.least(F.size("item"), F.lit(WINDOW)) - 1 + F.col("shift")
    return found.select(
        "doc_id",
        "item_id",
        first.alias("first_word"),
        last.alias("last_word"),
        (last - first + 1).alias("n_words"),
        "text_key",
    )
