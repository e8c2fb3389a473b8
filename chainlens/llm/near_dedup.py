"""Group documents that share most of their five-word shingles.

Each distinct set of shingles gets a HyperMinHash sketch: its hashes are dealt to
buckets, and a bucket keeps the leading zeros of its smallest hash and the bits
that follow, in 16 bits together. Bands of registers are joined to find sets
that may be alike. Sets linked by bands form neighbourhoods, usually of a few sets.

Within a neighbourhood, the sketches estimate the similarity of two sets, corrected for
registers that agree by chance; where a pair may reach the limit, the full shingle sets are
compared. Only links that connect something new are kept, so a large
group yields about as many links as members. A neighbourhood too large for one task is
cut into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows, text_key
from chainlens.operators.clustering import connected_components
from chainlens.session import staged

SHINGLE = 5
#: Registers of a sketch, and how many of them make a band.
REGISTERS, BAND = 256, 8
#: Bits of a register: leading zeros up to 63, then the mantissa.
MANTISSA = 10
#: Shingles compared in one task; a larger neighbourhood is cut into blocks.
BLOCK = 500_000
#: Estimates may fall below the limit by so many standard errors.
MARGIN = 3.5


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are what stands between spaces, tabs and line ends, with A-Z in lower
    case; a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    digests = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = min(SHINGLE, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + digests[i : i + len(mixed)])
    return np.unique(mixed)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Buckets that an empty bucket asks in turn for an element: the same for all sets, and random, so that the
#: registers of a small set are as independent as those of a large one.
DRAWS = (_mix(np.arange(1, 32 * REGISTERS + 1, dtype=np.uint64)) % np.uint64(REGISTERS)).astype(np.int64).reshape(32, -1)


def sketch(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The HyperMinHash registers of a set, and which buckets have elements of their own.

    An empty bucket borrows the element of the first full one that it draws, or else of the next.
    """
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    np.minimum.at(lowest, (hashes % np.uint64(REGISTERS)).astype(np.int64), hashes - hashes % np.uint64(REGISTERS))
    full = lowest != np.iinfo(np.uint64).max
    places, every = np.flatnonzero(full), np.arange(REGISTERS)
    drawn = full[DRAWS]
    borrowed = np.where(drawn.any(axis=0), DRAWS[drawn.argmax(axis=0), every], places[np.searchsorted(places, every) % len(places)])
    value = lowest[np.where(full, every, borrowed)]
    zeros = 63 - np.log2(np.maximum(value, 1).astype(np.float64)).astype(np.int64).clip(0, 63)
    after = (value << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    return (zeros << MANTISSA | after.astype(np.int64)).astype(np.uint16), full


def bands(registers: np.ndarray) -> list[int]:
    """One number for each band of a sketch; equal bands of two sketches have equal numbers."""
    rows = np.ascontiguousarray(registers).reshape(-1, BAND)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(rows)]


#: How often registers of different elements agree: equal leading zeros (a third) and equal mantissa.
CHANCE = 1 / 3 / 2**MANTISSA


def estimate(one: tuple, registers: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarities of a sketch to others, and the number of buckets they rest on."""
    used = full | one[1]
    n = used.sum(axis=1)
    equal = ((registers == one[0]) & full & one[1]).sum(axis=1) / n
    return (equal - CHANCE) / (1 - CHANCE), n


def links(ids: list, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> Iterator[tuple]:
    """A spanning forest of the links between the given sets.

    Two sets are linked if ``100 * intersection >= percent * union``. Where ``sides`` differ,
    only sets of different sides are compared. Pairs already connected need no comparison.
    """
    sketches = [sketch(s) for s in sets]
    registers, full = (np.stack(x) for x in zip(*sketches))
    sizes, root, limit = np.array([len(s) for s in sets]), np.arange(len(sets)), percent / 100
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(flat.max() + 1, np.uint8)
    both = sides.min() != sides.max()
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        others = others[(root[others] != root[i]) & ((sides[others] != sides[i]) | (not both))]
        ratio = np.minimum(sizes[others], sizes[i]) / np.maximum(sizes[others], sizes[i])
        others = others[ratio >= limit - 1e-9]
        if not len(others):
            continue
        likeness, n = estimate(sketches[i], registers[others], full[others])
        others = others[likeness >= limit - MARGIN * np.sqrt(limit * (1 - limit) / n) - 1 / n]
        if not len(others):
            continue
        own = flat[starts[i] : starts[i + 1]]
        mark[own] = 1
        if len(others) < len(sets) / 4:
            shared = np.array([mark[flat[starts[j] : starts[j + 1]]].sum(dtype=np.int64) for j in others])
        else:
            shared = np.add.reduceat(mark[flat], starts[:-1], dtype=np.int64)[others]
        mark[own] = 0
        for j in others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]:
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                yield ids[i], ids[j]


def _compared(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each group of ``members (group, low, high, block, doc_id, text)``."""
    keys = ["group", "low", "high"]

    def flush(group: list[dict]) -> list[tuple]:
        sides = np.array([r["block"] for r in group])
        return list(links([r["doc_id"] for r in group], [shingles(r["text"]) for r in group], sides, percent))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        key, group = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if key != (at := tuple(row[k] for k in keys)):
                    if len(group) > 1:
                        yield flush(group)
                    key, group = at, []
                group.append(row)
        if len(group) > 1:
            yield flush(group)

    dealt = members.repartition(*keys).sortWithinPartitions(*keys, "doc_id")
    return map_rows(dealt, "a long, b long", compare)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs (doc_id, text)`` with the group of documents it is linked to.

    ``n_shingles`` is the size of its shingle set, ``component_id`` the smallest id it can be reached from
    by links, and ``kept`` marks the document with that id. Two documents are linked
    if they share ``percent`` of the shingles of both. A null or empty text has no shingles and no
    links. Rows that repeat an id count as one document; a row with a null id
    is in no group and stays, unless a row with an id has the same shingles.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingles(text)
                digest = xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None
                rows.append((doc_id, key, len(found), digest, bands(sketch(found)[0]) if len(found) else None))
            yield rows

    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    schema = "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>"
    sets = staged(map_rows(rows, schema, described), "shingle-sets")
    # Documents with the same shingles are one from here on.
    same = sets.filter("digest is not null and doc_id is not null").groupBy("digest")
    distinct = staged(
        same.agg(F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("first"), F.any_value("bands").alias("bands")).select(
            "digest", "first.*", "bands"
        ),
        "distinct-sets",
    )
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
    shared = staged(shared.filter("anchor < last").select("band", "anchor"), "bands")
    near = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("anchor").alias("b")))
    near = staged(near.withColumnsRenamed({"node": "doc_id", "root": "group"}), "neighbourhoods").join(
        distinct.select("doc_id", "text_key", "n_shingles"), "doc_id"
    )
    blocks = near.groupBy("group").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("n_blocks"))
    members = staged(
        near.join(staged(blocks, "blocks"), "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "group", "block", "n_blocks"),
        "members",
    )
    texts = docs.select("doc_id", text_key().alias("text_key"), "text").join(
        members.hint("shuffle_hash"), (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("key"))
    )
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "text"
    )
    roots = connected_components(_compared(pairs, percent))
    groups = distinct.select("digest", F.col("doc_id").alias("node")).join(roots, "node", "left")
    groups = staged(groups.select("digest", F.coalesce("root", "node").alias("root")), "groups")
    component = F.coalesce("root", "doc_id")
    return sets.join(groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key",
    )
