"""Groups of vectors that point in nearly the same direction.

Vectors of length one are rotated onto the axes of their covariance and split into blocks. If two are near, the squared
distance within at least one block is no more than that block's share of the allowed distance. So each block is joined by
itself: its first coordinates are cut into cells as wide as several times the allowed distance, a vector is
sent to its own cell and to lower ones that are near enough, and vectors meet in cells. Only the block's coordinates travel.
Vectors that any block finds near each other form neighbourhoods, in which whole vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows
from chainlens.operators.clustering import connected_components
from chainlens.session import staged

#: Dimensions of a block, how many of them are cut into cells, and the width of a cell in allowed distances.
BLOCK, CUT, WIDTH = 16, 2, 4

#: Vectors of a cell or neighbourhood that one task compares with as many others.
MEET = 20_000

#: Rows compared at once, which bounds a task's memory.
ROWS = 256

#: Stands for a null id, which sorts before all others.
NO_ID = -(2**63)


def _usable(vector: str) -> Column:
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def _units(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector the places it occurs at, and those vectors scaled to norm one.

    They are first divided by their largest number, so that very large and very small ones stay exact.
    """
    sizes = np.asarray(vectors.value_lengths())
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        x = np.asarray(vectors.take(pa.array(at)).flatten()).reshape(-1, size)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        yield at, x / np.linalg.norm(x, axis=1, keepdims=True)


def rotations(vectors: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vector its mean and axes, by which blocks get alike shares of the variance.

    Only sums travel: a row per pair of dimensions from each task.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _units(batch.column(0)):
                size = x.shape[1]
                x = np.hstack([np.ones((len(x), 1)), x])
                sums[size] = sums.get(size, 0) + x.T @ x
        yield [(size, i, row.tolist()) for size, s in sums.items() for i, row in enumerate(s)]

    parts = map_rows(vectors.select("vector"), "size int, i int, sums array<double>", add)
    each = parts.select("size", "i", F.posexplode("sums").alias("j", "s")).groupBy("size", "i", "j").agg(F.sum("s").alias("s"))
    sums: dict[int, np.ndarray] = {}
    for size, i, j, s in each.collect():
        sums.setdefault(size, np.zeros((size + 1, size + 1)))[i, j] = s
    found = {}
    for size, s in sums.items():
        mean = s[0, 1:] / s[0, 0]
        axes = np.linalg.eigh(s[1:, 1:] / s[0, 0] - np.outer(mean, mean))[1][:, ::-1]
        n_blocks = -(-size // BLOCK)
        # Deal the axes out in turn, so that each block begins with some of the widest.
        found[size] = mean, axes[:, [i for b in range(n_blocks) for i in range(b, size, n_blocks)]]
    return found


def block_edges(size: int) -> list[int]:
    """Where the blocks of a vector begin and end, in the order of :func:`rotations`."""
    n_blocks = -(-size // BLOCK)
    return [0, *np.cumsum([len(range(b, size, n_blocks)) for b in range(n_blocks)]).tolist()]


def _in_cells(vectors: DataFrame, budget: float) -> DataFrame:
    """``(label, size, block, cell, ids, points)``: the vectors of a task that meet in a cell, packed."""
    turned = rotations(vectors)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            labels, ids = batch.column(0).to_pylist(), np.asarray(batch.column(1))
            for at, x in _units(batch.column(2)):
                size = x.shape[1]
                mean, axes = turned[size]
                turned_x, edges, packed = (x - mean) @ axes, block_edges(size), {}
                for block, (start, end) in enumerate(zip(edges, edges[1:])):
                    points = turned_x[:, start:end].astype(np.float32)
                    reach = np.sqrt(budget * (end - start) / size) + 1e-6
                    first = points[:, :CUT] / (WIDTH * reach)
                    cells = np.floor(first).astype(np.int64)
                    low = first - cells <= 1 / WIDTH + 1e-6
                    for steps in product((0, 1), repeat=first.shape[1]):
                        sent = np.flatnonzero((low | (np.array(steps) == 0)).all(axis=1))
                        for i, cell in zip(sent, (cells[sent] - steps).tolist()):
                            packed.setdefault((labels[at[i]], block, *cell), []).append(i)
                    yield [(label, size, block, cell, ids[at[i]].tobytes(), points[i].tobytes(), len(i)) for (label, _, *cell), i in packed.items()]
                    packed.clear()

    schema = "label string, size int, block int, cell array<long>, ids binary, points binary, n int"
    return map_rows(vectors.select("label", "vec_id", "vector"), schema, deal)


def linked(near: Callable[[np.ndarray, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """For each of ``n`` items the first one that it is connected to, where ``near(rows, others)`` tells which are linked.

    Most items are linked to none and are left out first; then whole neighbourhoods are taken in turn, so
    the links of a dense group are never listed.
    """
    every, root = np.arange(n), np.arange(n)
    parts = [every[i : i + ROWS] for i in range(0, n, ROWS)]
    rest = np.concatenate([part[near(part, every).sum(axis=1) > 1] for part in parts]) if n else every
    while len(rest):
        first, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            hit = np.zeros(len(rest), bool)
            for i in range(0, len(reached), ROWS):
                hit[~hit] = near(reached[i : i + ROWS], rest[~hit]).any(axis=0)
            reached, rest = rest[hit], rest[~hit]
            root[reached] = first
    return root


def _in_parts(members: DataFrame, keys: list[str], sizes: DataFrame, by: str) -> DataFrame:
    """``members``, those of a large group once for each pair of the group's parts that they take part in.

    ``sizes`` has the size ``n`` of each group.
    """
    large = staged(sizes.filter(F.col("n") > MEET).select(*keys, F.ceil(F.col("n") / MEET).cast("int").alias("parts")), "large")
    dealt = members.join(large, keys, "left").na.fill(1, ["parts"])
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(by), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})


def _neighbourhoods(vectors: DataFrame, budget: float) -> DataFrame:
    """``(node, root)`` of the vectors that some block finds near another."""
    keys = ["label", "size", "block", "cell"]
    cells = staged(_in_cells(vectors, budget), "cells")
    sizes = cells.groupBy(*keys).agg(F.sum("n").alias("n"))

    def meet(table: pa.Table) -> pa.Table:
        size, block = table.column("size")[0].as_py(), table.column("block")[0].as_py()
        edges = block_edges(size)
        width = edges[block + 1] - edges[block]
        ids = np.concatenate([np.frombuffer(b, np.int64) for b in table.column("ids").to_pylist()])
        x = np.concatenate([np.frombuffer(b, np.float32) for b in table.column("points").to_pylist()]).reshape(-1, width)
        squares, allowed = (x * x).sum(axis=1), np.float32(budget * width / size + 1e-5)
        root = linked(lambda a, b: squares[a, None] + squares[b] - 2 * (x[a] @ x[b].T) <= allowed, len(x))
        found = root != np.arange(len(x))
        return pa.table({"a": ids[found], "b": ids[root[found]]})

    dealt = _in_parts(cells, keys, sizes, "ids").select(*keys, "low", "high", "ids", "points")
    return connected_components(dealt.groupBy(*keys, "low", "high").applyInArrow(meet, "a long, b long"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per row of ``vectors (vec_id, embedding, label)`` with the group it is linked to.

    Two vectors are linked if they have the same label and length and a cosine of at least ``cosine``. ``n_links`` counts the vectors
    linked with this one, ``component_id`` is the smallest id reachable by links, and ``kept`` marks the vector with that
    id. Vectors that are null, empty, zero, or hold null or infinite numbers, and those without a label, link with nothing. Rows that
    repeat an id belong together, and each counts. Other columns are ignored. An empty table gives no rows.
    """
    budget = 2 - 2 * cosine + 1e-9
    key = [F.xxhash64(F.lit(i), "embedding").alias(f"key{i}") for i in range(2)]
    whole = vectors.select(
        F.coalesce(F.col("vec_id"), F.lit(NO_ID)).alias("vec_id"),
        F.when(_usable("embedding"), F.col("label").cast("string")).alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        *key,
    )
    same = ["label", "key0", "key1"]
    usable = whole.filter("label is not null")
    # Equal vectors are one from here on, the one with the smallest id.
    repeated = staged(
        usable.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).filter("copies > 1"), "equal-vectors"
    )
    single = usable.join(repeated, same, "left").filter("node is null or node = vec_id").select(
        *same, "vec_id", "vector", F.coalesce("copies", F.lit(1)).alias("copies")
    )
    near = staged(_neighbourhoods(single, budget), "neighbourhoods")
    members = single.join(near.withColumnRenamed("node", "vec_id"), "vec_id")
    dealt = _in_parts(members, ["root"], near.groupBy("root").agg(F.count("*").alias("n")), "vec_id")

    def verify(table: pa.Table) -> pa.Table:
        # A row that is repeated with its id and vector counts as its copies already.
        nodes, key0, key1 = (np.asarray(table.column(c)) for c in ("vec_id", "key0", "key1"))
        once = np.unique(np.stack([nodes, key0, key1]), axis=1, return_index=True)[1]
        table, nodes = table.take(pa.array(once)), nodes[once]
        copies, part = (np.asarray(table.column(c)) for c in ("copies", "part"))
        labels = np.unique(np.asarray(table.column("label"), dtype=str), return_inverse=True)[1]
        vectors = table.column("vector").combine_chunks()
        sizes = np.asarray(vectors.value_lengths())
        x = np.zeros((len(nodes), sizes.max()))
        for at, units in _units(vectors):
            x[at, : units.shape[1]] = units
        every = np.arange(len(nodes))
        near = lambda a, b: (x[a] @ x[b].T >= cosine) & (labels[a, None] == labels[b]) & (sizes[a, None] == sizes[b])
        n_links = np.zeros(len(nodes), np.int64)
        across = part.min() != part.max()
        for i in range(0, len(nodes), ROWS):
            a = every[i : i + ROWS]
            others = (part[a, None] != part) if across else (a[:, None] != every)
            n_links[a] = (near(a, every) & others) @ copies
        return pa.table({"a": nodes, "b": nodes[linked(near, len(nodes))], "n_links": n_links})

    # A neighbourhood in several parts has a task for each pair of parts; those of a part with itself count its own links.
    columns = ["root", "low", "high", "part", "vec_id", *same, "vector", "copies"]
    verified = staged(
        dealt.select(*columns).groupBy("root", "low", "high").applyInArrow(verify, "a long, b long, n_links long"), "links"
    )
    counts = verified.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    groups = connected_components(verified.select("a", "b"))
    found = whole.drop("vector").join(repeated, same, "left").withColumn("node", F.coalesce("node", "vec_id"))
    component = F.coalesce("root", "node")
    return (
        found.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"),
            (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.nullif(component, F.lit(NO_ID)).alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )
