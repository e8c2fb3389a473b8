"""How far the sources of each language differ in the terms they use.

Every source's term counts form a segment tree over the language's term ids.
Trees are hash-consed: subtrees with the same counts are one node, also across
sources. To compare two sources their trees are walked side by side, and each
pair of nodes met is expanded and priced once, with the number of places it stands for.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows, ranked
from chainlens.session import staged

#: In UTF-8, runs of letters a to z and of characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")

#: Terms of a subtree that one task compares, and counts a task holds before it passes them on.
LEAVES, HELD = 4096, 500_000

#: Probabilities are whole billionths.
UNIT = 10**9


def _term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n_docs, n)``; a row without a term stands for each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        times, found_in = defaultdict(Counter), defaultdict(Counter)

        def flush() -> list[tuple]:
            rows = [(*group, None, 0, 0) for group in times]
            for group, terms in times.items():
                in_docs = found_in[group]
                rows += [(*group, t.decode("utf-8", "replace"), in_docs[t], n) for t, n in terms.items()]
            times.clear()
            found_in.clear()
            return rows

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = TERM.findall(text.lower())
                times[lang, source].update(terms)
                found_in[lang, source].update(set(terms))
            if sum(map(len, times.values())) > HELD:
                yield flush()
        yield flush()

    lang, source, text = (F.coalesce(F.col(c), F.lit("")) for c in ("lang", "source", "text"))
    schema = "lang string, source string, term string, n_docs long, n long"
    counts = map_rows(docs.select(lang, source, text.cast("binary")), schema, count)
    return counts.groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))


def trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Hash-consed segment trees over the rows of ``counts``, whose width is a power of two.

    Returns the distinct counts, each row's root, and from the root down the children of every level's nodes.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels = nodes.reshape(counts.shape), []
    while nodes.shape[1] > 1:
        wide, half = int(nodes.max()) + 1, nodes.shape[1] // 2
        pairs, nodes = np.unique(nodes[:, ::2] * wide + nodes[:, 1::2], return_inverse=True)
        nodes = nodes.reshape(-1, half)
        levels.append((pairs // wide, pairs % wide))
    return leaves, nodes[:, 0], levels[::-1]


def leaf_pairs(one: int, other: int, levels: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The distinct pairs of leaves at the same place under two roots, and how often each occurs."""
    left, right, times = np.array([one]), np.array([other]), np.array([1])
    for first, second in levels:
        left = np.concatenate([first[left], second[left]])
        right = np.concatenate([first[right], second[right]])
        wide = int(right.max()) + 1
        pairs, at = np.unique(left * wide + right, return_inverse=True)
        times = np.bincount(at, np.concatenate([times, times])).astype(np.int64)
        left, right = pairs // wide, pairs % wide
    return left, right, times


def divergences(counts: np.ndarray, totals: list[int], n_kept: int) -> Iterator[tuple[int, int, int]]:
    """``(i, j, divergence)`` for every two rows of ``counts``; a count of -1 is no term.

    ``totals`` are the rows' sums over all ``n_kept`` terms of the language, of which ``counts`` may hold a part.
    """
    leaves, roots, levels = trees(counts)
    shares = [
        np.array([0 if c < 0 else 1 + UNIT * (int(c) + 2) // (total + 2 * n_kept) for c in leaves], np.int64) for total in totals
    ]
    for i, j in combinations(range(len(totals)), 2):
        left, right, times = leaf_pairs(roots[i], roots[j], levels)
        p, q = shares[i][left], shares[j][right]
        yield i, j, int((times * ((p - q) ** 2 // np.maximum(p + q, 1))).sum())


def _compare(header: pa.Table, packed: pa.Table) -> pa.Table:
    """The part of the divergence of every two sources that lies in one subtree."""
    head = header.to_pylist()[0]
    groups = head["groups"]
    row = {g["source"]: i for i, g in enumerate(groups)}
    width = 1 << max(head["n_terms"] - 1, 0).bit_length()
    counts = np.zeros((len(groups), width), np.int64)
    counts[:, head["n_terms"] :] = -1
    for source, places, found in zip(*(packed.column(c).to_pylist() for c in ("source", "places", "counts"))):
        counts[row[source], places] = found
    found = divergences(counts, [g["total"] for g in groups], head["n_kept"])
    rows = [(head["lang"], groups[i]["source"], groups[j]["source"], value) for i, j, value in found]
    columns = list(zip(*rows)) or [[]] * 4
    types = [("lang", pa.string()), ("one", pa.string()), ("other", pa.string()), ("value", pa.int64())]
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, types)], schema=pa.schema(types))


def _share(n: str, total: str) -> Column:
    return F.expr(f"1 + CAST({n} + 2 AS DECIMAL(20, 0)) * {UNIT} div ({total} + 2 * n_kept)")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Which sources of a language differ most, and the terms that set a source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, other columns are ignored. A language keeps the
    terms found in ``min_docs`` of its documents or more. Each group of documents gives each kept term the
    probability ``p``, smoothed by two occurrences; two groups diverge by the sum of ``(p - q)^2 / (p + q)``
    over the kept terms, in whole billionths, each term rounded down.

    Rows of part ``pair`` rank all other sources (``item``) of the language by divergence. Rows of part ``term`` rank the
    ``top_terms`` terms that the source uses more than its language does. Ties go to the smaller item. A source without terms
    still has its pairs; a source that is alone in its language has none. An empty table gives no rows.
    """
    counts = staged(_term_counts(docs), "term-counts")
    in_lang = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_n"))
    kept = staged(in_lang.filter(F.col("n_docs") >= min_docs).drop("n_docs"), "kept-terms")
    placed = ranked(kept, "lang", ["term"], "place")
    uses = staged(counts.drop("n_docs").join(placed, ["lang", "term"]), "term-uses")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_kept"), F.sum("lang_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        counts.filter("term is null")
        .select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "n_kept", "lang_total"])
    )
    groups = staged(groups, "sources")

    n_terms = F.least(F.lit(LEAVES), F.col("n_kept") - F.col("block") * LEAVES)
    headers = (
        groups.groupBy("lang", "n_kept")
        .agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("n_kept") / LEAVES) - 1, F.lit(0)))))
        .select("lang", F.col("block").cast("long").alias("block"), "n_kept", n_terms.cast("int").alias("n_terms"), "groups")
    )
    place = (F.col("place") % LEAVES).cast("int").alias("place")
    packed = (
        uses.select("lang", F.floor(F.col("place") / LEAVES).alias("block"), "source", F.struct(place, "n").alias("use"))
        .groupBy("lang", "block", "source")
        .agg(F.collect_list("use").alias("uses"))
        .select("lang", "block", "source", F.col("uses.place").alias("places"), F.col("uses.n").alias("counts"))
    )
    parts = headers.groupBy("lang", "block").cogroup(packed.groupBy("lang", "block"))
    compared = parts.applyInArrow(_compare, "lang string, one string, other string, value long")
    sums = compared.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    ways = F.inline(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
    pairs = sums.select("lang", "value", ways.alias("source", "item"))

    p, q = F.col("p"), F.col("q")
    terms = (
        uses.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
        .filter(p > q)
        .select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    top = terms.select("*", F.lit("term").alias("part"), rank).filter(F.col("rank") <= top_terms)
    return pairs.select("*", F.lit("pair").alias("part"), rank).select(*columns).unionByName(top.select(*columns))
