"""Source divergence against a brute-force version. All texts here are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chainlens.llm import divergence


def brute_force(rows: list[tuple], min_docs: int) -> set[tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    uses, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        uses[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    result = set()
    for lang, found in in_docs.items():
        kept = {t for t, n in found.items() if n >= min_docs}
        groups = {s: {t: c[t] for t in kept} for (l, s), c in uses.items() if l == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda g: {t: 1 + 10**9 * (g[t] + 2) // (sum(g.values()) + 2 * len(kept)) for t in kept}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        q = share(whole)
        for source, group in groups.items():
            p = share(group)
            others = {s: share(g) for s, g in groups.items() if s != source}
            pairs = [(-sum(price(p[t], o[t]) for t in kept), s.encode(), s) for s, o in others.items()]
            terms = [(-price(p[t], q[t]), t.encode(), t) for t in kept if group[t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                result |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(items)}
    return result


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["Alpha", "beta", "gamma,", "délta", "ÉPSILON", "日本", "zeta9eta", "theta", "iota", "KAPPA"]
    made = []
    for _ in range(300):
        source = rng.choice(["a", "b", "c", "é", "z"])
        some = words[: 4 + ord(source[0]) % 7]
        made.append((" ".join(rng.choices(some, k=rng.randint(0, 30))), rng.choice(["en", "fr"]), source))
    odd = [(None, "en", "silent"), ("12 34", "en", "silent"), (None, None, None), ("rare words", "xx", "one"), ("", "xx", "two")]
    return made + odd + made[:5] + [("beta " * 50_000, "en", "a")]


@pytest.mark.parametrize("leaves", [4096, 4])
def test_divergence(spark, rows, leaves, monkeypatch):
    monkeypatch.setattr(divergence, "LEAVES", leaves)
    clashing = [(*r, "x", 1, 2) for r in rows]
    docs = spark.createDataFrame(clashing, "text string, lang string, source string, term string, n long, total long")
    found = divergence.source_divergence(docs.repartition(3)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows, 10)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_equal_subtrees_are_one_node():
    counts = np.array([[1, 2, 1, 2, 0, 0, 0, 0], [0, 0, 0, 0, 1, 2, 1, 2]])
    leaves, roots, levels = divergence.trees(counts)
    assert [len(left) for left, _ in levels] == [2, 2, 2] and roots[0] != roots[1]
    left, right, times = divergence.leaf_pairs(*roots, levels)
    assert Counter({(leaves[a], leaves[b]): n for a, b, n in zip(left, right, times)}) == Counter({(0, 1): 2, (0, 2): 2, (1, 0): 2, (2, 0): 2})
