"""Wallet clustering checked against an in-memory union-find."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from chainlens.operators import clustering
from chainlens.session import staged


def _union_find(txs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for addrs in txs:
        for a in addrs:
            find(a)
        for a in addrs[1:]:
            ra, rb = find(addrs[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in list(parent):
        groups.setdefault(find(a), []).append(a)
    return {a: min(g) for g in groups.values() for a in g}


def _rows(spark, txs):
    data = [(f"t{i}", a) for i, addrs in enumerate(txs) for a in addrs]
    return spark.createDataFrame(data, "tx_hash string, address string")


def _clusters(spark, txs, outputs=()):
    ins = _rows(spark, txs)
    outs = spark.createDataFrame([("o", a) for a in outputs], "tx_hash string, address string")
    return {r["address"]: r["cluster_id"] for r in clustering.cluster_addresses(ins, outs).collect()}


addresses = st.text(alphabet="abcdefghAB", min_size=1, max_size=2)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(addresses, min_size=1, max_size=4), min_size=1, max_size=25))
def test_matches_union_find(spark, txs):
    assert _clusters(spark, txs) == _union_find(txs)


def test_long_chain_and_hub(spark):
    chain = [[f"a{i:05d}", f"a{i + 1:05d}"] for i in range(2000)][::-1]
    hub = [["h", f"s{i:04d}"] for i in range(300)]
    got = _clusters(spark, chain + hub, outputs=["only_out"])
    want = _union_find(chain + hub)
    want["only_out"] = "only_out"
    assert got == want


def test_empty_and_single(spark):
    assert _clusters(spark, []) == {}
    assert _clusters(spark, [["x"]]) == {"x": "x"}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(addresses, min_size=1, max_size=4), min_size=2, max_size=20), st.integers(min_value=1, max_value=19))
def test_fold_equals_full(spark, txs, cut):
    cut = min(cut, len(txs) - 1)
    old, new = txs[:cut], txs[cut:]
    previous = clustering.cluster_addresses(_rows(spark, old), _rows(spark, [])) if old else None
    new_rows = spark.createDataFrame([(f"n{i}", a) for i, addrs in enumerate(new) for a in addrs], "tx_hash string, address string")
    empty = spark.createDataFrame([], "tx_hash string, address string")
    folded = clustering.fold_clusters(previous, new_rows, empty)
    got = {r["address"]: r["cluster_id"] for r in folded.collect()}
    assert got == _union_find(txs)
    again = {r["address"]: r["cluster_id"] for r in clustering.fold_clusters(folded, new_rows, empty).collect()}
    assert again == got


def test_steps_store_a_few_times_the_links(spark, monkeypatch):
    """Long chains need many steps, but each works on what the one before it left."""
    stored = []

    def counted(df, name):
        kept = staged(df, name)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(clustering, "staged", counted)
    links = spark.range(3000).selectExpr("format_string('a%05d', id) AS a", "format_string('a%05d', id + 1) AS b")
    found = clustering.connected_components(links)
    assert found.select("root").distinct().collect() == [("a00000",)] and found.count() == 3001
    assert sum(stored) < 12 * 3000
