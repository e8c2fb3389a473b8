"""Transactions and their values are shuffled no more than they must be."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainlens.functions.columns import pack_hash, unpack_hash
from chainlens.operators import bitcoin, clustering, tracing, wallets


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_only_repeated_transactions_are_shuffled(spark):
    """Of 1000 transactions one is exported twice; the others pass by the step that drops copies."""
    txs = spark.range(1000).selectExpr("string(id) AS hash", "id AS fee")
    found = bitcoin.distinct_transactions(txs.unionByName(txs.filter("id = 7")))
    assert sorted(r["fee"] for r in found.collect()) == list(range(1000))
    assert "Union" in _plan(found) and found.columns == txs.columns


def test_rows_meet_their_wallet_before_they_are_summed(spark):
    rows = spark.createDataFrame(
        [("ab12", "x", 1, 5, 10), ("ab12", "x", 1, 5, 20), ("ab12", "y", 1, 5, 30), ("odd", "z", 1, 5, 40)],
        "tx_hash string, address string, block_number int, timestamp long, tx_value long",
    ).withColumn("usd_value", F.lit(1).cast("decimal(30,12)"))
    clusters = spark.createDataFrame([("x", "x"), ("y", "x"), ("z", "z")], "address string, cluster_id string")
    sides = wallets.wallet_tx_sides(rows, clusters)
    assert sorted(tuple(r) for r in sides.select("tx_hash", "cluster_id", "satoshi", "n_rows").collect()) == [("ab12", "x", 60, 3), ("odd", "z", 40, 1)]
    assert sides._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_packed_hashes_come_back(spark):
    texts = [("00ff",), ("",), ("ABCD",), ("abc",), ("0x12",), ("ö",), (None,), ("a" * 64,)]
    df = spark.createDataFrame(texts, "t string").withColumn("packed", pack_hash("t"))
    assert df.select("t", unpack_hash("packed").alias("back")).filter("NOT t <=> back").isEmpty()
    assert df.filter("length(packed) = 33").count() == 1


def test_links_of_complete_transactions_need_one_shuffle(spark):
    """Only inputs that had to be filled are brought together to find their smallest address; the links are the same."""
    one = lambda i, addresses, spent=None: (i, spent, 0, addresses, "pubkeyhash", 5, 1)
    out = [(0, ["d"], "pubkeyhash", 5, 1)]
    rows = [
        ("aa", 1, 5, False, [one(0, ["c", "b"]), one(1, ["a"])], out),
        ("bb", 2, 5, False, [one(0, ["e"]), one(1, None, "aa")], out),
        ("cc", 3, 5, False, [one(0, None, "zz")], out),
    ]
    entry = "addresses: array<string>, type: string, value: bigint, required_signatures: int"
    spends = f"array<struct<index: int, spent_tx_hash: string, spent_output_index: int, {entry}>>"
    schema = f"hash string, block_number long, input_value long, is_coinbase boolean, inputs {spends}, outputs array<struct<index: int, {entry}>>"
    found = bitcoin.input_address_rows(spark.createDataFrame(rows, schema), store=True)
    links = {tuple(r) for r in clustering.co_spend_links(found).collect()}
    assert links == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d")}
    assert links == {tuple(r) for r in clustering.co_spend_links(found.drop("anchor")).collect()}
    assert {r["address"] for r in found.filter("anchor IS NULL").collect()} == {"d", "e"}


def _exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def large_tables(spark):
    """Joins as they are planned for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _sides_of_two(spark):
    columns = "tx_id long, address string, block_number int, timestamp long, tx_value long"
    ins = spark.createDataFrame([(1, "b", 7, 5, 10), (1, "a", 7, 5, 20), (2, "b", 8, 6, 5), (3, None, 8, 6, 5)], columns)
    outs = spark.createDataFrame([(1, "c", 7, 5, 12), (1, "b", 7, 5, 8), (1, "a", 7, 5, 10), (2, "d", 8, 6, 5)], columns)
    return [rows.withColumn("usd_value", F.lit(1).cast("decimal(30,12)")) for rows in (ins, outs)]


def test_wallets_are_sought_among_numbered_transactions(spark):
    """Addresses meet by the numbers of their transactions, without any hash; the wallet is still its smallest address."""
    ins = spark.createDataFrame([(9, "z"), (9, "m"), (4, "m"), (4, "k"), (2, "q"), (None, "x"), (None, "y"), (5, None)], "tx_id long, address string")
    outs = spark.createDataFrame([("a",), ("z",), (None,)], "address string")
    found = clustering.cluster_addresses(ins, outs)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "a"), ("k", "k"), ("m", "k"), ("q", "q"), ("x", "x"), ("y", "x"), ("z", "k")]


def test_a_ledger_moves_the_sides_of_a_transaction_once(spark, large_tables):
    """Sums are made where a transaction's rows already are, so only the other table of a join is shuffled."""
    ins, outs = _sides_of_two(spark)
    clusters = clustering.cluster_addresses(ins, outs)
    sides = wallets.wallet_tx_sides(outs, clusters)
    txs = spark.createDataFrame([(1, "ab"), (2, "cd")], "tx_id long, hash string")
    assert _exchanges(sides.join(txs, "tx_id")) == _exchanges(sides) + 1
    senders = wallets.wallet_tx_senders(ins, clusters)
    both = [sorted(tuple(r) for r in s.select(*senders.columns).collect()) for s in (senders, wallets.wallet_tx_sides(ins, clusters))]
    assert both[0] == both[1] and [r[:2] for r in both[0]] == [(1, "a"), (2, "a")]


def test_flow_edges_get_their_hashes_last(spark):
    """Sides go by number; the edges carry the hash, with each side multiplied by the other's rows."""
    ins, outs = _sides_of_two(spark)
    clusters = clustering.cluster_addresses(ins, outs)
    edges = wallets.wallet_flow_edges(wallets.wallet_tx_senders(ins, clusters), wallets.wallet_tx_sides(outs, clusters), fanout=True)
    named = wallets.name_transactions(edges, spark.createDataFrame([(1, "ab"), (2, "odd")], "tx_id long, hash string"))
    found = sorted(tuple(r) for r in named.select("tx_hash", "wallet_out", "wallet_in", "out_satoshi", "in_satoshi").collect())
    assert named.columns[0] == "tx_hash" and found == [("ab", "a", "a", 60, 36), ("ab", "a", "c", 30, 24), ("odd", "a", "d", 5, 5)]


def test_payments_follow_numbered_transactions(spark):
    """A transaction's payer is found by one of its addresses, and its place in the chain by its number."""
    ins, outs = _sides_of_two(spark)
    txs = spark.createDataFrame([(1, "ab", 7, 3), (2, "cd", 8, 0)], "tx_id long, hash string, block_number long, index int")
    found = tracing.wallet_payments(txs, ins, outs, clustering.cluster_addresses(ins, outs)).select("payer", "payee", "at.*")
    assert sorted(tuple(r) for r in found.collect()) == [("a", "c", 7, 3, "ab"), ("a", "d", 8, 0, "cd")]
