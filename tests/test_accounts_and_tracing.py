"""Balances, flows and traced funds against plain Python over the same tables."""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from chainlens.functions.wide_sums import digit_pieces, sum_pieces, sum_text
from chainlens.operators import tracing
from chainlens.operators.eth_contracts import contract_origins
from chainlens.operators.ethereum import TRANSFER_TOPIC
from chainlens.plans import oracle, wallets
from tests.compare import duckdb_rows
from tests.conftest import data_root

NOBODY = "0x" + "0" * 40


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request) -> str:
    return data_root(request.param)


def rows(root: str, table: str, columns: str) -> list[tuple]:
    return duckdb.connect().sql(f"SELECT DISTINCT {columns} FROM '{root}/{table}.parquet'").fetchall()


def test_sums_beyond_38_digits(spark):
    big = 2**256 - 1
    cases = {"many": ([big] * 7, [3]), "below zero": ([1], [big, big]), "nothing": ([5, big], [big, 5]), "small": ([0], [10**20])}
    made = [(k, str(v), up) for k, (ups, downs) in cases.items() for up, vs in ((True, ups), (False, downs)) for v in vs]
    table = spark.createDataFrame(made, "name string, value string, up boolean").withColumn("pieces", digit_pieces("value"))
    sums = table.groupBy("name").agg(sum_pieces("pieces", F.col("up")).alias("a"), sum_pieces("pieces", ~F.col("up")).alias("b"))
    balance = F.zip_with("a", "b", lambda a, b: (a - b).cast("decimal(38,0)"))
    assert {tuple(r) for r in sums.select("name", sum_text(F.col("a")), sum_text(balance)).collect()} == {
        (k, str(sum(a)), str(sum(a) - sum(b))) for k, (a, b) in cases.items()
    }


def test_long_lines_of_contracts(spark):
    """Each made-up contract creates the next; calls that failed, and what they did, create nothing."""
    def trace(source: str, target: str, error: str | None = None) -> str:
        inner = {"type": "CREATE2", "from": source, "to": target}
        return json.dumps({"type": "CALL", "from": "0xa", "to": source, "error": error, "calls": [inner]})

    chain = [(n, 0, f"t{n}", trace(f"0xC{n}", f"0xc{n + 1}")) for n in range(11)]
    chain += [(0, 1, "failed", trace("0xb", "0xc5", "reverted")), (90, 0, "again", trace("0xc11", "0xc0")), (91, 0, "none", None)]
    traces = spark.createDataFrame(chain, "block_number long, transaction_index int, transaction_hash string, trace string")
    found = {r["contract"]: (r["origin"], r["generations"]) for r in contract_origins(traces).collect()}
    assert found == {f"0xc{n}": ("0xc0", n) for n in range(1, 12)} | {"0xc0": ("0xc0", 12)}


def test_traced_funds(spark, tables):
    ask = lambda sql: duckdb_rows(tables, oracle.compose(f"-- uses: chain labels\n{sql}"), ["btc_blocks", "btc_txs", "btc_price_feed", "label_docs"])[1]
    payers, payees = defaultdict(set), defaultdict(set)
    for side, tx, wallet in ask("SELECT 1, tx_hash, cluster_id FROM sending UNION ALL SELECT 2, tx_hash, cluster_id FROM receiving"):
        (payers if side == 1 else payees)[tx].add(wallet)
    reported = "SELECT cluster_id FROM all_label_rows JOIN clusters USING (address) WHERE category = 'ransomware' AND source LIKE 'bitcoinabuse%'"
    reached = {wallet: (True, None, None) for (wallet,) in ask(reported)}
    for block, _, tx in sorted(ask("SELECT block_number, index, hash FROM txs_d")):
        if payers[tx] & reached.keys():
            for wallet in payees[tx] - reached.keys():
                reached[wallet] = (False, block, tx)
    found = {r[0]: tuple(r)[1:] for r in wallets.trace_funds(spark, tables).collect()}
    assert len(found) > 20 and found == reached


def test_money_never_flows_back_in_time(spark):
    """A later payment to a wallet does not taint what it sent before, and an earlier path found in a later round wins."""
    at = lambda n: (n, 0, f"t{n}")
    paid = [("s", "a", at(5)), ("a", "b", at(3)), ("a", "c", at(6)), ("s", "d", at(1)), ("d", "e", at(2)), ("e", "a", at(4)), ("a", "s", at(9))]
    payments = spark.createDataFrame(paid, "payer string, payee string, at struct<block_number: long, index: int, hash: string>")
    found = tracing.reached_wallets(payments, spark.createDataFrame([("s",), ("alone",)], "cluster_id string"))
    assert {tuple(r) for r in found.collect()} == {
        ("s", True, None, None), ("alone", True, None, None), ("a", False, 4, "t4"), ("c", False, 6, "t6"), ("d", False, 1, "t1"), ("e", False, 2, "t2")
    }
