"""A four-transaction chain with answers worked out by hand.

Blocks 1 to 3 fall on 2010-07-17 (before the price series, rate 0),
2010-07-18 (rate 2) and 2010-07-19 (rate 4). Amounts below are in BTC.

t1 (block 1) coinbase pays A 30, B 20, B 5, C 10.
t2 (block 2) spends A 30 and B 20, pays D 25, D 15, A 9 (fee 1).
t3 (block 3) spends B 5 and C 10, pays E and F jointly 14 and a data output.
t4 (block 3) spends D 25, pays C 24 (fee 1). Its input is exported
unresolved and must be filled from t2's first output.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chainlens.operators import bitcoin, labels

BTC = 100_000_000
T1, T2, T3 = 1279324800, 1279411200, 1279497600


def _out(i, addrs, value, kind="pubkeyhash"):
    return {"index": i, "addresses": addrs, "type": kind, "value": value * BTC if value else 0, "required_signatures": 1}


def _in(i, tx, n, addr, value):
    return {
        "index": i, "spent_tx_hash": tx, "spent_output_index": n, "addresses": addr, "type": "pubkeyhash" if addr else None,
        "value": value * BTC if value is not None else None, "required_signatures": 1 if addr else None,
    }


def test_only_spent_transactions_pass_the_filter(spark):
    txs = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("hash"), "id")
    spending = txs.filter("id % 100 = 0").select(F.col("hash").alias("spent_tx_hash")).union(spark.sql("SELECT CAST(NULL AS STRING)"))
    found = {r["id"] for r in bitcoin.spent_transactions(txs, spending).collect()}
    assert found >= set(range(0, 20000, 100)) and len(found) < 210
