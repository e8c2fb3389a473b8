"""Token transfer decoding, trace flattening and export readers on built rows."""

from __future__ import annotations

import json

from chainlens.operators import ethereum
from chainlens.sources import readers, sinks
from chainlens.sources.tables import read_table

TRANSFER = ethereum.TRANSFER_TOPIC
APPROVAL = "0x8c5be1e5ebec7d5bd14c4b76ea0e8cae9eaf3d4d3dd2cbf0eb2c1d6f3bd50a3b"


def _addr_topic(a: str) -> str:
    return "0x" + "0" * 24 + a


def test_token_transfers(spark):
    a, b, zero = "ab" * 20, "CD" * 20, "0" * 40
    rows = [
        (0, "t1", 0, "bh1", 1, "tok", "0x" + "f" * 64, ",".join([TRANSFER, _addr_topic(a), _addr_topic(b)])),
        (1, "t1", 0, "bh1", 1, "tok", "0x" + "0" * 62 + "2a", ",".join([TRANSFER, _addr_topic(zero), _addr_topic(a)])),
        (2, "t2", 1, "bh1", 1, "nft", "0x", ",".join([TRANSFER, _addr_topic(a), _addr_topic(b), "0x" + "0" * 63 + "7"])),
        (3, "t2", 1, "bh1", 1, "tok", "0x01", ",".join([APPROVAL, _addr_topic(a), _addr_topic(b)])),
        (4, "t2", 1, "bh1", 1, "odd", "0x01", TRANSFER),
        (4, "t2", 1, "bh1", 1, "odd", "0x01", TRANSFER),
        (0, "t1", 0, "bh1", 1, "tok", "0x" + "f" * 64, ",".join([TRANSFER, _addr_topic(a), _addr_topic(b)])),
    ]
    logs = spark.createDataFrame(
        rows, "log_index long, transaction_hash string, transaction_index long, block_hash string, block_number long, address string, data string, topics string"
    )
    got = {r["log_index"]: r for r in ethereum.eth_token_transfers(logs).collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0]["value"] == str(2**256 - 1) and got[0]["value_decimal"] is None
    assert got[0]["to_address"] == "0x" + b.lower()
    assert (got[1]["value"], int(got[1]["value_decimal"]), got[1]["from_address"]) == ("42", 42, "0x" + zero)
    assert (got[2]["token_address"], got[2]["value"]) == ("nft", "7")


def _recursive(frame, path=()):
    calls = frame.get("calls") or []
    yield ",".join(map(str, path)), frame.get("to"), len(calls), int("error" not in frame)
    for i, call in enumerate(calls):
        yield from _recursive(call, path + (i,))


def _flattened(spark, *traces):
    rows = [(1, f"tx{i}", i, t) for i, t in enumerate(traces)]
    schema = "block_number long, transaction_hash string, transaction_index long, trace string"
    df = spark.createDataFrame(rows, schema)
    return ethereum.eth_flatten_traces(df.union(df)).collect()


def test_flatten_traces_matches_recursion(spark):
    # Traces made up for the test.
    inner = {"type": "CREATE2", "value": "0x" + "f" * 64, "error": "reverted", "calls": []}
    trace = {"type": "CALL", "to": "0xa", "gas": "0x5208", "calls": [{"type": "STATICCALL", "to": "0xb", "calls": [inner, {"type": "SELFDESTRUCT"}]}, {"type": "CALL", "to": "0xc"}]}
    got = _flattened(spark, json.dumps(trace), None)
    assert sorted((r["trace_address"], r["to_address"], r["subtraces"], r["status"]) for r in got) == sorted(_recursive(trace))
    frames = {r["trace_address"]: r for r in got}
    assert (frames[""]["gas"], frames["0"]["call_type"]) == (21000, "staticcall")
    assert (frames["0,0"]["trace_type"], frames["0,0"]["value"]) == ("create", str(2**256 - 1))


def test_flatten_traces_has_no_depth_limit(spark):
    levels = 1_500
    trace = '{"type":"CALL","calls":[' * levels + '{"type":"CALL"}' + "]}" * levels
    assert len(_flattened(spark, trace)) == levels + 1


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up token metadata for the test, with quotes, commas and a newline.
    rows = [("0xaa", 'Sy"m', "name, with comma\nand newline", 18, str(2**255), 5), ("0xbb", None, "", 0, "12", 6)]
    df = spark.createDataFrame(rows, "address string, symbol string, name string, decimals long, total_supply string, block_number long")
    path = str(tmp_path / "tokens")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = ethereum.eth_tokens(readers.read_eth_tokens(spark, path))
    got = {r["address"]: r for r in back.collect()}
    assert got["0xaa"]["name"] == "name, with comma\nand newline" and got["0xaa"]["symbol"] == 'Sy"m'
    assert got["0xaa"]["total_supply"] == str(2**255) and got["0xaa"]["total_supply_decimal"] is None
    assert int(got["0xbb"]["total_supply_decimal"]) == 12


def test_publish_switches_whole_versions(spark, tmp_path):
    root = str(tmp_path / "pub")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    sinks.publish_tables(spark, {"t1": a, "t2": a}, root, "1")
    live = sinks.publish_tables(spark, {"t1": b}, root, "2")
    assert sinks.current_version(spark, root) == "2"
    assert live["t1"].count() == 2 and live["t2"].count() == 1
