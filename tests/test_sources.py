"""Readers and writers: exact round trips through the export formats."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.operators import risk
from chainlens.sources import readers, sinks
from chainlens.sources.tables import read_table
from tests.compare import canon_rows
from tests.conftest import data_root

SMALL = data_root("sf0.001")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="chainlens-sources-")


def test_bitcoin_json_lines_round_trip(spark):
    out = _scratch()
    for name, reader in (("btc_blocks", readers.read_btc_blocks), ("btc_txs", readers.read_btc_transactions)):
        original = read_table(spark, SMALL, name)
        original.write.json(f"{out}/{name}")
        back = reader(spark, f"{out}/{name}")
        assert back.columns == original.columns
        assert canon_rows(back.collect()) == canon_rows(original.collect())


def test_price_responses_keep_every_day_of_every_file(spark):
    feed = read_table(spark, SMALL, "btc_price_feed").dropDuplicates(["fetch_id"]).collect()
    out = _scratch()
    for row in feed:
        body = {"bpi": {day: str(close) for day, close in row["bpi"].items()}, "disclaimer": "made up for the test"}
        with open(os.path.join(out, f"fetch-{row['fetch_id']}.json"), "w") as f:
            json.dump(body, f, indent=2)
    got = readers.read_price_responses(spark, out)
    assert got.select("fetch_id").distinct().count() == len(feed)
    days = got.select(F.explode("bpi").alias("day", "close")).groupBy("day", "close").count().collect()
    want = {}
    for row in feed:
        for day, close in row["bpi"].items():
            want[(day, close)] = want.get((day, close), 0) + 1
    assert {(r["day"], r["close"]): r["count"] for r in days} == want


def test_abuse_report_files_give_the_table_addresses(spark):
    lines = read_table(spark, SMALL, "abuse_csv_lines").orderBy("file_id", "line_no").collect()
    out = _scratch()
    files = {}
    for row in lines:
        files.setdefault(row["file_id"], []).append(row["line"])
    for file_id, text in files.items():
        with open(os.path.join(out, f"reports-{file_id}.csv"), "w") as f:
            f.write("\n".join(text) + "\n")
    from_files = risk.read_abuse_reports(readers.read_abuse_report_files(spark, out))
    from_table = risk.read_abuse_reports(read_table(spark, SMALL, "abuse_csv_lines"))
    assert sorted(r["address"] for r in from_files.collect()) == sorted(r["address"] for r in from_table.collect())
    assert from_files.select("line_id").distinct().count() == from_files.count()


def test_csv_writer_round_trips_awkward_text(spark):
    # Made-up names with the characters that break naive CSV handling.
    rows = [
        ("a1", 'say "hi", then leave', 1),
        ("a2", "two\nlines", None),
        ("a3", "", 3),
        ("a4", None, 4),
        ("a5", "back\\slash, comma", 5),
    ]
    df = spark.createDataFrame(rows, "address string, label string, n int")
    out = f"{_scratch()}/labels"
    sinks.write_csv(df, out, ["n", "address", "label"])
    back = spark.read.schema("n int, address string, label string").csv(out, escape='"', multiLine=True)
    want = [(n, a, label) for a, label, n in rows]
    # An empty string and NULL are both written as an empty field.
    got = [(r["n"], r["address"], r["label"]) for r in back.collect()]
    assert canon_rows([(n, a, label or None) for n, a, label in got]) == canon_rows(
        [(n, a, label or None) for n, a, label in want]
    )


def test_append_table_fills_missing_columns_with_null(spark):
    target = T.StructType(
        [T.StructField("address", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("n", T.LongType())]
    )
    out = f"{_scratch()}/risk"
    sinks.append_table(spark.createDataFrame([("x", 2)], "address string, n int"), target, out)
    sinks.append_table(spark.createDataFrame([("y", 0.5, "ignored")], "address string, score double, extra string"), target, out)
    back = spark.read.parquet(out)
    assert back.schema == target
    assert canon_rows(back.collect()) == canon_rows([("x", None, 2), ("y", 0.5, None)])


def test_graph_writer_keeps_parallel_edges(spark):
    vertices = spark.createDataFrame(
        [("btc_addresses/a", "address", "a"), ("btc_transactions/t", "transaction", "t")], "id string, kind string, key string"
    )
    edges = spark.createDataFrame(
        [("btc_transactions/t", "btc_addresses/a", "outputs_to"), ("btc_transactions/t", "btc_addresses/a", "outputs_to")],
        "src string, dst string, label string",
    )
    out = f"{_scratch()}/graph"
    sinks.write_graph(vertices, edges, out)
    assert spark.read.parquet(f"{out}/edges").count() == 2
    assert sorted(r["kind"] for r in spark.read.parquet(f"{out}/vertices").collect()) == ["address", "transaction"]
    docs = spark.read.json(f"{out}/edges_json").collect()
    assert [(d["_from"], d["_to"]) for d in docs] == [("btc_transactions/t", "btc_addresses/a")] * 2
    keys = sorted(r["_key"] for r in spark.read.json(f"{out}/vertices_json").collect())
    assert keys == ["a", "t"]


def test_graph_is_worked_out_once(spark):
    """Documents hold the very rows that are stored, also when the graph would come out differently a second time."""
    vertices = spark.range(3).select(F.uuid().alias("id"), F.lit("address").alias("kind"), F.uuid().alias("key"))
    edges = spark.range(3).select(F.uuid().alias("src"), F.uuid().alias("dst"), F.lit("outputs_to").alias("label"))
    out = f"{_scratch()}/graph"
    sinks.write_graph(vertices, edges, out)
    for name, key, document_key in (("vertices", "key", "_key"), ("edges", "src", "_from")):
        stored = {r[key] for r in spark.read.parquet(f"{out}/{name}").collect()}
        assert {r[document_key] for r in spark.read.json(f"{out}/{name}_json").collect()} == stored
