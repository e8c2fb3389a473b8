"""Jobs see new files in a running session, and can be run again."""

from __future__ import annotations

from chainlens.plans import labels, wallets
from chainlens.operators import bitcoin
from chainlens.sources import sinks
from chainlens.sources.tables import read_table

from tests.conftest import data_root


def _copy(spark, name: str, to: str, halves: int) -> None:
    """Write table ``name`` of the smallest export to ``to``, its first half or both."""
    table = read_table(spark, data_root("sf0.001"), name)
    for half in range(halves):
        table.filter(f"pmod(xxhash64(*), 2) = {half}").write.mode("append").parquet(f"{to}/{name}.parquet")


def test_a_second_run_reads_new_files(spark, tmp_path):
    root = str(tmp_path)
    _copy(spark, "btc_txs", root, 1)
    first = wallets.address_tx_pairs(spark, root).count()
    read_table(spark, data_root("sf0.001"), "btc_txs").write.mode("append").parquet(f"{root}/btc_txs.parquet")
    whole = wallets.address_tx_pairs(spark, data_root("sf0.001")).count()
    assert first < wallets.address_tx_pairs(spark, root).count() == whole


def test_labelling_again_adds_nothing(spark, tmp_path):
    root = data_root("sf0.001")
    first = labels.address_labelling_run(spark, root, str(tmp_path)).collect()
    again = labels.address_labelling_run(spark, root, str(tmp_path)).collect()
    assert first and sorted(map(str, first)) == sorted(map(str, again))


def test_publishing_passes_over_a_stopped_attempt(spark, tmp_path):
    root = str(tmp_path)
    spark.range(9).write.parquet(f"{root}/v=1/attempt-stopped/numbers")
    for n in (3, 4):
        assert sinks.publish_tables(spark, {"numbers": spark.range(n)}, root, "1")["numbers"].count() == n


def test_known_input_addresses_stay(spark):
    """One input is known, the other takes its fields from the output it spends."""
    entry = "struct<index:int,spent_tx_hash:string,spent_output_index:int,addresses:array<string>,type:string,value:bigint,required_signatures:int>"
    output = "struct<index:int,addresses:array<string>,type:string,value:bigint,required_signatures:int>"
    schema = f"hash string, input_value bigint, is_coinbase boolean, inputs array<{entry}>, outputs array<{output}>"
    rows = [
        ("a", 5, True, [], [(0, ["x"], "pubkeyhash", 5, 1)]),
        ("b", None, False, [(0, "gone", 0, ["y"], "pubkeyhash", 2, 1), (1, "a", 0, None, None, None, None)], []),
    ]
    entries = bitcoin.resolved_input_entries(spark.createDataFrame(rows, schema))
    assert {(r["index"], *r["addresses"], r["value"]) for r in entries.collect()} == {(0, "y", 2), (1, "x", 5)}
    assert bitcoin.derived_input_totals(entries).first()["derived_input_value"] == 7
