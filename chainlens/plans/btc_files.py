"""Bitcoin ingest from raw files to stored tables, by way of CSV files that other tools load too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import bitcoin, ranges
from chainlens.plans.inputs import BitcoinInputs
from chainlens.session import new_work_dir, staged
from chainlens.sources import readers, sinks


class FileInputs(BitcoinInputs):
    """Bitcoin inputs read from JSON lines instead of exported tables."""

    def __init__(self, spark: SparkSession, blocks: str, txs: str, prices: str):
        super().__init__(spark, root="")
        # Parsed once: every table comes from these.
        self.blocks = staged(readers.read_btc_blocks(spark, blocks), "raw-blocks")
        self.txs = readers.read_btc_transactions(spark, txs)
        self.feed = staged(readers.read_price_feed(spark, prices), "raw-prices")


def ingest_btc_files(spark: SparkSession, blocks: str, txs: str, prices: str, out: str | None = None) -> dict[str, DataFrame]:
    """Load raw block, transaction and price files, and return the stored tables.

    The block, transaction, input and output tables are written as CSV without header under ``<out>/csv``, blocks in
    order of height, and appended by column name to the tables under ``<out>/tables``. The graph goes to ``<out>/graph``, its
    vertices by kind and its edges by label. A line that isn't JSON, an unknown block or an unpriced day fails
    the job before anything is appended.
    """
    out = out or new_work_dir(spark, "btc-files")
    inputs = FileInputs(spark, blocks, txs, prices)
    tables = {
        "btc_block": ranges.sorted_by(bitcoin.btc_block_rows(inputs.blocks), "height"),
        "btc_transaction": inputs.transactions,
        "btc_tx_input": inputs.input_rows,
        "btc_tx_output": inputs.output_rows,
    }
    run = new_work_dir(spark, "csv").rsplit("/", 1)[1]
    for name, table in tables.items():
        sinks.write_csv(table, f"{out}/csv/{run}/{name}")
    sinks.write_graph(*inputs.chain_graph(), f"{out}/graph/{run}")
    for name, table in tables.items():
        written = spark.read.schema(table.schema).options(**{**readers.CSV_EXPORT, "header": "false"}).csv(f"{out}/csv/{run}/{name}")
        sinks.append_table(written, table.schema, f"{out}/tables/{name}")
    return {name: spark.read.schema(table.schema).parquet(f"{out}/tables/{name}") for name, table in tables.items()}


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored block: what the export says of it, and what was loaded for its height."""
    height = F.col("block_number").alias("height")
    fee = F.when(~F.col("is_coinbase"), F.col("input_value") - F.col("output_value"))
    txs = tables["btc_transaction"].groupBy(height).agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum(fee), F.lit(0)).alias("fee"),
        F.sum("output_value").alias("output_value"),
        F.sum("output_usd_value").cast("decimal(30,12)").alias("output_usd_value"),
    )
    rows = [tables[f"btc_tx_{side}"].groupBy(height).agg(F.count("*").alias(f"{side}_rows")) for side in ("input", "output")]
    found = tables["btc_block"].join(txs, "height", "left").join(rows[0], "height", "left").join(rows[1], "height", "left")
    counts = ("transactions", "input_rows", "output_rows", "fee", "output_value")
    usd = F.coalesce("output_usd_value", F.lit(0)).cast("decimal(30,12)").alias("output_usd_value")
    return found.select("height", "hash", "tx_count", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), usd)
