"""Bitcoin ingest queries: typed tables, prices, input resolution, run bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import bitcoin, graph, prices, ranges, tracing
from chainlens.plans.inputs import BitcoinInputs
from chainlens.session import new_work_dir
from chainlens.sources import sinks
from chainlens.sources.tables import read_table


def btc_block_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed block table, one row per block hash."""
    return bitcoin.btc_block_rows(read_table(spark, root, "btc_blocks"))


def btc_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per input and address, valued at the block day's close."""
    return bitcoin.btc_input_rows(BitcoinInputs(spark, root).prepared)


def btc_output_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per output and address, valued at the block day's close."""
    return bitcoin.btc_output_rows(BitcoinInputs(spark, root).prepared)


def btc_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction table, valued in USD."""
    return BitcoinInputs(spark, root).transactions


def btc_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole ingest: write block, transaction, input, output and graph tables.

    Each table is written under ``out`` (a new folder under the work root by
    default); the transaction table is returned as read back. An unknown
    block or an unpriced day fails the job before anything is published.
    """
    out = out or new_work_dir(spark, "btc-ingest")
    inputs = BitcoinInputs(spark, root)
    tables = {
        "btc_block": bitcoin.btc_block_rows(inputs.blocks),
        "btc_transaction": inputs.transactions,
        "btc_tx_input": inputs.input_rows,
        "btc_tx_output": inputs.output_rows,
    }
    vertices, edges = inputs.chain_graph()
    written = sinks.write_tables(spark, {**tables, "btc_graph_vertices": vertices, "btc_graph_edges": edges}, out)
    return written["btc_transaction"]


def chain_graph(spark: SparkSession, root: str) -> DataFrame:
    """Size of the chain graph: vertices per kind and edges per label."""
    return graph.graph_counts(*BitcoinInputs(spark, root).chain_graph())


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """One USD close per day merged from overlapping fetches."""
    return prices.daily_prices(read_table(spark, root, "btc_price_feed"))


def refresh_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fetches up to half the largest fetch id form the saved series; the rest
    are new responses folded into it."""
    feed = read_table(spark, root, "btc_price_feed")
    cut = feed.agg(F.max("fetch_id")).first()[0]
    half = (cut or 0) / 2
    saved = prices.daily_prices(feed.filter(F.col("fetch_id") <= F.lit(half)))
    return prices.refresh_rates(saved, feed.filter(F.col("fetch_id") > F.lit(half)))


def resolve_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Inputs of unresolved transactions filled from the outputs they spend."""
    return bitcoin.resolve_inputs(read_table(spark, root, "btc_txs"))


def confirmed_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of the batch (smallest height, median height] at least six below the tip."""
    blocks = read_table(spark, root, "btc_blocks")
    b = bitcoin.distinct_blocks(blocks)
    bounds = b.agg(F.min("number"), F.max("number")).first()
    end = ranges.lower_median(b, "number")
    return bitcoin.confirmed_range(blocks, bounds[0], end, bounds[1])


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Largest loaded block height and the number of distinct transactions."""
    return ranges.high_water_mark(read_table(spark, root, "btc_txs"), "block_number", "hash")


def range_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Height ranges of 1000 with missing blocks, the last range exempt."""
    return ranges.range_gaps(bitcoin.distinct_blocks(read_table(spark, root, "btc_blocks")), "number", 1000)


def serial_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free ids for the block table in height, then hash, order, from 1."""
    b = bitcoin.distinct_blocks(read_table(spark, root, "btc_blocks")).select(
        F.col("number").alias("height"), "hash"
    )
    return ranges.with_serial_id(b, ["height", "hash"], start=1).select("id", "height", "hash")


def address_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per address with the script type it was first seen with."""
    t = bitcoin.distinct_transactions(read_table(spark, root, "btc_txs"))
    return graph.address_vertices(t)


def unspent_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every output that no transaction has spent."""
    return tracing.unspent_outputs(bitcoin.distinct_transactions(read_table(spark, root, "btc_txs")))


def supply_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Coins left at the end of each day, by how long they had lain unspent."""
    inputs = BitcoinInputs(spark, root)
    return tracing.supply_by_age(inputs.blocks, inputs.staged)


def daily_chain_activity(spark: SparkSession, root: str) -> DataFrame:
    """Blocks, transactions, fees, value and addresses of each day."""
    inputs = BitcoinInputs(spark, root)
    return bitcoin.daily_activity(inputs.blocks, inputs.transactions, inputs.input_rows, inputs.output_rows)
