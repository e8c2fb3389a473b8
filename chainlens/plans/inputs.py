"""Shared, lazily built inputs of the Bitcoin jobs.

Intermediate tables used by several outputs of one job (the priced
transactions, the filled inputs and the address mapping) are written once
to a folder of that run, so later outputs read them instead of repeating the
deduplication, resolution and clustering, and no run sees another's rows.
Flattening these needs no shuffle, so flat rows are not stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import bitcoin, clustering, graph, prices
from chainlens.session import staged
from chainlens.sources.tables import read_table


class BitcoinInputs:
    """The raw Bitcoin exports under ``root`` and what every job derives first."""

    def __init__(self, spark: SparkSession, root: str, on_missing: str = "error"):
        self.spark = spark
        self.root = root
        self.on_missing = on_missing

    @cached_property
    def txs(self) -> DataFrame:
        return read_table(self.spark, self.root, "btc_txs")

    @cached_property
    def blocks(self) -> DataFrame:
        return read_table(self.spark, self.root, "btc_blocks")

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.root, "btc_price_feed")

    @cached_property
    def rates(self) -> DataFrame:
        return prices.daily_prices(self.feed)

    @cached_property
    def prepared(self) -> DataFrame:
        return bitcoin.prepare_transactions(self.txs, self.blocks, self.rates, self.on_missing)

    @cached_property
    def staged(self) -> DataFrame:
        """The prepared transactions, deduplicated and priced once for all
        tables derived from them."""
        return staged(bitcoin.number_transactions(self.prepared), "transactions")

    @cached_property
    def input_entries(self) -> DataFrame:
        """Inputs resolved once: the transaction table, the input rows and
        the graph all read these instead of repeating the spent-output join."""
        return bitcoin.input_entries(self.staged, store=True)

    @cached_property
    def transactions(self) -> DataFrame:
        return bitcoin.btc_transaction_rows(self.staged, entries=self.input_entries)

    @cached_property
    def input_rows(self) -> DataFrame:
        return bitcoin.btc_input_rows(self.staged, entries=self.input_entries)

    def chain_graph(self) -> tuple[DataFrame, DataFrame]:
        """Vertex and edge tables of the chain graph."""
        return graph.chain_graph(self.blocks, self.staged, self.transactions, self.input_entries)

    @cached_property
    def output_rows(self) -> DataFrame:
        return bitcoin.btc_output_rows(self.staged)

    @cached_property
    def clusters(self) -> DataFrame:
        spending = self.input_entries.select("tx_id", F.explode("addresses").alias("address"))
        return staged(clustering.cluster_addresses(spending, self.output_rows), "clusters")


class AddressInputs:
    """Unvalued address rows for jobs that need no block time or price."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def txs(self) -> DataFrame:
        txs = bitcoin.distinct_transactions(read_table(self.spark, self.root, "btc_txs"))
        return staged(bitcoin.number_transactions(txs), "transactions")

    @cached_property
    def input_rows(self) -> DataFrame:
        return bitcoin.input_address_rows(self.txs, store=True)

    @cached_property
    def output_rows(self) -> DataFrame:
        return bitcoin.output_address_rows(self.txs)

    @cached_property
    def clusters(self) -> DataFrame:
        return staged(clustering.cluster_addresses(self.input_rows, self.output_rows), "clusters")
