"""Wallet clustering queries and the whole clustering job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import bitcoin, clustering, graph, labels, ranges, tracing, wallets
from chainlens.plans.inputs import AddressInputs, BitcoinInputs
from chainlens.session import new_work_dir, staged
from chainlens.sources import sinks
from chainlens.sources.tables import read_table


def co_spend_links(spark: SparkSession, root: str) -> DataFrame:
    """Each input address linked to the smallest input address of its transactions."""
    return clustering.co_spend_links(AddressInputs(spark, root).input_rows)


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every address on the chain with its wallet id."""
    return AddressInputs(spark, root).clusters


def address_tx_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct address and transaction pairs over inputs and outputs."""
    a = AddressInputs(spark, root)
    return wallets.address_tx_pairs(a.input_rows, a.output_rows)


class WalletInputs(BitcoinInputs):
    """Bitcoin inputs plus the per-(transaction, wallet) sums of both sides.

    Rows name their transaction by ``tx_id``. Jobs that read a side more than once ask to ``store`` them.
    """

    def __init__(self, spark: SparkSession, root: str, store: bool = False):
        super().__init__(spark, root)
        self.store = store

    @cached_property
    def transactions(self) -> DataFrame:
        return bitcoin.btc_transaction_rows(self.staged, entries=self.input_entries, keep=("tx_id",))

    @cached_property
    def sending(self) -> DataFrame:
        rows = bitcoin.btc_input_rows(self.staged, entries=self.input_entries, keep=("tx_id",))
        sides = wallets.wallet_tx_senders(rows, self.clusters)
        return staged(sides, "sending") if self.store else sides

    @cached_property
    def receiving(self) -> DataFrame:
        sides = wallets.wallet_tx_sides(bitcoin.btc_output_rows(self.staged, keep=("tx_id",)), self.clusters)
        return staged(sides, "receiving") if self.store else sides

    def named(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the hashes of their transactions."""
        return wallets.name_transactions(rows, self.staged)

    def labels(self) -> DataFrame:
        if not hasattr(self, "_labels"):
            docs = read_table(self.spark, self.root, "label_docs")
            self._labels = staged(labels.labels_with_cluster(labels.all_labels(docs), self.clusters), "labels")
        return self._labels


def address_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per address: wallet, satoshi and USD spent and received."""
    w = BitcoinInputs(spark, root)
    return wallets.address_totals(w.clusters, w.input_rows, w.output_rows)


def wallet_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per wallet with totals, balances and label histograms."""
    w = WalletInputs(spark, root, store=True)
    return wallets.wallet_summary(w.clusters, w.sending, w.receiving, w.labels())


def wallet_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction each wallet sent from or received in."""
    w = WalletInputs(spark, root)
    return wallets.wallet_ledger(w.sending, w.receiving, w.transactions)


def wallet_flow_edges(spark: SparkSession, root: str) -> DataFrame:
    """Wallet-to-wallet flow edges, one per transaction, sender and receiver."""
    w = WalletInputs(spark, root)
    return w.named(wallets.wallet_flow_edges(w.sending, w.receiving))


def wallet_flow_edges_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Flow edges with each side multiplied by the other side's row count."""
    w = WalletInputs(spark, root)
    return w.named(wallets.wallet_flow_edges(w.sending, w.receiving, fanout=True))


def wallet_links(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of distinct wallets: transactions and amounts each way and sizes."""
    w = WalletInputs(spark, root)
    flows = wallets.wallet_flow_edges(w.sending, w.receiving)
    return wallets.wallet_links(flows, wallets.wallet_sizes(w.clusters))


def wallet_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet and UTC day: transactions and amounts sent and received."""
    w = WalletInputs(spark, root)
    return wallets.wallet_daily_flows(w.sending, w.receiving)


def wallet_top_balances(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` wallets with the largest bitcoin balance, ranked."""
    w = WalletInputs(spark, root, store=True)
    return wallets.top_balances(wallets.wallet_summary(w.clusters, w.sending, w.receiving), k)


def _wallet_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels with their wallets, for jobs that need no values."""
    docs = read_table(spark, root, "label_docs")
    return labels.labels_with_cluster(labels.all_labels(docs), AddressInputs(spark, root).clusters)


def wallet_label_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, counts of comma pieces of its addresses' labels as JSON."""
    return wallets.wallet_label_histogram(_wallet_labels(spark, root))


def wallet_category_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, counts of comma pieces of its addresses' categories as JSON."""
    return wallets.wallet_category_histogram(_wallet_labels(spark, root))


WALLET_TABLES = ("btc_address_cluster", "btc_wallet", "btc_wallet_transaction", "btc_wallet_edges", "btc_wallet_vertices", "btc_address_label")


def clustering_tables(w: WalletInputs) -> dict[str, DataFrame]:
    """The tables one clustering run publishes together."""
    labelled = w.labels()
    summary = wallets.wallet_summary(w.clusters, w.sending, w.receiving, labelled)
    flows = w.named(wallets.wallet_flow_edges(w.sending, w.receiving))
    return {
        "btc_address_cluster": wallets.address_totals(w.clusters, w.input_rows, w.output_rows),
        "btc_wallet": summary,
        "btc_wallet_transaction": wallets.wallet_ledger(w.sending, w.receiving, w.transactions),
        "btc_wallet_edges": graph.wallet_edges(flows),
        "btc_wallet_vertices": graph.wallet_vertices(summary),
        "btc_address_label": labelled,
    }


def wallet_clustering_run(spark: SparkSession, root: str, out: str | None = None, version: str = "1") -> DataFrame:
    """Whole clustering job: cluster, total, ledger, flow graph and labels,
    published under ``out`` as one version. Returns the wallet table."""
    out = out or new_work_dir(spark, "wallets")
    published = sinks.publish_tables(spark, clustering_tables(WalletInputs(spark, root, store=True)), out, version)
    return published["btc_wallet"]


def publish_wallet_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the wallet tables twice under one root and list what readers
    see after each switch: every table of the live version, with row counts."""
    out = new_work_dir(spark, "wallet-publish")
    w = WalletInputs(spark, root, store=True)
    # Both versions hold the same tables, which are worked out once.
    tables = {name: staged(table, name) for name, table in clustering_tables(w).items()}
    rows = []
    for version in ("1", "2"):
        live = sinks.publish_tables(spark, tables, out, version)
        for name, df in live.items():
            rows.append((version, name, df.count()))
    return spark.createDataFrame(rows, "version string, table_name string, row_count bigint")


def _halves(spark: SparkSession, root: str) -> list[tuple[DataFrame, DataFrame]]:
    """Input and output address rows of the chain up to its median height, and of the rest."""
    a = AddressInputs(spark, root)
    t = a.txs
    median = ranges.lower_median(t, "block_number")
    # Inputs are resolved once over the whole chain (one spent-output join)
    # and then split by height.
    entries = bitcoin.resolved_input_entries(t.withColumn("anchor", bitcoin.lowest_input_address()), "block_number", "anchor", "tx_id", store=True)
    older = F.col("block_number") <= F.lit(median)

    def rows(side):
        ins = entries.filter(side).select("tx_hash", "tx_id", "anchor", F.explode("addresses").alias("address"))
        return ins, bitcoin.output_address_rows(t.filter(side))

    return [rows(older), rows(~older)]


def update_clusters(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Cluster the chain up to the median height, save it as state version 0,
    fold the later transactions in as version 1 and return that state."""
    from chainlens.streaming.cluster_state import ClusterState

    (old_in, old_out), (new_in, new_out) = _halves(spark, root)
    store = ClusterState(spark, state or new_work_dir(spark, "cluster-state"))
    store.save(0, clustering.cluster_addresses(old_in, old_out))
    return store.fold(1, new_in, new_out)


def wallet_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the chain's later half did to the wallets of its earlier half: new id, growth and merges."""
    earlier, later = _halves(spark, root)
    before = staged(clustering.cluster_addresses(*earlier), "clusters")
    return clustering.wallet_changes(before, staged(clustering.fold_clusters(before, *later), "clusters"))


def trace_funds(spark: SparkSession, root: str, category: str = "ransomware") -> DataFrame:
    """Every wallet that money from wallets reported under ``category`` can have reached."""
    a = AddressInputs(spark, root)
    reported = labels.labels_bitcoinabuse(read_table(spark, root, "label_docs")).filter(F.col("category") == category)
    sources = a.clusters.join(reported.select("address").distinct(), "address").select("cluster_id").distinct()
    return tracing.reached_wallets(tracing.wallet_payments(a.txs, a.input_rows, a.output_rows, a.clusters), sources)


def wallet_exposure(spark: SparkSession, root: str) -> DataFrame:
    """What each wallet received from and sent to wallets of each label category."""
    w = WalletInputs(spark, root)
    return wallets.wallet_exposure(wallets.wallet_flow_edges(w.sending, w.receiving), w.labels())
