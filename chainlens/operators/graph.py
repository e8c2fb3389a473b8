"""The chain graph and the wallet graph as vertex and edge tables.

Vertices are ``(id, kind, ...)`` with ids ``<collection>/<key>``; edges are
``(src, dst, label, ...)``. Edges have no key: parallel edges are real
(an address paid twice by one transaction) and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import vertex_id
from chainlens.operators import bitcoin

EDGE_LABELS = ("precedes", "type_succeeds", "included_in", "includes", "inputs_to", "outputs_to")


def block_vertices(blocks: DataFrame) -> DataFrame:
    """One vertex per block, keyed by height."""
    b = bitcoin.btc_block_rows(blocks)
    return b.select(
        vertex_id("block", "height").alias("id"),
        F.lit("block").alias("kind"),
        F.col("height").cast("string").alias("key"),
        "hash",
        "tx_count",
        "block_time",
    )


def block_chain_edges(blocks: DataFrame) -> DataFrame:
    """For each height n > 1: ``precedes`` from n-1 to n and ``type_succeeds``
    back. The earlier block need not be present."""
    b = bitcoin.btc_block_rows(blocks).filter(F.col("height") > 1)
    prev = F.col("height") - 1
    pair = F.array(
        F.struct(vertex_id("block", prev).alias("src"), vertex_id("block", "height").alias("dst"), F.lit("precedes").alias("label")),
        F.struct(vertex_id("block", "height").alias("src"), vertex_id("block", prev).alias("dst"), F.lit("type_succeeds").alias("label")),
    )
    return b.select(F.inline(pair))


def transaction_vertices(prepared: DataFrame, transactions: DataFrame | None = None) -> DataFrame:
    """One vertex per transaction with height, position, fee, time, values and
    the coinbase flag, from the transaction table when it is given."""
    t = bitcoin.btc_transaction_rows(prepared) if transactions is None else transactions
    return t.select(
        vertex_id("transaction", "hash").alias("id"),
        F.lit("transaction").alias("kind"),
        F.col("hash").alias("key"),
        "block_number",
        "index",
        "fee",
        "timestamp",
        "input_value",
        "output_value",
        "is_coinbase",
    )


def block_transaction_edges(txs: DataFrame) -> DataFrame:
    """``included_in`` from each transaction to its block and ``includes`` back."""
    tx = vertex_id("transaction", "hash")
    blk = vertex_id("block", "block_number")
    pair = F.array(
        F.struct(tx.alias("src"), blk.alias("dst"), F.lit("included_in").alias("label")),
        F.struct(blk.alias("src"), tx.alias("dst"), F.lit("includes").alias("label")),
    )
    return bitcoin.distinct_transactions(txs).select(F.inline(pair))


def address_entries(txs: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Every address entry of distinct ``txs`` with its place in chain order:
    ``tx_hash, block_number, tx_index, side (0 output, 1 input), position,
    address, type, required_signatures``. Inputs come from ``entries``
    (:func:`bitcoin.input_entries`) when given, else are resolved here."""
    t = txs.withColumn("tx_index", F.col("index"))
    resolved = bitcoin.resolved_input_entries(t, "block_number", "tx_index") if entries is None else entries
    ins = resolved.select(
        "tx_hash", "block_number", "tx_index", F.lit(1).alias("side"), F.col("index").alias("position"),
        F.explode("addresses").alias("address"), "type", "required_signatures",
    )
    outs = bitcoin.output_entries(t, "block_number", "tx_index").select(
        "tx_hash", "block_number", "tx_index", F.lit(0).alias("side"), F.col("index").alias("position"),
        F.explode("addresses").alias("address"), "type", "required_signatures",
    )
    return outs.unionByName(ins)


def addresses_seen(txs: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """``id, address, type, seen`` per address: its script type at its first appearance, and where that is:
    block, transaction position, outputs before inputs, entry position."""
    e = address_entries(txs, entries)
    place = F.struct("block_number", "tx_index", "side", "position", "tx_hash")
    first = F.min(F.struct(place.alias("seen"), "type")).alias("first")
    return e.groupBy("address").agg(first).select(vertex_id("address", "address").alias("id"), "address", "first.type", "first.seen")


def address_vertices(txs: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """One vertex per address with the script type of its first appearance."""
    return addresses_seen(txs, entries).drop("seen")


def address_transaction_edges(txs: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """``inputs_to`` from each input address to its transaction and
    ``outputs_to`` from each transaction to its output addresses."""
    e = address_entries(txs, entries)
    addr = vertex_id("address", "address")
    tx = vertex_id("transaction", "tx_hash")
    return e.select(
        F.when(F.col("side") == 1, addr).otherwise(tx).alias("src"),
        F.when(F.col("side") == 1, tx).otherwise(addr).alias("dst"),
        F.when(F.col("side") == 1, F.lit("inputs_to")).otherwise(F.lit("outputs_to")).alias("label"),
        "required_signatures",
    )


def chain_graph(
    blocks: DataFrame, prepared: DataFrame, transactions: DataFrame | None = None, entries: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Block, transaction and address vertices and the six kinds of edges.

    A job that already has the transaction table and the resolved input
    entries passes them, so inputs are not resolved again for the graph.
    """
    addr_v = address_vertices(prepared, entries).select(
        "id", F.lit("address").alias("kind"), F.col("address").alias("key"), "type"
    )
    vertices = (
        block_vertices(blocks)
        .unionByName(transaction_vertices(prepared, transactions), allowMissingColumns=True)
        .unionByName(addr_v, allowMissingColumns=True)
    )
    edges = (
        block_chain_edges(blocks)
        .unionByName(block_transaction_edges(prepared))
        .withColumn("required_signatures", F.lit(None).cast("int"))
        .unionByName(address_transaction_edges(prepared, entries))
    )
    return vertices, edges


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``element, kind, rows``: vertices per kind and edges per label."""
    v = vertices.groupBy("kind").agg(F.count(F.lit(1)).alias("rows")).select(F.lit("vertex").alias("element"), "kind", "rows")
    e = edges.groupBy(F.col("label").alias("kind")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("edge").alias("element"), "kind", "rows"
    )
    return v.unionByName(e)


def wallet_vertices(wallets: DataFrame) -> DataFrame:
    """One vertex per wallet."""
    return wallets.select(vertex_id("wallet", "cluster_id").alias("id"), F.lit("wallet").alias("kind"), F.col("cluster_id").alias("key"))


def wallet_edges(flows: DataFrame) -> DataFrame:
    """Flow edges with wallet vertex ids on both ends."""
    return flows.select(
        vertex_id("wallet", "wallet_out").alias("src"),
        vertex_id("wallet", "wallet_in").alias("dst"),
        F.lit("flows_to").alias("label"),
        *flows.columns,
    )
