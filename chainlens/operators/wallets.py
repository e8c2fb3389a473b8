"""Wallet tables: address totals, wallet summary, ledger, flow edges, links.

Inputs are the flattened ``btc_input_rows`` / ``btc_output_rows`` and the
``(address, cluster_id)`` mapping. Rows are summed per address or per
(transaction, wallet) *before* any join that fans out, so a hot address
contributes one pre-aggregated row per key instead of one per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions import USD, epoch_to_date, histogram_json
from chainlens.functions.columns import pack_hash, tx_key, unpack_hash


def _zero(kind: str) -> F.Column:
    return F.lit(0).cast(kind)


def _side_sums(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.groupBy("address").agg(
        F.sum("tx_value").alias(f"{prefix}_satoshi"),
        F.sum("usd_value").cast(USD).alias(f"{prefix}_usd"),
    )


def address_spent(clusters: DataFrame, input_rows: DataFrame) -> DataFrame:
    """``address, total_spent_satoshi, total_spent_usd``; 0 for no inputs."""
    s = _side_sums(input_rows, "spent")
    return clusters.select("address").join(s, "address", "left").select(
        "address",
        F.coalesce("spent_satoshi", _zero("long")).alias("total_spent_satoshi"),
        F.coalesce("spent_usd", _zero(USD)).alias("total_spent_usd"),
    )


def address_received(clusters: DataFrame, output_rows: DataFrame) -> DataFrame:
    """``address, total_received_satoshi, total_received_usd``; 0 for no outputs."""
    r = _side_sums(output_rows, "received")
    return clusters.select("address").join(r, "address", "left").select(
        "address",
        F.coalesce("received_satoshi", _zero("long")).alias("total_received_satoshi"),
        F.coalesce("received_usd", _zero(USD)).alias("total_received_usd"),
    )


def address_totals(clusters: DataFrame, input_rows: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Per address: its wallet and what it spent and received, in satoshi and USD."""
    s = _side_sums(input_rows, "spent")
    r = _side_sums(output_rows, "received")
    return (
        clusters.join(s, "address", "left")
        .join(r, "address", "left")
        .select(
            "cluster_id",
            "address",
            F.coalesce("spent_satoshi", _zero("long")).alias("total_spent_satoshi"),
            F.coalesce("spent_usd", _zero(USD)).alias("total_spent_usd"),
            F.coalesce("received_satoshi", _zero("long")).alias("total_received_satoshi"),
            F.coalesce("received_usd", _zero(USD)).alias("total_received_usd"),
        )
    )


def address_tx_pairs(input_rows: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Distinct ``(address, tx_hash)`` over both sides."""
    return (
        input_rows.select("address", "tx_hash")
        .unionByName(output_rows.select("address", "tx_hash"))
        .distinct()
    )


def wallet_tx_sides(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per (transaction, wallet) on one side: satoshi, USD and row count.

    Rows meet their wallet first and are then summed, so they are shuffled once for each. A hot address is
    split by adaptive skew-join handling. Sums stay with their transaction's others, so a join of the sides moves none of them.
    Transactions go by ``tx_id`` where ``rows`` have it, else by ``tx_hash``.
    """
    tx = tx_key(rows)
    return (
        rows.select(tx, "address", "block_number", "timestamp", "tx_value", "usd_value")
        .join(clusters, "address")
        .repartition(tx)
        .groupBy(tx, "cluster_id", "block_number", "timestamp")
        .agg(
            F.sum("tx_value").alias("satoshi"),
            F.sum("usd_value").cast(USD).alias("usd"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def wallet_tx_senders(input_rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """What :func:`wallet_tx_sides` gives for inputs, when ``clusters`` were made from these inputs.

    All inputs of a transaction then have one wallet, so they are summed first and any one address leads to it.
    """
    tx = tx_key(input_rows)
    sums = (
        input_rows.filter(F.col("address").isNotNull())
        .groupBy(tx, "block_number", "timestamp")
        .agg(
            F.min("address").alias("address"),
            F.sum("tx_value").alias("satoshi"),
            F.sum("usd_value").cast(USD).alias("usd"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return sums.join(clusters, "address").select(tx, "cluster_id", "block_number", "timestamp", "satoshi", "usd", "n_rows")


def name_transactions(rows: DataFrame, txs: DataFrame) -> DataFrame:
    """``rows`` with the ``tx_hash`` that ``txs`` have for their ``tx_id``, as first column."""
    names = txs.select("tx_id", pack_hash("hash").alias("_hash"))
    return rows.join(names, "tx_id").select(unpack_hash("_hash").alias("tx_hash"), *(c for c in rows.columns if c != "tx_id"))


def wallet_sizes(clusters: DataFrame) -> DataFrame:
    """``cluster_id, num_address``."""
    return clusters.groupBy("cluster_id").agg(F.count("address").cast("int").alias("num_address"))


def wallet_tx_count(sending: DataFrame, receiving: DataFrame) -> DataFrame:
    """``cluster_id, num_tx``: distinct transactions on either side."""
    tx = tx_key(sending)
    return (
        sending.select("cluster_id", tx)
        .unionByName(receiving.select("cluster_id", tx))
        .distinct()
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).cast("int").alias("num_tx"))
    )


def _histogram(labels: DataFrame, column: str) -> DataFrame:
    """``cluster_id, <column>``: counts of comma pieces of the wallet's labels.

    Non-NULL values are joined with commas and split again, so one empty
    value alone gives no histogram, while two give ``{"":2}``. Entries are
    ordered by count, highest first, then by piece.
    """
    vals = labels.filter(F.col("cluster_id").isNotNull() & F.col(column).isNotNull()).select(
        "cluster_id", F.col(column).alias("v")
    )
    lone_empty = (
        vals.groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("mx"))
        .filter((F.col("n") == 1) & (F.col("mx") == ""))
        .select("cluster_id")
    )
    counts = (
        vals.select("cluster_id", F.explode(F.split("v", ",", -1)).alias("piece"))
        .groupBy("cluster_id", "piece")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    entries = counts.groupBy("cluster_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "piece"))).alias("e")
    )
    as_json = histogram_json(
        F.transform("e", lambda x: F.struct(x["piece"].alias("key"), (-x["neg"]).alias("value")))
    )
    return entries.join(lone_empty, "cluster_id", "left_anti").select(
        "cluster_id", as_json.alias(column)
    )


def wallet_label_histogram(labels_with_cluster: DataFrame) -> DataFrame:
    """``cluster_id, label``: the wallet's label pieces as ordered JSON counts."""
    return _histogram(labels_with_cluster, "label")


def wallet_category_histogram(labels_with_cluster: DataFrame) -> DataFrame:
    """``cluster_id, category``: the wallet's category pieces as ordered JSON counts."""
    return _histogram(labels_with_cluster, "category")


def wallet_summary(
    clusters: DataFrame,
    sending: DataFrame,
    receiving: DataFrame,
    labels_with_cluster: DataFrame | None = None,
) -> DataFrame:
    """One row per wallet: size, transactions, totals, balances, histograms, risk -1.

    ``sending`` and ``receiving`` come from :func:`wallet_tx_sides`.
    """
    spent = sending.groupBy("cluster_id").agg(
        F.sum("satoshi").alias("s_sat"), F.sum("usd").cast(USD).alias("s_usd")
    )
    recv = receiving.groupBy("cluster_id").agg(
        F.sum("satoshi").alias("r_sat"), F.sum("usd").cast(USD).alias("r_usd")
    )
    w = (
        wallet_sizes(clusters)
        .join(wallet_tx_count(sending, receiving), "cluster_id", "left")
        .join(spent, "cluster_id", "left")
        .join(recv, "cluster_id", "left")
    )
    if labels_with_cluster is not None:
        w = w.join(wallet_label_histogram(labels_with_cluster), "cluster_id", "left").join(
            wallet_category_histogram(labels_with_cluster), "cluster_id", "left"
        )
    else:
        w = w.withColumn("label", F.lit(None).cast("string")).withColumn(
            "category", F.lit(None).cast("string")
        )
    total_spent = F.coalesce("s_sat", _zero("long"))
    total_received = F.coalesce("r_sat", _zero("long"))
    spent_usd = F.coalesce("s_usd", _zero(USD))
    received_usd = F.coalesce("r_usd", _zero(USD))
    return w.select(
        "cluster_id",
        "num_address",
        F.coalesce("num_tx", F.lit(0)).cast("int").alias("num_tx"),
        total_spent.alias("total_spent"),
        spent_usd.alias("total_spent_usd"),
        total_received.alias("total_received"),
        received_usd.alias("total_received_usd"),
        F.lit(-1.0).alias("risk_score"),
        "label",
        "category",
        (total_received - total_spent).alias("btc_balance"),
        (received_usd - spent_usd).cast(USD).alias("usd_balance"),
    )


def wallet_ledger(sending: DataFrame, receiving: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each transaction a wallet sent from or received in, with the whole
    transaction's amounts (not the wallet's share).

    Sides that go by ``tx_id`` need it in ``transactions`` too.
    """
    tx = tx_key(sending)
    keys = sending.select("cluster_id", tx, F.lit("Sending").alias("tx_type")).unionByName(
        receiving.select("cluster_id", tx, F.lit("Receiving").alias("tx_type"))
    )
    t = transactions.select(
        F.col("hash").alias("tx_hash"),
        *(c for c in transactions.columns if c == tx),
        "block_number",
        "input_value",
        "output_value",
        "is_coinbase",
        "input_count",
        "output_count",
        "input_usd_value",
        "output_usd_value",
        "timestamp",
    )
    return keys.join(t, tx).select(
        "cluster_id",
        "tx_hash",
        "tx_type",
        "block_number",
        "input_value",
        "output_value",
        "is_coinbase",
        "input_count",
        "output_count",
        "input_usd_value",
        "output_usd_value",
        "timestamp",
    )


def wallet_flow_edges(sending: DataFrame, receiving: DataFrame, fanout: bool = False) -> DataFrame:
    """One edge per transaction, sending wallet and receiving wallet.

    ``out_*`` are the sender's input sums in the transaction and repeat on
    each of its edges; ``in_*`` are the receiver's output sums. Change gives
    a self-edge and a coinbase gives none. With ``fanout=True`` each side is
    multiplied by the other side's row count, as summing after an
    input-by-output join would. After clustering a transaction has one
    sending wallet, so the join is one-to-many, never inputs times outputs.
    Edges name their transaction as the sides do; see :func:`name_transactions`.
    """
    tx = tx_key(sending)
    s = sending.select(
        tx,
        F.col("cluster_id").alias("wallet_out"),
        F.col("satoshi").alias("out_satoshi"),
        F.col("usd").alias("out_usd"),
        F.col("n_rows").alias("s_rows"),
    )
    r = receiving.select(
        tx,
        F.col("cluster_id").alias("wallet_in"),
        F.col("satoshi").alias("in_satoshi"),
        F.col("usd").alias("in_usd"),
        F.col("n_rows").alias("r_rows"),
        "block_number",
        "timestamp",
    )
    j = s.join(r, tx)
    if fanout:
        out_sat = F.col("out_satoshi") * F.col("r_rows")
        out_usd = F.col("out_usd") * F.col("r_rows").cast("decimal(7,0)")
        in_sat = F.col("in_satoshi") * F.col("s_rows")
        in_usd = F.col("in_usd") * F.col("s_rows").cast("decimal(7,0)")
    else:
        out_sat, out_usd, in_sat, in_usd = (
            F.col("out_satoshi"),
            F.col("out_usd"),
            F.col("in_satoshi"),
            F.col("in_usd"),
        )
    return j.select(
        tx,
        "wallet_out",
        "wallet_in",
        out_sat.cast("long").alias("out_satoshi"),
        out_usd.cast(USD).alias("out_usd"),
        in_sat.cast("long").alias("in_satoshi"),
        in_usd.cast(USD).alias("in_usd"),
        F.col("block_number").cast("int").alias("block_number"),
        "timestamp",
    )


def wallet_links(flows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per unordered pair of distinct wallets: edges and amounts (as received)
    each way, and both wallet sizes."""
    e = flows.filter(F.col("wallet_out") != F.col("wallet_in"))
    first = F.least("wallet_out", "wallet_in")
    forward = F.col("wallet_out") == F.col("first_cluster")
    pairs = (
        e.select(
            first.alias("first_cluster"),
            F.greatest("wallet_out", "wallet_in").alias("second_cluster"),
            "wallet_out",
            "in_satoshi",
            "in_usd",
        )
        .groupBy("first_cluster", "second_cluster")
        .agg(
            F.count_if(forward).cast("int").alias("num_txes_to_second"),
            F.count_if(~forward).cast("int").alias("num_txes_from_second"),
            F.sum(F.when(forward, F.col("in_satoshi")).otherwise(_zero("long"))).alias("total_satoshi_to_second"),
            F.sum(F.when(forward, F.col("in_usd")).otherwise(_zero(USD))).cast(USD).alias("total_usd_to_second"),
            F.sum(F.when(~forward, F.col("in_satoshi")).otherwise(_zero("long"))).alias("total_satoshi_from_second"),
            F.sum(F.when(~forward, F.col("in_usd")).otherwise(_zero(USD))).cast(USD).alias("total_usd_from_second"),
        )
    )
    s1 = sizes.select(F.col("cluster_id").alias("first_cluster"), F.col("num_address").alias("first_cluster_size"))
    s2 = sizes.select(F.col("cluster_id").alias("second_cluster"), F.col("num_address").alias("second_cluster_size"))
    return pairs.join(s1, "first_cluster", "left").join(s2, "second_cluster", "left").select(
        "first_cluster",
        "second_cluster",
        "num_txes_to_second",
        "num_txes_from_second",
        "total_satoshi_to_second",
        "total_usd_to_second",
        "total_satoshi_from_second",
        "total_usd_from_second",
        F.col("first_cluster_size").cast("int"),
        F.col("second_cluster_size").cast("int"),
    )


def balance(wallets: DataFrame) -> DataFrame:
    """Recompute ``btc_balance`` and ``usd_balance`` from the wallet totals."""
    return wallets.withColumns(
        {
            "btc_balance": F.col("total_received") - F.col("total_spent"),
            "usd_balance": (F.col("total_received_usd") - F.col("total_spent_usd")).cast(USD),
        }
    )


def wallet_daily_flows(sending: DataFrame, receiving: DataFrame) -> DataFrame:
    """Per wallet and UTC day of the block: transactions, satoshi and USD sent
    and received, and the day's net satoshi.

    Both sides are first summed per (wallet, day, transaction), so a
    transaction in which the wallet both spends and takes change counts once;
    the second sum per (wallet, day) then counts transactions without a
    distinct aggregate. Both steps aggregate partially before the shuffle,
    so a hot exchange wallet sends one partial row per task and key.
    """
    zero_sat, zero_usd = _zero("long"), _zero(USD)
    tx = tx_key(sending)
    sides = sending.select(
        "cluster_id", tx, "timestamp",
        F.col("satoshi").alias("sent_satoshi"), F.col("usd").alias("sent_usd"),
        zero_sat.alias("received_satoshi"), zero_usd.alias("received_usd"),
    ).unionByName(
        receiving.select(
            "cluster_id", tx, "timestamp",
            zero_sat.alias("sent_satoshi"), zero_usd.alias("sent_usd"),
            F.col("satoshi").alias("received_satoshi"), F.col("usd").alias("received_usd"),
        )
    )
    amounts = ["sent_satoshi", "sent_usd", "received_satoshi", "received_usd"]
    per_tx = sides.groupBy("cluster_id", epoch_to_date("timestamp").alias("day"), tx).agg(
        *[F.sum(c).alias(c) for c in amounts]
    )
    daily = per_tx.groupBy("cluster_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("num_tx"), *[F.sum(c).alias(c) for c in amounts]
    )
    return daily.select(
        "cluster_id",
        "day",
        "num_tx",
        F.col("sent_satoshi").cast("long").alias("sent_satoshi"),
        F.col("sent_usd").cast(USD).alias("sent_usd"),
        F.col("received_satoshi").cast("long").alias("received_satoshi"),
        F.col("received_usd").cast(USD).alias("received_usd"),
        (F.col("received_satoshi") - F.col("sent_satoshi")).cast("long").alias("net_satoshi"),
    )


def top_balances(summary: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` wallets holding the most satoshi, ranked from 1; ties go to
    the smaller wallet id.

    The order-and-limit runs as a per-task top-k merged once, so only ``k``
    rows per task ever move; the ranking window then sees the ``k`` kept rows.
    """
    order = [F.desc("btc_balance"), F.asc("cluster_id")]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cluster_id",
        "num_address",
        "num_tx",
        "total_received",
        "total_spent",
        "btc_balance",
        "usd_balance",
    )


def wallet_exposure(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """Per wallet and category of the wallets it dealt with: amounts each way, transactions and counterparties.

    A counterparty of several categories counts in full under each. Only transfers with a labelled wallet are kept; the
    distinct transactions and counterparties are each counted in two steps, so a hot wallet is no task of its own.
    """
    kinds = labels.filter((F.col("category") != "") & F.col("cluster_id").isNotNull())
    kinds = kinds.select(F.col("cluster_id").alias("other"), "category").distinct()
    no_satoshi, no_usd = _zero("long"), _zero(USD)
    satoshi, usd = F.col("in_satoshi"), F.col("in_usd")
    side = lambda wallet, other, received: F.struct(
        F.col(wallet).alias("cluster_id"),
        F.col(other).alias("other"),
        (satoshi if received else no_satoshi).alias("received_satoshi"),
        (usd if received else no_usd).alias("received_usd"),
        (no_satoshi if received else satoshi).alias("sent_satoshi"),
        (no_usd if received else usd).alias("sent_usd"),
    )
    moved = flows.filter(F.col("wallet_out") != F.col("wallet_in"))
    tx = tx_key(flows)
    sides = moved.select(tx, F.inline(F.array(side("wallet_in", "wallet_out", True), side("wallet_out", "wallet_in", False))))
    met = sides.join(kinds, "other")
    amounts = ("received_satoshi", "received_usd", "sent_satoshi", "sent_usd")
    wallet = ("cluster_id", "category")
    by_tx = met.groupBy(*wallet, tx).agg(*(F.sum(c).alias(c) for c in amounts))
    totals = by_tx.groupBy(*wallet).agg(*(F.sum(c).alias(c) for c in amounts), F.count(tx).alias("transactions"))
    others = met.select(*wallet, "other").distinct().groupBy(*wallet).agg(F.count("*").alias("counterparties"))
    return totals.join(others, list(wallet)).select(
        *wallet,
        "received_satoshi",
        F.col("received_usd").cast(USD).alias("received_usd"),
        "sent_satoshi",
        F.col("sent_usd").cast(USD).alias("sent_usd"),
        "transactions",
        "counterparties",
    )
