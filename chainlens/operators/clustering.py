"""Wallet clustering by the multi-input heuristic.

All input addresses of one transaction are taken to share an owner. So transactions
that share an input address have one owner too, and the wallets are the connected components
of the transactions, each linked to the first one of each of its addresses (never all pairs).
New links are folded into known wallets by address. Components are found by randomised contraction (Bögeholz
et al., "In-database connected component analysis", ICDE 2020): every node is
replaced by one of its neighbours until no edge is left, then the replacements
are followed back. Each step works on what the one before it left, so all of
them together move a few times the edges, however long the chains are. A wallet's
id is its smallest address in code-point order, so it is stable and changes
only when a smaller address joins.

Replacements are found with a grouped ``min`` (partial aggregation, so a hub
address with millions of neighbours is pre-aggregated on the map side) and
stored before they are joined back, so both join sides are plain scans and a hot
key is split by adaptive execution's skew-join handling. Each step's edges
are written to the shared work folder, so lineage stays one step deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import pack_hash, tx_key
from chainlens.session import staged


def co_spend_links(input_rows: DataFrame) -> DataFrame:
    """Distinct ``(address, anchor)``: anchor is the smallest input address of
    a transaction the address spends in. A lone input links to itself.

    ``input_rows`` needs ``tx_hash, address``. Where it also has the ``anchor``, known from the nested transaction, rows stay where they
    are. For the others a window finds the minimum in one shuffle of the rows. A transaction's rows meet in
    one task, which can hold them on disk; they came from one row of the export.
    """
    rows = input_rows.filter(F.col("address").isNotNull())
    known = None
    if "anchor" in rows.columns:
        known = rows.filter(F.col("anchor").isNotNull()).select("address", "anchor")
        rows = rows.filter(F.col("anchor").isNull())
    anchor = F.min("address").over(Window.partitionBy("tx"))
    found = rows.select(pack_hash("tx_hash").alias("tx"), "address").select("address", anchor.alias("anchor"))
    # Repeats of an address in one transaction fall out in the final
    # distinct, whose partial aggregation drops them before its shuffle.
    return (found if known is None else known.unionByName(found)).distinct()


def _representatives(edges: DataFrame, step: int) -> DataFrame:
    """``(node, root)``: the first of each node and its neighbours, in an order of its own for each step.

    The first step goes by the nodes themselves, so that a star around its smallest node is done at once. The
    others go by a hash: of a chain in order, whose nodes would otherwise go one by one, half are left on average.
    """
    rank = F.lit(0).cast("long") if step == 0 else F.xxhash64(F.lit(step), "other")
    both = F.array(F.struct(F.col("hi").alias("node"), F.col("lo").alias("other")), F.struct(F.col("lo").alias("node"), F.col("hi").alias("other")))
    near = edges.select(F.inline(both)).groupBy("node").agg(F.min(F.struct(rank.alias("rank"), "other")).alias("near"))
    own = F.lit(0).cast("long") if step == 0 else F.xxhash64(F.lit(step), "node")
    first = F.least(F.col("near"), F.struct(own.alias("rank"), F.col("node").alias("other")))
    return near.select("node", first["other"].alias("root"))


def connected_components(edges: DataFrame, distinct_pairs: bool = False) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge list ``(a, b)``.

    ``root`` is the smallest node of the component. Isolated nodes are not
    in an edge list, so callers add them (their root is themselves). The largest node of a component never represents
    another, so the graph shrinks in every step and the steps end by themselves.
    With ``distinct_pairs`` the caller guarantees that no pair repeats and
    that ``a >= b`` in every row, so the first deduplication (a shuffle of
    every edge) is skipped.
    """
    e = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).filter(
        F.col("hi") != F.col("lo")
    )
    e = staged(e if distinct_pairs else e.distinct(), "edges")
    steps = [staged(_representatives(e, 0), "representatives")]
    while True:
        by = {c: steps[-1].select(F.col("node").alias(c), F.col("root").alias(f"new_{c}")) for c in ("hi", "lo")}
        e = e.join(by["hi"], "hi").join(by["lo"], "lo").filter(F.col("new_hi") != F.col("new_lo"))
        e = staged(e.select(F.greatest("new_hi", "new_lo").alias("hi"), F.least("new_hi", "new_lo").alias("lo")).distinct(), "edges")
        if e.isEmpty():
            break
        steps.append(staged(_representatives(e, len(steps)), "representatives"))

    found = steps.pop()
    if not steps:
        return found
    while steps:
        last = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = staged(steps.pop().join(last, "root", "left").select("node", F.coalesce("last", "root").alias("root")), "components")
    smallest = staged(found.groupBy("root").agg(F.min("node").alias("smallest")).filter(F.col("root") != F.col("smallest")), "smallest")
    return found.join(smallest, "root", "left").select("node", F.coalesce("smallest", "root").alias("root"))


def spending_clusters(input_rows: DataFrame) -> DataFrame:
    """``(address, cluster_id)`` for every input address.

    Transactions that share an input address have one owner, so the components are sought among transactions, whose
    numbers are short, and not among addresses: each is linked to the first one that each of its addresses spends in.
    """
    key = tx_key(input_rows)
    # Rows without a hash belong to one transaction, as the hash is what tells them apart.
    tx = F.coalesce(key, F.lit(-1).cast(input_rows.schema[key].dataType))
    spends = input_rows.filter(F.col("address").isNotNull()).select("address", tx.alias("tx"))
    first = staged(spends.groupBy("address").agg(F.min("tx").alias("first")), "first-spends")
    comps = connected_components(spends.join(first, "address").select(F.col("tx").alias("a"), F.col("first").alias("b")))
    owner = first.join(comps.withColumnRenamed("node", "first"), "first", "left").select("address", F.coalesce("root", "first").alias("owner"))
    smallest = owner.groupBy("owner").agg(F.min("address").alias("cluster_id"))
    return owner.join(smallest, "owner").select("address", "cluster_id")


def cluster_addresses(input_rows: DataFrame, output_rows: DataFrame) -> DataFrame:
    """``(address, cluster_id)`` for every address on the chain.

    ``input_rows`` and ``output_rows`` need an ``address``, the former also ``tx_id`` or ``tx_hash``.
    An address that only ever received is a wallet of its own.
    """
    received = output_rows.select("address").filter(F.col("address").isNotNull()).distinct()
    return received.join(spending_clusters(input_rows), "address", "full").select(
        "address", F.coalesce("cluster_id", "address").alias("cluster_id")
    )


def fold_clusters(previous: DataFrame, new_inputs: DataFrame, new_outputs: DataFrame) -> DataFrame:
    """Fold new transactions into saved ``(address, cluster_id)`` clusters.

    Each address already in a wallet is replaced by its wallet id, so the
    components run on the small graph of new links between wallets and new
    addresses; old wallets joined by a new transaction merge under their
    smallest id, which is the merged wallet's smallest address. Addresses of
    untouched wallets keep their id. Folding a batch twice changes nothing.
    """
    links = co_spend_links(new_inputs)
    rep_a = previous.select(F.col("address"), F.col("cluster_id").alias("ra"))
    rep_b = previous.select(F.col("address").alias("anchor"), F.col("cluster_id").alias("rb"))
    rep_edges = (
        links.join(rep_a, "address", "left")
        .join(rep_b, "anchor", "left")
        .select(
            F.coalesce("ra", "address").alias("a"), F.coalesce("rb", "anchor").alias("b")
        )
    )
    comps = connected_components(rep_edges)
    new_addrs = (
        new_inputs.select("address")
        .unionByName(new_outputs.select("address"))
        .filter(F.col("address").isNotNull())
        .distinct()
        .join(previous.select("address"), "address", "left_anti")
        .select("address", F.col("address").alias("cluster_id"))
    )
    base = previous.select("address", "cluster_id").unionByName(new_addrs)
    moved = comps.select(F.col("node").alias("cluster_id"), F.col("root"))
    return base.join(moved, "cluster_id", "left").select(
        "address", F.coalesce("root", "cluster_id").alias("cluster_id")
    )


def wallet_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each wallet of the clusters ``before`` in the clusters ``after``, which hold the same addresses and more.

    A wallet is named after one of its addresses, so that address alone leads to the new wallet.
    """
    old = before.groupBy(F.col("cluster_id").alias("old_cluster_id")).agg(F.count("*").alias("old_addresses"))
    heir = after.select(F.col("address").alias("old_cluster_id"), F.col("cluster_id").alias("new_cluster_id"))
    moved = staged(old.join(heir, "old_cluster_id"), "moved-wallets")
    merged = moved.groupBy("new_cluster_id").agg(F.count("*").alias("merged_wallets"))
    sizes = after.groupBy(F.col("cluster_id").alias("new_cluster_id")).agg(F.count("*").alias("new_addresses"))
    return moved.join(merged.join(sizes, "new_cluster_id"), "new_cluster_id").select(
        "old_cluster_id", "new_cluster_id", "old_addresses", "new_addresses", "merged_wallets"
    )
