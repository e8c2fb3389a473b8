"""Follow money through the chain: which coins are left, how old they are, and where money from known sources can have gone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions import epoch_to_date, satoshi_to_usd
from chainlens.functions.columns import tx_key
from chainlens.operators.bitcoin import distinct_blocks, output_entries
from chainlens.session import staged


def unspent_outputs(txs: DataFrame) -> DataFrame:
    """One row per output of distinct ``txs`` that no input among them spends, ``nulldata`` outputs aside.

    Spenders are brought to the transactions they spend from as one short list each, so outputs are flattened
    only once their transaction knows which of them are gone.
    """
    spends = txs.select(F.inline("inputs")).filter(F.col("spent_tx_hash").isNotNull())
    gone = spends.groupBy(F.col("spent_tx_hash").alias("hash")).agg(F.collect_set("spent_output_index").alias("gone"))
    left = txs.select("hash", "block_number", "is_coinbase", "outputs").join(gone, "hash", "left")
    outputs = left.select(F.col("hash").alias("tx_hash"), "block_number", "is_coinbase", "gone", F.inline("outputs"))
    spent = F.coalesce(F.array_contains("gone", F.col("index")), F.lit(False))
    return outputs.filter(~spent & ~F.col("type").eqNullSafe("nulldata")).select(
        "tx_hash",
        "index",
        "value",
        F.col("type").alias("address_type"),
        F.to_json("addresses").alias("addresses"),
        F.col("block_number").cast("int").alias("block_number"),
        "is_coinbase",
    )


#: Youngest age in days of each age band; a band ends where the next begins.
AGE_BANDS = (0, 1, 7, 30, 90, 365, 730)


def supply_by_age(blocks: DataFrame, prepared: DataFrame, bands: tuple[int, ...] = AGE_BANDS) -> DataFrame:
    """Coins left at the end of each UTC day by age: ``day, min_age, coins, satoshi, cost_usd``, one row per day and band.

    ``prepared`` are the priced transactions of :func:`bitcoin.prepare_transactions`. A coin lives from its block's day to the day before the first
    spend, and costs what it was worth on its own day. Coins are first summed by those two days, which leaves a table that grows with the
    length of the chain only. Each sum then enters a band and leaves it again, and running totals over the days give the supply.
    """
    day = epoch_to_date("block_time")
    spends = prepared.select(day.alias("spent"), F.inline("inputs")).filter("spent_tx_hash IS NOT NULL AND spent_output_index IS NOT NULL")
    first = spends.groupBy("spent_tx_hash", "spent_output_index").agg(F.min("spent").alias("spent"))
    gone = first.groupBy(F.col("spent_tx_hash").alias("hash")).agg(
        F.map_from_entries(F.collect_list(F.struct("spent_output_index", "spent"))).alias("gone")
    )
    coins = prepared.select("hash", day.alias("born"), "usd_rate", "outputs").join(gone, "hash", "left")
    coins = coins.select("born", "usd_rate", "gone", F.inline("outputs")).filter(~F.col("type").eqNullSafe("nulldata"))
    lives = coins.select("born", F.col("gone")[F.col("index")].alias("spent"), "value", satoshi_to_usd("value", "usd_rate").alias("usd"))
    sums = lives.groupBy("born", "spent").agg(F.count("*").alias("coins"), F.sum("value").alias("satoshi"), F.sum("usd").alias("cost_usd"))

    ends = (*bands[1:], None)
    band = F.explode(F.array(*(F.struct(F.lit(a).alias("min_age"), F.lit(b).cast("int").alias("end")) for a, b in zip(bands, ends))))
    stays = sums.select("*", band.alias("band")).select(
        "band.min_age", F.expr("date_add(born, band.min_age)").alias("enters"),
        F.least("spent", F.expr("date_add(born, band.end)")).alias("leaves"), "coins", "satoshi", "cost_usd",
    ).filter("leaves IS NULL OR enters < leaves")
    figures = ("coins", "satoshi", "cost_usd")
    moves = stays.select("min_age", F.col("enters").alias("day"), *figures).unionByName(
        stays.filter("leaves IS NOT NULL").select("min_age", F.col("leaves").alias("day"), *((-F.col(c)).alias(c) for c in figures))
    )
    moves = moves.groupBy("day", "min_age").agg(*(F.sum(c).alias(c) for c in figures))

    block_day = epoch_to_date("timestamp")
    span = distinct_blocks(blocks).agg(F.min(block_day).alias("a"), F.max(block_day).alias("b")).filter("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day")).select("day", F.explode(F.array(*map(F.lit, bands))).alias("min_age"))
    so_far = Window.partitionBy("min_age").orderBy("day")
    types = {"coins": "long", "satoshi": "long", "cost_usd": "decimal(30,12)"}
    totals = (F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c) for c, t in types.items())
    return days.join(moves, ["day", "min_age"], "left").select("day", "min_age", *totals)


def wallet_payments(txs: DataFrame, input_rows: DataFrame, output_rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """``(payer, payee, at)``: which wallet paid which other wallet, with the transaction's place in the chain.

    ``at`` orders transactions by block, position and hash. ``clusters`` are those of the inputs, so a transaction
    has one payer, and any one of its input addresses leads to it.
    """
    tx = tx_key(input_rows)
    spends = input_rows.groupBy(tx).agg(F.min("address").alias("address"))
    payer = spends.join(clusters, "address").select(tx, F.col("cluster_id").alias("payer"))
    payee = output_rows.join(clusters, "address").select(tx, F.col("cluster_id").alias("payee")).repartition(tx).distinct()
    place = txs.select(F.col("tx_id" if tx == "tx_id" else "hash").alias(tx), F.struct("block_number", "index", "hash").alias("at"))
    return payer.join(payee, tx).filter(F.col("payer") != F.col("payee")).join(place, tx).drop(tx)


def reached_wallets(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """Every wallet that money from ``sources (cluster_id)`` can have reached, and the payment that first brought it.

    Each round follows only the wallets reached, or reached earlier, in the round before: a payment passes money on if
    it comes after the payer was reached. A wallet's time only ever falls, so the rounds end by themselves, after as many as
    the longest trail has steps. Returns ``cluster_id, is_source, block_number, tx_hash``, the last two NULL for sources.
    """
    payments = staged(payments, "payments")
    never = F.lit(None).cast(payments.schema["at"].dataType)
    rounds = [staged(sources.select("cluster_id", never.alias("at")).distinct(), "reached")]
    while not rounds[-1].isEmpty():
        latest = rounds[-1].select(F.col("cluster_id").alias("payer"), F.col("at").alias("since"))
        passed = payments.join(latest, "payer").filter(F.col("since").isNull() | (F.col("at") > F.col("since")))
        found = passed.groupBy(F.col("payee").alias("cluster_id")).agg(F.min("at").alias("at"))
        known = _earliest(rounds).withColumnRenamed("at", "known")
        earlier = F.col("is_source").isNull() | (~F.col("is_source") & (F.col("at") < F.col("known")))
        rounds.append(staged(found.join(known, "cluster_id", "left").filter(earlier).select("cluster_id", "at"), "reached"))
    return _earliest(rounds).select(
        "cluster_id", "is_source", F.col("at.block_number").cast("int").alias("block_number"), F.col("at.hash").alias("tx_hash")
    )


def _earliest(rounds: list[DataFrame]) -> DataFrame:
    every = reduce(DataFrame.unionByName, rounds).groupBy("cluster_id")
    return every.agg(F.min("at").alias("at"), F.bool_or(F.col("at").isNull()).alias("is_source"))
