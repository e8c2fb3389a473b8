"""Watch the Bitcoin chain for addresses that are reported for abuse.

Transactions and report lines are streams of files, in any order: a report also finds what its address did before. Two
stream-stream joins do the work. The first gives an input without addresses the output it spends, once that arrives. The second
meets every input and output with the reported addresses. Spark's file sink stores each match exactly once, and a match is known by its place in
its transaction, so transactions that are exported again raise nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.risk import read_abuse_reports
from chainlens.sources.schemas import BTC_TRANSACTION
from chainlens.streaming.landing import read_arrivals

MATCHES = "tx_hash STRING, block_number INT, tx_type STRING, index INT, position INT, address STRING, satoshi BIGINT"


def _entries(txs: DataFrame, side: str) -> DataFrame:
    """One row per input or output of ``txs``."""
    return txs.select(F.col("hash").alias("tx_hash"), F.col("block_number").cast("int").alias("block_number"), F.inline(side))


def reported_activity(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Each place where an address of ``reports (line_id, line)`` stands among the inputs or outputs of ``txs``, both streams."""
    inputs, outputs = _entries(txs, "inputs"), _entries(txs, "outputs")
    spent = outputs.select(F.col("tx_hash").alias("from_tx"), F.col("index").alias("from_index"), F.col("addresses").alias("owners"), F.col("value").alias("paid"))
    same = (F.col("spent_tx_hash") == F.col("from_tx")) & (F.col("spent_output_index") == F.col("from_index"))
    place = ("tx_hash", "block_number", "index")
    filled = inputs.filter("addresses IS NULL").select(*place, "spent_tx_hash", "spent_output_index").join(spent, same)
    sides = (
        (outputs, "Receiving", "addresses", "value"),
        (inputs.filter("addresses IS NOT NULL"), "Sending", "addresses", "value"),
        (filled, "Sending", "owners", "paid"),
    )
    rows = None
    for entries, kind, addresses, value in sides:
        part = entries.select(*place, F.lit(kind).alias("tx_type"), F.col(value).alias("satoshi"), F.posexplode(addresses).alias("position", "address"))
        rows = part if rows is None else rows.unionByName(part)
    watched = read_abuse_reports(reports).select(F.col("address").alias("reported")).dropDuplicates(["reported"])
    found = rows.join(watched, F.col("address") == F.col("reported"))
    return found.select("tx_hash", "block_number", "tx_type", "index", "position", "address", "satoshi").dropDuplicates(
        ["tx_hash", "tx_type", "index", "position"]
    )


def watch_reported_addresses(
    spark: SparkSession, txs_src: str, reports_src: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the transaction and report files that arrived since the last run, and return all alerts so far (:func:`alerts`)."""
    read = lambda schema, src: read_arrivals(spark, schema, src, max_files_per_trigger=max_files_per_trigger)
    found = reported_activity(read(BTC_TRANSACTION, txs_src), read("line_id BIGINT, line STRING", reports_src))
    query = found.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.start(out).awaitTermination()
    return alerts(spark, out)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per transaction, reported address and side, with the satoshi that the address sent or received there."""
    matches = spark.read.schema(MATCHES).parquet(out)
    return matches.groupBy("tx_hash", "address", "tx_type").agg(F.sum("satoshi").alias("satoshi"), F.max("block_number").alias("block_number"))
