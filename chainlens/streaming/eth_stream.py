"""Incremental Ethereum ingest: one checkpointed file stream per export table.

Every micro-batch lands its raw rows, then publishes rows of confirmed
blocks (at least ``depth`` below the largest landed block number): the
transactions, their receipts and logs, the created contracts and the token
transfers decoded from new logs. Each table is appended once per key; a
block confirmed only in a later batch is written then.

A micro-batch does work only in its block window: the blocks that the new
tip confirms, plus the block range of rows that arrived in this batch for
blocks confirmed earlier. A receipt, its logs and the contract it creates
carry their transaction's block, so no row outside the window can change
state, and every read of landed or published rows is filtered to it. The
filters reach the Parquet scans, so a long backfill does not re-read its
whole history on every batch. The tip itself is kept as one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import ethereum
from chainlens.sources import schemas
from chainlens.streaming.landing import batch_paths, read_arrivals, read_batches, write_batch

CONFIRMATIONS = 6

SOURCES = {
    "eth_transactions": schemas.ETH_TRANSACTION,
    "eth_receipts": schemas.ETH_RECEIPT,
    "eth_logs": schemas.ETH_LOG,
    "eth_contracts": schemas.ETH_CONTRACT,
}


class EthereumStream:
    """Landed raw rows and published tables under ``out``."""

    def __init__(self, spark: SparkSession, out: str, depth: int = CONFIRMATIONS):
        self.spark = spark
        self.out = out.rstrip("/")
        self.depth = depth

    def landed(self, name: str, window: F.Column | None = None) -> DataFrame:
        df = read_batches(self.spark, f"{self.out}/landed/{name}", SOURCES[name])
        return df if window is None else df.filter(window)

    def table_path(self, name: str) -> str:
        return f"{self.out}/tables/{name}"

    def read_table(self, name: str, exclude: set[str] | None = None) -> DataFrame | None:
        paths = [p for t, p in batch_paths(self.spark, self.table_path(name)).items() if not exclude or t not in exclude]
        return self.spark.read.parquet(*paths) if paths else None

    def on_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        tag = f"{name}-{batch_id:012d}"
        landed = f"{self.out}/landed/{name}"
        write_batch(self.spark, df.select(*[c.split(" ")[0] for c in SOURCES[name].split(", ")]), landed, tag)
        arrived = self.spark.read.parquet(batch_paths(self.spark, landed)[tag])
        self.publish(tag, arrived, is_tip_source=name == "eth_transactions")

    def _tip(self, tag: str, arrived: DataFrame, is_tip_source: bool) -> tuple[int | None, int | None]:
        """The tip before this batch and after it; the latter is stored once."""
        state = read_batches(self.spark, f"{self.out}/state", "tip long", exclude={tag})
        before = state.agg(F.max("tip")).first()[0]
        after = before
        if is_tip_source:
            top = arrived.agg(F.max("block_number")).first()[0]
            if top is not None and (after is None or top > after):
                after = top
        if after is not None:
            write_batch(self.spark, self.spark.createDataFrame([(after,)], "tip long"), f"{self.out}/state", tag)
        return before, after

    def _window(self, tag: str, arrived: DataFrame, is_tip_source: bool) -> F.Column | None:
        """Blocks whose rows can be published by this batch, or None for none."""
        before, tip = self._tip(tag, arrived, is_tip_source)
        if tip is None:
            return None
        cut = tip - self.depth
        b = F.col("block_number")
        newly = b <= F.lit(cut) if before is None else (b > F.lit(before - self.depth)) & (b <= F.lit(cut))
        lo, hi = arrived.filter(b <= F.lit(cut)).agg(F.min("block_number"), F.max("block_number")).first()
        return newly if lo is None else newly | b.between(F.lit(lo), F.lit(hi))

    def _new(self, df: DataFrame, name: str, keys: list[str], tag: str, window: F.Column) -> DataFrame:
        old = self.read_table(name, exclude={tag})
        return df if old is None else df.join(old.filter(window).select(*keys).distinct(), keys, "left_anti")

    def publish(self, tag: str, arrived: DataFrame, is_tip_source: bool) -> None:
        window = self._window(tag, arrived, is_tip_source)
        if window is None:
            return
        confirmed = ethereum.eth_transactions(self.landed("eth_transactions", window))
        new_txs = self._new(confirmed, "eth_transaction", ["hash"], tag, window)
        write_batch(self.spark, new_txs, self.table_path("eth_transaction"), tag)

        receipts = ethereum.batch_receipts(self.landed("eth_receipts", window), confirmed)
        new_receipts = self._new(receipts, "eth_receipt", ["transaction_hash"], tag, window)
        write_batch(self.spark, new_receipts, self.table_path("eth_receipt"), tag)

        logs = ethereum.batch_logs(self.landed("eth_logs", window), confirmed)
        new_logs = self._new(logs.drop("topic_list"), "eth_log", ["block_hash", "log_index"], tag, window)
        write_batch(self.spark, new_logs, self.table_path("eth_log"), tag)
        done_logs = self.spark.read.parquet(batch_paths(self.spark, self.table_path("eth_log"))[tag])
        write_batch(self.spark, ethereum.eth_token_transfers(done_logs), self.table_path("eth_token_transfer"), tag)

        contracts = ethereum.created_contract_rows(receipts, self.landed("eth_contracts", window))
        new_contracts = self._new(contracts, "eth_contract", ["address"], tag, window)
        write_batch(self.spark, new_contracts, self.table_path("eth_contract"), tag)


def ingest_eth_stream(
    spark: SparkSession, sources: dict[str, str], out: str, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> EthereumStream:
    """Run one ``availableNow`` stream per export table in ``sources``
    (table name to folder), contracts and logs after the transactions."""
    s = EthereumStream(spark, out)
    for name in ("eth_transactions", "eth_receipts", "eth_logs", "eth_contracts"):
        if name not in sources:
            continue
        stream = read_arrivals(spark, SOURCES[name], sources[name], fmt, max_files_per_trigger)
        q = (
            stream.writeStream.foreachBatch(lambda df, bid, n=name: s.on_batch(n, df, bid))
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return s
