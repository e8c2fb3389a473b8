"""Incremental load of the Ethereum exports: blocks, and what hangs on each of them.

A block is loaded once ``depth`` blocks lie above it; until then it waits. A transaction is loaded after its block,
its receipt, logs and token transfers after the transaction, a contract after the receipt that created it, and a token after its contract.
Rows may arrive in any order.

Each step is a stream-stream join of parents and children. Its keyed state remembers only
keys and the file a row came in, never the row itself, and a batch looks up just the keys that it brings. Rows that are released are then
read from their files, so these must stay in place until their rows are loaded. What a batch releases is written before it is used, so
a batch that is run again loads the same rows into the same folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources import schemas
from chainlens.sources.readers import CSV_EXPORT
from chainlens.streaming.landing import committed_batch, deep_blocks, make_folder, write_batch

CONFIRMATIONS = 6


@dataclass(frozen=True)
class Export:
    """An exported table: its columns, the key that tells its rows apart, and the column that names their parent."""

    schema: str
    key: tuple[str, ...]
    parent: str | None = None


EXPORTS = {
    "eth_blocks": Export(schemas.ETH_BLOCK, ("hash",)),
    "eth_transactions": Export(schemas.ETH_TRANSACTION, ("hash",), "block_hash"),
    "eth_receipts": Export(schemas.ETH_RECEIPT, ("transaction_hash",), "transaction_hash"),
    "eth_logs": Export(schemas.ETH_LOG, ("block_hash", "log_index"), "transaction_hash"),
    "eth_token_transfers": Export(schemas.ETH_TOKEN_TRANSFER, ("transaction_hash", "log_index"), "transaction_hash"),
    "eth_contracts": Export(schemas.ETH_CONTRACT, ("address",), "address"),
    "eth_tokens": Export(schemas.ETH_TOKEN, ("address",), "address"),
}

#: Loaded table, the column its children name, which of its rows can have children, and the children.
STEPS = (
    ("eth_blocks", "hash", "true", ("eth_transactions",)),
    ("eth_transactions", "hash", "true", ("eth_receipts", "eth_logs", "eth_token_transfers")),
    ("eth_receipts", "contract_address", "contract_address is not null", ("eth_contracts",)),
    ("eth_contracts", "address", "is_erc20 or is_erc721", ("eth_tokens",)),
)


def _id(name: str) -> Column:
    return F.concat_ws(":", *(F.col(c).cast("string") for c in EXPORTS[name].key))


class EthereumTables:
    """The seven tables under ``out``, each with the exported columns and ``in_block``, the hash of the block a row belongs to.

    ``sources`` maps each export to a folder of arrival files: CSV for those named in ``csv``, Parquet for the others.
    """

    def __init__(self, spark: SparkSession, sources: dict[str, str], out: str, csv: frozenset[str] = frozenset(), depth: int = CONFIRMATIONS):
        self.spark, self.sources, self.out, self.csv, self.depth = spark, sources, out.rstrip("/"), csv, depth
        for name in EXPORTS:
            make_folder(spark, self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.out}/tables/{name}"

    def table(self, name: str) -> DataFrame:
        """The rows loaded so far."""
        return self.spark.read.schema(f"{EXPORTS[name].schema}, in_block STRING").option("recursiveFileLookup", True).parquet(self._path(name))

    def _reader(self, reader, name: str):
        reader = reader.schema(EXPORTS[name].schema)
        return reader.format("csv").options(**CSV_EXPORT) if name in self.csv else reader.format("parquet")

    def _arrivals(self, name: str, files: int) -> DataFrame:
        return self._reader(self.spark.readStream, name).option("maxFilesPerTrigger", files).load(self.sources[name])

    def _run(self, stream: DataFrame, name: str, each, checkpoint: str) -> None:
        query = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True)
        # Each partition opens and commits state stores of its own in every batch, however few rows they hold. So a new
        # stream gets no more of them than tasks can run at once; one that goes on keeps the number it began with.
        conf, key = self.spark.conf, "spark.sql.shuffle.partitions"
        given = conf.get(key)
        conf.set(key, str(min(int(given), self.spark.sparkContext.defaultParallelism)))
        try:
            running = query.start()
        finally:
            conf.set(key, given)
        running.awaitTermination()

    def _load_blocks(self, arrived: DataFrame, batch: int) -> None:
        """Store the blocks that are now deep enough; the others go along to the next batch."""
        deep = deep_blocks(self.spark, arrived, f"{self.out}/waiting/eth_blocks", batch, self.depth)
        write_batch(self.spark, deep.withColumn("in_block", F.col("hash")), self._path("eth_blocks"), f"{batch:012d}")

    def _load_released(self, names: tuple[str, ...], released: DataFrame, batch: int) -> None:
        """Read the released rows from their files and append them to their tables."""
        tag, keys = f"{batch:012d}", f"{self.out}/released/{names[0]}"
        write_batch(self.spark, released, keys, tag)
        keys = self.spark.read.schema(released.schema).parquet(committed_batch(self.spark, keys, tag))
        files = keys.groupBy("name").agg(F.collect_set("file").alias("files")).collect()
        for name, paths in files:
            rows = self._reader(self.spark.read, name).load([unquote(p) for p in paths])
            wanted = keys.filter(F.col("name") == name).select("id", "in_block")
            found = rows.withColumn("id", _id(name)).join(wanted, "id").dropDuplicates(["id", "in_block"]).drop("id")
            write_batch(self.spark, found, self._path(name), tag)

    def run(self, checkpoint: str, files_per_batch: int = 1) -> None:
        """Load what has arrived since the last run; ``checkpoint`` remembers how far that came."""
        blocks = self._arrivals("eth_blocks", files_per_batch).dropDuplicates(["hash"])
        self._run(blocks, "eth_blocks", self._load_blocks, checkpoint)
        for parent, key, able, names in STEPS:
            loaded = self.spark.readStream.schema(f"{EXPORTS[parent].schema}, in_block STRING").option("recursiveFileLookup", True)
            parents = loaded.parquet(self._path(parent)).filter(able).select(F.col(key).alias("parent"), "in_block")
            children = None
            for name in names:
                arrived = self._arrivals(name, files_per_batch).select(
                    F.lit(name).alias("name"), _id(name).alias("id"), F.col(EXPORTS[name].parent).alias("child_of"), F.col("_metadata.file_path").alias("file")
                )
                children = arrived if children is None else children.unionByName(arrived)
            # A row that is exported twice is released once.
            met = children.join(parents, F.col("child_of") == F.col("parent")).select("name", "id", "in_block", "file")
            released = met.dropDuplicates(["name", "id", "in_block"])
            self._run(released, names[0], lambda df, batch, n=names: self._load_released(n, df, batch), checkpoint)

    def block_report(self) -> DataFrame:
        """One row per loaded block: what the export says of it, and how many rows of each table hang on it."""
        counts = {
            "transactions": "eth_transactions", "receipts": "eth_receipts", "logs": "eth_logs",
            "token_transfers": "eth_token_transfers", "contracts": "eth_contracts", "tokens": "eth_tokens",
        }
        rows = None
        for column, name in counts.items():
            found = self.table(name).select("in_block", F.lit(column).alias("kind"))
            rows = found if rows is None else rows.unionByName(found)
        per_block = rows.groupBy(F.col("in_block").alias("hash")).agg(*(F.count_if(F.col("kind") == c).alias(c) for c in counts))
        blocks = self.table("eth_blocks").select("number", "hash", "transaction_count")
        return blocks.join(per_block, "hash", "left").na.fill(0, list(counts)).select("number", "hash", "transaction_count", *counts)
