"""Readers for raw export files: JSON lines, CSV and saved API responses.

Every reader declares its schema; CSV columns bind by position after the
header line, and quoted fields may hold commas, doubled quotes and newlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions.json_text import is_one_json_value
from chainlens.sources import schemas


#: How the exporters write CSV: a header line, quotes doubled within quoted fields, which may hold line breaks.
CSV_EXPORT = {"header": "true", "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema; a line that isn't one strictly written JSON object fails the read."""
    strict = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
    row = F.element_at(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(schema), strict), 1)
    bad = F.raise_error(F.concat(F.lit("not one JSON object: "), F.left("value", F.lit(200))))
    checked = F.when(is_one_json_value("value") & F.ltrim("value").startswith("{"), row).otherwise(bad)
    return spark.read.text(path).select(checked.alias("row")).select("row.*")


def read_btc_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Raw Bitcoin blocks from JSON lines."""
    return read_json_lines(spark, path, schemas.BTC_BLOCK)


def read_btc_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw Bitcoin transactions with nested inputs and outputs from JSON lines."""
    return read_json_lines(spark, path, schemas.BTC_TRANSACTION)


def read_price_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved ``{"bpi": {day: close}}`` responses as price-feed rows.

    The fetch time is the file's modification time and the fetch id a hash
    of its path, so later files revise earlier ones.
    """
    df = spark.read.schema(schemas.PRICE_RESPONSE).option("multiLine", True).json(path)
    return df.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("fetch_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        "bpi",
    )


def read_price_feed(spark: SparkSession, path: str) -> DataFrame:
    """Saved price responses, one to a line, each with its ``fetch_id`` and ``fetched_at``; file names and times don't matter."""
    return read_json_lines(spark, path, schemas.PRICE_FEED)


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV export whose columns bind by position after a header line."""
    return spark.read.schema(schema).options(**CSV_EXPORT).csv(path)


def read_eth_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The 19-column block export."""
    return read_csv_export(spark, path, schemas.ETH_BLOCK)


def read_eth_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, schemas.ETH_TRANSACTION)


def read_eth_token_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Token transfers; ``value`` stays exact text (it can pass 38 digits)."""
    return read_csv_export(spark, path, schemas.ETH_TOKEN_TRANSFER)


def read_eth_receipts(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, schemas.ETH_RECEIPT)


def read_eth_logs(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, schemas.ETH_LOG)


def read_eth_contracts(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_export(spark, path, schemas.ETH_CONTRACT)


def read_eth_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Token metadata; free-text names may hold quotes and newlines."""
    return read_csv_export(spark, path, schemas.ETH_TOKEN)


def read_abuse_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw abuse-report CSV files as ``line_id, file_id, line_no, line``."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")
    )
    return lines.select(
        F.xxhash64("file", F.monotonically_increasing_id()).alias("line_id"),
        F.xxhash64("file").cast("int").alias("file_id"),
        F.lit(None).cast("int").alias("line_no"),
        "line",
    )


def read_jdbc_range(
    spark: SparkSession, url: str, table: str, id_col: str, lo: int, hi: int, partitions: int, properties: dict | None = None
) -> DataFrame:
    """Rows of a database table with ``lo < id <= hi``, read in parallel id ranges.

    The bounds only split the range across tasks, so the filter is applied
    as well and is pushed to the database.
    """
    df = spark.read.jdbc(
        url, table, column=id_col, lowerBound=lo, upperBound=hi, numPartitions=partitions, properties=properties or {}
    )
    return df.filter((F.col(id_col) > F.lit(lo)) & (F.col(id_col) <= F.lit(hi)))
