"""DeFi catalogue queries and the whole catalogue job.

The listing export holds two weekly listings: the earliest is the stored
provider table and the latest the staged one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import defi, eth_accounts
from chainlens.session import new_work_dir
from chainlens.sources import sinks
from chainlens.sources.tables import read_table

# The analyzer whose pending work list is reported.
DEFAULT_ANALYZER = "mythril"


def _listings(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    listing = read_table(spark, root, "defi_listing")
    first, last = listing.agg(F.min("listed_on"), F.max("listed_on")).first()
    existing = defi.defi_provider_rows(listing.filter(F.col("listed_on") == F.lit(first)))
    staged = defi.defi_provider_rows(listing.filter(F.col("listed_on") == F.lit(last)))
    return existing, staged


def defi_providers(spark: SparkSession, root: str) -> DataFrame:
    """Stored providers plus the staged providers with a new id."""
    existing, staged = _listings(spark, root)
    return defi.add_new_providers(existing, staged)


def _empty_protocols(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "gecko_id string, symbol string, name string, genesis_date date, category string, description string, contract string"
    )


def pending_coins(spark: SparkSession, root: str) -> DataFrame:
    """Provider gecko ids that have no Ethereum protocol row yet."""
    providers = defi_providers(spark, root)
    protocols = defi_ethereum_protocols(spark, root)
    return defi.pending_coins(providers, protocols)


def defi_ethereum_protocols(spark: SparkSession, root: str) -> DataFrame:
    """Ethereum protocols of the providers' coins."""
    providers = defi_providers(spark, root)
    pending = defi.pending_coins(providers, _empty_protocols(spark))
    return defi.defi_ethereum_protocols(read_table(spark, root, "coin_details"), pending)


def pending_scans(spark: SparkSession, root: str, source: str = DEFAULT_ANALYZER) -> DataFrame:
    """Protocol contracts with no valid report yet from ``source``."""
    return defi.pending_scans(defi_ethereum_protocols(spark, root), read_table(spark, root, "audit_reports"), source)


def record_scan_results(spark: SparkSession, root: str) -> DataFrame:
    """One valid report per protocol contract and analyzer."""
    return defi.record_scan_results(defi_ethereum_protocols(spark, root), read_table(spark, root, "audit_reports"))


def defi_catalogue_run(spark: SparkSession, root: str, out: str | None = None, version: str = "1") -> DataFrame:
    """Whole catalogue job: providers, protocols of pending coins and audit
    reports, each table appended only with new keys and published together
    under ``out``. Returns the protocol table."""
    out = out or new_work_dir(spark, "defi")
    existing, staged = _listings(spark, root)
    stored = sinks.read_published(spark, out) if sinks.current_version(spark, out) else {}
    providers = defi.add_new_providers(stored.get("eth_defi_data_provider", existing), staged)
    old_protocols = stored.get("eth_defi_protocol", _empty_protocols(spark))
    pending = defi.pending_coins(providers, old_protocols)
    new_protocols = defi.defi_ethereum_protocols(read_table(spark, root, "coin_details"), pending)
    protocols = old_protocols.unionByName(new_protocols)
    results = defi.record_scan_results(protocols, read_table(spark, root, "audit_reports"))
    if "eth_defi_scan_result" in stored:
        old = stored["eth_defi_scan_result"]
        results = old.unionByName(defi.append_new_results(old, results))
    tables = {"eth_defi_data_provider": providers, "eth_defi_protocol": protocols, "eth_defi_scan_result": results}
    return sinks.publish_tables(spark, tables, out, version)["eth_defi_protocol"]


def defi_protocol_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls, users, ether and events of each catalogued protocol."""
    tables = (read_table(spark, root, n) for n in ("eth_transactions", "eth_receipts", "eth_logs"))
    return eth_accounts.protocol_usage(defi_ethereum_protocols(spark, root), *tables)
