"""DeFi catalogue: data providers, their Ethereum protocols and audit reports.

Catalogue tables only grow: a stored provider, protocol or report never
changes. New rows are found with anti joins on the key, after NULL keys are
dropped, and repeated keys within one batch are reduced to one row by a
grouped minimum over an explicit order, so reruns are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import clean_categories, english_description, genesis_date
from chainlens.functions.json_text import is_one_json_value

PROVIDER_COLUMNS = [
    "id", "symbol", "name", "address", "url", "description", "chain", "gecko_id", "cmc_id", "twitter",
    "category", "chains",
]
PROTOCOL_COLUMNS = ["gecko_id", "symbol", "name", "genesis_date", "category", "description", "contract"]
SCAN_COLUMNS = ["contract", "source", "symbol", "name", "data"]

# The platform key whose value is a coin's Ethereum contract.
ETHEREUM = "ethereum"


def defi_provider_rows(listing: DataFrame) -> DataFrame:
    """One row per provider id of one listing; ``cmcId`` becomes ``cmc_id``.

    Rows without an id are dropped; a repeated id keeps the row with the
    smallest name, then the smallest description.
    """
    rows = listing.filter(F.col("id").isNotNull()).withColumnRenamed("cmcId", "cmc_id")
    rest = [c for c in PROVIDER_COLUMNS if c not in ("id", "name", "description")]
    best = rows.groupBy("id").agg(F.min(F.struct("name", "description", *rest)).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in PROVIDER_COLUMNS if c != "id"]).select(*PROVIDER_COLUMNS)


def add_new_providers(existing: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored providers plus staged ones whose id is new; stored rows never change."""
    new = staged.join(existing.select("id"), "id", "left_anti")
    return existing.select(*PROVIDER_COLUMNS).unionByName(new.select(*PROVIDER_COLUMNS))


def pending_coins(providers: DataFrame, protocols: DataFrame) -> DataFrame:
    """Non-NULL provider gecko ids (the empty one included) with no protocol row."""
    ids = providers.filter(F.col("gecko_id").isNotNull()).select("gecko_id").distinct()
    done = protocols.filter(F.col("gecko_id").isNotNull()).select("gecko_id")
    return ids.join(done, "gecko_id", "left_anti")


def defi_ethereum_protocols(coins: DataFrame, pending: DataFrame) -> DataFrame:
    """Protocols of pending coins that have an Ethereum platform.

    The contract is the platform's value, even when empty. Categories lose
    NULL elements and become JSON; the description is the English text or ''.
    """
    c = coins.join(pending.select(F.col("gecko_id").alias("id")), "id", "left_semi").filter(
        F.map_contains_key("platforms", F.lit(ETHEREUM))
    )
    return c.select(
        F.col("id").alias("gecko_id"),
        "symbol",
        "name",
        genesis_date("genesis_date").alias("genesis_date"),
        clean_categories("categories").alias("category"),
        english_description("description").alias("description"),
        F.element_at("platforms", F.lit(ETHEREUM)).alias("contract"),
    )


def _micros(c: str) -> F.Column:
    """Microseconds since the epoch of a timestamp with or without a zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST({c} AS TIMESTAMP_NTZ))")


def valid_reports(reports: DataFrame) -> DataFrame:
    """Reports whose ``data`` is one JSON value and nothing else."""
    return reports.filter(is_one_json_value("data"))


def pending_scans(protocols: DataFrame, reports: DataFrame, source: str) -> DataFrame:
    """Distinct ``(contract, symbol, name)`` of protocols whose contract has no
    valid report from analyzer ``source``; contracts compare exactly."""
    done = valid_reports(reports.filter(F.col("source") == F.lit(source))).select("contract").distinct()
    return protocols.join(done, "contract", "left_anti").select("contract", "symbol", "name").distinct()


def record_scan_results(protocols: DataFrame, reports: DataFrame) -> DataFrame:
    """One valid report per protocol contract and analyzer.

    The report with the latest ``scanned_at`` is kept (ties: smallest text);
    symbol and name are those of the protocol with the smallest gecko id
    holding the contract. Invalid JSON is rejected.
    """
    owners = protocols.filter(F.col("contract").isNotNull()).groupBy("contract").agg(
        F.min(F.struct("gecko_id", "symbol", "name")).alias("p")
    )
    best = (
        valid_reports(reports)
        .groupBy("contract", "source")
        .agg(F.min(F.struct((-_micros("scanned_at")).alias("t"), "data")).alias("r"))
    )
    return best.join(owners, "contract").select(
        "contract", "source", F.col("p.symbol").alias("symbol"), F.col("p.name").alias("name"), F.col("r.data").alias("data")
    )


def append_new_results(existing: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose ``(contract, source)`` is not stored yet."""
    return results.join(existing.select("contract", "source"), ["contract", "source"], "left_anti")
