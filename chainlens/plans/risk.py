"""Risk scoring queries and the whole risk job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import risk
from chainlens.plans.inputs import AddressInputs
from chainlens.plans.wallets import wallet_clustering_run
from chainlens.session import new_work_dir
from chainlens.sources import sinks
from chainlens.sources.tables import read_table


def abuse_report_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Reported addresses from raw abuse-report CSV lines."""
    return risk.read_abuse_reports(read_table(spark, root, "abuse_csv_lines"))


def abuse_score(spark: SparkSession, root: str) -> DataFrame:
    """Per reported address: report count and score n/(n+1)."""
    return risk.abuse_score(abuse_report_addresses(spark, root))


def safety_score(spark: SparkSession, root: str) -> DataFrame:
    """Per address: the mean score of safe pages listing it first."""
    return risk.safety_score(risk.page_safety_rows(read_table(spark, root, "label_docs")))


def address_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per address: the mean of abuse and page scores, or the one present."""
    return risk.address_risk(abuse_score(spark, root), safety_score(spark, root))


def wallet_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet: its riskiest scored address and that score."""
    return risk.wallet_risk(address_risk(spark, root), AddressInputs(spark, root).clusters)


def risk_scoring_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole risk job over a published wallet table.

    The clustering job publishes the wallet tables under ``out`` first (when
    nothing is published there yet); scoring then reads the stored wallet
    and address tables, sets the risk of scored wallets and publishes that
    one table as a new version, carrying the other tables over unchanged.
    """
    out = out or new_work_dir(spark, "wallets")
    if sinks.current_version(spark, out) is None:
        wallet_clustering_run(spark, root, out=out, version="1")
    tables = sinks.read_published(spark, out, ["btc_wallet", "btc_address_cluster"])
    clusters = tables["btc_address_cluster"].select("address", "cluster_id")
    scored = risk.apply_wallet_risk(tables["btc_wallet"], risk.wallet_risk(address_risk(spark, root), clusters))
    version = f"{sinks.current_version(spark, out)}-risk"
    return sinks.publish_tables(spark, {"btc_wallet": scored}, out, version)["btc_wallet"]
