"""Risk scores for addresses and wallets from abuse reports and page ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.csv import second_csv_field
from chainlens.operators.labels import darkweb_pages

# Header lines of the abuse-report files carry this text in the address column.
HEADER_ADDRESS = "address"


def read_abuse_reports(lines: DataFrame) -> DataFrame:
    """``line_id, address`` from raw CSV lines: the second field of each record.

    Records with fewer than two fields and header lines are skipped; quoted
    commas do not split a field.
    """
    addr = second_csv_field("line")
    return lines.select("line_id", addr.alias("address")).filter(
        F.col("address").isNotNull() & (F.col("address") != F.lit(HEADER_ADDRESS))
    )


def abuse_score(reports: DataFrame) -> DataFrame:
    """Per reported address: ``reports`` and ``score = 1 / (1 + 1/reports)``."""
    n = reports.groupBy("address").agg(F.count(F.lit(1)).alias("reports"))
    return n.select(
        "address", "reports", (F.lit(1.0) / (F.lit(1.0) + F.lit(1.0) / F.col("reports"))).alias("score")
    )


def page_safety_rows(docs: DataFrame, all_addresses: bool = False, is_safe: bool = True) -> DataFrame:
    """``doc_id, address, score`` for darkweb pages rated ``is_safe``.

    By default only a page's first listed address counts.
    """
    info = "d.data.info"
    pages = darkweb_pages(docs).filter(F.col(f"{info}.domain_info.safety.is_safe") == F.lit(is_safe))
    score = F.col(f"{info}.domain_info.safety.score")
    if all_addresses:
        rows = pages.select("doc_id", F.explode(f"{info}.cryptocurrency.btc.address").alias("address"), score.alias("score"))
    else:
        rows = pages.select(
            "doc_id", F.get(F.col(f"{info}.cryptocurrency.btc"), 0)["address"].alias("address"), score.alias("score")
        )
    return rows.filter(F.col("address").isNotNull() & F.col("score").isNotNull())


def safety_score(page_rows: DataFrame) -> DataFrame:
    """Per address: ``pages`` and the mean page ``score``.

    The mean is taken over exact decimal sums, so it does not depend on the
    order in which partial sums meet.
    """
    return page_rows.groupBy("address").agg(
        F.count(F.lit(1)).alias("pages"),
        F.avg(F.col("score").cast("decimal(38,18)")).cast("double").alias("score"),
    )


def address_risk(abuse: DataFrame, safety: DataFrame) -> DataFrame:
    """Per address in either table: the mean of both scores, or the one present."""
    a = abuse.select("address", F.col("score").alias("abuse"))
    s = safety.select("address", F.col("score").alias("safety"))
    return a.join(s, "address", "full").select(
        "address", F.coalesce((F.col("abuse") + F.col("safety")) / F.lit(2.0), "abuse", "safety").alias("score")
    )


def wallet_risk(scores: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per wallet with a scored address: the highest score and the smallest
    address holding it. Scored addresses on no wallet are dropped.

    A grouped minimum of ``(-score, address)`` picks the row with partial
    aggregation, so a huge wallet is reduced on the map side.
    """
    j = scores.join(clusters.select("address", "cluster_id"), "address")
    best = j.groupBy("cluster_id").agg(F.min(F.struct((-F.col("score")).alias("neg"), "address")).alias("b"))
    return best.select("cluster_id", F.col("b.address").alias("address"), (-F.col("b.neg")).alias("score"))


def apply_wallet_risk(wallets: DataFrame, risk: DataFrame) -> DataFrame:
    """Set ``risk_score`` of scored wallets; the others keep theirs."""
    r = risk.select("cluster_id", F.col("score").alias("_score"))
    cols = [F.coalesce("_score", "risk_score").alias("risk_score") if c == "risk_score" else F.col(c) for c in wallets.columns]
    return wallets.join(r, "cluster_id", "left").select(*cols)
