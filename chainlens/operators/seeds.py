"""Crawl seed lists: the most frequently crawled domains as URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions import normalize_url
from chainlens.operators.labels import darkweb_pages

# How many domains a seed list holds.
SEED_LIMIT = 50000


def top_domains(docs: DataFrame, k: int = SEED_LIMIT) -> DataFrame:
    """The ``k`` domains with the most darkweb documents, ties by domain.

    The count is a grouped aggregation; only the ``k`` kept rows are ranked,
    so the one ordered window holds at most ``k`` rows.
    """
    counts = (
        darkweb_pages(docs)
        .select(F.col("d.data.info.domain").alias("domain"))
        .filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    top = counts.orderBy(F.desc("documents"), "domain").limit(k)
    return top.select(
        "domain",
        "documents",
        F.row_number().over(Window.orderBy(F.desc("documents"), "domain")).cast("int").alias("rank"),
    )


def seed_urls(top: DataFrame) -> DataFrame:
    """``domain, rank, url``: each kept domain as a seed URL, repeats kept."""
    return top.select("domain", "rank", normalize_url("domain").alias("url"))
