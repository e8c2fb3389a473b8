"""Crawl seed queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import seeds
from chainlens.session import new_work_dir
from chainlens.sources import sinks
from chainlens.sources.tables import read_table


def top_domains(spark: SparkSession, root: str) -> DataFrame:
    """The 50,000 most crawled darkweb domains with counts and ranks."""
    return seeds.top_domains(read_table(spark, root, "label_docs"))


def crawl_seed_run(spark: SparkSession, root: str, out: str | None = None, version: str | None = None) -> DataFrame:
    """Whole seed job: the top domains as seed URLs.

    The list is published under ``out`` as a new version that replaces the
    previous one for every reader in one switch.
    """
    out = out or new_work_dir(spark, "seeds")
    urls = seeds.seed_urls(seeds.top_domains(read_table(spark, root, "label_docs")))
    live = sinks.current_version(spark, out)
    version = version or str(int(live) + 1 if live and live.isdigit() else 1)
    return sinks.publish_tables(spark, {"seed_urls": urls}, out, version)["seed_urls"]
