"""Daily BTC/USD closes from overlapping price fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import epoch_to_date

# The first day the price series covers; earlier days are valued at 0.
FIRST_PRICED_DAY = "2010-07-18"


def price_fetch_rows(feed: DataFrame) -> DataFrame:
    """One row per fetch and day: ``fetch_id, fetched_at, rate_date, usd_rate``."""
    return feed.select(
        "fetch_id", "fetched_at", F.explode("bpi").alias("day", "usd_rate")
    ).select(
        "fetch_id",
        "fetched_at",
        F.to_date("day", "yyyy-MM-dd").alias("rate_date"),
        F.col("usd_rate").cast("decimal(12,4)").alias("usd_rate"),
    )


def daily_prices(feed: DataFrame) -> DataFrame:
    """One close per day: the value of the latest fetch holding the day.

    Ties on ``fetched_at`` go to the larger ``fetch_id``; repeated fetches
    agree with themselves, so they need no separate pass.
    """
    rows = price_fetch_rows(feed)
    return rows.groupBy("rate_date").agg(
        F.max_by("usd_rate", F.struct("fetched_at", "fetch_id")).alias("usd_rate")
    )


def refresh_rates(existing: DataFrame, fetched_feed: DataFrame) -> DataFrame:
    """Bring a saved ``(rate_date, usd_rate)`` series up to date.

    Days in the new responses take the new close; other days keep theirs.
    """
    fresh = daily_prices(fetched_feed).withColumnRenamed("usd_rate", "new_rate")
    old = existing.select("rate_date", F.col("usd_rate").alias("old_rate"))
    return fresh.join(old, "rate_date", "full").select(
        "rate_date",
        F.coalesce("new_rate", "old_rate").cast("decimal(12,4)").alias("usd_rate"),
    )


def attach_rate(
    df: DataFrame, rates: DataFrame, time_col: str, on_missing: str = "error"
) -> DataFrame:
    """Add ``usd_rate``: the close of the UTC day of ``time_col``.

    Days before the series starts are valued at 0. A later day with no close
    fails the job, or gives NULL with ``on_missing='null'``.

    The rate table holds one row per calendar day, a few thousand rows for
    the whole history of the chain, so it is broadcast.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    day = epoch_to_date(time_col)
    r = rates.select(
        F.col("rate_date").alias("_rate_date"), F.col("usd_rate").alias("_close")
    )
    joined = df.withColumn("_day", day).join(
        F.broadcast(r), F.col("_day") == F.col("_rate_date"), "left"
    )
    missing = (
        F.raise_error(F.concat(F.lit("no BTC/USD close for "), F.col("_day").cast("string")))
        if on_missing == "error"
        else F.lit(None)
    )
    rate = (
        F.when(F.col("_day") < F.lit(FIRST_PRICED_DAY).cast("date"), F.lit(0).cast("decimal(12,4)"))
        .when(F.col("_close").isNull(), missing)
        .otherwise(F.col("_close"))
        .cast("decimal(12,4)")
    )
    return joined.withColumn("usd_rate", rate).drop("_day", "_rate_date", "_close")
