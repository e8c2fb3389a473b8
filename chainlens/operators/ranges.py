"""Bounds of incremental runs: high-water marks, range gaps, serial ids,
height-ordered output and exact order statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, col: str, key: str | None = None) -> DataFrame:
    """One row: ``max_<col>`` as ``max_block`` and the number of distinct ``key``."""
    aggs = [F.max(col).cast("long").alias("max_block")]
    if key:
        aggs.append(F.count_distinct(key).alias("rows"))
    return df.agg(*aggs)


def range_gaps(df: DataFrame, col: str, size: int = 1000) -> DataFrame:
    """Full ranges ``[size*b, size*b + size - 1]`` holding fewer distinct values
    than ``size``; the last range is exempt. Empty ranges appear with 0.

    The candidate ranges come from ``spark.range`` so empty ones are found
    without collecting any values.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("long").alias("v")).filter(F.col("v").isNotNull()).distinct()
    bounds = vals.agg(
        F.floor(F.min("v") / size).cast("long").alias("b0"),
        F.floor(F.max("v") / size).cast("long").alias("b1"),
    ).first()
    if bounds is None or bounds["b0"] is None:
        return spark.createDataFrame([], "range_start bigint, present bigint")
    b0, b1 = bounds["b0"], bounds["b1"]
    counts = vals.groupBy(F.floor(F.col("v") / size).cast("long").alias("b")).agg(
        F.count(F.lit(1)).alias("present")
    )
    return (
        spark.range(b0, b1)
        .withColumnRenamed("id", "b")
        .join(counts, "b", "left")
        .select(
            (F.col("b") * size).alias("range_start"),
            F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        )
        .filter(F.col("present") < size)
    )


def with_serial_id(
    df: DataFrame, order: list[str], start: int = 1, bucket_col: str | None = None, bucket_width: int = 10000
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the order of ``order``.

    Rows are grouped in buckets of ``bucket_width`` values of ``bucket_col``
    (default the first order column, which must be numeric). Each bucket is
    numbered by its own window and shifted by the row count of the buckets
    before it; only the small per-bucket count table is ordered globally.
    """
    bc = bucket_col or order[0]
    b = df.withColumn("_bucket", F.floor(F.col(bc) / bucket_width).cast("long"))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        b.withColumn("_rn", within)
        .join(offsets, "_bucket")
        .withColumn("id", (F.coalesce("_before", F.lit(0)) + F.col("_rn") - 1 + F.lit(start)).cast("long"))
        .drop("_bucket", "_rn", "_before")
    )


def sorted_by(df: DataFrame, col: str) -> DataFrame:
    """Range-partition and sort by ``col`` so files come out in key order."""
    return df.repartitionByRange(col).sortWithinPartitions(col)


def kth_smallest_distinct(df: DataFrame, col: str, k: int, rel_error: float = 1e-4, n: int | None = None):
    """The ``k``-th smallest distinct non-NULL value of ``col`` (1-based), exactly.

    An approximate quantile sketch brackets the answer; one count gives the
    rank of the bracket's lower end and only the values inside the bracket
    (about ``4 * rel_error`` of them) are ordered.
    """
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct()
    if n is None:
        n = vals.count()
    if n == 0 or k < 1 or k > n:
        return None
    q = k / n
    width = 2 * rel_error
    while True:
        lo_p, hi_p = max(0.0, q - width), min(1.0, q + width)
        lo_f, hi_f = vals.approxQuantile("v", [lo_p, hi_p], rel_error)
        lo, hi = math.floor(lo_f), math.ceil(hi_f)
        if lo_p == 0.0:
            lo = None
        if hi_p == 1.0:
            hi = None
        below = 0 if lo is None else vals.filter(F.col("v") < F.lit(lo)).count()
        window = vals
        if lo is not None:
            window = window.filter(F.col("v") >= F.lit(lo))
        if hi is not None:
            window = window.filter(F.col("v") <= F.lit(hi))
        pos = k - below
        if pos >= 1:
            row = window.orderBy("v").offset(pos - 1).limit(1).collect()
            if row:
                return row[0]["v"]
        width *= 4


def lower_median(df: DataFrame, col: str):
    """The lower middle of the distinct non-NULL values of ``col``."""
    n = df.select(col).filter(F.col(col).isNotNull()).distinct().count()
    if n == 0:
        return None
    return kth_smallest_distinct(df, col, (n + 1) // 2, n=n)
