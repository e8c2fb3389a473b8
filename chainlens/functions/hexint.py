"""Unsigned hex integers of up to 256 bits as exact decimals.

Values that fit ``decimal(38,0)`` are assembled inside the JVM from 60-bit
pieces (``conv`` handles 64 bits at most). Only longer values, which Spark
decimals cannot hold, go through a vectorised Arrow UDF that prints the
exact digits with Python integers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIECE = 15  # hex digits per piece: 60 bits, within conv's 64-bit range
_MAX_DIGITS = 3 * _PIECE


def hex_digits(c: Column | str) -> Column:
    """Lower-case hex digits without ``0x`` and leading zeros; '0' for zero."""
    col = F.col(c) if isinstance(c, str) else c
    h = F.ltrim(F.lower(F.regexp_replace(col, r"^0[xX]", "")), F.lit("0"))
    return F.when(col.isNull(), F.lit(None)).when(h == "", F.lit("0")).otherwise(h)


def hex_to_decimal(digits: Column) -> Column:
    """``decimal(38,0)`` of hex ``digits``, or NULL when the value needs more
    than 38 decimal digits or the text is not hex."""
    padded = F.lpad(digits, _MAX_DIGITS, "0")
    pieces = [
        F.conv(F.substring(padded, 1 + i * _PIECE, _PIECE), 16, 10).cast("decimal(38,0)") for i in range(3)
    ]
    shift = F.lit(2**60).cast("decimal(38,0)")
    value = F.try_add(F.try_multiply(F.try_add(F.try_multiply(pieces[0], shift), pieces[1]), shift), pieces[2])
    ok = digits.rlike("^[0-9a-f]+$") & (F.length(digits) <= _MAX_DIGITS)
    return F.when(ok, value.cast("decimal(38,0)"))


@F.pandas_udf(T.StringType())
def _big_hex_text(digits: pd.Series) -> pd.Series:
    return digits.map(lambda h: None if h is None else str(int(h, 16)))


def with_hex_value(df: DataFrame, hex_col: str, text_col: str, decimal_col: str) -> DataFrame:
    """Add the exact decimal text and the ``decimal(38,0)`` of a hex column.

    Rows whose value fits 38 digits never leave the JVM; the rest are split
    off by a filter below the Arrow UDF and appended back.
    """
    d = df.withColumn("_hex", hex_digits(hex_col)).withColumn(decimal_col, hex_to_decimal(F.col("_hex")))
    valid = F.col("_hex").rlike("^[0-9a-f]+$")
    small = d.filter(F.col(decimal_col).isNotNull() | ~valid | F.col("_hex").isNull()).withColumn(
        text_col, F.col(decimal_col).cast("string")
    )
    big = d.filter(F.col(decimal_col).isNull() & valid).withColumn(text_col, _big_hex_text(F.col("_hex")))
    return small.unionByName(big).drop("_hex")
