"""Exact sums of whole numbers that may pass 38 digits.

A number is split into pieces of 20 digits. The pieces are summed one by one, which Spark can spread
like any sum, and carried once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE, PIECES = 20, 4


def _base() -> Column:
    return F.lit("1" + "0" * PIECE).cast("decimal(21,0)")


def digit_pieces(text: str) -> Column:
    """The decimal digits in column ``text`` (up to 80, no sign) as an array of pieces, lowest first."""
    padded = F.lpad(F.col(text), PIECE * PIECES, "0")
    # 28 digits leave room for the sums of 10^8 numbers a piece before Spark widens them to 38.
    return F.array(*(F.substring(padded, 1 + (PIECES - 1 - i) * PIECE, PIECE).cast("decimal(28,0)") for i in range(PIECES)))


def sum_pieces(pieces: str, when: Column | None = None) -> Column:
    """Sum an array column of :func:`digit_pieces` piece by piece, over the rows where ``when`` holds."""
    each = [F.element_at(pieces, i + 1) for i in range(PIECES)]
    zero = F.lit(0).cast("decimal(38,0)")
    return F.array(*(F.coalesce(F.sum(p if when is None else F.when(when, p)), zero).cast("decimal(38,0)") for p in each))


def sum_text(pieces: Column) -> Column:
    """The decimal text of summed pieces, which may also be negative: no leading zeros, ``0`` for nothing."""
    start = F.struct(F.lit("").alias("digits"), F.lit(0).cast("decimal(38,0)").alias("carry"))

    def carry(state: Column, piece: Column) -> Column:
        total = (piece + state["carry"]).cast("decimal(38,0)")
        digit = F.pmod(total, _base()).cast("decimal(38,0)")
        # The rest is a whole multiple of the base, so its quotient needs no digits after the point.
        rest = ((total - digit).cast("decimal(38,0)") / _base()).cast("decimal(38,0)")
        return F.struct(F.concat(F.lpad(digit.cast("string"), PIECE, "0"), state["digits"]).alias("digits"), rest.alias("carry"))

    def text(p: Column) -> Column:
        done = F.aggregate(p, start, carry)
        whole = F.concat(done["carry"].cast("string"), done["digits"])
        return F.regexp_replace(whole, "^0+(?=[0-9])", "")

    carried = F.aggregate(pieces, start, carry)["carry"]
    negated = F.transform(pieces, lambda p: (-p).cast("decimal(38,0)"))
    return F.when(carried < 0, F.concat(F.lit("-"), text(negated))).otherwise(text(pieces))
