"""Row-level helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Parts that a group is ranked in. One part of a group that holds a third of
#: all rows then holds about a thousandth of them.
PARTS = 256


def text_key(text: str = "text") -> Column:
    """A 64-bit key of a text; with ``doc_id`` it tells apart rows that repeat an id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, text_key)`` is in ``rows``, all columns unchanged.

    With ``how="left_anti"`` it is the others.
    """
    named = rows.select("doc_id", "text_key").alias("named")
    left = docs.alias("docs")
    same = F.col("docs.doc_id").eqNullSafe(F.col("named.doc_id")) & (text_key("docs.text") == F.col("named.text_key"))
    # The rows named grow with the documents, so they are never broadcast; hashing them spares sorting the texts.
    return left.join(named.hint("shuffle_hash"), same, how)


def ranked(rows: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``into``.

    A group is cut into parts by a hash of ``order``; each part is numbered
    by itself and starts after the rows of the parts before it. So a group
    that holds a large share of all rows is spread over many tasks.
    ``rows`` is read twice and should be stored.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy(group, "_part")
        .agg(F.count("*").alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order)
    numbered = parts.withColumn("_at", F.row_number().over(within) - 1)
    return numbered.join(starts, [group, "_part"]).withColumn(into, F.col("_start") + F.col("_at")).drop(
        "_part", "_start", "_at"
    )


def map_rows(df: DataFrame, schema: str, each: Callable[[Iterator[pa.RecordBatch]], Iterable[list[tuple]]]) -> DataFrame:
    """Apply a Python function to Arrow batches of ``df``.

    ``each`` gets the iterator of batches and yields lists of rows in the order
    of ``schema``. Integers keep all their digits, also beside nulls.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in each(batches):
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, schema)
