"""Who created each Ethereum contract, directly and through contracts that create contracts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainlens.operators.ethereum import call_frames
from chainlens.session import staged

CREATIONS = "block_number long, transaction_index long, place long, transaction_hash string, contract string, creator string"


def contract_creations(traces: DataFrame) -> DataFrame:
    """One row per call frame that created a contract: neither it nor a frame around it failed.

    ``place`` counts the transaction's frames in the order in which they begin. Addresses are in lower case.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block, index, tx, trace in zip(*(c.to_pylist() for c in batch.columns)):
                failed = set()
                for place, (path, frame, _) in enumerate(call_frames(trace)):
                    # A frame's path is its caller's with one more position; the outermost frame has the empty one.
                    if frame.get("error") is not None or (path and path.rpartition(",")[0] in failed):
                        failed.add(path)
                    elif str(frame.get("type")).upper() in ("CREATE", "CREATE2") and frame.get("to"):
                        creator = frame.get("from")
                        rows.append((block, index, place, tx, frame["to"].lower(), creator and creator.lower()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(CREATIONS))
    once = traces.dropDuplicates(["transaction_hash"])
    return once.select("block_number", "transaction_index", "transaction_hash", "trace").mapInArrow(walk, CREATIONS)


def contract_origins(traces: DataFrame) -> DataFrame:
    """``contract, creator, origin, generations, block_number, transaction_hash``: each contract's first creation, and the account that began its line.

    A line goes back from creator to creator while each was itself created still earlier. Every round joins the
    lines found so far end to end, which doubles their length, so a line of n generations takes log2(n) rounds.
    """
    at = F.struct("block_number", "transaction_index", "place", "transaction_hash")
    first = contract_creations(traces).groupBy("contract").agg(F.min(F.struct(at.alias("at"), "creator")).alias("first"))
    made = staged(first.select("contract", "first.at", "first.creator"), "creations")
    earlier = made.select(F.col("contract").alias("creator"), F.col("at").alias("creator_at"))
    lines = made.join(earlier, "creator", "left").select(
        "contract", "creator", F.col("creator").alias("origin"), F.lit(1).alias("generations"),
        F.coalesce(F.col("creator_at") < F.col("at"), F.lit(False)).alias("goes_on"), "at.block_number", "at.transaction_hash",
    )
    lines = staged(lines, "lines")
    while not lines.filter("goes_on").isEmpty():
        before = lines.select(
            F.col("contract").alias("origin"), F.col("origin").alias("next"), F.col("generations").alias("more"), F.col("goes_on").alias("still")
        )
        longer = lines.filter("goes_on").join(before, "origin").select(
            "contract", "creator", F.col("next").alias("origin"), (F.col("generations") + F.col("more")).alias("generations"),
            F.col("still").alias("goes_on"), "block_number", "transaction_hash",
        )
        lines = staged(lines.filter("NOT goes_on").unionByName(longer), "lines")
    return lines.select("contract", "creator", "origin", "generations", "block_number", "transaction_hash")
