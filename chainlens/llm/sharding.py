"""Deal documents to shards on a consistent-hash ring with bounded loads.

Each shard owns many points (virtual nodes) on a ring. A text's hash puts it
on the ring, and it belongs to the next point clockwise, so equal texts meet
in one shard and a new shard takes over only short arcs. A shard takes no more
than its bound; what would overflow it continues clockwise to the next shard
with room. The bounds add up to the number of rows and differ by at most one,
so shard sizes do too.

The ring has a fixed number of cells. Only the row count of each cell reaches
the driver, which settles how many rows of a cell go where; the rows
themselves are numbered within their cell and dealt by ranges of that number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import ranked, text_key
from chainlens.session import staged

CELLS = 4096
VIRTUAL_NODES = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[list[int]]:
    """For each cell all shards, in the order in which they follow clockwise."""
    points = sorted((zlib.crc32(f"{s}/{v}".encode()) % cells, s) for s in range(shards) for v in range(virtual_nodes))
    orders = []
    for cell in range(cells):
        start = bisect_left(points, (cell, 0))
        orders.append(list(dict.fromkeys(s for _, s in points[start:] + points[:start])))
    return orders


def deal(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first, end, shard, slot)``: rows ``first`` to ``end`` of a cell start at ``slot`` of ``shard``.

    Every cell first fills its own shard; then the overflow of the full shards
    continues clockwise.
    """
    orders, total = ring(shards, virtual_nodes), sum(counts.values())
    bound = [total // shards + (s < total % shards) for s in range(shards)]
    filled, dealt, plan = [0] * shards, dict.fromkeys(counts, 0), []
    for nearest in range(shards):
        for cell in sorted(counts):
            shard = orders[cell][nearest]
            n = min(counts[cell] - dealt[cell], bound[shard] - filled[shard])
            if n:
                plan.append((cell, dealt[cell], dealt[cell] + n, shard, filled[shard]))
                dealt[cell] += n
                filled[shard] += n
    return plan


def sharded(docs: DataFrame, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """One row per row of ``docs (doc_id, text)`` with its ``shard`` and its ``slot`` there.

    ``size`` is the text's bytes plus 1 and ``text_crc32`` its checksum; a null
    text counts as empty, and a null id is an id like any other. The law is
    ``rows``: shard sizes differ by one row at most. ``grown_shard`` is null
    because under this law a new shard also moves rows between old ones.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(text_key(), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "ring-rows",
    )
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}  # at most CELLS rows
    plan = docs.sparkSession.createDataFrame(
        deal(counts, shards, virtual_nodes), "to_cell int, first long, end long, shard int, start long"
    )
    numbered = ranked(rows, "cell", ["doc_id", "text_crc32", "size"], "at")
    # At most CELLS * shards ranges, so the plan is small enough for every task.
    place = (F.col("cell") == F.col("to_cell")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("end"))
    return numbered.join(F.broadcast(plan), place).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        (F.col("start") + F.col("at") - F.col("first")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
