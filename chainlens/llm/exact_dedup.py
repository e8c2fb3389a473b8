"""Mark all but one of the rows that carry the same text.

Every row's text is reduced to a digest. The digests form runs, and the runs
are merged as a tree: in each round a group of runs meets, equal digests
become one row that keeps the surviving id and the number of copies, and
the merged run goes up to the next round. Copies therefore disappear early,
and even a text that makes up a third of all rows never gathers in one task.
Digests are verified by the text's length and by a second, independent hash.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import keep_rows, text_key
from chainlens.session import staged

#: Runs at the leaves of the tree, and how many of them meet in one merge.
RUNS, FAN_IN = 256, 16

_SAME_TEXT = ["digest", "n_bytes", "text_key"]


def _merged(runs: DataFrame, fan_in: int) -> DataFrame:
    """One round: ``fan_in`` runs become one, with one row for each text in it."""
    return (
        runs.withColumn("run", F.floor(F.col("run") / fan_in))
        .groupBy("run", *_SAME_TEXT)
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def exact_duplicates(docs: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``, with the copy that stays.

    ``keep_id`` is the largest ``doc_id`` among the rows with the same text,
    ``group_size`` their number, and ``kept`` marks the row that stays. A null
    text counts as empty. Where a row is repeated with its id, one of the
    repeats is kept. A null id stays only if no row with that text has an id.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("text_key"),
        ),
        "digests",
    )
    tree = rows.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
        *_SAME_TEXT,
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    while runs > 1:
        tree, runs = _merged(tree, fan_in), -(-runs // fan_in)
    groups = staged(tree.drop("run"), "digest-groups")
    # Rows that repeat their id and text are counted, then told apart by their number.
    copies = rows.groupBy("doc_id", *_SAME_TEXT).agg(F.count("*").cast("int").alias("n"))
    numbered = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    return numbered.join(groups, _SAME_TEXT).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged."""
    dropped = staged(exact_duplicates(docs).filter("not kept"), "copies")
    # A row repeated with its id can't be told from the one that stays.
    repeats = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    single = keep_rows(docs, dropped, "left_anti")
    repeated = dropped.filter(repeats)
    if repeated.isEmpty():
        return single
    # A null text equals an empty one.
    key = next(name for n in count() if (name := f"same_text_{n}") not in docs.columns)
    once = keep_rows(docs, repeated).withColumn(key, text_key()).dropDuplicates(["doc_id", key]).drop(key)
    return single.unionByName(once)
