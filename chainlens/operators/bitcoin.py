"""Bitcoin ingest: typed block, transaction, input and output tables.

A transaction row carries its inputs and outputs as nested arrays. The jobs
here deduplicate the export, give unresolved inputs the output they spend,
attach the block's time and that day's close, and flatten to one row per
input or output and address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import epoch_to_date, satoshi_to_usd
from chainlens.functions.columns import tx_key
from chainlens.operators.prices import attach_rate
from chainlens.session import staged

#: Words of 64 bits in the filter of spent transactions. It is broadcast, and holds at most this many rows of two longs.
FILTER_WORDS = 1 << 20


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash; the export repeats some rows identically."""
    return blocks.dropDuplicates(["hash"])


def btc_block_rows(blocks: DataFrame) -> DataFrame:
    """The block table: ``height, hash, block_time, tx_count``."""
    return distinct_blocks(blocks).select(
        F.col("number").cast("int").alias("height"),
        "hash",
        F.col("timestamp").alias("block_time"),
        F.col("transaction_count").alias("tx_count"),
    )


def confirmed_range(blocks: DataFrame, start: int, end: int, tip: int, depth: int = 6) -> DataFrame:
    """Block rows with ``start < height <= end`` that are ``depth`` below the tip."""
    rows = btc_block_rows(blocks)
    h = F.col("height")
    return rows.filter((h > F.lit(start)) & (h <= F.lit(min(end, tip - depth))))


def _filter_place(hashed: F.Column) -> tuple[F.Column, F.Column]:
    """The word and the bit in it that stand for a hash in a filter of ``FILTER_WORDS`` words."""
    place = F.pmod(hashed, F.lit(64 * FILTER_WORDS))
    return F.shiftright(place, 6), (place % 64).cast("int")


def _filter_of(keys: DataFrame, hashed: F.Column) -> DataFrame:
    """The words ``_word, _bits`` of a filter that has the bit of every row's hash set."""
    word, at = _filter_place(hashed)
    return keys.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at)).alias("_bits"))


def distinct_transactions(txs: DataFrame) -> DataFrame:
    """One row per transaction hash; repeated rows are identical copies.

    Most exports repeat few transactions, and nested rows are wide. So hashes are counted first, and only rows whose
    hash may be repeated, by a broadcast filter of fixed size, are shuffled to drop the copies.
    """
    repeated = txs.groupBy(F.xxhash64("hash").alias("_key")).agg(F.count("*").alias("n")).filter("n > 1")
    word, at = _filter_place(F.xxhash64("hash"))
    marked = txs.withColumn("_at", word).join(F.broadcast(_filter_of(repeated, F.col("_key"))), F.col("_at") == F.col("_word"), "left")
    again = F.coalesce(F.getbit("_bits", at) == 1, F.lit(False))
    once, more = marked.filter(~again).select(*txs.columns), marked.filter(again).select(*txs.columns)
    return once.unionByName(more.dropDuplicates(["hash"]))


def _unresolved(*_: DataFrame) -> F.Column:
    return F.col("input_value").isNull() & ~F.col("is_coinbase")


def number_transactions(txs: DataFrame) -> DataFrame:
    """Add ``tx_id``, a number that stands for the hash within one job; a missing hash has none.

    It takes a fraction of the hash's room in every shuffle. The numbers hold only once the result is stored.
    """
    return txs.withColumn("tx_id", F.when(F.col("hash").isNotNull(), F.monotonically_increasing_id()))


def _id_of(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == "tx_id"]


def output_entries(txs: DataFrame, *keep: str) -> DataFrame:
    """One row per output: ``tx_hash``, the ``keep`` columns and the output's fields."""
    return txs.select(F.col("hash").alias("tx_hash"), *keep, F.inline("outputs"))


def spent_transactions(txs: DataFrame, spending: DataFrame) -> DataFrame:
    """The rows of ``txs`` whose outputs the inputs ``spending`` may spend.

    Every ``spent_tx_hash`` sets one bit of a filter of fixed size, which is
    broadcast, so other transactions are left out before any shuffle. A few
    of them pass by chance; a join on the hash must follow.
    """
    bits = _filter_of(spending.filter(F.col("spent_tx_hash").isNotNull()), F.xxhash64("spent_tx_hash"))
    word, at = _filter_place(F.xxhash64("hash"))
    return txs.join(F.broadcast(bits), (word == F.col("_word")) & (F.getbit("_bits", at) == 1), "left_semi")


def resolved_input_entries(
    txs: DataFrame, *keep: str, spent_from: DataFrame | None = None, refill: bool = False, store: bool = False
) -> DataFrame:
    """One row per input, inputs without addresses filled from the output they spend.

    ``txs`` must be distinct by hash. An input whose addresses are NULL takes
    addresses, type, value and signatures from output ``spent_output_index`` of
    ``spent_tx_hash`` among ``spent_from`` (default ``txs``); they stay NULL when
    that output is absent. Inputs with addresses keep their own fields, unless
    ``refill`` asks for the spent output's in every unresolved transaction.
    Adds ``resolved``, false in transactions without an ``input_value``, so
    callers can compute their totals. With ``store`` the filled inputs are stored, for jobs that read the entries
    more than once; all others are flattened from ``txs`` each time, which moves nothing.
    """
    ins = txs.select(
        F.col("hash").alias("tx_hash"), *keep, (~_unresolved(txs)).alias("resolved"), F.inline("inputs")
    )
    fill = F.col("addresses").isNull() | (~F.col("resolved") & F.lit(refill))
    known = ins.filter(~fill)
    need = ins.filter(fill).select(
        "tx_hash", *keep, "resolved", "index", "spent_tx_hash", "spent_output_index"
    )
    spent = output_entries(spent_transactions(txs if spent_from is None else spent_from, need)).select(
        F.col("tx_hash").alias("spent_tx_hash"),
        F.col("index").alias("spent_output_index"),
        "addresses",
        "type",
        "value",
        "required_signatures",
    )
    filled = need.join(spent, ["spent_tx_hash", "spent_output_index"], "left")
    return known.unionByName(staged(filled, "filled-inputs") if store else filled)


def lowest_input_address() -> F.Column:
    """The smallest input address of a nested transaction, NULL when the export leaves out those of any input."""
    return F.array_min(F.flatten("inputs.addresses"))


def input_entries(prepared: DataFrame, spent_from: DataFrame | None = None, store: bool = False) -> DataFrame:
    """Resolved input entries of :func:`prepare_transactions` output with
    every column the tables derived from inputs need: ``block_number``,
    ``block_time``, ``usd_rate``, the transaction's position ``tx_index`` and its ``anchor`` for clustering.

    Filling unresolved inputs scans every transaction and shuffles the outputs
    they spend, so a job computes these entries once and passes them to the
    transaction table, the input rows and the graph.
    """
    t = prepared.withColumns({"tx_index": F.col("index"), "anchor": lowest_input_address()})
    keep = ["block_number", "block_time", "usd_rate", "tx_index", "anchor", *_id_of(t)]
    return resolved_input_entries(t, *keep, spent_from=t if spent_from is None else spent_from, store=store)


def derived_input_totals(entries: DataFrame, key: str = "tx_hash") -> DataFrame:
    """The ``key`` and ``derived_input_value`` of transactions without an input value:
    the sum of their inputs, or NULL when any spent output was missing."""
    return (
        entries.filter(~F.col("resolved"))
        .groupBy(key)
        .agg(
            F.when(F.count("value") == F.count(F.lit(1)), F.sum("value")).alias(
                "derived_input_value"
            )
        )
    )


def resolve_inputs(txs: DataFrame) -> DataFrame:
    """Inputs of unresolved transactions with the fields of the outputs they spend.

    One row per input of a transaction whose exported ``input_value`` is NULL,
    with the transaction's derived ``input_value`` and ``fee``. Addresses are
    JSON text so the row stays flat.
    """
    unresolved = distinct_transactions(txs.filter(_unresolved(txs)))
    entries = resolved_input_entries(unresolved, "output_value", spent_from=distinct_transactions(txs), refill=True)
    totals = derived_input_totals(entries)
    return entries.join(totals, "tx_hash", "left").select(
        "tx_hash",
        "index",
        "spent_tx_hash",
        "spent_output_index",
        F.to_json("addresses").alias("addresses"),
        "type",
        "value",
        "required_signatures",
        F.col("derived_input_value").alias("input_value"),
        (F.col("derived_input_value") - F.col("output_value")).alias("fee"),
    )


def attach_block_time(txs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``block_time`` from the block table by height; an unknown block fails.

    The block table is small next to the transactions; adaptive execution
    broadcasts it when its measured size allows and shuffles it otherwise.
    """
    b = (
        distinct_blocks(blocks)
        .groupBy("number")
        .agg(F.min_by("timestamp", "hash").alias("_block_time"))
        .withColumnRenamed("number", "_height")
    )
    joined = txs.join(b, txs["block_number"] == b["_height"], "left")
    unknown = F.raise_error(
        F.concat(F.lit("transaction in unknown block "), F.col("block_number").cast("string"))
    )
    return joined.withColumn(
        "block_time",
        F.when(F.col("_height").isNull(), unknown).otherwise(F.col("_block_time")).cast("long"),
    ).drop("_height", "_block_time")


def prepare_transactions(
    txs: DataFrame, blocks: DataFrame, rates: DataFrame, on_missing: str = "error"
) -> DataFrame:
    """Distinct transactions, still nested, with ``block_time`` and ``usd_rate``."""
    t = attach_block_time(distinct_transactions(txs), blocks)
    return attach_rate(t, rates, "block_time", on_missing)


def btc_transaction_rows(
    prepared: DataFrame, spent_from: DataFrame | None = None, entries: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The transaction table from :func:`prepare_transactions` output.

    Unresolved transactions get ``input_value`` as the sum of their filled
    inputs and ``fee = input_value - output_value``. Both sides are valued
    at the block day's close. Spent outputs are looked up in ``spent_from``
    (default ``prepared`` itself), unless the job's :func:`input_entries`
    are given. The columns ``keep`` of ``prepared`` are added.
    """
    if entries is None:
        need = prepared.filter(_unresolved(prepared))
        lookup = prepared if spent_from is None else spent_from
        entries = resolved_input_entries(need, spent_from=lookup)
    key = tx_key(entries)
    totals = derived_input_totals(entries, key).withColumnRenamed(key, "_tx")
    t = prepared.join(totals, prepared["tx_id" if key == "tx_id" else "hash"] == totals["_tx"], "left")
    input_value = (
        F.when(F.col("is_coinbase"), F.coalesce(F.col("input_value"), F.lit(0)))
        .otherwise(F.coalesce(F.col("input_value"), F.col("derived_input_value")))
        .cast("long")
    )
    fee = (
        F.when(F.col("is_coinbase"), F.coalesce(F.col("fee"), F.lit(0)))
        .when(F.col("input_value").isNull(), F.col("derived_input_value") - F.col("output_value"))
        .otherwise(F.col("fee"))
        .cast("long")
    )
    return t.select(
        "hash",
        F.col("block_number").cast("int").alias("block_number"),
        "index",
        fee.alias("fee"),
        input_value.alias("input_value"),
        "output_value",
        "is_coinbase",
        "input_count",
        "output_count",
        satoshi_to_usd(input_value, "usd_rate").alias("input_usd_value"),
        satoshi_to_usd("output_value", "usd_rate").alias("output_usd_value"),
        F.col("block_time").alias("timestamp"),
        *keep,
    )


def btc_input_rows(
    prepared: DataFrame, spent_from: DataFrame | None = None, entries: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per input and address, each with the input's full value and USD.

    A multi-address input credits every address in full; an input without
    addresses gives no row. ``entries`` are the job's :func:`input_entries`
    when it has them already. Their columns ``keep`` are added.
    """
    e = entries
    if e is None:
        e = resolved_input_entries(prepared, "block_number", "block_time", "usd_rate", spent_from=spent_from)
    return e.select(
        "tx_hash",
        "index",
        "required_signatures",
        "spent_output_index",
        "spent_tx_hash",
        F.col("type").alias("address_type"),
        F.col("value").alias("tx_value"),
        F.explode("addresses").alias("address"),
        satoshi_to_usd("value", "usd_rate").alias("usd_value"),
        F.col("block_number").cast("int").alias("block_number"),
        F.col("block_time").alias("timestamp"),
        *keep,
    )


def btc_output_rows(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per output and address, each with the output's full value and USD, and the columns ``keep`` of ``prepared``."""
    e = output_entries(prepared, "block_number", "block_time", "usd_rate", *keep)
    return e.select(
        "tx_hash",
        "index",
        "required_signatures",
        F.col("type").alias("address_type"),
        F.col("value").alias("tx_value"),
        F.explode("addresses").alias("address"),
        satoshi_to_usd("value", "usd_rate").alias("usd_value"),
        F.col("block_number").cast("int").alias("block_number"),
        F.col("block_time").alias("timestamp"),
        *keep,
    )


def input_address_rows(txs: DataFrame, store: bool = False) -> DataFrame:
    """``tx_hash, anchor, address`` for every resolved input entry of distinct ``txs``, and their ``tx_id`` if they have one.

    The unvalued counterpart of :func:`btc_input_rows`, for clustering,
    which needs no block time or price.
    """
    e = resolved_input_entries(txs.withColumn("anchor", lowest_input_address()), "anchor", *_id_of(txs), store=store)
    return e.select("tx_hash", *_id_of(txs), "anchor", F.explode("addresses").alias("address"))


def output_address_rows(txs: DataFrame) -> DataFrame:
    """``tx_hash, address`` for every output entry of distinct ``txs``, and their ``tx_id`` if they have one."""
    return output_entries(txs, *_id_of(txs)).select("tx_hash", *_id_of(txs), F.explode("addresses").alias("address"))


def daily_activity(blocks: DataFrame, txs: DataFrame, input_rows: DataFrame, output_rows: DataFrame) -> DataFrame:
    """One row per UTC day with a block: what the chain did, and how many addresses took part or were new.

    ``txs`` and the address rows are those of the ingest, whose ``timestamp`` is the block's. Each address is reduced to its days first,
    so its first day needs no second look at the rows.
    """
    days = distinct_blocks(blocks).groupBy(epoch_to_date("timestamp").alias("day")).agg(F.count("*").alias("blocks"))
    fee = F.when(~F.col("is_coinbase"), F.col("input_value") - F.col("output_value"))
    moved = txs.groupBy(epoch_to_date("timestamp").alias("day")).agg(
        F.count("*").alias("transactions"),
        F.coalesce(F.sum(fee), F.lit(0)).alias("fee"),
        F.sum("output_value").alias("output_value"),
        F.sum("output_usd_value").cast("decimal(30,12)").alias("output_usd_value"),
    )
    seen = input_rows.select("address", "timestamp").unionByName(output_rows.select("address", "timestamp"))
    seen = seen.filter(F.col("address").isNotNull()).select("address", epoch_to_date("timestamp").alias("day")).distinct()
    first = seen.groupBy("address").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_addresses"))
    active = seen.groupBy("day").agg(F.count("*").alias("active_addresses"))
    counts = ["transactions", "fee", "output_value", "output_usd_value", "active_addresses", "new_addresses"]
    every = days.join(moved, "day", "left").join(active, "day", "left").join(first, "day", "left").na.fill(0, counts)
    usd = F.coalesce("output_usd_value", F.lit(0)).cast("decimal(30,12)").alias("output_usd_value")
    return every.select("day", "blocks", "transactions", "fee", "output_value", usd, "active_addresses", "new_addresses")
