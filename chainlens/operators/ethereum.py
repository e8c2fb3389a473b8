"""Ethereum ingest: typed chain tables and token transfers decoded from logs.

Exports run in a chain: a batch's transactions select its receipts and
logs, receipts select the created contracts, and contracts flagged as
tokens select the token metadata to load. Each selection is a semi join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chainlens.functions.hexint import with_hex_value

# keccak256("Transfer(address,address,uint256)"), the first topic of
# ERC-20 and ERC-721 Transfer events.
TRANSFER_TOPIC = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"

TRANSACTION_COLUMNS = [
    "hash", "nonce", "block_hash", "block_number", "transaction_index", "from_address", "to_address",
    "value", "gas", "gas_price", "input", "block_timestamp", "max_fee_per_gas",
    "max_priority_fee_per_gas", "transaction_type",
]
RECEIPT_COLUMNS = [
    "transaction_hash", "transaction_index", "block_hash", "block_number", "cumulative_gas_used",
    "gas_used", "contract_address", "root", "status", "effective_gas_price",
]
CONTRACT_COLUMNS = ["address", "bytecode", "function_sighashes", "is_erc20", "is_erc721", "block_number"]


def eth_transactions(txs: DataFrame) -> DataFrame:
    """One row per transaction hash, all 15 exported columns."""
    return txs.dropDuplicates(["hash"]).select(*TRANSACTION_COLUMNS)


def eth_receipts(receipts: DataFrame) -> DataFrame:
    """One row per transaction hash."""
    return receipts.dropDuplicates(["transaction_hash"]).select(*RECEIPT_COLUMNS)


def eth_logs(logs: DataFrame) -> DataFrame:
    """One row per ``(block_hash, log_index)``, topics as a list."""
    return logs.dropDuplicates(["block_hash", "log_index"]).withColumn("topic_list", F.split("topics", ",", -1))


def block_batch(txs: DataFrame, start: int, end: int) -> DataFrame:
    """Transactions of blocks ``start < block_number <= end``."""
    b = F.col("block_number")
    return txs.filter((b > F.lit(start)) & (b <= F.lit(end)))


def eth_transaction_hashes(txs: DataFrame) -> DataFrame:
    """The hashes that select a batch's receipts and logs."""
    return txs.select(F.col("hash").alias("transaction_hash")).distinct()


def batch_receipts(receipts: DataFrame, batch_txs: DataFrame) -> DataFrame:
    """Receipts of the batch's transactions."""
    return eth_receipts(receipts).join(eth_transaction_hashes(batch_txs), "transaction_hash", "left_semi")


def batch_logs(logs: DataFrame, batch_txs: DataFrame) -> DataFrame:
    """Logs of the batch's transactions."""
    return eth_logs(logs).join(eth_transaction_hashes(batch_txs), "transaction_hash", "left_semi")


def eth_created_contracts(receipts: DataFrame) -> DataFrame:
    """Distinct non-NULL created contract addresses."""
    return receipts.filter(F.col("contract_address").isNotNull()).select(
        F.col("contract_address").alias("address")
    ).distinct()


def created_contract_rows(receipts: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract rows whose address was created in ``receipts``."""
    return contracts.dropDuplicates(["address"]).join(eth_created_contracts(receipts), "address", "left_semi").select(
        *CONTRACT_COLUMNS
    )


def eth_token_contracts(contracts: DataFrame) -> DataFrame:
    """Addresses flagged ERC-20 or ERC-721, which select the tokens to load."""
    return contracts.filter(F.col("is_erc20") | F.col("is_erc721")).select("address", "is_erc20", "is_erc721").dropDuplicates(
        ["address"]
    )


def logs_table(logs: DataFrame) -> DataFrame:
    """The event-log table with ``topics`` as JSON list text."""
    return eth_logs(logs).select(
        "block_hash", "log_index", "transaction_hash", "transaction_index", "block_number", "address", "data",
        F.to_json("topic_list").alias("topics"),
    )


def _address_topic(t: F.Column) -> F.Column:
    return F.concat(F.lit("0x"), F.lower(F.substring(t, -40, 40)))


def eth_token_transfers(logs: DataFrame) -> DataFrame:
    """Token transfers from ERC-20 (3 topics, amount in data) and ERC-721
    (4 topics, token id in the last topic) Transfer logs.

    ``value`` is the exact decimal text of the 256-bit amount and
    ``value_decimal`` the same number when it has at most 38 digits.
    Mints (a zero sender) are kept.
    """
    # Repeats of a log are identical, so the others need not be shuffled to remove them.
    l = eth_logs(logs.filter(F.col("topics").startswith(TRANSFER_TOPIC)))
    n = F.size("topic_list")
    t = F.col("topic_list")
    transfers = l.filter((F.get(t, 0) == F.lit(TRANSFER_TOPIC)) & n.isin(3, 4)).select(
        F.col("address").alias("token_address"),
        _address_topic(F.get(t, 1)).alias("from_address"),
        _address_topic(F.get(t, 2)).alias("to_address"),
        F.when(n == 3, F.col("data")).otherwise(F.get(t, 3)).alias("_raw"),
        "transaction_hash",
        "log_index",
        "block_number",
    )
    valued = with_hex_value(transfers, "_raw", "value", "value_decimal")
    return valued.select(
        "token_address", "from_address", "to_address", "value", "value_decimal", "transaction_hash", "log_index",
        "block_number",
    )


def eth_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash."""
    return blocks.dropDuplicates(["hash"])


def eth_tokens(tokens: DataFrame) -> DataFrame:
    """Token metadata with the exact ``total_supply`` text and its decimal
    (NULL above 38 digits)."""
    return tokens.dropDuplicates(["address"]).withColumn(
        "total_supply_decimal", F.expr("try_cast(total_supply AS DECIMAL(38,0))")
    )


#: What a frame's own type means: the kind of trace, and the kind of call.
FRAME_TYPES = {
    "CALL": ("call", "call"),
    "STATICCALL": ("call", "staticcall"),
    "DELEGATECALL": ("call", "delegatecall"),
    "CALLCODE": ("call", "callcode"),
    "CREATE": ("create", None),
    "CREATE2": ("create", None),
    "SELFDESTRUCT": ("suicide", None),
}

FRAMES = (
    "block_number long, transaction_hash string, transaction_index long, trace_address string, trace_type string, "
    "call_type string, from_address string, to_address string, value string, input string, output string, gas long, "
    "gas_used long, subtraces long, error string, status long, trace_id string"
)


def call_frames(trace: str | None) -> Iterator[tuple[str, dict, list]]:
    """``(path, frame, called frames)`` of every frame, callers before the frames they call."""
    waiting = [("", json.loads(trace))] if trace else []
    while waiting:
        path, frame = waiting.pop()
        calls = frame.get("calls") or []
        yield path, frame, calls
        waiting += [(f"{path},{i}" if path else str(i), calls[i]) for i in reversed(range(len(calls)))]


def _number(text: str | None) -> int | None:
    return None if text is None else int(text, 16)


def eth_flatten_traces(traces: DataFrame) -> DataFrame:
    """One row per call frame of nested call traces.

    ``traces`` has ``block_number, transaction_hash, transaction_index`` and
    ``trace``, the JSON of the outer frame with the frames it called in
    ``calls``. A frame's ``trace_address`` is its path (positions from 0,
    comma-separated; empty for the outer frame) and ``subtraces`` the number of
    frames it called; ``status`` is 0 when it failed. ``value`` is exact decimal text, as a
    call that fails can name any 256-bit amount. Addresses are in lower case. A NULL trace has no frames.

    No SQL type can nest itself, so each trace is walked in Python where it is read: one
    pass whatever its depth, and only repeated rows are shuffled out before.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block, tx, index, trace in zip(*(c.to_pylist() for c in batch.columns)):
                for path, frame, calls in call_frames(trace):
                    kind, call = FRAME_TYPES.get(str(frame.get("type")).upper(), (None, None))
                    source, target, error = frame.get("from"), frame.get("to"), frame.get("error")
                    value = _number(frame.get("value"))
                    rows.append((
                        block, tx, index, path, kind, call, source and source.lower(), target and target.lower(),
                        None if value is None else str(value), frame.get("input"), frame.get("output"),
                        _number(frame.get("gas")), _number(frame.get("gasUsed")), len(calls), error, int(error is None),
                        "_".join([kind or "call", tx or "", path]),
                    ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(FRAMES))
    once = traces.dropDuplicates(["transaction_hash"])
    return once.select("block_number", "transaction_hash", "transaction_index", "trace").mapInArrow(walk, FRAMES)
