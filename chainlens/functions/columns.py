"""Scalar column expressions.

Each function takes and returns a ``Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USD = "decimal(30,12)"

# One satoshi is 10^-8 BTC. With satoshi as decimal(16,0) and the close as
# decimal(12,4), the product keeps all 12 fractional digits in decimal(38,12).
_SATOSHI = Decimal("0.00000001")

# Prefixes of graph vertex ids, by vertex kind.
VERTEX_PREFIX = {
    "block": "btc_blocks/",
    "transaction": "btc_transactions/",
    "address": "btc_addresses/",
    "wallet": "btc_wallets/",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c: Column | str) -> Column:
    """Epoch seconds to the UTC calendar day, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def satoshi_to_usd(satoshi: Column | str, rate: Column | str) -> Column:
    """Exact ``satoshi / 1e8 * rate`` as decimal(30,12), without rounding."""
    amount = _col(satoshi).cast("decimal(16,0)") * _col(rate).cast("decimal(12,4)")
    return (amount * F.lit(_SATOSHI)).cast(USD)


def darkweb_category(site_type: Column | str) -> Column:
    """``Service > Darkweb > `` and the type with only its first letter upper case."""
    t = _col(site_type)
    return F.concat(
        F.lit("Service > Darkweb > "),
        F.upper(F.substring(t, 1, 1)),
        F.lower(F.substring(t, 2, 2147483647)),
    )


def quote_url(c: Column | str) -> Column:
    """Percent-encode UTF-8 bytes except ASCII letters, digits and ``_.-~/``.

    ``url_encode`` is form encoding: it writes a space as ``+``, keeps ``*``
    and encodes ``~`` and ``/``. The replacements turn it into path quoting.
    A literal ``+`` is already ``%2B`` by then, so only spaces become ``%20``.
    """
    encoded = F.url_encode(_col(c))
    for old, new in (("+", "%20"), ("*", "%2A"), ("%2F", "/"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded


def drop_char(c: Column | str, ch: str) -> Column:
    """Remove every occurrence of ``ch``."""
    return F.replace(_col(c), F.lit(ch), F.lit(""))


def comma_pieces(c: Column | str) -> Column:
    """Split on commas, keeping empty and trailing pieces."""
    return F.split(_col(c), ",", -1)


def normalize_url(c: Column | str) -> Column:
    """Seed URL of a domain: '' for NULL, ``http://`` unless a scheme is present,
    then every ``/`` stripped from both ends."""
    d = F.coalesce(_col(c), F.lit(""))
    with_scheme = F.when(
        d.startswith("http://") | d.startswith("https://"), d
    ).otherwise(F.concat(F.lit("http://"), d))
    return F.when(d == "", F.lit("")).otherwise(F.btrim(with_scheme, F.lit("/")))


def vertex_id(kind: str, key: Column | str) -> Column:
    """Graph vertex id: the collection prefix of ``kind`` and the key as text."""
    return F.concat(F.lit(VERTEX_PREFIX[kind]), _col(key).cast("string"))


def clean_categories(c: Column | str) -> Column:
    """Category list without NULL elements, as compact JSON; NULL stays NULL."""
    return F.to_json(F.array_compact(_col(c)))


def english_description(c: Column | str) -> Column:
    """The ``en`` entry of a description map; '' when absent, NULL or empty."""
    return F.coalesce(F.try_element_at(_col(c), F.lit("en")), F.lit(""))


def genesis_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; empty, NULL or invalid text gives NULL."""
    return F.try_to_date(F.nullif(_col(c), F.lit("")), "yyyy-MM-dd")


def histogram_json(entries: Column | str) -> Column:
    """Counts ``array<struct<key, count>>`` as a compact JSON object, in order."""
    return F.to_json(F.map_from_entries(_col(entries)))


def pack_hash(column: str) -> F.Column:
    """A hash as bytes, half as long as its hexadecimal text, for shuffles; any other text stays as it is behind a mark of its own."""
    text = F.col(column)
    is_hex = text.rlike("^([0-9a-f][0-9a-f])+$")
    return F.when(is_hex, F.concat(F.lit(b"\x01"), F.unhex(text))).otherwise(F.concat(F.lit(b"\x00"), text.cast("binary")))


def tx_key(rows: DataFrame) -> str:
    """The column by which ``rows`` know their transaction: the short ``tx_id`` of one job where they have it, else its hash."""
    return "tx_id" if "tx_id" in rows.columns else "tx_hash"


def unpack_hash(column: str) -> F.Column:
    """The text that :func:`pack_hash` was given."""
    rest = F.expr(f"substring({column}, 2)")
    return F.when(F.expr(f"substring({column}, 1, 1) = X'01'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
