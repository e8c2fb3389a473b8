"""Column expressions shared by the jobs. All run inside the JVM."""

from chainlens.functions.columns import (
    USD,
    clean_categories,
    comma_pieces,
    darkweb_category,
    drop_char,
    english_description,
    epoch_to_date,
    genesis_date,
    histogram_json,
    normalize_url,
    quote_url,
    satoshi_to_usd,
    vertex_id,
)

__all__ = [
    "USD",
    "clean_categories",
    "comma_pieces",
    "darkweb_category",
    "drop_char",
    "english_description",
    "epoch_to_date",
    "genesis_date",
    "histogram_json",
    "normalize_url",
    "quote_url",
    "satoshi_to_usd",
    "vertex_id",
]
