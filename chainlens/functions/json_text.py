"""Checks of JSON text that Spark's own functions leave out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_json_value(text: str) -> Column:
    """Whether column ``text`` is one strictly written JSON value and nothing else; keys may repeat.

    Spark's JSON functions stop after the first value. Inside a list and inside an object,
    other text behind it would have to begin with ``]`` and with ``}`` to pass, so none does.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.coalesce((F.size(listed) == 1) & (keys == F.array(F.lit("value"))), F.lit(False))
