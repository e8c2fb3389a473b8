"""Compare a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def canon_rows(rows) -> list:
    return sorted((tuple(canon(x) for x in r) for r in rows), key=_key)


def duckdb_rows(root: str, sql: str, tables: list[str]) -> tuple[list[str], list]:
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_rows(spark_df, columns: list[str], rows: list, name: str = "") -> None:
    got_cols = spark_df.columns
    assert got_cols == columns, f"{name}: columns {got_cols} != {columns}"
    got = canon_rows(spark_df.collect())
    want = canon_rows(rows)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(want)} expected\n only in Spark: {only_got}\n only expected: {only_want}"
        )
