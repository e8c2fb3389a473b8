"""Column expressions checked against plain-Python versions on generated input."""

from __future__ import annotations

import csv
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlens.functions import darkweb_category, normalize_url, quote_url
from chainlens.functions.csv import second_csv_field
from chainlens.functions.hexint import with_hex_value


def _python_second_field(line: str):
    rows = list(csv.reader([line]))
    fields = rows[0] if rows else []
    return fields[1] if len(fields) >= 2 else None


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


CSV_EDGES = [
    "id,address,x", '1,"a,b",c', "onefield", "", "x,", ',', 'x,"q""uote",z', ' a , b ,c', 'a,"unclosed,rest',
    'a,"ab"cd,e', 'a,b"c"d', '"a,b",c', '"a', 'a,""', 'a,"",b', "a,b,c,d",
]


def test_second_csv_field_edge_cases(spark):
    assert _column(spark, CSV_EDGES, second_csv_field) == [_python_second_field(x) for x in CSV_EDGES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"x', max_size=12), min_size=1, max_size=30))
def test_second_csv_field_matches_python_csv(spark, lines):
    lines = [x for x in lines if "\r" not in x and "\n" not in x]
    assert _column(spark, lines, second_csv_field) == [_python_second_field(x) for x in lines]


URLS = ["http://a b+c*d~e/f", "http://x.example/ä?q=1&r=%41", "", "plain", "/~user/", "x" * 900]


def test_quote_url_matches_python_quote(spark):
    assert _column(spark, URLS, quote_url) == [urllib.parse.quote(u) for u in URLS]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=20))
def test_quote_url_generated(spark, urls):
    assert _column(spark, urls, quote_url) == [urllib.parse.quote(u) for u in urls]


def test_darkweb_category(spark):
    got = _column(spark, ["gambling", "MARKET place", "x", ""], darkweb_category)
    assert got == ["Service > Darkweb > Gambling", "Service > Darkweb > Market place", "Service > Darkweb > X", "Service > Darkweb > "]


def test_normalize_url(spark):
    values = [None, "", "abc.onion", "http://abc.onion/", "https://x/y/", "/a/", "ftp://q"]
    want = ["", "", "http://abc.onion", "http://abc.onion", "https://x/y", "http:///a", "http://ftp://q"]
    assert _column(spark, values, normalize_url) == want


HEX = ["0x" + "f" * 64, "0x" + "0" * 64, "0x1", "0x" + "0" * 30 + "1" + "0" * 33, "0x" + "4b3b4ca85a86c47a098a223fffffffff",
       "0x" + "4b3b4ca85a86c47a098a224000000000", "0x2386f26fc10000", "0x"]


def _python_hex(h):
    digits = h[2:] or "0"
    return str(int(digits, 16))


def test_hex_values_exact(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(HEX)], "i int, h string")
    rows = with_hex_value(df, "h", "text", "dec").orderBy("i").collect()
    assert [r["text"] for r in rows] == [_python_hex(h) for h in HEX]
    for r, h in zip(rows, HEX):
        n = int(h[2:] or "0", 16)
        assert (r["dec"] is None) == (len(str(n)) > 38)
        if r["dec"] is not None:
            assert int(r["dec"]) == n


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=20))
def test_hex_values_generated(spark, numbers):
    hexes = ["0x" + format(n, "064x") for n in numbers]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(hexes)], "i int, h string")
    rows = with_hex_value(df, "h", "text", "dec").orderBy("i").collect()
    assert [r["text"] for r in rows] == [str(n) for n in numbers]
