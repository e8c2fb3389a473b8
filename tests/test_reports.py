"""Which audit reports count as valid JSON."""

from __future__ import annotations

import pytest

from chainlens.operators import defi

# Report texts made up for the test, some deliberately broken.
VALID = ['{"a":1}', ' {"a":1,"a":2} ', "[]", "3", "null", '"text ] }"', '{"a":{"b":[1,{"c":null}]}}']
INVALID = [None, "", " ", '{"a":1} trailing text', '{"a":1}] x [', '{"a":1}} x {', '{"a":1},{"b":2}', '{"a":', "plain", '1,"b":2', '{"a" 1}', "{'a': 1}", '{"a":"\t"}']


@pytest.mark.parametrize("texts, kept", [(VALID, VALID), (INVALID, [])])
def test_valid_reports(spark, texts, kept):
    reports = spark.createDataFrame([(t,) for t in texts], "data string")
    assert [r["data"] for r in defi.valid_reports(reports).collect()] == kept
