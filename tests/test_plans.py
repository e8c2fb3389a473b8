"""Physical plan checks: the operators stay distributed and JVM-side."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from chainlens.plans import labels, seeds, wallets

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_label_documents_scanned_once(spark, root):
    text = _plan(labels.all_labels(spark, root))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_source_filter_reaches_the_scan(spark, root):
    text = _plan(labels.labels_github(spark, root))
    assert "PushedFilters: [IsNotNull(source_index), In(source_index, [github])]" in text or "EqualTo(source_index,github)" in text


def test_flattening_prunes_columns(spark, root):
    text = _plan(wallets.address_tx_pairs(spark, root))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scans and all("block_timestamp" not in line for line in scans)
