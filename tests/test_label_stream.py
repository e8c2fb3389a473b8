"""Streamed labels follow the wallets, also when only the wallets change."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlens.operators import labels
from chainlens.sources.tables import read_table
from chainlens.streaming.label_stream import label_stream


def test_wallet_ids_follow_changed_wallets(spark, root, tmp_path):
    docs = read_table(spark, root, "label_docs").filter("source_index = 'walletexplorer'")
    docs.write.parquet(str(tmp_path / "docs/first"))
    addresses = labels.all_labels(labels.dedupe_documents(docs)).select("address").distinct()

    def run(wallet: str) -> list[tuple]:
        clusters = addresses.withColumn("cluster_id", F.lit(wallet))
        stream = label_stream(spark, str(tmp_path / "docs/*"), clusters, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return [tuple(r) for r in stream.labels().groupBy("cluster_id").count().collect()]

    ((_, n),) = run("before")
    assert n > 0
    assert run("after") == [("after", n)]
