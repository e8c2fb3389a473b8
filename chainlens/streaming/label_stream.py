"""Streaming labelling: label documents as they arrive, once each.

Each micro-batch lands its raw documents, labels the ones whose
``(source_index, doc_id)`` has not been labelled before (whatever their
timestamp, so late documents are not lost) and appends those labels. Only
the batch's own documents are parsed; earlier batches are touched through
their narrow key table alone. Each run ends by publishing the label table
with every wallet id refreshed from the current address clusters, which are the same for all
its batches. A run without new documents does so too, as the wallets may have
changed, and so catches up a run that stopped before publishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import labels
from chainlens.sources import sinks
from chainlens.streaming.landing import batch_paths, read_arrivals, read_batches, write_batch

DOCS = "doc_id STRING, source_index STRING, body STRING"
LABELS = "address STRING, label STRING, category STRING, source STRING, timestamp BIGINT, note STRING"
KEYS = "source_index STRING, doc_id STRING"


class LabelStream:
    def __init__(self, spark: SparkSession, out: str, clusters: DataFrame):
        self.spark = spark
        self.out = out.rstrip("/")
        self.clusters = clusters

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def on_batch(self, df: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        landed = self.path("landed/label_docs")
        write_batch(self.spark, df.select("doc_id", "source_index", "body"), landed, tag)
        arrived = labels.dedupe_documents(self.spark.read.schema(DOCS).parquet(batch_paths(self.spark, landed)[tag]))
        seen = read_batches(self.spark, self.path("labelled_docs"), KEYS, exclude={tag})
        new = arrived.join(seen, ["source_index", "doc_id"], "left_anti")
        write_batch(self.spark, new.select("source_index", "doc_id"), self.path("labelled_docs"), tag)
        keys = self.spark.read.parquet(batch_paths(self.spark, self.path("labelled_docs"))[tag])
        docs = arrived.join(keys, ["source_index", "doc_id"], "left_semi")
        write_batch(self.spark, labels.all_labels(docs), self.path("label_rows"), tag)

    def latest_batch(self) -> str | None:
        tags = list(batch_paths(self.spark, self.path("label_rows")))
        return tags[-1] if tags else None

    def refresh(self, version: str) -> DataFrame:
        """Publish every appended label with its address's current wallet."""
        rows = read_batches(self.spark, self.path("label_rows"), LABELS)
        table = labels.labels_with_cluster(rows, self.clusters)
        return sinks.publish_tables(self.spark, {"btc_address_label": table}, self.path("published"), version)["btc_address_label"]

    def labels(self) -> DataFrame:
        return sinks.read_published(self.spark, self.path("published"), ["btc_address_label"])["btc_address_label"]


def label_stream(
    spark: SparkSession, src: str, clusters: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> LabelStream:
    """Label the document files under ``src`` that arrived since the last run."""
    s = LabelStream(spark, out, clusters)
    stream = read_arrivals(spark, DOCS, src, fmt, max_files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(s.on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    latest = s.latest_batch()
    if latest is not None:
        s.refresh(latest)
    return s
