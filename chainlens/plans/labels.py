"""Address labelling queries and the whole labelling job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import labels, ranges
from chainlens.plans.inputs import AddressInputs
from chainlens.session import new_work_dir
from chainlens.sources import sinks
from chainlens.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "label_docs")


def labels_darkweb(spark: SparkSession, root: str) -> DataFrame:
    """Labels from crawled darkweb pages, source name ``darkweb``."""
    return labels.labels_darkweb(_docs(spark, root), "darkweb")


def labels_walletexplorer(spark: SparkSession, root: str) -> DataFrame:
    """Labels from wallet-explorer documents."""
    return labels.labels_walletexplorer(_docs(spark, root))


def labels_twitter(spark: SparkSession, root: str) -> DataFrame:
    """Labels from social-media posts."""
    return labels.labels_twitter(_docs(spark, root))


def labels_bitcointalk(spark: SparkSession, root: str) -> DataFrame:
    """Labels from forum profiles."""
    return labels.labels_bitcointalk(_docs(spark, root))


def labels_bitcoinabuse(spark: SparkSession, root: str) -> DataFrame:
    """Labels from abuse reports."""
    return labels.labels_bitcoinabuse(_docs(spark, root))


def labels_splcenter(spark: SparkSession, root: str) -> DataFrame:
    """Labels from published reports on organisations."""
    return labels.labels_splcenter(_docs(spark, root))


def labels_github(spark: SparkSession, root: str) -> DataFrame:
    """Labels from code repositories."""
    return labels.labels_github(_docs(spark, root))


def labels_graphsense(spark: SparkSession, root: str) -> DataFrame:
    """Labels from a public tag collection."""
    return labels.labels_graphsense(_docs(spark, root))


def all_labels(spark: SparkSession, root: str) -> DataFrame:
    """All eight sources appended, repeats kept."""
    return labels.all_labels(_docs(spark, root))


def dedupe_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per source index and id."""
    return labels.dedupe_documents(_docs(spark, root)).select("source_index", "doc_id", "body")


def documents_having(spark: SparkSession, root: str) -> DataFrame:
    """Darkweb pages with a safety flag, a site category and an address."""
    info = "d.data.info"
    kept = labels.documents_having(
        labels.darkweb_pages(_docs(spark, root)),
        f"{info}.domain_info.safety.is_safe",
        f"{info}.domain_info.category.type",
        list_field=(f"{info}.cryptocurrency.btc", "address"),
    )
    return kept.select("doc_id")


def labels_since(spark: SparkSession, root: str) -> DataFrame:
    """Labels of documents at or after the median document time."""
    docs = _docs(spark, root)
    since = ranges.lower_median(labels.document_time(docs), "timestamp")
    if since is None:
        return labels.all_labels(docs.limit(0))
    return labels.labels_since(docs, since)


def labels_with_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Every label with its address's current wallet id, NULL off the chain."""
    return labels.labels_with_cluster(labels.all_labels(_docs(spark, root)), AddressInputs(spark, root).clusters)


LABEL_TABLE = "btc_address_label"
LABELLED_TABLE = "labelled_document"


def address_labelling_run(spark: SparkSession, root: str, out: str | None = None, version: str = "1") -> DataFrame:
    """Whole labelling job: append the labels of all eight sources to the
    label table, then refresh the wallet id of every stored label row.

    ``out`` holds the label table as published versions, and the documents
    labelled so far: a later run labels only new ones and refreshes all labels.
    """
    out = out or new_work_dir(spark, "labels")
    docs, keys = _docs(spark, root), ["source_index", "doc_id"]
    done, stored = docs.select(*keys).limit(0), None
    previous = sinks.current_manifest(spark, out)
    if previous is not None and LABELLED_TABLE in previous["tables"]:
        published = sinks.read_published(spark, out, [LABEL_TABLE, LABELLED_TABLE])
        done, stored = published[LABELLED_TABLE], published[LABEL_TABLE]
        known = done.select(*(F.col(k).alias(f"known_{k}") for k in keys))
        same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]
        docs = docs.join(known, same, "left_anti")
    rows = labels.all_labels(docs).withColumn("cluster_id", F.lit(None).cast("string"))
    rows = rows if stored is None else stored.unionByName(rows)
    tables = {
        LABEL_TABLE: labels.labels_with_cluster(rows, AddressInputs(spark, root).clusters),
        LABELLED_TABLE: done.unionByName(docs.select(*keys).distinct()),
    }
    return sinks.publish_tables(spark, tables, out, version)[LABEL_TABLE]
