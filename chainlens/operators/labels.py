"""Address labels from eight document sources.

Documents are JSON text in ``label_docs(doc_id, source_index, body)``, with a
different shape per source. Each extractor parses the body once with a
partial schema for that source and maps it to
``address, label, category, source, timestamp, note``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlens.functions import comma_pieces, darkweb_category, drop_char, quote_url

LABEL_COLUMNS = ["address", "label", "category", "source", "timestamp", "note"]


# Partial schemas of the document bodies, one per source.
DARKWEB = (
    "data STRUCT<timestamp: BIGINT, info: STRUCT<domain: STRING, url: STRING,"
    " cryptocurrency: STRUCT<btc: ARRAY<STRUCT<address: STRING>>>,"
    " domain_info: STRUCT<category: STRUCT<type: STRING>,"
    " safety: STRUCT<is_safe: BOOLEAN, score: DOUBLE>>>>"
)
# Source names written into the label table, by document index.
SOURCE_NAMES = {
    "walletexplorer": "walletexplorer.com",
    "twitter": "twitter.com",
    "bitcointalk": "bitcointalk.org",
    "bitcoinabuse": "bitcoinabuse.com",
    "splcenter": "splcenter.org",
    "github": "github.com",
    "graphsense": "graphsense.info",
}

# Addresses longer than this in abuse reports are not chain addresses.
MAX_ABUSE_ADDRESS_LENGTH = 64


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """One document per ``(source_index, doc_id)``; repeats are identical."""
    return docs.dropDuplicates(["source_index", "doc_id"])


def parsed_documents(docs: DataFrame, index: str, schema: str) -> DataFrame:
    """Distinct documents of one source index, body parsed as ``d``.

    Bodies are parsed where they are read, so that removing repeats shuffles only the fields in ``schema``.
    """
    src = docs.filter(F.col("source_index") == F.lit(index))
    parsed = src.select("source_index", "doc_id", F.from_json("body", schema).alias("d"))
    return dedupe_documents(parsed).select("doc_id", "d")


def documents_having(parsed: DataFrame, *paths: str, list_field: tuple[str, str] | None = None) -> DataFrame:
    """Keep documents in which every named nested field is present and not NULL.

    ``list_field=(array_path, field)`` also requires an element of that array
    whose ``field`` is not NULL; an empty array does not count.
    """
    cond = F.lit(True)
    for p in paths:
        cond = cond & F.col(p).isNotNull()
    if list_field:
        arr, field = list_field
        cond = cond & F.coalesce(F.exists(F.col(arr), lambda x: x[field].isNotNull()), F.lit(False))
    return parsed.filter(cond)


def darkweb_pages(docs: DataFrame) -> DataFrame:
    """Distinct darkweb documents with the parsed body as ``d``."""
    return parsed_documents(docs, "darkweb", DARKWEB)


# One schema for the bodies of every source, so the document table is
# scanned and parsed once. The address field is a string in
# some sources and a list in others; read as text it keeps the JSON of a
# list, which is parsed again where a source has one.
ALL_SOURCES = (
    "timestamp BIGINT,"
    " info STRUCT<url: STRING, tags: STRUCT<cryptocurrency: STRUCT<address: STRUCT<btc: STRING>>,"
    " actor: STRUCT<preferred_username: STRING>>>,"
    " data STRUCT<timestamp: BIGINT, info: STRUCT<domain: STRING, url: STRING,"
    " cryptocurrency: STRUCT<btc: ARRAY<STRUCT<address: STRING>>>,"
    " domain_info: STRUCT<category: STRUCT<type: STRING>, safety: STRUCT<is_safe: BOOLEAN, score: DOUBLE>>,"
    " tags: STRUCT<cryptocurrency: STRUCT<address: STRUCT<btc: STRING>>,"
    " wallet: STRUCT<name: STRING, category: STRING, url: STRING>,"
    " profile: STRUCT<name: STRING>,"
    " abuse: STRUCT<report: STRUCT<abuser: STRING, category: STRING>>,"
    " report: STRUCT<report: STRUCT<label: STRING, category: STRING, note: STRING>>,"
    " repository: STRUCT<name: STRING, category: STRING, note: STRING>,"
    " label: STRING, category: STRING, note: STRING>>>"
)

_LABEL = "address", "label", "category", "source", "timestamp", "note"


def _label(address, label, category, source, timestamp, note) -> F.Column:
    vals = (address, label, category, source, timestamp, note)
    types = ("string", "string", "string", "string", "long", "string")
    return F.struct(*[v.cast(t).alias(n) for v, t, n in zip(vals, types, _LABEL)])


def _none() -> F.Column:
    return F.array().cast(
        "array<struct<address:string,label:string,category:string,source:string,timestamp:bigint,note:string>>"
    )


def _text_list(c: F.Column) -> F.Column:
    return F.from_json(c, "array<string>")


def darkweb_labels(d: F.Column, source: str = "darkweb") -> F.Column:
    """Labels of one darkweb page: one per listed address, if the page has a
    safety flag, a site category and at least one address."""
    info = d["data"]["info"]
    btc = info["cryptocurrency"]["btc"]
    keep = (
        info["domain_info"]["safety"]["is_safe"].isNotNull()
        & info["domain_info"]["category"]["type"].isNotNull()
        & F.coalesce(F.exists(btc, lambda x: x["address"].isNotNull()), F.lit(False))
    )
    one = lambda a: _label(
        a,
        F.coalesce(info["domain"], F.lit("None")),
        darkweb_category(info["domain_info"]["category"]["type"]),
        F.lit(source),
        d["data"]["timestamp"],
        quote_url(info["url"]),
    )
    rows = F.transform(F.filter(F.transform(btc, lambda x: x["address"]), lambda a: a.isNotNull()), one)
    return F.when(keep, rows).otherwise(_none())


def walletexplorer_labels(d: F.Column) -> F.Column:
    """One label per wallet-explorer document: wallet name and category."""
    tags = d["data"]["info"]["tags"]
    addr = tags["cryptocurrency"]["address"]["btc"]
    row = _label(addr, tags["wallet"]["name"], tags["wallet"]["category"], F.lit(SOURCE_NAMES["walletexplorer"]),
                 d["data"]["timestamp"], quote_url(tags["wallet"]["url"]))
    return F.when(addr.isNotNull(), F.array(row)).otherwise(_none())


def twitter_labels(d: F.Column) -> F.Column:
    """One label per address in a post (no ``data`` level): the poster's name."""
    tags = d["info"]["tags"]
    addrs = F.filter(_text_list(tags["cryptocurrency"]["address"]["btc"]), lambda a: a.isNotNull())
    one = lambda a: _label(a, drop_char(tags["actor"]["preferred_username"], "\\"), F.lit("User"),
                           F.lit(SOURCE_NAMES["twitter"]), d["timestamp"], quote_url(d["info"]["url"]))
    return F.coalesce(F.transform(addrs, one), _none())


def bitcointalk_labels(d: F.Column) -> F.Column:
    """One label per address and comma piece of the forum profile name."""
    info = d["data"]["info"]
    addrs = _text_list(info["tags"]["cryptocurrency"]["address"]["btc"])
    name = info["tags"]["profile"]["name"]
    keep = F.coalesce(F.exists(addrs, lambda a: a.isNotNull()), F.lit(False)) & name.isNotNull()
    per_addr = lambda a: F.transform(
        comma_pieces(name),
        lambda p: _label(a, drop_char(p, "\\"), F.lit("User"), F.lit(SOURCE_NAMES["bitcointalk"]),
                         d["data"]["timestamp"], quote_url(info["url"])),
    )
    return F.when(keep, F.flatten(F.transform(addrs, per_addr))).otherwise(_none())


def bitcoinabuse_labels(d: F.Column) -> F.Column:
    """One label per comma piece of the abuser name, with the report category;
    addresses over 64 characters are dropped."""
    info = d["data"]["info"]
    addr = info["tags"]["cryptocurrency"]["address"]["btc"]
    report = info["tags"]["abuse"]["report"]
    keep = addr.isNotNull() & (F.length(addr) <= MAX_ABUSE_ADDRESS_LENGTH) & report["abuser"].isNotNull()
    rows = F.transform(
        comma_pieces(report["abuser"]),
        lambda p: _label(addr, drop_char(p, "\\"), report["category"], F.lit(SOURCE_NAMES["bitcoinabuse"]),
                         d["data"]["timestamp"], quote_url(info["url"])),
    )
    return F.when(keep, rows).otherwise(_none())


def _one_label(d: F.Column, index: str, label, category, note) -> F.Column:
    addr = d["data"]["info"]["tags"]["cryptocurrency"]["address"]["btc"]
    row = _label(addr, label, category, F.lit(SOURCE_NAMES[index]), d["data"]["timestamp"], note)
    return F.when(addr.isNotNull(), F.array(row)).otherwise(_none())


def splcenter_labels(d: F.Column) -> F.Column:
    """One label per report document: label, category and note as given."""
    r = d["data"]["info"]["tags"]["report"]["report"]
    return _one_label(d, "splcenter", r["label"], r["category"], r["note"])


def github_labels(d: F.Column) -> F.Column:
    """One label per repository document; the note loses its commas."""
    r = d["data"]["info"]["tags"]["repository"]
    return _one_label(d, "github", r["name"], r["category"], drop_char(r["note"], ","))


def graphsense_labels(d: F.Column) -> F.Column:
    """One label per tag document: label, category and note as given."""
    t = d["data"]["info"]["tags"]
    return _one_label(d, "graphsense", t["label"], t["category"], t["note"])


EXTRACTORS = {
    "darkweb": darkweb_labels,
    "walletexplorer": walletexplorer_labels,
    "twitter": twitter_labels,
    "bitcointalk": bitcointalk_labels,
    "bitcoinabuse": bitcoinabuse_labels,
    "splcenter": splcenter_labels,
    "github": github_labels,
    "graphsense": graphsense_labels,
}


def _explode_labels(docs: DataFrame, sources: list[str], darkweb_source: str = "darkweb") -> DataFrame:
    """Labels of the distinct documents of ``sources`` in one pass.

    Documents become their labels where they are read. Those without any are left out, so that removing repeats shuffles
    labels and not bodies.
    """
    d = docs.filter(F.col("source_index").isin(sources)).select("source_index", "doc_id", F.from_json("body", ALL_SOURCES).alias("d"))
    per_doc = None
    for index in sources:
        fn = EXTRACTORS[index]
        rows = fn(F.col("d"), darkweb_source) if index == "darkweb" else fn(F.col("d"))
        per_doc = (F.when(F.col("source_index") == index, rows) if per_doc is None else per_doc.when(F.col("source_index") == index, rows))
    labelled = d.select("source_index", "doc_id", per_doc.otherwise(_none()).alias("labels")).filter(F.size("labels") > 0)
    return dedupe_documents(labelled).select(F.inline("labels")).select(*LABEL_COLUMNS)


def labels_darkweb(docs: DataFrame, source: str = "darkweb") -> DataFrame:
    """Labels from darkweb pages: domain as label, ``Service > Darkweb > Type``
    as category, the quoted page URL as note; ``source`` names the index."""
    return _explode_labels(docs, ["darkweb"], source)


def labels_walletexplorer(docs: DataFrame) -> DataFrame:
    """Labels from wallet-explorer documents."""
    return _explode_labels(docs, ["walletexplorer"])


def labels_twitter(docs: DataFrame) -> DataFrame:
    """Labels from social-media posts."""
    return _explode_labels(docs, ["twitter"])


def labels_bitcointalk(docs: DataFrame) -> DataFrame:
    """Labels from forum profiles."""
    return _explode_labels(docs, ["bitcointalk"])


def labels_bitcoinabuse(docs: DataFrame) -> DataFrame:
    """Labels from abuse reports."""
    return _explode_labels(docs, ["bitcoinabuse"])


def labels_splcenter(docs: DataFrame) -> DataFrame:
    """Labels from published reports on organisations."""
    return _explode_labels(docs, ["splcenter"])


def labels_github(docs: DataFrame) -> DataFrame:
    """Labels from code repositories."""
    return _explode_labels(docs, ["github"])


def labels_graphsense(docs: DataFrame) -> DataFrame:
    """Labels from a public tag collection."""
    return _explode_labels(docs, ["graphsense"])


def all_labels(docs: DataFrame) -> DataFrame:
    """Labels of all eight sources in one pass; equal labels from different
    documents stay."""
    return _explode_labels(docs, list(EXTRACTORS))


def document_time(docs: DataFrame) -> DataFrame:
    """``source_index, doc_id, timestamp`` of every distinct document.

    The time is ``data.timestamp``, or the top-level one for posts.
    """
    times = docs.select(
        "source_index",
        "doc_id",
        F.when(
            F.col("source_index") == "twitter",
            F.get_json_object("body", "$.timestamp"),
        )
        .otherwise(F.get_json_object("body", "$.data.timestamp"))
        .cast("long")
        .alias("timestamp"),
    )
    return dedupe_documents(times)


def labels_since(docs: DataFrame, since: int) -> DataFrame:
    """Labels of the documents whose time is at or after the cursor ``since``
    (a document exactly at the cursor is included). Every label carries its
    document's time, so this is one filter over the single labelling pass."""
    return all_labels(docs).filter(F.col("timestamp") >= F.lit(since))


def labels_with_cluster(labels: DataFrame, clusters: DataFrame) -> DataFrame:
    """Label rows with the current wallet of their address; NULL when none.

    Any previous ``cluster_id`` is replaced.
    """
    base = labels.drop("cluster_id") if "cluster_id" in labels.columns else labels
    return base.join(clusters.select("address", "cluster_id"), "address", "left").select(
        "cluster_id", "address", "label", "source", "category", "note", "timestamp"
    )
