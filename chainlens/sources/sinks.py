"""Writers for the derived tables.

Tables are written as Parquet folders. A set of tables is published as one
version: every table is written under ``<root>/v=<version>/`` first, and a
small pointer file naming the version is replaced last, so readers that
follow the pointer see the old set or the new one, never a mix.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str, mode: str = "errorifexists") -> dict[str, DataFrame]:
    """Write each table to ``<out>/<name>`` and return them read back."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{out}/{name}")
    return {name: spark.read.parquet(f"{out}/{name}") for name in tables}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Headerless CSV in a fixed column order, with quotes escaped by doubling; files are gzipped, as hashes and addresses are long text."""
    cols = columns or df.columns
    df.select(*cols).write.mode(mode).csv(path, header=False, escape='"', quote='"', compression="gzip")


def append_table(df: DataFrame, target_schema: T.StructType, path: str) -> None:
    """Append the named columns; target columns missing from ``df`` are NULL."""
    cols = []
    for f in target_schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    df.select(*cols).write.mode("append").option("compression", "zstd").parquet(path)


def write_graph(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Vertices partitioned by kind, edges by label, plus a gzipped JSON document
    export with ``_key``, ``_from`` and ``_to`` as a graph store loads them.

    The documents are written from the stored tables, so the graph is worked out once.
    """
    stored = []
    for name, table, part in (("vertices", vertices, "kind"), ("edges", edges, "label")):
        table.write.mode("errorifexists").option("compression", "zstd").partitionBy(part).parquet(f"{path}/{name}")
        stored.append(table.sparkSession.read.schema(table.schema).parquet(f"{path}/{name}").select(*table.columns))
    vertices, edges = stored
    documents = {
        "vertices_json": vertices.select(F.col("key").alias("_key"), "*").drop("key"),
        "edges_json": edges.select(F.col("src").alias("_from"), F.col("dst").alias("_to"), "*").drop("src", "dst"),
    }
    for name, rows in documents.items():
        rows.write.mode("errorifexists").json(f"{path}/{name}", compression="gzip")


POINTERS = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    """The live manifest under ``root``: ``{"version", "tables": {name: folder}}``.

    Each publish adds a manifest file named by its publish time; the newest
    one is live. Manifest files are never rewritten.
    """
    fs, p, _ = _fs(spark, f"{root}/{POINTERS}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))
    if not names:
        return None
    return json.loads(_read_text(spark, f"{root}/{POINTERS}/{names[-1]}"))


def current_version(spark: SparkSession, root: str) -> str | None:
    """The published version under ``root``, or None before the first publish."""
    m = current_manifest(spark, root)
    return None if m is None else m["version"]


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, version: str, carry: bool = True
) -> dict[str, DataFrame]:
    """Write every table under ``<root>/v=<version>``, then add the manifest
    that makes the set live in one step.

    With ``carry``, tables of the previous version that are not rewritten
    stay in the new set as they are. Each call writes a folder of its own, so
    a version can be published again, and what a stopped run left is
    neither read nor overwritten.
    """
    folder = f"v={version}/attempt-{uuid.uuid4().hex[:12]}"
    previous = current_manifest(spark, root) if carry else None
    folders = dict(previous["tables"]) if previous else {}
    for name, df in tables.items():
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/{folder}/{name}")
        folders[name] = f"{folder}/{name}"
    stamp = f"{time.time_ns():020d}"
    fs, final, jvm = _fs(spark, f"{root}/{POINTERS}/{stamp}.json")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/{POINTERS}/.{stamp}.tmp")
    out = fs.create(tmp, False)
    try:
        text = json.dumps({"version": version, "tables": folders}) + os.linesep
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish version {version} under {root}")
    return read_published(spark, root, list(folders))


def read_published(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables of the live version under ``root``."""
    m = current_manifest(spark, root)
    if m is None:
        raise FileNotFoundError(f"nothing published under {root}")
    wanted = names or list(m["tables"])
    return {n: spark.read.parquet(f"{root}/{m['tables'][n]}") for n in wanted}
