"""Session construction and the shared work folder.

Jobs that must cut lineage (iterative clustering) or keep state between runs
(streams, versioned tables) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster;
only a local-mode session without one gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "chainlens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with UTC time, ANSI arithmetic and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and staged tables.

    Taken from the session's checkpoint folder or ``spark.checkpoint.dir``.
    A local-mode session with neither gets a new private folder; any other
    session must name shared storage, so this raises instead of guessing.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            root = tempfile.mkdtemp(prefix="chainlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new shared folder and read back.

    Later steps read the files instead of repeating the work, a lost
    executor loses nothing, and every run writes its own folder, so no run
    sees another's rows. A scan of known size also lets Spark choose
    broadcasts by measured bytes and split a hot join key. Hashes and addresses
    take half the room with zstd, as its entropy coding knows hexadecimal text.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
