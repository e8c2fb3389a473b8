"""Versioned wallet-cluster state.

Each fold of new transactions reads one saved version and writes the next
under its own batch id, so a run never overwrites the state it reads and a
failed fold leaves the previous version intact.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import clustering


class ClusterState:
    """``(address, cluster_id)`` versions stored as ``<root>/batch=<id>/<attempt>``.

    A version is its first complete attempt; what a stopped run left is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        return p.getFileSystem(conf), p

    def _complete(self) -> dict[int, str]:
        """The folder of each complete version by batch id, in order."""
        fs, p = self._fs()
        found = fs.globStatus(p.suffix("/batch=*/*/_SUCCESS")) or []
        folders = sorted(str(s.getPath().getParent().toString()) for s in found)
        return {int(f.rsplit("/", 2)[1].split("=", 1)[1]): f for f in reversed(folders)}

    def versions(self) -> list[int]:
        """Batch ids with a complete saved version, in order."""
        return sorted(self._complete())

    def load(self, batch_id: int | None = None) -> DataFrame:
        """A saved version; the latest when ``batch_id`` is None."""
        if batch_id is None:
            vs = self.versions()
            if not vs:
                raise FileNotFoundError(f"no cluster state under {self.root}")
            batch_id = vs[-1]
        return self.spark.read.parquet(self._complete()[batch_id])

    def save(self, batch_id: int, clusters: DataFrame) -> DataFrame:
        """Write a version; an existing version is kept as is."""
        if batch_id not in self.versions():
            clusters.select("address", "cluster_id").write.mode("errorifexists").parquet(f"{self.path(batch_id)}/{time.time_ns():020d}")
        return self.load(batch_id)

    def fold(self, batch_id: int, new_inputs: DataFrame, new_outputs: DataFrame) -> DataFrame:
        """Fold new ``(tx_hash, address)`` input and output rows into the latest
        version before ``batch_id`` and save the result as ``batch_id``.

        Re-running a batch that is already saved returns the saved version.
        """
        done = self.versions()
        if batch_id in done:
            return self.load(batch_id)
        earlier = [v for v in done if v < batch_id]
        if not earlier:
            raise FileNotFoundError(f"no cluster state before batch {batch_id} under {self.root}")
        previous = self.load(earlier[-1])
        return self.save(batch_id, clustering.fold_clusters(previous, new_inputs, new_outputs))
