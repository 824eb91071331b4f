"""Stored runs: datasets per layer and attempt, committed by a manifest.

Layout under ``root``::

    {run_id}/{layer}/attempt={attempt}/{dataset}/      Parquet
    {run_id}/_manifests/{layer}/attempt={attempt}/     one JSON record

A layer counts as done only once its manifest exists, and the manifest is
written after every dataset of the layer. Readers resolve a dataset through
the newest manifest of its layer, so output of a stopped attempt is never
read, a re-run replaces what readers see, and no stored dataset ever mixes
rows of two attempts. Nothing is deleted: superseded attempts stay where
they are until the operator's retention policy removes them.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LAYERS = ["bronze", "silver", "gold"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except AnalysisException:
            return False


def one_row(spark: SparkSession, record: dict) -> DataFrame:
    """A frame of one row made inside Spark, with no Python worker to start for it."""
    return spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(name) for name, value in record.items()])


def new_attempt_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:6]


@dataclass
class Committed:
    layer: str
    attempt: str
    datasets: dict[str, int]
    info: dict


class RunStore:
    """Datasets of one run under a root folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id

    def run_path(self) -> str:
        return f"{self.root}/{self.run_id}"

    def dataset_path(self, layer: str, dataset: str, attempt: str) -> str:
        return f"{self.run_path()}/{layer}/attempt={attempt}/{dataset}"

    def manifest_path(self, layer: str) -> str:
        return f"{self.run_path()}/_manifests/{layer}"

    def write(self, df: DataFrame, layer: str, dataset: str, attempt: str) -> int:
        """Write one dataset of an attempt as Parquet; return its row count.

        The count is observed while writing, so the data is not read twice.
        """
        obs = Observation(f"{layer}_{dataset}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("records"))
        observed.write.mode("errorifexists").parquet(self.dataset_path(layer, dataset, attempt))
        return int(obs.get.get("records", 0) or 0)

    def write_many(self, frames: dict[str, DataFrame], layer: str, attempt: str, parallel: int = 4) -> dict[str, int]:
        """Write independent datasets as concurrent Spark jobs; return their row counts.

        Small datasets leave most executors idle when written one after the
        other; submitting them together lets the scheduler fill the cluster.
        """
        if not frames:
            return {}
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
            futures = {name: pool.submit(self.write, df, layer, name, attempt) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def commit(self, layer: str, attempt: str, datasets: dict[str, int], info: dict | None = None) -> Committed:
        """Mark a layer done: one JSON record naming every dataset of the attempt."""
        record = {
            "layer": layer,
            "attempt": attempt,
            "committed_at": datetime.now(timezone.utc).isoformat(),
            "committed_ns": time.time_ns(),
            "datasets": json.dumps(datasets, sort_keys=True),
            "info": json.dumps(info or {}, sort_keys=True, default=str),
        }
        one_row(self.spark, record).write.mode("errorifexists").json(f"{self.manifest_path(layer)}/attempt={attempt}")
        return Committed(layer, attempt, datasets, info or {})

    def committed(self, layer: str) -> Committed | None:
        """The newest commit of a layer, or None when the layer never completed."""
        if not path_exists(self.spark, self.manifest_path(layer)):
            return None
        try:
            manifests = self.spark.read.json(self.manifest_path(layer))
        except AnalysisException:
            return None
        if "committed_ns" not in manifests.columns:
            return None
        rows = manifests.orderBy(F.desc("committed_ns")).limit(1).collect()
        if not rows:
            return None
        row = rows[0]
        return Committed(layer, row["attempt"], json.loads(row["datasets"]), json.loads(row["info"]))

    def read(self, layer: str, dataset: str) -> DataFrame:
        """A dataset of the newest committed attempt of its layer."""
        done = self.committed(layer)
        if done is None or dataset not in done.datasets:
            raise LookupError(f"{layer}/{dataset} is not stored in run {self.run_id}")
        return self.spark.read.parquet(self.dataset_path(layer, dataset, done.attempt))
