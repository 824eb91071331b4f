"""Run settings shared by every layer.

All reads of "now" go through one ``as_of`` value so that a run is
repeatable: cleaning drops lines after it, the not-future check counts lines
after it and the SQL top-customer window ends at it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Default reporting time, in UTC: the "now" of cleaning, checks and the SQL 30-day window.
DEFAULT_AS_OF = "2025-11-07 00:00:00"

# Largest part of a joined table, after its shuffle, that adaptive execution holds as a hash table.
HASHED_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def utc_instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text, whatever the session zone."""
    return F.to_timestamp(F.lit(f"{text}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one pipeline run.

    ``as_of`` is a UTC wall-clock text ``yyyy-MM-dd HH:mm:ss``. ``run_id``
    names the run's stored snapshots.
    """

    as_of: str = DEFAULT_AS_OF
    run_id: str = field(default_factory=new_run_id)

    def as_of_col(self) -> Column:
        return utc_instant(self.as_of)


def ensure_utc(spark: SparkSession) -> None:
    """Calendar parts are defined in UTC; pin the session zone to it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_hashed_joins(spark: SparkSession) -> None:
    """Join order lines to a large customer table by hashing the customers, not by sorting the lines.

    The few customers of a shuffled part fit in memory. A sort would hold
    all lines of one phone in one task, and a busy phone has a tenth of them.
    A limit set by the caller stays.
    """
    if spark.conf.get(HASHED_JOIN_LIMIT) in ("0", "0b"):
        spark.conf.set(HASHED_JOIN_LIMIT, "64MB")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored layers, streaming progress and checkpoints live below it, so that
    every executor and a restarted job see the same files.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return found.rstrip("/")
