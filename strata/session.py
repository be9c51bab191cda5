"""Session settings the jobs rely on, and where they keep their files.

* All jobs work in UTC: timestamps are cast to text and read from text in the session time
  zone, so the jobs pin it.
* Written tables go under a warehouse root: ``strata.warehouse.dir`` when set, else Spark's
  own ``spark.sql.warehouse.dir``.  On a cluster both name shared storage.
* Lineage is cut with reliable checkpoints in the folder the cluster names in
  ``spark.checkpoint.dir``; only when the session has none does the library choose one, under
  the warehouse root (never a machine-local temporary folder).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "strata.warehouse.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job's text forms assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_root(spark: SparkSession) -> str:
    """Where written tables go: strata.warehouse.dir, else spark.sql.warehouse.dir."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the warehouse for one job run's tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/strata-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the warehouse only when none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    target = named or f"{warehouse_root(spark)}/strata-checkpoints"
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


@contextmanager
def evaluated_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several uses in a row: the first keeps its rows on the executors' disks, the others read those.

    Rows lost with an executor are computed again.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
