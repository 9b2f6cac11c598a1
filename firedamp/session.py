"""Session-level helpers: shared folders and table access."""

from __future__ import annotations

import gc
import hashlib
import os
import re
import tempfile
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.firedamp.storeDir"


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for model stores and lineage cuts.

    Taken from ``spark.firedamp.storeDir`` when set, else from the session's
    checkpoint folder (``spark.checkpoint.dir``). A session on a local master
    that has neither gets a new scratch folder; on a cluster that would not be
    shared, so there a job stops with an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        path = tempfile.mkdtemp(prefix="firedamp-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or spark.firedamp.storeDir) "
            "to a folder every executor can reach"
        )
    return path.rstrip("/")


def path_missing(error: Exception) -> bool:
    """Whether a read failed only because its path does not exist."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def dataset_key(data_dir: str) -> str:
    """Stable short key for a data folder, used to keep its store apart."""
    norm = os.path.normpath(data_dir)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Folder for everything derived from one data folder: models, versions, streams."""
    return f"{shared_dir(spark)}/firedamp/{dataset_key(data_dir)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's reliable-checkpoint folder, set inside the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return sc.getCheckpointDir()


def checkpoint_lineage(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint into the session's checkpoint folder.

    Used where a plan reads the same intermediate result twice or an iterative
    job would otherwise grow its plan without bound. Reliable checkpoints
    survive executor loss.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished steps from the executors' disks.

    It removes them once Python and the JVM have collected the plans that made them. A driver
    with memory to spare puts that off, and the files of a job with many steps pile up. One
    collection of the JVM is too few, as what Python and Spark's own threads hold is let go with a delay.
    """
    gc.collect()
    for wait in (0.3, 0.3, 0):
        spark.sparkContext._jvm.System.gc()
        time.sleep(wait)
