"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job of the library benefits from: adaptive execution with
# partition coalescing and skew-join splitting, UTC as the session clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "groupstats",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and written intermediate tables live
    here, so they survive the loss of any executor. The setting is read from
    the session; a job never falls back to a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster before running jobs that write state")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/groupstats/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_folder(spark)}/groupstats/rdd")


def has_shared_folder(spark: SparkSession) -> bool:
    try:
        shared_folder(spark)
    except RuntimeError:
        return False
    return True


def cut_lineage(df):
    """Materialise ``df`` reliably in the shared folder and cut its lineage.

    Used where a small aggregated table feeds several later stages; a lost
    executor then re-reads the checkpoint instead of recomputing the scan.
    Without a shared folder the table is only persisted (memory and disk),
    which keeps the answer but not the cut, and a warning says so.
    """
    spark = df.sparkSession
    if not has_shared_folder(spark):
        log.warning("spark.checkpoint.dir is not set; persisting instead of checkpointing")
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)
