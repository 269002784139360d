"""Session settings and the shared work folder.

All jobs treat timestamps as UTC instants and derive dates in UTC, so the
session time zone is pinned to UTC.  Jobs that write intermediate tables or
streaming checkpoints put them under a shared folder derived from
``spark.checkpoint.dir``; a folder of our own is only created when that is
unset and Spark runs in local mode (tests, notebooks).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "hirelens.workspace.dir"

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces partitions at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and key texts depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, staging paths and checkpoints.

    Order: ``hirelens.workspace.dir``; else ``<spark.checkpoint.dir>/hirelens``.
    When neither is set and the master is local, a fresh folder is created and
    registered as the checkpoint directory.  On a cluster an unset checkpoint
    directory is an error: a machine-local folder would not survive the loss of
    an executor.
    """
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) so jobs can cut lineage and stage output")
        ckpt = tempfile.mkdtemp(prefix="hirelens-ckpt-")
        spark.sparkContext.setCheckpointDir(ckpt)
        spark.conf.set("spark.checkpoint.dir", ckpt)
    root = ckpt.rstrip("/") + "/hirelens"
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the workspace for one job run."""
    return f"{workspace_root(spark)}/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    root = workspace_root(spark)
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        ckpt = root + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt
