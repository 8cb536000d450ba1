"""Session helpers: where jobs write their tables, and a session for command-line runs."""

from __future__ import annotations

import hashlib
import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting that names the root folder of written layers and job outputs.
LAKE_ROOT_CONF = "spark.layerlens.lakeRoot"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder that jobs write to.

    The folder is taken from ``spark.layerlens.lakeRoot`` when set, else from the
    cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set on the context).
    It must be visible to every executor. Only a single-machine (``local``) session
    without either setting gets a scratch folder of its own; on a cluster the job fails.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="layerlens-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or spark.layerlens.lakeRoot) "
            "to a folder that every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def cut_lineage(df: DataFrame, rows_per_part: int | None = None) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a frame reading it.

    The rows are cached while the checkpoint is written, so the plan runs once; later
    stages (and retries after a lost executor) read the checkpoint files instead of
    recomputing the lineage.

    A shuffle can leave few rows in hundreds of partitions, and every later pass over them starts a task for each. With
    ``rows_per_part``, partitions are merged until they hold about so many rows or there is one for each core.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        if rows_per_part:
            parts = math.ceil(cached.count() / rows_per_part)
            return cached.coalesce(max(parts, df.sparkSession.sparkContext.defaultParallelism)).checkpoint(eager=True)
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def stored_dir(spark: SparkSession, base_dir: str, part: str) -> str:
    """The lasting folder of ``part`` (a layer, or a stream with its checkpoint) for the collection at ``base_dir``.

    Every run gets the same folder, so a rerun replaces a layer and a stream goes on where it stopped.
    """
    source = base_dir.rstrip("/")
    return f"{shared_dir(spark)}/layerlens/{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:8]}/{part}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/layerlens/{job}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = None, app_name: str = "layerlens") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, Arrow batches)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
