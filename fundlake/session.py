"""Session construction and the shared folder used to cut lineage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "fundlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the pipeline.

    Adaptive execution re-plans joins and partition counts at run time, and its
    skew-join rule splits oversized join partitions (one institutional account
    or one large fund class can hold a large share of all rows).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it.  The
    folder must be set on the session (on a cluster it points to shared
    storage); a missing setting is an error rather than a silent fallback to a
    machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Like :func:`checkpoint_root`, but a local-mode session without the setting gets a
    fresh folder of its own (tests and single-machine runs).  A cluster session
    must name its shared folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    import tempfile
    path = tempfile.mkdtemp(prefix="fundlake-")
    spark.sparkContext.setCheckpointDir(path)
    try:
        spark.conf.set("spark.checkpoint.dir", path)
    except Exception:
        # Some deployments reject changing core settings at run time; the
        # context's checkpoint folder above is what checkpoints use.
        pass
    return path


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs below the shared checkpoint folder."""
    import uuid
    return join_path(ensure_checkpoint_root(spark), "fundlake", purpose, uuid.uuid4().hex[:12])


def join_path(root: str, *parts: str) -> str:
    """Join path parts; works for local paths and URIs such as ``s3a://``."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
