"""Session settings and the shared work area.

Jobs that stage data, keep stream checkpoints or publish tables need a folder
every executor can reach.  It is taken from the session, never invented:

1. ``spark.roadlens.workdir`` when set, otherwise
2. ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder), under ``roadlens/``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.roadlens.workdir"


def build_session(app_name: str = "roadlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect to run.

    Crash times are local wall-clock times, so the session zone is UTC to keep
    parsing free of daylight-saving shifts.  Adaptive execution re-plans joins,
    coalesces small shuffle partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def workdir(spark: SparkSession, *parts: str) -> str:
    """Path inside the shared work area of this session."""
    base = spark.conf.get(WORKDIR_CONF, None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            raise RuntimeError(
                f"No shared work area: set {WORKDIR_CONF} or spark.checkpoint.dir to a folder "
                "that every executor can reach")
        base = ckpt.rstrip("/") + "/roadlens"
    return "/".join([base.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a shared folder to go to.

    Uses the cluster's ``spark.checkpoint.dir`` when set; otherwise a
    ``checkpoints`` folder of the roadlens work area.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or workdir(spark, "checkpoints"))


def new_run_id() -> str:
    """Sortable, unique name for one run: UTC time stamp plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
