"""Session settings and shared scratch locations.

Results that must survive executor loss, or whose lineage must be cut, are
written below ``spark.checkpoint.dir`` -- the shared folder a cluster names
for that purpose.  The setting is read from the session; only a local-mode
session without it gets a fresh private folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library expects.  Timestamps are UTC and
#: dates are UTC calendar days.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local-mode session without one gets a private folder;
    on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


#: Folders handed out by ``scratch_path`` in this process.
_scratch: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/cartwheel-{name}-{uuid.uuid4().hex[:12]}"
    _scratch.append(path)
    return path


def release_scratch(spark: SparkSession) -> int:
    """Delete the scratch tables that this process has written; returns how many.

    Call it once the results of earlier jobs have been stored or shown: a job's
    DataFrame reads its scratch tables until then.
    """
    jvm, conf, removed = spark._jvm, spark._jsc.hadoopConfiguration(), 0
    while _scratch:
        path = jvm.org.apache.hadoop.fs.Path(_scratch.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed
