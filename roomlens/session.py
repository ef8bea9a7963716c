"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written against: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed join partitions, and all dates
# are UTC calendar days.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "roomlens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked settings keep the cluster's value
            pass


def _context_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` usable and return the shared scratch folder.

    The folder is the session's ``spark.checkpoint.dir`` (applied to the
    context if it was only set at runtime). Only ``local[...]`` sessions
    without one get a fresh folder in /tmp, which is then the whole
    cluster's disk; any other session without the setting is an error.
    """
    current = _context_dir(spark)
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
    elif spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roomlens-ckpt-", dir="/tmp"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return _context_dir(spark).rstrip("/")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, as named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there.
    """
    return ensure_checkpoint_dir(spark)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared scratch folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
