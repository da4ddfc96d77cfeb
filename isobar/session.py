"""Spark session defaults and the shared workspace where jobs write snapshots.

Every job that cuts lineage or publishes a table writes below the folder the
cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; when it is unset and Spark runs in local mode (unit tests, a laptop)
a private folder is created once per session.  On a cluster with no checkpoint
folder configured the jobs refuse to run rather than write to a machine-local
path that other executors cannot see.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.isobar.warehouse"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "isobar", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    The session time zone is pinned to UTC: local wall-clock columns are
    ``TIMESTAMP_NTZ`` and instants are compared in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only in local mode, when it is unset,
    a fresh folder is created and registered for the rest of the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="isobar-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published snapshots, staging tables, model stores and logs."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/isobar-warehouse"
