"""Session helpers: building a session and locating shared folders.

Jobs never pick machine-local folders themselves.  Stored tables live under
the session's ``spark.sql.warehouse.dir`` (or ``terrace.warehouse.dir`` when
set) and lineage is cut in the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "terrace.warehouse.dir"


def build_session(app_name: str = "terrace", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and UTC time.

    ``master`` and ``conf`` are applied only when given, so on a cluster the
    submit-time settings stay in charge.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of stored tables, from the session's settings."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder the cluster names; fail when there is none.

    Reliable checkpoints must land on storage every executor can reach, so
    the folder has to come from the cluster's ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
