"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Conf key naming the folder where versioned tables, run logs and published
# reports live. When unset, a sub-folder of spark.checkpoint.dir is used.
WAREHOUSE_CONF = "spark.quotaflow.warehouse"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quotaflow", **conf) -> SparkSession:
    """A session with adaptive execution (runtime join choice, skew splits,
    partition coalescing) and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. Only a local run whose session
    names none gets a fresh folder; on a cluster that would be one machine's own
    disk, so it is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="quotaflow-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the engine's written tables."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    # The setting outlives the session; the folder registered from it does not.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/quotaflow-warehouse"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
