"""Spark session settings for these jobs, and the shared folder for written state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle partitions,
# splits skewed ones and turns a sort-merge join into a broadcast join only after measuring
# the smaller side at run time, below spark.sql.autoBroadcastJoinThreshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fundlens", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (dots written as underscores allowed)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **{k.replace("_", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written state: ``spark.checkpoint.dir`` when set.

    Falls back to the checkpoint directory of the SparkContext. A session on one machine may
    do without either and use its warehouse; on a cluster that folder might be machine-local,
    so a missing setting is an error there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def run_dir(spark: SparkSession, prefix: str = "fundlens-run") -> str:
    """A fresh folder under the shared folder for one run's tables."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{prefix}-{uuid.uuid4().hex}")
