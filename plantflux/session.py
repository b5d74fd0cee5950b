"""Spark session defaults for the library's jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "plantflux",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for stream state, run folders and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; only when that is unset
    (a local session) does the library pick a fresh folder of its own; on a
    cluster, where no other host would see it, that is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all hosts share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantflux-ckpt-"))
    return sc.getCheckpointDir()


# Most rows a per-key table (one row per tag, or per tag and pick) may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df, max_rows: int = BROADCAST_MAX_ROWS):
    """Materialise a per-key table and broadcast it only when its row count is within ``max_rows``.

    Joining the readings with such a table then never shuffles the readings for
    the join; above the bound the join falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    m = cut_lineage(df)
    return F.broadcast(m) if m.count() <= max_rows else m


def cut_lineage(df):
    """Write a (small) DataFrame as a table in the shared checkpoint folder and read it back.

    Used for per-tag planning tables that several branches of a plan read, so
    they are computed once instead of once per branch, and for tables whose
    size must be known before they are broadcast.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
