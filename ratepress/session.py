"""Session settings and shared working folders.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
stream checkpoints and written outputs live under the shared folder the
cluster names in `spark.checkpoint.dir`.  Only when that setting is missing
(a laptop or a test) is a fresh temporary folder made and set.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew
# handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratepress", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with DEFAULT_CONF plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options jobs rely on (time zone, dynamic overwrite)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh temporary one only if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratepress-"))
        current = spark.sparkContext.getCheckpointDir()
    return current


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/ratepress/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a `file:` scheme so Python file APIs can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


# Session setting: partitions to deal scanned landings out to before they are parsed.  Unset, the
# scan's own splits serve; set it for tables of few, large row groups.
SCAN_PARTITIONS = "spark.ratepress.scanPartitions"


def spread_scan(df):
    """Deal a plain scan out to as many partitions as the session's SCAN_PARTITIONS says, if it is set."""
    count = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(count)) if count and not df.isStreaming else df


def materialize(df, spark: SparkSession, name: str):
    """Write `df` as a Parquet table under the shared folder and read it back.

    Cuts the lineage of an expensive intermediate result that several later
    steps reuse: they read the written table instead of recomputing it, and a
    lost executor no longer forces the whole parse to run again.
    """
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
