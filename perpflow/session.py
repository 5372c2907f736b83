"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC so that day partitions and time text are
# zone-free, adaptive execution to coalesce small shuffles and split skewed
# ones at run time, and no web UI. Coalesced partitions may be as small as
# 256 KB so that a write of many small day folders still runs in parallel;
# large inputs are unaffected.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "perpflow", **conf: str) -> SparkSession:
    """Create or reuse a session with ``JOB_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
