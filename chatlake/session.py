"""Spark session setup and library configuration."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.chatlake.taskRows"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Defaults, applied only if not set by the caller or the cluster configuration.
_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    BROADCAST_THRESHOLD_KEY: "64m",
}
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # With isolation enabled, each stream restart gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site for each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results are the same with any other session."""
    builder = SparkSession.builder.appName("chatlake").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_rows(spark: SparkSession) -> int:
    """Return the row count at which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size in bytes for broadcasting a join side; negative if broadcasting is disabled."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgt]?)", spark.conf.get(BROADCAST_THRESHOLD_KEY).lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
