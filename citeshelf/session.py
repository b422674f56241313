"""Spark sessions for the CLI and local development. Results never depend on these settings."""

from __future__ import annotations

import sys
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE prefer a shuffled hash join to a sort-merge join when every partition of one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loading ICU case mappings stalls each new JVM for seconds; the JVM's built-in mappings also support Unicode.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The jobs have many stages in common. These two settings let them share codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use a throughput-oriented GC, and vfork to cheaply spawn the `chmod` that Hadoop runs for every local file.
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:MetaspaceSize=256m"
if sys.platform == "linux":
    LOCAL_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


def session() -> SparkSession:
    """Returns a session whose master, memory and parallelism are configured by `spark-submit`."""
    return (
        SparkSession.builder.appName("citeshelf").config(map=SPARK_CONFIG).getOrCreate()
    )


@cache
def _local_checkpoint_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="citeshelf-", ignore_cleanup_errors=True)


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Returns a local-mode session with one shuffle partition per core and a temporary checkpoint directory."""
    local_config = {
        "spark.checkpoint.dir": _local_checkpoint_dir().name,
        "spark.sql.warehouse.dir": f"{_local_checkpoint_dir().name}/warehouse",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        # Catalog text compresses so well that the default minimum of 1 MB would leave most cores idle.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Local tasks are short and would spend much of their time zeroing memory pages of the default size.
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName("citeshelf")
        .master(f"local[{cores}]")
        .config(map=SPARK_CONFIG | local_config)
        .getOrCreate()
    )
