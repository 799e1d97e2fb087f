"""SparkSession factories with settings tuned for this project's jobs."""

import os

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Parallelize small inputs across all cores without allocating a large buffer per task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m",
    # Reduce startup and query planning overhead, which dominates on small inputs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
}


def create_cluster_session(app_name: str = "reelwire") -> SparkSession:
    """Create a session that leaves master, memory and partition counts to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def create_local_session(
    cores: int | None = None, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    cores = cores or os.cpu_count()
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reelwire")
        .config(map=SETTINGS | LOCAL_SETTINGS | resource_settings | (settings or {}))
        .getOrCreate()
    )
