"""SparkSession builders with recommended tuning. No job requires these settings."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each shuffled row packs a block of days, so partition size understates the compute cost.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # A run generates more classes than the default cache of 100, and reuses them per year or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process to set permissions on every local file.
    LOCAL_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, using the master configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("cropsky")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for tables of megabytes to gigabytes."""
    spark = get_or_create_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            # Small memory pages save short tasks the cost of zeroing large ones. This needs the
            # parallel GC, because the default collector allocates a whole heap region per page.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
            **(settings or {}),
        }
    )
    # Checksum files would double the local file count, and Parquet pages have their own checksums.
    file_system_class = spark._jvm.org.apache.hadoop.fs.FileSystem
    file_system_class.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)
    return spark
