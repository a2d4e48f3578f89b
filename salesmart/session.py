"""Build a Spark session tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of each column expression costs more than planning a wide model.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs or files to the session, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # One run compiles code for about 30 tables, far exceeding the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

# Cluster and spark-submit settings take precedence over these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # The lake is partitioned by day. Partition discovery needs only a few tasks, not one per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("salesmart").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
