"""Spark session configuration for the jobs, which also run on any user-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression makes the wide parsers slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and spark-submit settings take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries keep one state row per pack indefinitely, so state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit's setting applies."""
    builder = SparkSession.builder.appName("pharmaloom")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
