"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tierwise.runtime import WIDE_FRAME_SETTINGS, is_local_master

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **WIDE_FRAME_SETTINGS,
    # All models and batches reuse the same few hundred generated classes, so cache them to compile each only once.
    # Disable the per-session class loader, which calls the driver for every class name the compiler looks up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode has no network transfer, so use small blocks: training makes thousands of tiny broadcasts, each allocating one.
LOCAL_SETTINGS = {
    "spark.broadcast.blockSize": "256k",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:InitialRAMPercentage=10 -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    local_settings = LOCAL_SETTINGS if master and is_local_master(master) else {}
    builder = SparkSession.builder.appName("tierwise").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
