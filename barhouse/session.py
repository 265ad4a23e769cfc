"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, a long-running stream keeps the checkpoints of all its micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run reuses more distinct plans than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "barhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They affect performance only, never results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
