"""SparkSession factories for the CLI and local development."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(app_name: str = "shelfrank") -> SparkSession:
    """Create a session that takes its master, memory and shuffle partition count from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=_SESSION_CONFIG).getOrCreate()
    )


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local-mode session with minimal logging and one shuffle partition per core."""
    local_config = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return (
        SparkSession.builder.appName("shelfrank")
        .config(map=_SESSION_CONFIG | local_config)
        .getOrCreate()
    )
