"""SparkSession builder and default configuration for taxaforge jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run hundreds of distinct stages; the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every expression makes large plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("taxaforge")
    if master:
        builder = builder.master(master)
        # Unix sockets start short Python tasks faster, but cluster paths can be too long for them.
        builder = builder.config(
            "spark.python.unix.domain.socket.enabled", master[:6] == "local["
        )
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
