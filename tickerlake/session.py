"""Recommended SparkSession configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

SUGGESTED_SETTINGS = {
    # Split skewed partitions in a shuffle join even when an aggregation follows it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs reuse more distinct plan fragments than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording each expression's Python call site makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def session_builder(app_name: str = "tickerlake") -> SparkSession.Builder:
    """Return a builder with `SUGGESTED_SETTINGS`. The launcher sets the master and resources."""
    return SparkSession.builder.config(map=SUGGESTED_SETTINGS).appName(app_name)
