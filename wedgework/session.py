"""Recommended Spark session configuration. The operators do not require these settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "wedgework") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and memory settings are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
