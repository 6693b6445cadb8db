"""Spark session setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The larger jobs generate far more classes than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so have Spark split such code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column costs more than running the smaller reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, the cluster and its sizing come from ``spark-submit``."""
    builder = SparkSession.builder.appName("musterroll").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and settings, but its own temporary views."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in one JVM, and therefore share disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
