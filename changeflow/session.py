"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results never depend on these settings, so any other session works too.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs rerun the same plans, so cache the generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName("changeflow").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()
