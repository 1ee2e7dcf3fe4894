"""A Spark session tuned for these jobs. The library also runs in any other session."""

from pyspark.sql import SparkSession

# Static configuration that must be set before the session starts.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs share their initial stages, so caching the generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that the cluster configuration or the caller can override.
DEFAULT_OPTIONS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-category sketches and medians from falling back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `options` overrides `STARTUP_OPTIONS` and `DEFAULT_OPTIONS`."""
    builder = SparkSession.builder.appName("pricelever").config(
        map=STARTUP_OPTIONS | (options or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for option, value in DEFAULT_OPTIONS.items():
        spark.conf.set(option, spark.conf.get(option, value))
    return spark
