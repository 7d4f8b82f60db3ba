"""Spark session creation and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # A reading compresses to about six bytes, so Spark's minimum split size of 4 MB would assign
    # 700,000 rows to one core while the others idle. Splits of large inputs are unaffected.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply performance defaults to unset options. None of them affects query results."""
    defaults = dict(SQL_DEFAULTS)
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(2 * cores)
        # Local task overhead is negligible, so parallelize even small writes spanning many days.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
    elif spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Start with many shuffle partitions and let AQE coalesce the small ones.
        num_partitions = max(8 * cores, 2000)
        defaults["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    options = {
        "spark.app.name": "gaugehouse",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression slows plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A job reuses several hundred generated classes; Spark caches only 100 by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **(settings or {}),
    }
    return apply_defaults(SparkSession.builder.config(map=options).getOrCreate())
