"""SparkSession factory with default settings tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Each default applies only if neither the caller nor the cluster has set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96 default, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Capturing the Python call site of each column expression takes longer than building the expression.
_STARTUP_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def get_session(
    name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
