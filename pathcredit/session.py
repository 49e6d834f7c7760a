"""Spark session configuration tuned for these jobs. They also run on any other session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The default INT96 encoding has no statistics for data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Refreshes and solvers reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session on ``cores`` local cores, defaulting to the spark-submit master."""
    builder = SparkSession.builder.appName("pathcredit").config(map=SPARK_CONFIG)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", "8"
        )
    return builder.config(map=settings or {}).getOrCreate()
