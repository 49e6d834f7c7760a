"""Helpers for running checkpointed streams and replaying stored tables through them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pathcredit.sources.files import StorageFolder
from pathcredit.sources.warehouse import Warehouse

# Feed name for micro-batch IDs in tables that also receive numbered batch loads.
STREAM = "stream"
# Approximate input bytes per micro-batch when processing a backlog.
BATCH_BYTES = 64 << 30

StreamJob = Callable[[DataFrame], StreamingQuery]


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from ``source_dir``, reading about ``batch_bytes`` per trigger."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_dir)
    )


def create_stream_writer(
    stream: DataFrame, warehouse: Warehouse, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to the warehouse under ``name``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = warehouse.progress(name)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def replay_as_stream(
    df: DataFrame, arrival_col: Column, job: StreamJob, landing_dir: str
) -> None:
    """Replay every row of a stored table through a streaming job, simulating two scheduled runs.

    The first run processes the backlog and stops. Rows whose ``arrival_col`` is the maximum or null
    land between the runs and are picked up on restart. Rerunning a replay with the same
    ``landing_dir`` does not publish any files twice.
    """
    spark = df.sparkSession
    in_backlog = (
        arrival_col < F.lit(df.agg(F.max(arrival_col)).first()[0])
    ).eqNullSafe(True)
    for name, batch_df in ("backlog", df.where(in_backlog)), (
        "rest",
        df.where(~in_backlog),
    ):
        source_dir = publish_files_once(
            spark, landing_dir, name, batch_df.write.parquet
        )
        job(
            read_parquet_stream(spark, f"{source_dir}/*", df.schema.toDDL())
        ).awaitTermination()


def publish_files_once(
    spark: SparkSession, landing_dir: str, name: str, write_fn: Callable[[str], object]
) -> str:
    """Atomically publish ``write_fn``'s output once per ``name`` and return the directory to watch."""
    root_dir = StorageFolder(spark, landing_dir)
    published_dir = StorageFolder(spark, f"{landing_dir}/landed")
    if name not in published_dir.entries():
        staging_name = root_dir.fresh_name("draft")
        write_fn(root_dir / staging_name)
        published_dir.create()
        root_dir.publish(staging_name, f"landed/{name}")
    return published_dir.path
