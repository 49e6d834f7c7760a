"""Read the input tables from a folder that contains one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from pathcredit import schemas
from pathcredit.sources.files import StorageFolder


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, which avoids a schema inference job."""
    return spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the touch log."""
    return read_dataset(spark, data_dir, "touches")


def get_touches_source_id(spark: SparkSession, data_dir: str) -> str:
    """Return the source ID that stored tables record for this touch log: its path and size."""
    folder = StorageFolder(spark, data_dir)
    return f"{folder / 'touches.parquet'} of {folder.size_of('touches.parquet')} bytes"


def read_touch_batches(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Return one DataFrame per ``batch_no``, in ascending order. Only the numbers are collected."""
    batches_df = read_dataset(spark, data_dir, "touch_batches")
    batch_numbers = sorted(
        row.batch_no for row in batches_df.select("batch_no").distinct().collect()
    )
    return {
        batch_no: batches_df.where(batches_df.batch_no == batch_no)
        for batch_no in batch_numbers
    }
