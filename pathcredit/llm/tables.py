"""Read the corpus tables from a directory containing one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.sources.files import StorageFolder

# Grades derived from the labels table, in ascending order.
JUNK, OFFENSIVE, CLEAN = GRADES = range(3)

_REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table.

    A single medium-sized file usually has one row group and would be processed by one task, so it
    is repartitioned across all cores.
    """
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if len(df.inputFiles()) == 1:
        if (
            StorageFolder(spark, data_dir).size_of(f"{name}.parquet")
            in _REPARTITION_SIZE_RANGE
        ):
            return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled ``doc_id`` with its ``grade``: junk, well written but toxic, or clean.

    A null ``quality`` gives a null grade, and a null ``toxic`` flag is treated as not toxic.
    """
    toxicity_grade = F.when(F.col("toxic") == 1, OFFENSIVE).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
