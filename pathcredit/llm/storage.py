"""Helpers for intermediate tables and for files that tasks write directly to shared storage.

Each task attempt writes uniquely named files and returns a metadata row for each. Spark commits
those rows as the folder's manifest, so readers never see files from uncommitted attempts.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pathcredit.sources.scratch import staging_folder

Materializer = Callable[[DataFrame], DataFrame]


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back to truncate the lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a shared folder that is deleted on exit."""
    with staging_folder(spark, purpose) as folder:
        yield lambda df: write_and_reread(df, f"{folder}/{uuid.uuid4().hex}")


def manifest_path(folder: str) -> str:
    """Return the path of the manifest that lists a folder's committed files."""
    return f"{folder}/manifest"


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition to about one ``file`` per partition, since each is enough work for one task."""
    return files.repartitionByRange(max(files.count(), 1), "file")


def unique_attempt_filename(suffix: str) -> str:
    """Return a file name that is unique across all task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing without compression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as an input stream, decompressing it if its extension indicates a codec."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
