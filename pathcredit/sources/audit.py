"""Audit log with one Parquet row per committed write to a stored table.

Data is staged in a new folder and committed once an audit record references that folder. Writes
are therefore atomic: an interruption leaves the table in either its old or its new state. The log
is append-only and is queried with Spark.
"""

from dataclasses import asdict, dataclass, fields
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcredit.sources.files import StorageFolder

HISTORY_SCHEMA = (
    "version bigint, finished_at timestamp, operation string, batch_no int, rows_inserted bigint, "
    "rows_changed bigint, rows_deleted bigint, rows_total bigint, feed string, request_id string, "
    "source string, log_version bigint, models array<string>"
)
AUDIT_SCHEMA = (
    f"{HISTORY_SCHEMA}, withdrawn boolean, files array<struct<name: string, size: bigint>>, "
    "frequent_users array<struct<uid: string, touches: bigint, heavy_since: bigint>>, "
    "kind string, columns string, buckets int, write_id string, base_id string, bytes_added bigint"
)


class ProvenanceError(ValueError):
    """Raised when a stored table's source log or batches do not match what a job requires."""


@dataclass(frozen=True)
class WriteProvenance:
    """Idempotency key and lineage metadata for a write.

    The idempotency key is either ``batch_no`` within a ``feed``, or ``request_id``. ``source``
    identifies a touch log and ``log_version`` is its latest version reflected in the rows; that
    log's own audit records list the batches included. ``models`` lists the models whose shares are
    current at that version. A batch also records its ``files`` and the log's ``frequent_users``.
    """

    batch_no: int | None = None
    feed: str | None = None
    request_id: str | None = None
    withdrawn: bool = False
    source: str | None = None
    log_version: int | None = None
    models: list[str] | None = None
    files: list[dict] | None = None
    frequent_users: list[dict] | None = None

    @property
    def is_named(self) -> bool:
        """Whether the write has an idempotency key for detecting retries."""
        return self.batch_no is not None or self.request_id is not None

    @property
    def provenance(self) -> tuple[str | None, int | None]:
        """The source log and version. Tables with equal values derive from the same touches."""
        return self.source, self.log_version


@dataclass(frozen=True, kw_only=True)
class AuditRecord(WriteProvenance):
    """An audit log entry. ``rows_total`` is the previous total plus inserted minus deleted rows.

    ``write_id`` identifies the write's data folder, and ``base_id`` the latest write that created
    or overwrote the table. Both sort in version order.
    """

    version: int
    finished_at: datetime
    operation: str
    rows_inserted: int
    rows_changed: int
    rows_deleted: int
    rows_total: int
    kind: str
    columns: str
    buckets: int | None
    write_id: str
    base_id: str
    bytes_added: int

    @property
    def cause(self) -> WriteProvenance:
        """The provenance fields, for propagating to downstream tables."""
        return WriteProvenance(
            **{
                field.name: getattr(self, field.name)
                for field in fields(WriteProvenance)
            }
        )


class AuditLog:
    """Log of one table's committed writes, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StorageFolder(spark, folder)
        self._latest: AuditRecord | None = None

    def rows(self) -> DataFrame:
        """Read the audit log as a DataFrame."""
        paths = [self.folder.path] if self.folder.has(_version_file_name(0)) else []
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def find(self, condition: Column | str) -> AuditRecord | None:
        """Return the latest record matching ``condition``, or None if there is no match."""
        if not self.folder.has(_version_file_name(0)):
            return None
        row = self.rows().where(condition).orderBy(F.desc("version")).first()
        return row and AuditRecord(**row.asDict(recursive=True))

    def latest(self) -> AuditRecord | None:
        """Return the latest record, cached until a newer version is committed."""
        if self.folder.has(
            _version_file_name(self._latest.version + 1 if self._latest else 0)
        ):
            self._latest = self.find("true")
        return self._latest

    def at(self, version: int) -> AuditRecord:
        """Return the record for the given version."""
        latest = self.latest()
        return (
            latest
            if latest.version == version
            else self.find(F.col("version") == version)
        )

    def append(self, record: AuditRecord) -> None:
        """Append a record atomically, failing if its version has already been committed."""
        schema = StructType.fromDDL(AUDIT_SCHEMA)
        arrow_table = pa.Table.from_pylist([asdict(record)], to_arrow_schema(schema))
        staging_name = self.folder.fresh_name(".draft")
        writer = self.spark.createDataFrame(arrow_table, schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(self.folder / staging_name)
        self.folder.publish(staging_name, _version_file_name(record.version))
        self._latest = record


def _version_file_name(version: int) -> str:
    return f"{version:010d}"
