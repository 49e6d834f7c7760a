"""Versioned Parquet tables that jobs can safely resume writing to after a restart.

Writes never modify files that readers use. Each write goes to its own folder and is then committed
to the table's :mod:`~pathcredit.sources.audit` log. Concurrent writers are not supported.

A :class:`Table` is fully rewritten on each write, which suits reports. Large tables are append-only:
see :class:`~pathcredit.sources.logs.LogTable` and :class:`~pathcredit.sources.keyed.KeyedTable`.
"""

import math
import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcredit.sources import catalog
from pathcredit.sources.audit import (
    HISTORY_SCHEMA,
    AuditLog,
    WriteProvenance,
    ProvenanceError,
    AuditRecord,
)
from pathcredit.sources.files import StorageFolder

# Compaction targets the larger file size, but goes down to the smaller to keep all cores busy.
SMALL_FILE_BYTES = 1 << 20
TARGET_FILE_BYTES = 128 << 20
# Retain recent versions, since a reader may still be using one that was just replaced.
VERSIONS_KEPT = 3
# Subfolder for the partitions of an append-only table.
APPENDED = "appended"

_WRITE_ID = re.compile(r"v(\d{10})-[0-9a-f]{32}")


def version_of(write_id: str) -> int:
    """Parse the table version from a write ID or its folder name."""
    return int(_WRITE_ID.search(write_id)[1])


def counted(rows: DataFrame, **conditions: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts the rows matching each condition during the write."""
    counts = Observation()
    count_exprs = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return rows.observe(counts, *count_exprs), counts


class Table:
    """A table whose current rows are the snapshot from its latest write.

    A table created by another tool, with the same name or in the same folder, is treated as
    existing and read-only.
    """

    def __init__(self, spark: SparkSession, database: str, name: str, folder: str):
        self.spark = spark
        self.database = database
        self.name = name
        self.folder = StorageFolder(spark, folder)
        self.audit = AuditLog(spark, self.folder / "_audit/writes")
        self._shown: AuditRecord | None = None

    def sql_name(self, suffix: str = "") -> str:
        """Return the quoted name of the table, or of the auxiliary table with this suffix."""
        return catalog.identifier(self.database, self.name + suffix)

    def latest(self) -> AuditRecord | None:
        """Return the audit record of the latest committed write, if any."""
        record = self.audit.latest()
        if record and record.kind != type(self).__name__:
            raise TypeError(
                f"{self.name} is stored as a {record.kind}, not a {type(self).__name__}"
            )
        return record

    def exists(self) -> bool:
        """Return whether the table has a committed write or was created by another tool."""
        return self.latest() is not None or self._is_foreign()

    def has(self, provenance: WriteProvenance) -> bool:
        """Return whether the latest write was for this batch or request."""
        return (
            provenance.is_named
            and (latest := self.latest()) is not None
            and latest.cause == provenance
        )

    def require_source(self, source: str | None) -> None:
        """Raise ``ProvenanceError`` if the table was built from a log other than ``source``."""
        if (latest := self.latest()) and (source is None or latest.source != source):
            raise ProvenanceError(
                f"{self.name} was built from another log ({latest.source or 'not recorded'}); "
                f"keep the tables of {source or 'a new log'} in a warehouse of their own"
            )

    def read(self) -> DataFrame:
        """Read the table from the catalog, registering it first if needed."""
        if latest := self.latest():
            if not self.spark.catalog.tableExists(self.sql_name()):
                self._forget()
            self._show(latest)
        elif not self._is_foreign():
            raise FileNotFoundError(
                f"{self.name} has not been stored in {self.folder.path}"
            )
        elif not catalog.is_unaudited_table(self.spark, self.sql_name()):
            catalog.register_existing_parquet(
                self.spark, self.sql_name(), self.folder.path
            )
        return self.spark.table(self.sql_name())

    def history(self) -> DataFrame:
        """Return each committed write with its timestamp, row counts and provenance, newest first."""
        writes_df = self.audit.rows().select(StructType.fromDDL(HISTORY_SCHEMA).names)
        return writes_df.orderBy(F.desc("version"))

    def unused_folders(self) -> list[str]:
        """List the folders that no retained version references, for a retention job to delete.

        A run cleans up only the folders it wrote; these are left over from other runs.
        """
        return [self.folder / name for name in self._superseded()]

    def create(
        self, rows: DataFrame, provenance: WriteProvenance = WriteProvenance()
    ) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and read it back."""
        return self.read() if self.exists() else self.replace(rows, provenance)

    def replace(
        self, rows: DataFrame, provenance: WriteProvenance = WriteProvenance()
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        if not self.has(provenance):
            rows, counts = counted(rows, total="true")
            self._begin_anew(self._save(rows), rows, provenance, counts.get["total"])
        return self.read()

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        provenance: WriteProvenance = WriteProvenance(),
    ) -> DataFrame:
        """Upsert ``rows`` by ``key``, keeping unmatched stored rows, and read the table back.

        Key matching is null-safe, so the merge is idempotent. Duplicate keys in ``rows`` are an error.
        """
        if self.has(provenance) or not self.latest():
            return self.replace(rows, provenance)
        merged_df, counts = counted(
            self.read()
            .withColumn("_fresh", F.lit(False))
            .unionByName(rows.withColumn("_fresh", F.lit(True)))
            .withColumn("_sources", F.count_if("_fresh").over(Window.partitionBy(*key)))
            .where(
                "assert_true(_sources <= 1, 'the rows to merge repeat a key') IS NULL"
            )
            .where("_fresh OR _sources = 0"),
            total="true",
            fresh="_fresh",
        )
        merged_df = merged_df.drop("_fresh", "_sources")
        write_id = self._save(merged_df)
        inserted = counts.get["total"] - self.latest().rows_total
        changed = counts.get["fresh"] - inserted
        self._record(
            "MERGE", provenance, write_id, (inserted, changed, 0), anew=merged_df.schema
        )
        return self.read()

    def cluster(self, column: str) -> DataFrame:
        """Compact the table into sorted files with non-overlapping ranges of ``column``.

        Lookups on that column can then use Parquet statistics to skip all but one file. The file
        count depends on the table size and never increases. Tables created by other tools are
        left unchanged.
        """
        rows = self.read()
        latest = self.latest()
        request_id = f"cluster by {column}"
        if latest is None or latest.request_id == request_id:
            return rows
        size, num_files = self._usage()
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, size // SMALL_FILE_BYTES
        )
        num_files = max(
            1, min(num_files, max(math.ceil(size / TARGET_FILE_BYTES), parallelism))
        )
        write_id = self._save(
            rows.repartitionByRange(num_files, column).sortWithinPartitions(column)
        )
        self._record(
            "OPTIMIZE", self._upkeep(request_id), write_id, (0, 0, 0), anew=rows.schema
        )
        return self.read()

    def _upkeep(self, request_id: str) -> WriteProvenance:
        """Build the provenance for a maintenance write that changes no rows."""
        (source, version), models = self.latest().provenance, self.latest().models
        return WriteProvenance(
            request_id=request_id, source=source, log_version=version, models=models
        )

    def _new_write_id(self, prefix: str = "") -> str:
        if self._is_foreign():
            raise FileExistsError(
                f"{self.name} was stored by other means and is not written to"
            )
        version = latest.version + 1 if (latest := self.latest()) else 0
        return self.folder.fresh_name(f"{prefix}v{version:010d}").removeprefix(prefix)

    def _save(self, rows: DataFrame) -> str:
        write_id = self._new_write_id()
        rows.write.parquet(self.folder / write_id)
        return write_id

    def _begin_anew(
        self, write_id: str, rows: DataFrame, provenance: WriteProvenance, total: int
    ) -> None:
        previous = self.latest()
        counts = total, 0, previous.rows_total if previous else 0
        self._record(
            "REPLACE" if previous else "CREATE",
            provenance,
            write_id,
            counts,
            anew=rows.schema,
        )

    def _record(
        self,
        operation: str,
        provenance: WriteProvenance,
        write_id: str,
        counts: tuple[int, int, int],
        anew: StructType | None = None,
        size: int = 0,
    ) -> None:
        """Commit a write to the audit log. For a full rewrite, pass its schema as ``anew``."""
        previous, (inserted, changed, deleted) = self.latest(), counts
        record = AuditRecord(
            **vars(provenance),
            version=previous.version + 1 if previous else 0,
            finished_at=datetime.now(UTC),
            operation="WITHDRAW" if provenance.withdrawn else operation,
            rows_inserted=inserted,
            rows_changed=changed,
            rows_deleted=deleted,
            rows_total=(previous.rows_total if previous else 0) + inserted - deleted,
            kind=type(self).__name__,
            columns=anew.toNullable().toDDL() if anew else previous.columns,
            buckets=self._buckets(),
            write_id=write_id,
            base_id=write_id if anew else previous.base_id,
            bytes_added=0 if anew else previous.bytes_added + size,
        )
        self.audit.append(record)
        self._show(record)
        for name in self._superseded() if anew else ():
            self.folder.discard_if_own(name)

    def _buckets(self) -> int | None:
        return None

    def _write_folders(self) -> list[str]:
        return list(filter(_WRITE_ID.fullmatch, self.folder.entries()))

    def _usage(self) -> tuple[int, int]:
        """Return the size in bytes and the data file count of the current version's folders."""
        base_version = version_of(self.latest().base_id)
        current_folders = [
            name for name in self._write_folders() if version_of(name) >= base_version
        ]
        paths = [self.folder / name for name in current_folders]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return sum(map(self.folder.size_of, current_folders)), len(
            files_df.inputFiles()
        )

    def _superseded(self) -> list[str]:
        if (latest := self.latest()) is None or latest.version < VERSIONS_KEPT:
            return []
        oldest_retained = self._base_version(latest.version - VERSIONS_KEPT + 1)
        return [
            name for name in self._write_folders() if version_of(name) < oldest_retained
        ]

    def _base_version(self, version: int) -> int:
        return version

    def _is_foreign(self) -> bool:
        if self.latest():
            return False
        owned_flags = (
            name == APPENDED or _WRITE_ID.fullmatch(name)
            for name in self.folder.entries()
        )
        return not all(owned_flags) or catalog.is_unaudited_table(
            self.spark, self.sql_name()
        )

    def _show(self, record: AuditRecord) -> None:
        if self._shown is not record:
            self._register(record)
            self._shown = record

    def _forget(self) -> None:
        self._shown = None

    def _register(self, record: AuditRecord) -> None:
        folder = self.folder / record.write_id
        catalog.register_external_table(
            self.spark, self.sql_name(), folder, record.columns
        )
