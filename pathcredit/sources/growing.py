"""Shared storage layout for append-only tables: one partition per write, exposed through a view.

The partitions are registered in the catalog as ``NAME_files`` and the audit log as ``NAME_audit``.
``NAME`` is a view that joins the two to filter out uncommitted and withdrawn writes.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pathcredit.sources import audit, catalog
from pathcredit.sources.files import StorageFolder
from pathcredit.sources.tables import APPENDED, Table, version_of

BUCKETS_CONFIG_KEY = "spark.pathcredit.buckets"

_PARTITION_PREFIX = f"{APPENDED}/write_id="


class IncrementalTable(Table):
    """Base class for append-only tables. Subclasses define the file layout and the current rows."""

    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    write_options: Mapping[str, object] = {}

    _listed: audit.AuditRecord | None = None

    def _buckets(self) -> int | None:
        """Return the number of buckets, which is fixed by the first write."""
        if not self.bucket_by:
            return None
        if latest := self.latest():
            return latest.buckets
        default = self.spark.conf.get("spark.sql.shuffle.partitions")
        return int(self.spark.conf.get(BUCKETS_CONFIG_KEY, default))

    def _partition_of(self, write_id: str) -> str:
        return _PARTITION_PREFIX + write_id

    def _save_partition(self, rows: DataFrame) -> str:
        write_id = self._new_write_id(_PARTITION_PREFIX)
        path = self.folder / self._partition_of(write_id)
        writer = rows.write.format("parquet").options(**self.write_options, path=path)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if self.bucket_by:
            # Bucketed writes require saveAsTable. Dropping the external table keeps its files.
            staging_table = self.sql_name(f"_{uuid.uuid4().hex}")
            writer = writer.bucketBy(self._buckets(), *self.bucket_by).sortBy(
                *self.sort_by
            )
            writer.saveAsTable(staging_table)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer.save()
        return write_id

    def _finished_rows(self, audit_clause: str) -> str:
        """Build SQL that selects the rows of the committed writes matching ``audit_clause``."""
        self._list_files()
        return f"""
            SELECT /*+ BROADCAST(finished) */ files.* FROM {self.sql_name("_files")} AS files
            LEFT SEMI JOIN (SELECT write_id FROM {self.sql_name("_audit")} {audit_clause}) AS finished
            ON files.write_id = finished.write_id
            WHERE files.write_id >= '{self.latest().base_id}'"""

    def _list_files(self) -> None:
        """Refresh the catalog to pick up new partitions and audit records."""
        latest = self.latest()
        files_table = self.sql_name("_files")
        audit_table = self.sql_name("_audit")
        if self._listed is latest:
            return
        if self._listed is None or self._listed.columns != latest.columns:
            layout = f"PARTITIONED BY ({', '.join(['write_id', *self.partition_by])})"
            if self.bucket_by:
                layout += f" CLUSTERED BY ({', '.join(self.bucket_by)})"
                layout += f" SORTED BY ({', '.join(self.sort_by)}) INTO {latest.buckets} BUCKETS"
            columns = f"{self._stored_columns(latest)}, write_id string"
            catalog.register_external_table(
                self.spark, files_table, self.folder / APPENDED, columns, layout
            )
            audit_path = self.audit.folder.path
            options = "OPTIONS (recursiveFileLookup true)"
            catalog.register_external_table(
                self.spark, audit_table, audit_path, audit.AUDIT_SCHEMA, options
            )
        self.spark.catalog.recoverPartitions(files_table)
        self.spark.catalog.refreshTable(audit_table)
        self._listed = latest

    def _stored_columns(self, record: audit.AuditRecord) -> str:
        return record.columns

    def _has_view(self, record: audit.AuditRecord) -> bool:
        """Return whether the view that this write needs is already registered."""
        registered = self._shown
        is_view = registered is not None and registered.version > version_of(
            registered.base_id
        )
        return is_view and registered.base_id == record.base_id

    def _forget(self) -> None:
        self._shown = self._listed = None

    def _write_folders(self) -> list[str]:
        partitions = StorageFolder(self.spark, self.folder / APPENDED).entries()
        return [
            *super()._write_folders(),
            *(f"{APPENDED}/{name}" for name in partitions),
        ]

    def _base_version(self, version: int) -> int:
        return version_of(self.audit.at(version).base_id)
