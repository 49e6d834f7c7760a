"""Append-only tables that ingest each batch exactly once and support withdrawing batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcredit.sources import catalog
from pathcredit.sources.audit import WriteProvenance, ProvenanceError, AuditRecord
from pathcredit.sources.growing import IncrementalTable
from pathcredit.sources.tables import counted, version_of

_NOT_WITHDRAWN_CLAUSE = "GROUP BY write_id HAVING NOT bool_or(withdrawn)"


class LogTable(IncrementalTable):
    """A table of all batches written since the last overwrite, excluding withdrawn ones.

    Columns used only for bucketing are stored but hidden from readers.
    """

    @property
    def opening(self) -> int:
        """The base version, at which the table was created or last overwritten."""
        return version_of(latest.base_id) if (latest := self.latest()) else 0

    def find(self, provenance: WriteProvenance) -> AuditRecord | None:
        """Return the latest audit record for this batch or request: its write or its withdrawal."""
        if not provenance.is_named or (latest := self.latest()) is None:
            return None
        id_fields = {
            name: getattr(provenance, name)
            for name in ("batch_no", "feed", "request_id")
        }
        if all(getattr(latest, name) == value for name, value in id_fields.items()):
            return latest
        condition = F.col("version") >= self.opening
        for name, value in id_fields.items():
            condition &= F.col(name).eqNullSafe(value)
        return self.audit.find(condition) if latest.version > self.opening else None

    def has(self, provenance: WriteProvenance) -> bool:
        """Return whether this batch or request was committed, even if it was later withdrawn."""
        return self.find(provenance) is not None

    def replace(
        self, rows: DataFrame, provenance: WriteProvenance = WriteProvenance()
    ) -> DataFrame:
        """Overwrite the table with ``rows``, discarding all earlier batches, and read it back."""
        self._deliver(rows, provenance, anew=True)
        return self.read()

    def append(
        self, rows: DataFrame, provenance: WriteProvenance = WriteProvenance()
    ) -> int:
        """Append a batch idempotently and return the version that added it."""
        if (existing := self.find(provenance)) is None:
            self._deliver(rows, provenance, anew=self.latest() is None)
            return self.latest().version
        if existing.withdrawn:
            raise ProvenanceError(
                f"delivery {provenance.request_id or provenance.batch_no} was withdrawn from {self.name}; "
                "stop offering it, or deliver its mended rows under a new number"
            )
        return existing.version

    def withdraw(self, provenance: WriteProvenance) -> int:
        """Soft-delete a batch idempotently and return the withdrawal's version. Files are kept."""
        if (record := self.find(provenance)) is None:
            raise LookupError(
                f"{self.name} has no delivery {provenance.request_id or provenance.batch_no}"
            )
        if record.withdrawn:
            return record.version
        withdrawal = self._described(
            None, replace(provenance, withdrawn=True), anew=False
        )
        self._record(
            "WITHDRAW", withdrawal, record.write_id, (0, 0, record.rows_inserted)
        )
        return self.latest().version

    def delivery(self, record: AuditRecord) -> DataFrame:
        """Read the rows that a write appended or withdrew."""
        folder = self.folder / self._partition_of(record.write_id)
        return self.spark.read.schema(self._visible(record)).parquet(folder)

    def as_of(self, version: int) -> DataFrame:
        """Read the table as of ``version``, including ``write_id`` and the bucketing columns."""
        if version < self.opening:
            raise ProvenanceError(
                f"{self.name} has been replaced since its version {version}"
            )
        return self.spark.sql(
            self._finished_rows(f"WHERE version <= {version} {_NOT_WITHDRAWN_CLAUSE}")
        )

    def with_requests(self) -> DataFrame:
        """Return the current rows, each with the ``request_id`` of the write that added it."""
        requests_df = F.broadcast(self.audit.rows().select("write_id", "request_id"))
        return (
            self.as_of(self.latest().version)
            .join(requests_df, "write_id")
            .drop("write_id")
        )

    def deliveries(self) -> DataFrame:
        """Return the active batch numbers (``deliveries``) at each ``log_version``."""
        cumulative_window = Window.partitionBy("base_id").orderBy("version")
        appended, withdrawn = (
            F.collect_list(F.when(F.col("withdrawn") == flag, F.col("batch_no"))).over(
                cumulative_window
            )
            for flag in (False, True)
        )
        active_batches = F.array_except(appended, withdrawn).alias("deliveries")
        return self.audit.rows().select(
            "source", F.col("version").alias("log_version"), active_batches
        )

    def _described(
        self, rows: DataFrame | None, provenance: WriteProvenance, anew: bool
    ) -> WriteProvenance:
        """Hook to enrich the provenance before a write. ``rows`` is ``None`` for a withdrawal."""
        return provenance

    def _arranged(self, rows: DataFrame, provenance: WriteProvenance) -> DataFrame:
        """Hook to transform the rows into their storage layout."""
        return rows

    def _completed(
        self, provenance: WriteProvenance, write_id: str, anew: bool
    ) -> WriteProvenance:
        """Hook to enrich the provenance after the rows are written and before the commit."""
        return provenance

    def _deliver(
        self, rows: DataFrame, provenance: WriteProvenance, anew: bool
    ) -> None:
        provenance = self._described(rows, provenance, anew)
        rows = self._arranged(rows, provenance)
        if not anew:
            rows = rows.to(StructType.fromDDL(self.latest().columns))
        rows, counts = counted(rows, total="true")
        write_id = self._save_partition(rows)
        provenance = self._completed(provenance, write_id, anew)
        if anew:
            self._begin_anew(write_id, rows, provenance, counts.get["total"])
        else:
            self._record("APPEND", provenance, write_id, (counts.get["total"], 0, 0))

    def _save(self, rows: DataFrame) -> str:
        raise TypeError(f"{self.name} keeps its deliveries apart and is not rewritten")

    def _visible(self, record: AuditRecord) -> StructType:
        stored_schema = StructType.fromDDL(record.columns)
        return StructType(
            [field for field in stored_schema if field.name not in self.bucket_by]
        )

    def _register(self, record: AuditRecord) -> None:
        """Register a single batch as an external table, or multiple writes as a view."""
        name = self.sql_name()
        if record.version == self.opening:
            folder = self.folder / self._partition_of(record.write_id)
            partition_columns = self.partition_by
            layout = (
                f"PARTITIONED BY ({', '.join(partition_columns)})"
                if partition_columns
                else ""
            )
            catalog.register_external_table(
                self.spark, name, folder, self._visible(record).toDDL(), layout
            )
            if partition_columns:
                self.spark.catalog.recoverPartitions(name)
        elif self._has_view(record):
            self._list_files()
        else:
            columns = ", ".join(map(catalog.identifier, self._visible(record).names))
            view_sql = (
                f"SELECT {columns} FROM ({self._finished_rows(_NOT_WITHDRAWN_CLAUSE)})"
            )
            catalog.register_view(self.spark, name, view_sql)
