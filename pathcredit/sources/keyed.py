"""Large merge-on-read tables with one row per key, where an upsert writes only the changed rows.

A write appends new row versions and a tombstone for each deleted key. The files are bucketed by
key, so Spark selects the latest version of each row without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcredit.sources import catalog
from pathcredit.sources.audit import WriteProvenance, AuditRecord
from pathcredit.sources.growing import IncrementalTable
from pathcredit.sources.tables import TARGET_FILE_BYTES, counted, version_of

# Compact after this many writes, regardless of their size, to limit the number of files.
MAX_WRITES = 256


class KeyedTable(IncrementalTable):
    """A table that exposes the latest row for each ``key``. Null is a valid key value.

    ``bucket_by`` is the subset of key columns used for lookups; its values must not be skewed.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        name: str,
        folder: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, database, name, folder)
        self.key = self.sort_by = list(key)
        self.bucket_by = bucket_by or key

    def load(
        self, rows: DataFrame, provenance: WriteProvenance = WriteProvenance()
    ) -> None:
        """Overwrite the table with a bucketed copy of ``rows``, which must have unique keys."""
        bucketed_df, counts = counted(
            self._in_buckets(_with_deleted_flag(rows, False)), total="true"
        )
        self._begin_anew(
            self._save_partition(bucketed_df), rows, provenance, counts.get["total"]
        )

    def upsert(
        self,
        rows: DataFrame,
        superseded_keys: DataFrame,
        provenance: WriteProvenance = WriteProvenance(),
    ) -> None:
        """Upsert ``rows``, replacing the stored rows listed (once each) in ``superseded_keys``.

        The caller supplies those keys, so the table is not scanned. A superseded key that is
        missing from ``rows`` is deleted.
        """
        if self.has(provenance):
            return
        if not self.latest():
            return self.load(rows, provenance)
        tombstones_df = _with_deleted_flag(superseded_keys.select(self.key), True)
        key_window = Window.partitionBy(self.key)
        rows = _with_deleted_flag(
            rows.to(StructType.fromDDL(self.latest().columns)), False
        )
        changes_df, counts = counted(
            self._in_buckets(rows.unionByName(tombstones_df, allowMissingColumns=True))
            .withColumn("_known", F.bool_or("_deleted").over(key_window))
            .withColumn("_sources", F.count_if(~F.col("_deleted")).over(key_window))
            .where(
                "assert_true(_sources <= 1, 'the rows to merge repeat a key') IS NULL"
            )
            .where("NOT _deleted OR _sources = 0"),
            inserted="NOT _known",
            changed="_known AND NOT _deleted",
            deleted="_deleted",
        )
        write_id = self._save_partition(changes_df.drop("_known", "_sources"))
        totals = tuple(counts.get[name] for name in ("inserted", "changed", "deleted"))
        size = self.folder.size_of(self._partition_of(write_id))
        self._record("MERGE", provenance, write_id, totals, size=size)

    def compact(self) -> None:
        """Rewrite the current rows as one file per bucket, dropping old versions and tombstones."""
        rows = self.read()
        write_id = self._save_partition(
            self._in_buckets(_with_deleted_flag(rows, False))
        )
        self._record(
            "OPTIMIZE", self._upkeep("compact"), write_id, (0, 0, 0), anew=rows.schema
        )

    def compact_if_wasteful(self) -> None:
        """Compact after ``MAX_WRITES`` writes, or once changes exceed the base and target file size."""
        if (latest := self.latest()) is None:
            return
        too_many_writes = latest.version - version_of(latest.base_id) >= MAX_WRITES
        exceeds_target_size = latest.bytes_added > TARGET_FILE_BYTES
        if too_many_writes or (
            exceeds_target_size and 2 * latest.bytes_added > self._usage()[0]
        ):
            self.compact()

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._buckets(), *self.bucket_by)

    def _stored_columns(self, record: AuditRecord) -> str:
        return f"{record.columns}, _deleted boolean"

    def _register(self, record: AuditRecord) -> None:
        """Register the current rows in the catalog.

        Rows from a full rewrite, such as ``cluster``, stay visible until their key is updated or
        deleted.
        """
        has_base_snapshot = self.folder.has(record.base_id)
        if has_base_snapshot and record.write_id == record.base_id:
            return super()._register(record)
        if self._has_view(record):
            return self._list_files()
        columns = ", ".join(
            map(catalog.identifier, StructType.fromDDL(record.columns).names)
        )
        changes_sql = self._finished_rows("")
        view_sql = f"""
            SELECT {columns} FROM (
                SELECT *, max(write_id) OVER (PARTITION BY {", ".join(self.key)}) AS _latest
                FROM ({changes_sql}))
            WHERE write_id = _latest AND NOT _deleted"""
        if has_base_snapshot:
            base_table = self.sql_name("_base")
            catalog.register_external_table(
                self.spark, base_table, self.folder / record.base_id, record.columns
            )
            join_condition = " AND ".join(
                f"base.{name} <=> changes.{name}" for name in self.key
            )
            view_sql += f"""
                UNION ALL SELECT {columns} FROM {base_table} AS base
                LEFT ANTI JOIN ({changes_sql}) AS changes ON {join_condition}"""
        catalog.register_view(self.spark, self.sql_name(), view_sql)


def _with_deleted_flag(rows: DataFrame, deleted: bool) -> DataFrame:
    return rows.withColumn("_deleted", F.lit(deleted))
