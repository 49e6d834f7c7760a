"""The storage folder and catalog database that contain a deployment's tables."""

import atexit
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pathcredit.sources.catalog import (
    register_existing_parquet,
    identifier,
    use_database,
)
from pathcredit.sources.files import StorageFolder
from pathcredit.sources.keyed import KeyedTable
from pathcredit.sources.logs import LogTable
from pathcredit.sources.scratch import new_scratch_path
from pathcredit.sources.tables import Table


class Warehouse:
    """External Parquet tables stored under ``folder`` and registered in ``database``.

    ``database`` becomes the current database. Reopening the same folder in any session restores
    the tables, their history and the streaming checkpoints. ``reset`` drops and recreates the
    database without deleting any files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str, reset: bool = False
    ):
        self.spark = spark
        self.folder = StorageFolder(spark, folder)
        self.database = database
        self._opened: dict[tuple, Table] = {}
        use_database(spark, database, self.folder / f"_databases/{database}", reset)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder. Its database is dropped at exit."""
        warehouse = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"pathcredit_{uuid.uuid4().hex[:12]}",
        )
        atexit.register(_drop_database, spark, warehouse.database)
        return warehouse

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table."""
        return identifier(self.database, name)

    def open[T: Table](
        self, table_cls: type[T], name: str, *layout_args, folder: str | None = None
    ) -> T:
        """Open a table of the given class, stored in ``folder`` or in a subfolder named after it."""
        name_and_path = name, folder or self.folder / name
        if (table_cls, *name_and_path) not in self._opened:
            self._opened[table_cls, *name_and_path] = table_cls(
                self.spark, self.database, *name_and_path, *layout_args
            )
        return self._opened[table_cls, *name_and_path]

    def table(self, name: str, folder: str | None = None) -> Table:
        """Open a table that is fully rewritten on each write."""
        return self.open(Table, name, folder=folder)

    def keyed(
        self, name: str, key: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Open a table with one row per key, where upserts write only the changed rows."""
        return self.open(KeyedTable, name, key, bucket_by)

    def log(self, name: str) -> LogTable:
        """Open an append-only log table."""
        return self.open(LogTable, name)

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.folder / f"_progress/{stream_name}"

    def landing(self, stream_name: str) -> str:
        """Return the landing folder where stored rows are staged for a stream to replay."""
        return self.folder / f"landing/{stream_name}"

    def register(
        self, name: str, folder: str, schema: StructType | None = None
    ) -> DataFrame:
        """Register an existing folder of Parquet files as a table and read it.

        If no schema is given, the columns and partitions are inferred.
        """
        register_existing_parquet(
            self.spark,
            self.qualified(name),
            StorageFolder(self.spark, folder).path,
            schema,
        )
        return self.spark.table(self.qualified(name))


def _drop_database(spark: SparkSession, name: str) -> None:
    active_session = SparkSession.getActiveSession()
    if active_session is not None and active_session.sparkContext is spark.sparkContext:
        spark.sql(f"DROP DATABASE IF EXISTS {identifier(name)} CASCADE")
