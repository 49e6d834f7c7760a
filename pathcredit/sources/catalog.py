"""Register Parquet folders and query results as tables and views in the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pathcredit.sources.files import StorageFolder

# Table comment that distinguishes audited tables from other catalog entries.
_OWNERSHIP_MARKER = "Kept by pathcredit"


def identifier(*parts: str) -> str:
    """Build a backtick-quoted, optionally qualified SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_sql_literal(text: str) -> str:
    """Escape and quote a SQL string literal for clauses that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(df: DataFrame, view: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return ``df``."""
    df.createOrReplaceTempView(view)
    return df


def use_database(
    spark: SparkSession, name: str, location: str, reset: bool = False
) -> None:
    """Create the database if it is missing and make it current. ``reset`` drops it first.

    Dropping removes table metadata and leaves external files in place. Spark would also delete
    any files in the database's own location, so ``reset`` raises ValueError if there are any.
    """
    database = identifier(name)
    if reset and spark.catalog.databaseExists(database):
        if StorageFolder(
            spark, spark.catalog.getDatabase(database).locationUri
        ).holds_files():
            raise ValueError(
                f"database {name} owns files that dropping it would delete"
            )
        spark.sql(f"DROP DATABASE {database} CASCADE")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_sql_literal(location)}"
    )
    spark.catalog.setCurrentDatabase(database)


def is_unaudited_table(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` exists in the catalog but is not an audited table."""
    return (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).description != _OWNERSHIP_MARKER
    )


def register_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema_ddl: str,
    layout_clauses: str = "",
) -> None:
    """Register ``table`` as an external table over the Parquet files written to ``location``.

    ``layout_clauses`` holds the DDL for partitioning, bucketing and table options.
    """
    object_type = _get_droppable_object_type(spark, table)
    if (
        object_type == "TABLE"
        and not layout_clauses
        and spark.table(table).schema.toDDL() == schema_ddl
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_sql_literal(location)}")
        return
    if object_type:
        spark.sql(f"DROP {object_type} {table}")
    spark.sql(
        f"CREATE TABLE {table} ({schema_ddl}) USING parquet {layout_clauses} "
        f"LOCATION {quote_sql_literal(location)} COMMENT '{_OWNERSHIP_MARKER}'"
    )


def register_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a catalog view defined by ``query``."""
    if _get_droppable_object_type(spark, view) == "TABLE":
        spark.sql(f"DROP TABLE {view}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{_OWNERSHIP_MARKER}' AS {query}")


def register_existing_parquet(
    spark: SparkSession, table: str, location: str, schema: StructType | None = None
) -> None:
    """Register externally written Parquet files as a table, including any partitions."""
    if object_type := _get_droppable_object_type(spark, table):
        spark.sql(f"DROP {object_type} {table}")
    schema_clause = f"({schema.toNullable().toDDL()})" if schema else ""
    spark.sql(
        f"CREATE TABLE {table} {schema_clause} USING parquet LOCATION {quote_sql_literal(location)}"
    )
    if not schema and any(
        column.isPartition for column in spark.catalog.listColumns(table)
    ):
        spark.catalog.recoverPartitions(table)


def _get_droppable_object_type(spark: SparkSession, name: str) -> str | None:
    """Return TABLE, VIEW or None if ``name`` is absent; raise ValueError if unsafe to drop."""
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType != "EXTERNAL" and entry.description != _OWNERSHIP_MARKER:
        raise ValueError(f"{name} exists and is not an external table")
    return "VIEW" if entry.tableType == "VIEW" else "TABLE"
