"""Table operations on the session catalog. Names are bound as identifiers, never interpolated into SQL."""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlake.sources.files import Folder
from chatlake.sources.outputs import new_archive_path

logger = logging.getLogger(__name__)

_OWNERSHIP_MARKER = "created by chatlake"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist, storing its managed tables under ``location``."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [name, location]
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists, without deleting any file that this application did not write.

    Dropping an external table leaves its files in place, but dropping a managed table deletes them.
    If a previous run of this library created the managed table, its files are archived first.
    A managed table created outside this library raises ``ValueError``.
    """
    table = spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
    if (
        table
        and table.tableType == "MANAGED"
        and table.description != _signature(spark)
    ):
        if not (table.description or "").startswith(_OWNERSHIP_MARKER):
            raise ValueError(f"the managed table {name} was not made by this library")
        metadata = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]).collect()
        location = unquote(
            [row.data_type for row in metadata if row.col_name == "Location"][-1]
        )
        parent, _, folder = location.rpartition("/")
        Folder(spark, parent).move(folder, archive_path := new_archive_path(location))
        logger.info(
            "the files of the earlier table %s are kept in %s", name, archive_path
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [name])


def create_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str, file_format: str
) -> None:
    """Register an external table over the files in ``location``."""
    spark.catalog.createTable(name, path=location, source=file_format, schema=schema)


def create_table_as(name: str, rows: DataFrame) -> None:
    """Create a managed Parquet table from a DataFrame (CTAS)."""
    spark = rows.sparkSession
    spark.sql(
        "CREATE TABLE IDENTIFIER(?) USING parquet COMMENT ? AS SELECT * FROM {rows}",
        [name, _signature(spark)],
        rows=rows,
    )


def insert_into(name: str, rows: DataFrame) -> None:
    """Append rows to a table, matching columns by name."""
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Return the sorted names of the tables and permanent views in a database, by default the current one."""
    tables = spark.sql(
        "SHOW TABLES IN IDENTIFIER(?)", [database or spark.catalog.currentDatabase()]
    )
    return sorted(row.tableName for row in tables.collect() if not row.isTemporary)


def _signature(spark: SparkSession) -> str:
    return f"{_OWNERSHIP_MARKER} in {spark.sparkContext.applicationId}"
