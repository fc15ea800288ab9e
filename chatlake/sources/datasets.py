"""Read tables from a data directory, stored as plain Parquet in ``<name>.parquet`` or as job output in ``<name>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chatlake import schemas
from chatlake.sources.stores import CellStore, open_table


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    table = open_table(spark, f"{data_dir}/{name}")
    if table.exists():
        return _apply_declared_schema(table.read(), name)
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{table.root}.parquet")


def read_family(
    spark: SparkSession, data_dir: str, name: str, family: str
) -> DataFrame:
    """Read one column family of a cell table. For a cell store, only the family's day partition is scanned."""
    store = CellStore(spark, f"{data_dir}/{name}")
    if store.exists():
        return _apply_declared_schema(store.read_family(family), name)
    return read_dataset(spark, data_dir, name).filter(col("col_family") == family)


def read_broadcasts(
    spark: SparkSession, data_dir: str, name: str, start_times: DataFrame
) -> DataFrame:
    """Read a cell table. For a cell store, only the day partitions of the ``b_start_time`` values are scanned."""
    store = CellStore(spark, f"{data_dir}/{name}")
    return (
        _apply_declared_schema(store.read_broadcasts(start_times), name)
        if store.exists()
        else read_dataset(spark, data_dir, name)
    )


def _apply_declared_schema(df: DataFrame, name: str) -> DataFrame:
    return df.to(StructType.fromDDL(schemas.TABLES[name]))
