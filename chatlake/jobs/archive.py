"""Archive one user's column of a broadcast to catalog tables, for example as evidence for moderators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlake.analytics.scans import column_view
from chatlake.jobs.common import logger
from chatlake.sources import catalog
from chatlake.sources.outputs import open_output_folder, archive_current_files


def archive_external(
    cells: DataFrame,
    family: str,
    user_id: str,
    view_name: str,
    table_name: str,
    location: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Register the column as a temp view and insert it into an external table recreated at ``location``.

    The table ends up with exactly the current cells. Dropping an external table leaves its files in
    place, so the previous run's files are first archived as an earlier version of the location.
    """
    spark = cells.sparkSession
    view_df = _create_column_view(cells, family, user_id, view_name)
    folder = open_output_folder(spark, location)
    catalog.drop_table(spark, table_name)
    archive_current_files(folder)
    catalog.create_external_table(
        spark, table_name, view_df.schema, location, file_format
    )
    catalog.insert_into(table_name, view_df)
    logger.info(
        "catalogue tables: %s",
        ", ".join(catalog.list_tables(spark, table_name.rpartition(".")[0])),
    )
    return spark.table(table_name)


def archive_managed(
    cells: DataFrame, family: str, user_id: str, view_name: str, table_name: str
) -> DataFrame:
    """Register the column as a temp view and create or replace a managed table from it."""
    view_df = _create_column_view(cells, family, user_id, view_name)
    catalog.drop_table(cells.sparkSession, table_name)
    catalog.create_table_as(table_name, view_df)
    return cells.sparkSession.table(table_name)


def _create_column_view(
    cells: DataFrame, family: str, user_id: str, view_name: str
) -> DataFrame:
    column_view(cells, family, user_id).createOrReplaceTempView(view_name)
    return cells.sparkSession.table(view_name)
