"""Plans for raw files: ingestion, quarantine, inventory and the film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlake.analytics import audits
from chatlake.analytics.lookups import search
from chatlake.jobs import indexing, ingest, reports
from chatlake.sources.csv import infer_types
from chatlake.sources.datasets import read_dataset
from chatlake.sources.logs import CHAT_FORMAT, GIFT_FORMAT
from chatlake.sources.scratch import new_scratch_path


def ingest_chat_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest well-formed chat lines into a typed table."""
    lines = read_dataset(spark, data_dir, "chat_lines")
    return ingest.ingest_log(
        lines, CHAT_FORMAT, new_scratch_path(spark, "chat"), strict
    ).rows


def ingest_gift_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest well-formed gift lines into a typed table."""
    lines = read_dataset(spark, data_dir, "gift_lines")
    return ingest.ingest_log(
        lines, GIFT_FORMAT, new_scratch_path(spark, "gifts"), strict
    ).rows


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine chat and gift lines that a cell store would reject, with the rejection reason."""
    lines_by_format = {
        log_format: read_dataset(spark, data_dir, f"{log_format.name}_lines")
        for log_format in (CHAT_FORMAT, GIFT_FORMAT)
    }
    return ingest.quarantine_unloadable(
        lines_by_format, new_scratch_path(spark, "quarantine")
    ).rows


def resume_gift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the gift files, resume to load the rest, and summarize the loaded data per file."""
    lines = read_dataset(spark, data_dir, "gift_lines")
    target_path = new_scratch_path(spark, "gifts")
    ingest.append_new_files(
        lines,
        GIFT_FORMAT,
        target_path,
        max_files=lines.select("file_name").distinct().count() // 2,
    )
    ingest.append_new_files(lines, GIFT_FORMAT, target_path)
    return ingest.loaded_gift_files(spark, target_path)


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files pending ingestion with their sizes, and log the file count per source."""
    return reports.report_inventory(_build_inventory(spark, data_dir))


def files_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes pending ingestion per source."""
    return audits.files_per_source(_build_inventory(spark, data_dir))


def field_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tab-separated value in the chat files."""
    return audits.token_counts(read_dataset(spark, data_dir, "chat_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the film CSV files from all of its values."""
    return infer_types(
        read_dataset(spark, data_dir, "film_lines"), list(indexing.FILM_COLUMNS)
    )


def load_film_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the film catalogue into an index and return the stored entries."""
    lines = read_dataset(spark, data_dir, "film_lines")
    target_path = new_scratch_path(spark, "film-index")
    return indexing.load_csv_index(
        lines, target_path, indexing.FILM_COLUMNS
    ).rows.withColumnRenamed("name", "film_name")


def search_film_index(
    spark: SparkSession, data_dir: str, field: str = "film_name", word: str = "Big"
) -> DataFrame:
    """Search the film index for entries whose ``field`` contains ``word``."""
    matches = search(load_film_index(spark, data_dir), field, word, by_word=True)
    return matches.select("file_name", "line_no", "film_id", "film_name")


def _build_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = ("chat", "gift", "film")
    return audits.file_inventory(
        {source: read_dataset(spark, data_dir, f"{source}_lines") for source in sources}
    )
