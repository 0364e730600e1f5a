"""Ingestion of the monthly CSV event logs."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.event_csv import EventArchive, parse_lines
from tillwise.sources.folders import resolve_job_folder


def event_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Load the CSV logs into one typed table, partitioned by date, and quarantine malformed lines."""
    archive = EventArchive(resolve_job_folder(spark, output_dir))
    archive.load(archive.open_logs(data_dir, csv_files))
    return archive.events().drop("file_name")


def event_csv_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Quarantine malformed CSV lines with their rejection reasons so they can be fixed upstream."""
    archive = EventArchive(resolve_job_folder(spark, output_dir))
    logs = archive.open_logs(data_dir, csv_files)
    archive.set_aside(logs, parse_lines(logs.lines))
    return archive.quarantine()
