"""Streaming sources: delivery files of log records and of raw log lines.

Files land under one folder, at any depth. The file source tracks which files
each micro-batch took in its checkpoint, so a restarted query neither skips
nor re-reads a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas

# Parsed log records as delivered (a JSON reader's types, plus the file name).
LOG_RECORDS = schemas.struct(
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, "
    "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
    "registration DOUBLE, sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, "
    "userAgent STRING, userId STRING, source_file STRING"
)

# Raw log lines with their origin.
LOG_LINES = schemas.struct("file_path STRING, line_no BIGINT, line STRING")


def _files(spark: SparkSession, landing: str, schema, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files))
        .parquet(landing)
    )


def log_record_stream(spark: SparkSession, landing: str, max_files: int = 16) -> DataFrame:
    """Parsed log records from Parquet delivery files under `landing`."""
    return _files(spark, landing, LOG_RECORDS, max_files)


def log_line_stream(spark: SparkSession, landing: str, max_files: int = 16) -> DataFrame:
    """Raw log lines from Parquet delivery files under `landing`."""
    return _files(spark, landing, LOG_LINES, max_files)
