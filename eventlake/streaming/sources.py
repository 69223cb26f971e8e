"""Streaming readers of landed bronze and raw archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.tables import (ARCHIVE_LINES_SCHEMA, BRONZE_SCHEMA, LANDED_TEXT_SCHEMA,
                                      parse_landed_lines)


def read_bronze_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed bronze under ``path`` as a stream, with the explicit bronze schema.

    The file source takes new files oldest first, so hours landed in order
    arrive in order; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def read_lines_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw archive lines ``(path, line_no, line)`` under ``path`` as a stream."""
    reader = spark.readStream.schema(ARCHIVE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def read_landed_bronze_stream(spark: SparkSession, path: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hours landed by ingest (gzip JSON lines under feed=/year=/month=/day=/hour=) as a bronze stream.

    Read with the explicit bronze schema; ``file_hour`` comes from the
    landing folders.
    """
    reader = spark.readStream.schema(LANDED_TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_landed_lines(reader.option("lineSep", "\n").text(path))
