"""Run the streaming jobs over landed data until it is all processed, then read the result.

Each function starts its stream with ``trigger(availableNow=True)`` (all
data present when it starts, in bounded micro-batches), waits for it to
finish and returns the resulting table read back from storage.  Calling it
again with the same ``out`` folder resumes from the checkpoint and processes
only what landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.rawjson import allow_repeated_keys
from eventlake.plans.gold import GoldTables
from eventlake.plans.silver import SilverTables
from eventlake.session import use_utc
from eventlake.sources import storage
from eventlake.streaming import counts, lakehouse, validation
from eventlake.streaming.sources import (
    read_bronze_stream,
    read_landed_bronze_stream,
    read_lines_stream,
)


def _prepare(spark: SparkSession) -> None:
    use_utc(spark)
    allow_repeated_keys(spark)


def silver_tables(out: str) -> SilverTables:
    return SilverTables(f"{out}/silver", f"{out}/candidates")


def _bronze_stream(spark: SparkSession, bronze_path: str, fmt: str, max_files: int | None) -> DataFrame:
    if fmt == "landed":
        return read_landed_bronze_stream(spark, bronze_path, max_files)
    return read_bronze_stream(spark, bronze_path, fmt, max_files)


def run_silver_stream(spark: SparkSession, bronze_path: str, out: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = 8) -> DataFrame:
    """Silver kept current from landed bronze under ``bronze_path``; returns silver.

    ``fmt`` is a file format of bronze records, or ``'landed'`` for the gzip
    JSON hours the ingest job lands.
    """
    _prepare(spark)
    tables = silver_tables(out)
    stream = _bronze_stream(spark, bronze_path, fmt, max_files_per_trigger)
    lakehouse.start_silver_stream(spark, stream, tables, f"{out}/_checkpoint").awaitTermination()
    return lakehouse.read_silver(spark, tables)


def run_gold_stream(spark: SparkSession, bronze_path: str, out: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = 8) -> DataFrame:
    """Landed bronze carried through silver to the gold fact; returns the fact."""
    _prepare(spark)
    tables = silver_tables(out)
    gold = GoldTables(f"{out}/gold")
    stream = _bronze_stream(spark, bronze_path, fmt, max_files_per_trigger)
    lakehouse.start_gold_stream(spark, stream, tables, gold, f"{out}/_checkpoint").awaitTermination()
    return lakehouse.read_fact(spark, gold)


def run_validation_stream(spark: SparkSession, lines_path: str, manifests: DataFrame, out: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = 4) -> DataFrame:
    """One verdict per archive file from raw lines arriving under ``lines_path``, all of which are judged at the end."""
    _prepare(spark)
    verdicts = f"{out}/verdicts"
    stream = read_lines_stream(spark, lines_path, fmt, max_files_per_trigger)
    validation.start_validation_stream(spark, stream, manifests, verdicts, f"{out}/_checkpoint").awaitTermination()
    return validation.read_verdicts(spark, verdicts, ended=True)


def run_hourly_counts_stream(spark: SparkSession, bronze_path: str, out: str, fmt: str = "parquet",
                             max_files_per_trigger: int | None = 8,
                             late_after_hours: int = 2) -> DataFrame:
    """Distinct events per hour and category from landed bronze; returns the counts."""
    _prepare(spark)
    tables = counts.CountTables(out)
    stream = _bronze_stream(spark, bronze_path, fmt, max_files_per_trigger)
    counts.start_hourly_counts_stream(spark, stream, tables, f"{out}/_checkpoint",
                                      late_after_hours).awaitTermination()
    return counts.read_counts(spark, tables)
