"""Shared setup of the ``(spark, root)`` job entry points.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Jobs
write what they build under a fresh folder of the shared checkpoint folder
and return DataFrames read back from there (or lazy DataFrames over the
inputs), never collected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.config import SILVER_COLUMNS
from eventlake.functions.rawjson import allow_repeated_keys
from eventlake.operators import clean
from eventlake.session import run_dir, shared_dir, use_utc
from eventlake.sources.tables import BRONZE_SCHEMA, read_table, table_path


def prepare(spark: SparkSession) -> None:
    """UTC session, lenient repeated JSON keys, shared folder resolved."""
    use_utc(spark)
    allow_repeated_keys(spark)
    shared_dir(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The landed bronze records, read with the explicit bronze schema."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(root, "bronze_events"))


def silver_view(spark: SparkSession, root: str) -> DataFrame:
    """Silver as the cleaning computes it from bronze (lazy, not gated or written)."""
    return clean.clean_events(bronze(spark, root)).select(*SILVER_COLUMNS)


def workdir(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)
