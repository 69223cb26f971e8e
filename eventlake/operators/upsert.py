"""Keyed delete-then-insert upserts on DataFrames and on day-partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.sources import storage


def delete_insert(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Target rows whose key is in no batch row, plus the whole batch.

    Repeated batch rows and keys all survive; a null key never matches, so
    target rows with a null key stay.  Applying the same batch twice gives
    the same rows.  The anti join reads only the batch's distinct keys; the
    planner (with adaptive execution) broadcasts them when they are small and
    falls back to a shuffle join when they are not.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch_keys = batch.select(*keys).dropna(how="any").distinct()
    return target.join(batch_keys, keys, "left_anti").unionByName(batch.select(*target.columns))


def key_range_filter(batch: DataFrame, key: str):
    """``key BETWEEN min AND max`` of the batch's keys, or None for an empty batch.

    A semantic no-op on the rows that can match, it is pushed into the target
    scan, where Parquet min/max statistics skip row groups of files sorted by
    the key, so a small batch does not read the whole key column.
    """
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    return None if lo is None else F.col(key).between(lo, hi)


def holding_values(target: DataFrame, keys: DataFrame, key: str, partition_col: str) -> list:
    """Partition values of the rows of ``target`` whose key is in ``keys`` (a small list: days)."""
    in_range = key_range_filter(keys, key)
    candidates = target if in_range is None else target.where(in_range)
    held = candidates.join(keys, key, "left_semi").select(partition_col).distinct()
    return [r[0] for r in held.collect()]


def changed_keys(current: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The distinct keys whose rows differ between two frames of the same columns, repeats counted."""
    columns = wanted.columns
    both = (wanted.withColumn("surplus", F.lit(1))
            .unionByName(current.select(*columns).withColumn("surplus", F.lit(-1))))
    return both.groupBy(*columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0").select(key).distinct()


def _in_values(col: str, values: list):
    cond = F.col(col).isin([v for v in values if v is not None])
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, keys: DataFrame, key: str,
                 partition_col: str, sort_by: list[str] | None = None,
                 schema: StructType | None = None) -> None:
    """In the partitioned table at ``path``, delete every row whose key is in ``keys``, then insert ``rows``.

    Only partitions that held a deleted key are rewritten: their surviving
    rows and their new rows are staged elsewhere, then published, and one
    left without rows is removed.  New rows of every other partition are
    appended as new files, so a batch of fresh keys costs a write of the
    batch, not a rewrite of its days.  Replaying the same call is safe, also
    after a stop half-way: what an earlier call had staged is published first,
    and keys that it inserted are then held, so their partitions are rewritten
    to the same rows.  Rows being replaced must have a non-null partition value.
    A table that may have no rows yet needs its ``schema``.
    """
    storage.finish_publishing(spark, path)
    current = storage.read_back(spark, path, schema)
    rows = rows.select(*current.columns)
    keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    held = holding_values(current, keys, key, partition_col)
    if any(v is None for v in held):
        # A null partition cannot be emptied by a static overwrite, so a moved
        # key could leave a stale copy there; layouts use non-null values.
        raise ValueError(f"keyed upsert needs a non-null {partition_col} for rows it replaces")
    if held:
        in_held = _in_values(partition_col, held)
        kept = current.where(in_held).join(keys, key, "left_anti")
        storage.publish_partitions(spark, kept.unionByName(rows.where(in_held)), path, partition_col,
                                   held, sort_by=sort_by)
        rows = rows.where(~F.coalesce(in_held, F.lit(False)))
    storage.append_rows(rows, path, partition_col, sort_by=sort_by)


def partitioned_upsert(spark: SparkSession, target_path: str, batch: DataFrame, key: str,
                       partition_col: str, schema: StructType | None = None) -> DataFrame:
    """Delete-then-insert ``batch`` into the table at ``target_path`` by ``key``.

    Days that held a batch key are rewritten (staged elsewhere, then
    published), so a key that moved day leaves no stale copy and a day left
    empty is removed; the batch's rows for other days are appended; days the
    batch does not touch keep their files.  Files are sorted by the key.  An
    empty batch changes nothing.  Returns the table read back from storage.
    A table that may have no rows yet needs its ``schema``.
    """
    storage.finish_publishing(spark, target_path)
    schema = storage.read_back(spark, target_path, schema).schema
    batch = batch.select(*schema.names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replace_keys(spark, target_path, batch, batch.select(key), key, partition_col, sort_by=[key], schema=schema)
    finally:
        batch.unpersist()
    return storage.read_back(spark, target_path, schema)
