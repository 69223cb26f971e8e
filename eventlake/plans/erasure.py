"""Erasing one account's events from every stored layer.

An event is the account's if any copy of it, in any layer, names the account:
a copy whose login was lost or overwritten goes with the others.  The ids of
these events are stored before anything is erased.  So a run that was stopped
half-way can be run again, although the copies that named the account may then
be gone, and archives that are loaded later can be checked against the ids.

Only partitions that hold such rows are rewritten, and their staged copies hold
only rows that stay.  Copies that other stopped runs left beside a table
(``<table>.__staged-*``) are no layer; their owner has to delete them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.sources import storage

RECEIPT = "layer string, erased_rows bigint, kept_rows bigint"
BLANKS = " \t\r\n\v\f"


@dataclass(frozen=True)
class Layer:
    """A stored table: where it names accounts, its event id, and the column its folders are named by."""

    name: str
    path: str
    logins: Sequence[str]
    key: str | None = None
    partition_col: str | None = None
    schema: StructType | None = None

    def rows(self, spark: SparkSession) -> DataFrame:
        return storage.read_back(spark, self.path, self.schema)


def names_account(account: str, logins: Sequence[str]) -> Column:
    """Whether one of the logins is ``account``, whatever its case and the blanks around it; never null."""
    def plain(login: Column) -> Column:
        return F.lower(F.trim(login, F.lit(BLANKS)))

    found = [F.coalesce(plain(F.col(login)) == plain(F.lit(account)), F.lit(False)) for login in logins]
    return reduce(Column.__or__, found)


def erase_account(spark: SparkSession, layers: Sequence[Layer], account: str, ids_path: str) -> DataFrame:
    """Erase ``account`` from all ``layers``; returns the rows erased and kept in each.

    The erased event ids are added to the table at ``ids_path``.  A row without an
    id goes if it names the account itself.  Erasing again erases nothing.
    """
    for layer in layers:
        storage.finish_publishing(spark, layer.path)
    named = [layer.rows(spark).where(names_account(account, layer.logins)).select(F.col(layer.key).alias("event_id"))
             for layer in layers if layer.key]
    found = reduce(DataFrame.unionByName, named).where("event_id IS NOT NULL").distinct()
    storage.append_new_keys(spark, ids_path, found, "event_id")
    ids = storage.read_back(spark, ids_path, found.schema)
    return spark.createDataFrame([(layer.name, *_erase(spark, layer, account, ids)) for layer in layers], RECEIPT)


def _erase(spark: SparkSession, layer: Layer, account: str, ids: DataFrame) -> tuple[int, int]:
    """Rewrite the partitions of ``layer`` that hold rows to erase; the numbers of rows erased and kept."""
    rows = layer.rows(spark)
    kept = rows.where(~names_account(account, layer.logins))
    if layer.key:
        kept = kept.join(ids, kept[layer.key] == ids["event_id"], "left_anti")
    part = F.col(layer.partition_col) if layer.partition_col else F.lit(None)
    counts = (rows.select(part.alias("part"), F.lit(0).alias("kept"))
              .unionByName(kept.select(part.alias("part"), F.lit(1).alias("kept")))
              .groupBy("part").agg(F.count_if(F.col("kept") == 0).alias("before"), F.sum("kept").alias("after"))
              .collect())  # one row for each folder
    before, after = sum(c.before for c in counts), sum(c.after for c in counts)
    touched = [c.part for c in counts if c.after < c.before]
    if touched and not layer.partition_col:
        storage.publish_table(spark, kept, layer.path)
    elif touched:
        if None in touched:
            raise ValueError(f"rows to erase need a non-null {layer.partition_col}")
        storage.publish_partitions(spark, kept.where(F.col(layer.partition_col).isin(touched)), layer.path,
                                   layer.partition_col, touched, sort_by=[layer.key] if layer.key else None)
    return before - after, after
