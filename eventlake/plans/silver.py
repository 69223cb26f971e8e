"""Bronze -> silver jobs: the full rebuild and the incremental keyed merge.

The full rebuild runs three Spark actions: the bronze gate (one aggregate
over the five required columns), the silver gate (one aggregate over the
cleaned rows, which are persisted by it) and the partitioned write.  Nothing
is written when a gate fails.

The incremental merge keeps, next to silver, a *candidates* table: the
picked (best) flattened row of every id, before the filters.  Silver is the
filtered, normalised view of it.  Keeping the candidates is what lets a
merge decide exactly as a full rebuild would: a new better copy replaces the
old pick, a new better copy that fails the filters removes the id from
silver, and a worse new copy changes nothing.  Both tables are laid out by
event date; only dates that held a changed id are rewritten, and new rows
for other dates are appended.  Candidates are written last, after silver and all
that follows from it: a merge that was stopped half-way finds the old ones when
it is run again, and so repeats the whole change.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import SILVER_COLUMNS, SILVER_TYPES
from eventlake.operators import clean, quality
from eventlake.operators.upsert import key_range_filter, replace_keys
from eventlake.session import shared_dir
from eventlake.sources import storage

CANDIDATE_COLUMNS = SILVER_COLUMNS
# Candidates may have no event date (unreadable time), so they are laid out by a
# text key that is never null and never looks like a date or a number, which
# keeps partition type inference from changing its type on read.
CANDIDATE_PART = "day_key"


def _with_day_key(best: DataFrame) -> DataFrame:
    key = F.concat(F.lit("d"), F.date_format("event_date", "yyyy-MM-dd"))
    return best.select(*CANDIDATE_COLUMNS).withColumn(CANDIDATE_PART, F.coalesce(key, F.lit("none")))


def build_silver(spark: SparkSession, bronze: DataFrame, silver_path: str,
                 allowed: Iterable[str] = SILVER_TYPES) -> DataFrame:
    """Gate, clean and write silver partitioned by event_date; returns the table read back.

    Raises :class:`~eventlake.operators.quality.GateError` (and writes
    nothing) if the bronze or the silver gate fails.
    """
    allowed = list(allowed)
    quality.check_bronze_gate(bronze)
    silver = clean.clean_events(bronze, allowed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quality.check_silver_gate(silver, allowed)
        storage.write_table(silver, silver_path, ["event_date"])
    finally:
        silver.unpersist()
    return storage.read_back(spark, silver_path).select(*SILVER_COLUMNS)


@dataclass
class SilverTables:
    """Where an incrementally maintained silver keeps its two tables."""

    silver_path: str
    candidates_path: str


def init_silver(spark: SparkSession, bronze: DataFrame, tables: SilverTables,
                allowed: Iterable[str] = SILVER_TYPES, on_change=None) -> DataFrame:
    """Full build of silver and its candidates table from ``bronze``; ``on_change`` as in a merge."""
    quality.check_bronze_gate(bronze)
    best = clean.best_per_id(clean.flatten_events(bronze)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver = clean.silver_from_best(best, allowed)
        quality.check_silver_gate(silver, allowed)
        storage.write_table(silver, tables.silver_path, ["event_date"], sort_by=["id"])
        if on_change is not None:
            on_change(best.select("id"), silver.select(*SILVER_COLUMNS))
        storage.write_table(_with_day_key(best), tables.candidates_path, [CANDIDATE_PART],
                            sort_by=["id"])
    finally:
        best.unpersist()
    return storage.read_back(spark, tables.silver_path).select(*SILVER_COLUMNS)


def merge_bronze(spark: SparkSession, new_bronze: DataFrame, tables: SilverTables,
                 allowed: Iterable[str] = SILVER_TYPES, gate: bool = True,
                 on_change=None) -> DataFrame:
    """Merge newly landed bronze rows into silver by id; returns silver read back.

    ``on_change(ids, rows)``, when given, is called after silver is published
    with the ids whose pick the batch changed and the silver rows those ids now have
    (ids that left silver have none), so later layers can apply the same
    change.  Replaying the same batch gives the same tables.
    """
    allowed = list(allowed)
    if gate:
        quality.check_bronze_gate(new_bronze)
    if not storage.is_complete(spark, tables.candidates_path):
        return init_silver(spark, new_bronze, tables, allowed, on_change)

    storage.finish_publishing(spark, tables.candidates_path)
    candidates = storage.read_back(spark, tables.candidates_path).select(*CANDIDATE_COLUMNS)
    new_best = clean.best_per_id(clean.flatten_events(new_bronze)).select(*CANDIDATE_COLUMNS)
    batch_ids = new_best.select("id")
    # The batch's id range is pushed into the candidates scan, where Parquet
    # statistics skip row groups (files are sorted by id) before the semi join.
    in_range = key_range_filter(new_bronze, "id")
    if in_range is not None:
        candidates = candidates.where(in_range)
    old_best = candidates.join(batch_ids, "id", "left_semi")
    # The merged picks are checkpointed to the shared folder, not just cached:
    # their lineage reads candidate files that this merge replaces, so a
    # recomputation after a lost executor must not go back to those files.
    shared_dir(spark)
    # Ids whose pick stays the same are left alone, so re-sent copies rewrite nothing.
    pick = F.struct(*CANDIDATE_COLUMNS)
    before = old_best.select(F.col("id").alias("old_id"), pick.alias("old_pick"))
    merged = clean.best_per_id(old_best.unionByName(new_best)).select(*CANDIDATE_COLUMNS)
    merged_best = (merged.join(before, F.col("id").eqNullSafe(F.col("old_id")), "left")
                   .where(~pick.eqNullSafe(F.col("old_pick")))
                   .select(*CANDIDATE_COLUMNS).checkpoint())
    try:
        if merged_best.isEmpty():
            return storage.read_back(spark, tables.silver_path).select(*SILVER_COLUMNS)
        new_silver = clean.silver_from_best(merged_best, allowed)
        if gate:
            quality.check_silver_gate(new_silver, allowed)
        replace_keys(spark, tables.silver_path, new_silver, merged_best.select("id"), "id",
                     "event_date", sort_by=["id"])
        if on_change is not None:
            on_change(merged_best.select("id"), new_silver)
        replace_keys(spark, tables.candidates_path, _with_day_key(merged_best),
                     merged_best.select("id"), "id", CANDIDATE_PART, sort_by=["id"])
    finally:
        merged_best.unpersist()
    return storage.read_back(spark, tables.silver_path).select(*SILVER_COLUMNS)
