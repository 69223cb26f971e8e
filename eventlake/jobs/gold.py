"""Jobs over the warehouse source and the gold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.config import DEFAULT_AS_OF, FACT_COLUMNS, SOURCE_COLUMNS, STAGING_COLUMNS
from eventlake.jobs import sqlparts
from eventlake.jobs.common import bronze, prepare, table, workdir
from eventlake.operators import models, raw, upsert
from eventlake.operators.upsert import delete_insert
from eventlake.plans import gold as gold_plan
from eventlake.plans.hourly import hourly_run
from eventlake.plans import erasure, ingest
from eventlake.plans import silver as silver_plan
from eventlake.sources import storage
from eventlake.sources.tables import BRONZE_SCHEMA, read_landed_text

# The archive hour the scheduled end-to-end run processes.
HOURLY_RUN_HOUR = "2024-06-21T19:00:00Z"

# The hourly runs a one-day catch-up replays, in order.
CATCHUP_AS_OF = (
    "2024-06-21T19:30:00Z",
    "2024-06-21T20:30:00Z",
    "2024-06-21T21:30:00Z",
    "2024-06-21T22:30:00Z",
    "2024-06-21T23:30:00Z",
    "2024-06-22T00:30:00Z",
)


def _source(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "warehouse_events").select(*SOURCE_COLUMNS)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "staged_events").select(*STAGING_COLUMNS)


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    """Incremental staging refresh at the default as_of, written by event_day."""
    prepare(spark)
    tables = gold_plan.GoldTables(workdir(spark, "staging"))
    gold_plan.seed_gold(spark, tables, _staged(spark, root))
    batch = models.staging_batch(_source(spark, root), DEFAULT_AS_OF)
    out = storage.read_back(spark, tables.staging)
    result = delete_insert(out.select(*STAGING_COLUMNS), batch, "event_id")
    return storage.replace_via_staging(spark, result, tables.staging, ["event_day"]).select(*STAGING_COLUMNS)


def partitioned_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The staging refresh applied to a day-partitioned table, rewriting only touched days."""
    prepare(spark)
    tables = gold_plan.GoldTables(workdir(spark, "staging-days"))
    gold_plan.seed_gold(spark, tables, _staged(spark, root))
    batch = models.staging_batch(_source(spark, root), DEFAULT_AS_OF)
    return upsert.partitioned_upsert(spark, tables.staging, batch, "event_id", "event_day").select(*STAGING_COLUMNS)


def upsert_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row upserted into staging by event_id, with no look-back."""
    prepare(spark)
    target = storage.staging_path(f"{workdir(spark, 'upsert')}/staging")
    merged = delete_insert(_staged(spark, root), models.staging_batch(_source(spark, root), None),
                           "event_id")
    storage.write_table(merged, target, ["event_day"])
    return storage.read_back(spark, target).select(*STAGING_COLUMNS)


def dim_actors(spark: SparkSession, root: str) -> DataFrame:
    """Actor dimension grown by the logins of recent staging rows."""
    prepare(spark)
    path = f"{workdir(spark, 'dim-actors')}/dim_actors"
    dim = models.dim_actors(_staged(spark, root), table(spark, root, "known_actors"), DEFAULT_AS_OF)
    storage.write_table(dim, path)
    return storage.read_back(spark, path)


def dim_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repository dimension grown by the names of recent staging rows."""
    prepare(spark)
    path = f"{workdir(spark, 'dim-repos')}/dim_repos"
    dim = models.dim_repos(_staged(spark, root), table(spark, root, "known_repos"), DEFAULT_AS_OF)
    storage.write_table(dim, path)
    return storage.read_back(spark, path)


def dim_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Event-type dimension rebuilt from all of staging."""
    prepare(spark)
    path = f"{workdir(spark, 'dim-types')}/dim_event_types"
    storage.write_table(models.dim_event_types(_staged(spark, root)), path)
    return storage.read_back(spark, path)


def fact_view(spark: SparkSession, root: str) -> DataFrame:
    """The fact over staged_events and the known dimensions (lazy)."""
    staged = _staged(spark, root)
    return models.fact_events(staged, table(spark, root, "known_actors"),
                              table(spark, root, "known_repos"), models.dim_event_types(staged))


def fact_events(spark: SparkSession, root: str) -> DataFrame:
    """Event fact from staging and the three dimensions, written by event_day."""
    prepare(spark)
    path = f"{workdir(spark, 'fact')}/fact"
    storage.write_table(fact_view(spark, root), path, ["event_day"])
    return storage.read_back(spark, path).select(*FACT_COLUMNS)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Full gold build from the warehouse source; returns the fact."""
    prepare(spark)
    tables = gold_plan.GoldTables(workdir(spark, "gold"))
    return gold_plan.build_gold(spark, _source(spark, root), tables)


def gold_view(spark: SparkSession, root: str) -> DataFrame:
    """The fact a full gold build gives from the warehouse source (lazy, not written)."""
    return models.full_fact(models.staging_projection(_source(spark, root)))


FACT_SCHEMA = ("event_id string, actor_login string, event_type string, event_category string, repo_name string, "
               "created_at_ts timestamp, event_day date, event_hour timestamp")


def _seeded(spark: SparkSession, root: str, job: str) -> gold_plan.GoldTables:
    tables = gold_plan.GoldTables(workdir(spark, job))
    gold_plan.seed_gold(spark, tables, _staged(spark, root), table(spark, root, "known_actors"),
                        table(spark, root, "known_repos"),
                        # Present but empty, so that a run inserts its own batch and no history.
                        spark.createDataFrame([], FACT_SCHEMA))
    return tables


def gold_incremental_run(spark: SparkSession, root: str) -> DataFrame:
    """One hourly gold run at the default as_of; returns the fact rows it inserts."""
    prepare(spark)
    tables = _seeded(spark, root, "gold-run")
    return gold_plan.incremental_run(spark, _source(spark, root), tables, DEFAULT_AS_OF,
                                     batch_path=f"{tables.root}/inserted")


def gold_repair(spark: SparkSession, root: str) -> DataFrame:
    """Gold as the hourly runs left it, put right from the whole warehouse source; returns the fact."""
    prepare(spark)
    tables = gold_plan.GoldTables(workdir(spark, "gold-repair"))
    gold_plan.seed_gold(spark, tables, _staged(spark, root), table(spark, root, "known_actors"),
                        table(spark, root, "known_repos"), fact_view(spark, root))
    return gold_plan.repair(spark, _source(spark, root), tables)


def erase_account(spark: SparkSession, root: str, account: str = "relaybot-ci[bot]") -> DataFrame:
    """Every layer stored in its folders, then one account's events erased from all; returns the receipt."""
    prepare(spark)
    out = workdir(spark, "erasure")
    tables = gold_plan.GoldTables(f"{out}/gold")
    storage.write_table(bronze(spark, root), f"{out}/bronze", ["file_hour"], sort_by=["id"])
    silver_plan.build_silver(spark, bronze(spark, root), f"{out}/silver")
    gold_plan.load_warehouse(spark, _source(spark, root), f"{out}/warehouse_events")
    gold_plan.seed_gold(spark, tables, _staged(spark, root), table(spark, root, "known_actors"),
                        fact=fact_view(spark, root))
    login = ["actor_login"]
    return erasure.erase_account(spark, [
        erasure.Layer("bronze", f"{out}/bronze", ["actor.login", "actor.display_login"], "id", "file_hour", BRONZE_SCHEMA),
        erasure.Layer("silver", f"{out}/silver", login, "id", "event_date"),
        erasure.Layer("source", f"{out}/warehouse_events", login, "id", "event_day"),
        erasure.Layer("staging", tables.staging, login, "event_id", "event_day"),
        erasure.Layer("actors", tables.dim_actors, login),
        erasure.Layer("fact", tables.fact, login, "event_id", "event_day"),
    ], account, f"{out}/erased_ids")


def hourly_catchup_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Six hourly gold runs replayed in order; returns the final fact."""
    prepare(spark)
    tables = _seeded(spark, root, "gold-catchup")
    return gold_plan.catch_up(spark, _source(spark, root), tables, CATCHUP_AS_OF)


def lakehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Bronze to fact in one go: gated silver, the warehouse source, and a full gold build."""
    prepare(spark)
    out = workdir(spark, "lakehouse")
    silver = silver_plan.build_silver(spark, bronze(spark, root), f"{out}/silver")
    source = gold_plan.load_warehouse(spark, silver, f"{out}/warehouse_events")
    return gold_plan.build_gold(spark, source, gold_plan.GoldTables(f"{out}/gold"))


def archive_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """First run on empty storage: accepted archive hours landed, cleaned, and all of gold built from them."""
    prepare(spark)
    out = workdir(spark, "archive-to-gold")
    ingest.ingest_archive_hours(spark, table(spark, root, "archive_files"), table(spark, root, "archive_lines"),
                                f"{out}/bronze", f"{out}/ingest_status")
    silver = silver_plan.build_silver(spark, raw.landed_events(read_landed_text(spark, f"{out}/bronze")), f"{out}/silver")
    source = gold_plan.load_warehouse(spark, silver, f"{out}/warehouse_events")
    return gold_plan.build_gold(spark, source, gold_plan.GoldTables(f"{out}/gold"))


def table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows written to a fresh path (twice, replacing) and read back from storage."""
    prepare(spark)
    path = f"{workdir(spark, 'roundtrip')}/warehouse_events"
    src = _source(spark, root)
    storage.write_table(src, path)
    storage.write_table(src, path)
    return storage.read_back(spark, path, src.schema).select(*SOURCE_COLUMNS)


# Reference SQL (DuckDB) stating what the jobs above return.
AS_OF_HOUR_CUTOFF = "TIMESTAMP '2024-06-21 19:00:00'"
AS_OF_DAY_CUTOFF = "DATE '2024-06-20'"

_BATCH_CTE = f"""batch AS (
  SELECT id AS event_id, type AS event_type, actor_login, repo_name, created_at_ts,
         CAST(created_at_ts AS DATE) AS event_day, date_trunc('hour', created_at_ts) AS event_hour
  FROM src WHERE created_at_ts >= {AS_OF_HOUR_CUTOFF}
)"""

STAGING_AFTER_REFRESH_SQL = f"""
WITH {sqlparts.SOURCE_CTE}, {sqlparts.STAGED_CTE}, {_BATCH_CTE}
SELECT * FROM staged WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM batch WHERE event_id IS NOT NULL)
UNION ALL
SELECT * FROM batch"""

STAGING_AFTER_FULL_UPSERT_SQL = f"""
WITH {sqlparts.SOURCE_CTE}, {sqlparts.STAGED_CTE}, batch AS (
  SELECT id AS event_id, type AS event_type, actor_login, repo_name, created_at_ts,
         CAST(created_at_ts AS DATE) AS event_day, date_trunc('hour', created_at_ts) AS event_hour
  FROM src
)
SELECT * FROM staged WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM batch WHERE event_id IS NOT NULL)
UNION ALL
SELECT * FROM batch"""

ACTOR_DIMENSION_SQL = f"""
SELECT actor_login FROM known_actors
UNION
SELECT actor_login FROM staged_events WHERE event_day >= {AS_OF_DAY_CUTOFF} AND actor_login IS NOT NULL"""

REPO_DIMENSION_SQL = f"""
SELECT repo_name FROM known_repos
UNION
SELECT repo_name FROM staged_events WHERE event_day >= {AS_OF_DAY_CUTOFF} AND repo_name IS NOT NULL"""

EVENT_TYPE_DIMENSION_SQL = f"""
SELECT event_type, {sqlparts.CATEGORY_OF_EVENT_TYPE} AS event_category
FROM (SELECT DISTINCT event_type FROM staged_events)"""

STAGED_FACT_SQL = f"""
WITH {sqlparts.STAGED_FACT_CTES}
SELECT event_id, actor_login, event_type, event_category, repo_name, created_at_ts, event_day, event_hour
FROM fact"""

REPAIRED_FACT_SQL = f"""
WITH {sqlparts.SOURCE_CTE}, {sqlparts.STAGED_CTE}, repaired AS (
  SELECT * FROM staged WHERE event_id NOT IN (SELECT id FROM src)
  UNION ALL
  SELECT id, type, actor_login, repo_name, created_at_ts, CAST(created_at_ts AS DATE), date_trunc('hour', created_at_ts)
  FROM src
)
SELECT event_id, actor_login, event_type, {sqlparts.CATEGORY_OF_EVENT_TYPE} AS event_category, repo_name, created_at_ts,
       event_day, event_hour
FROM repaired"""

ERASURE_RECEIPT_SQL = f"""
WITH {sqlparts.SILVER_CTES}, {sqlparts.STAGED_FACT_CTES}, copies AS (
  SELECT 'bronze' AS layer, id, actor.login AS login, actor.display_login AS display_login FROM bronze_events
  UNION ALL SELECT 'silver', id, actor_login, NULL FROM silver
  UNION ALL SELECT 'source', id, actor_login, NULL FROM warehouse_events
  UNION ALL SELECT 'staging', event_id, actor_login, NULL FROM staged_events
  UNION ALL SELECT 'actors', NULL, actor_login, NULL FROM known_actors
  UNION ALL SELECT 'fact', event_id, actor_login, NULL FROM fact
), judged AS (
  SELECT layer, id, coalesce(lower(trim(login, e' \\t\\r\\n\\x0b\\f')) = 'relaybot-ci[bot]', false)
         OR coalesce(lower(trim(display_login, e' \\t\\r\\n\\x0b\\f')) = 'relaybot-ci[bot]', false) AS named
  FROM copies
), erased AS (
  SELECT layer, named OR coalesce(id IN (SELECT id FROM judged WHERE named AND id IS NOT NULL), false) AS gone FROM judged
)
SELECT layer, count_if(gone) AS erased_rows, count_if(NOT gone) AS kept_rows FROM erased GROUP BY layer"""

SILVER_FACT_SQL = f"""
WITH {sqlparts.SILVER_CTES}, staged AS (
  SELECT id AS event_id, actor_login, type AS event_type, repo_name, created_at_ts, event_date AS event_day,
         date_trunc('hour', created_at_ts) AS event_hour
  FROM silver
)
SELECT event_id, actor_login, event_type, {sqlparts.CATEGORY_OF_EVENT_TYPE} AS event_category, repo_name, created_at_ts,
       event_day, event_hour
FROM staged"""

GOLD_FACT_SQL = f"WITH {sqlparts.GOLD_FACT_CTES} SELECT * FROM fact"

INSERTED_FACT_ROWS_SQL = f"""
WITH {sqlparts.SOURCE_CTE}, {sqlparts.STAGED_CTE}, {_BATCH_CTE},
new_staging AS (
  SELECT * FROM staged WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM batch WHERE event_id IS NOT NULL)
  UNION ALL SELECT * FROM batch
), actors AS (
  SELECT actor_login FROM known_actors
  UNION SELECT actor_login FROM new_staging WHERE event_day >= {AS_OF_DAY_CUTOFF} AND actor_login IS NOT NULL
), repos AS (
  SELECT repo_name FROM known_repos
  UNION SELECT repo_name FROM new_staging WHERE event_day >= {AS_OF_DAY_CUTOFF} AND repo_name IS NOT NULL
)
SELECT s.event_id, a.actor_login, s.event_type,
       CASE WHEN s.event_type IS NOT NULL THEN {sqlparts.CATEGORY_OF_EVENT_TYPE} END AS event_category,
       r.repo_name, s.created_at_ts, s.event_day, s.event_hour
FROM new_staging s
LEFT JOIN actors a ON s.actor_login = a.actor_login
LEFT JOIN repos r ON s.repo_name = r.repo_name
WHERE s.created_at_ts >= {AS_OF_HOUR_CUTOFF}"""

WAREHOUSE_ROWS_SQL = f"WITH {sqlparts.SOURCE_CTE} SELECT * FROM src"


def hourly_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run of archive hour 2024-06-21 19:00 end to end; returns its run log."""
    prepare(spark)
    tables = _seeded(spark, root, "hourly-run")
    return hourly_run(spark, HOURLY_RUN_HOUR, table(spark, root, "archive_files"),
                      table(spark, root, "archive_lines").select("path", "line_no", "line"),
                      bronze(spark, root), tables, f"{tables.root}/run")

