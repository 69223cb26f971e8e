"""Jobs over bronze: gates, cleaning steps and silver builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.config import SILVER_COLUMNS, SOURCE_COLUMNS
from eventlake.jobs import sqlparts
from eventlake.jobs.common import bronze, prepare, workdir
from eventlake.operators import audit, clean, quality
from eventlake.plans import gold as gold_plan
from eventlake.plans import silver as silver_plan

INCREMENTAL_SPLIT_HOUR = "2024-06-21-00"


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Gate bronze, clean it to one row per id and write silver by event_date."""
    prepare(spark)
    return silver_plan.build_silver(spark, bronze(spark, root), f"{workdir(spark, 'silver')}/silver")


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Build silver and publish it as the five-column warehouse source table."""
    prepare(spark)
    out = workdir(spark, "warehouse")
    silver = silver_plan.build_silver(spark, bronze(spark, root), f"{out}/silver")
    return gold_plan.load_warehouse(spark, silver, f"{out}/warehouse_events").select(*SOURCE_COLUMNS)


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Bronze projected to the six flat silver columns, every row kept."""
    prepare(spark)
    return clean.flatten_events(bronze(spark, root))


def dedupe_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The picked flattened row of every id, before filters and normalisation."""
    prepare(spark)
    return clean.dedupe_by_id(clean.flatten_events(bronze(spark, root)))


def bronze_gate(spark: SparkSession, root: str) -> DataFrame:
    """The bronze gate's report; raises GateError carrying it when a column fails."""
    prepare(spark)
    rows = quality.assert_report("bronze gate", quality.bronze_gate_report(bronze(spark, root)))
    return quality.report_frame(spark, rows, quality.GATE_REPORT_SCHEMA)


def check_unique_id(spark: SparkSession, root: str) -> DataFrame:
    """Event-id uniqueness of landed bronze: rows against distinct ids."""
    prepare(spark)
    return quality.check_unique_id(bronze(spark, root), "id")


def silver_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver from the older bronze hours, then the newer hours merged in by id."""
    prepare(spark)
    out = workdir(spark, "silver-merge")
    tables = silver_plan.SilverTables(f"{out}/silver", f"{out}/candidates")
    b = bronze(spark, root)
    silver_plan.init_silver(spark, b.where(F.col("file_hour") < INCREMENTAL_SPLIT_HOUR), tables)
    return silver_plan.merge_bronze(
        spark, b.where(F.col("file_hour") >= INCREMENTAL_SPLIT_HOUR), tables
    ).select(*SILVER_COLUMNS)


def silver_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per id carried by the newer bronze hours: how merging them changed silver."""
    prepare(spark)
    b = bronze(spark, root)
    old = clean.clean_events(b.where(F.col("file_hour") < INCREMENTAL_SPLIT_HOUR))
    new = clean.clean_events(b)
    batch_ids = b.where(F.col("file_hour") >= INCREMENTAL_SPLIT_HOUR).select("id")
    return audit.silver_changes(old, new, batch_ids)


# Reference SQL (DuckDB) stating what the jobs above return.
FLATTENED_BRONZE_SQL = f"""
WITH {sqlparts.SILVER_CTES}
SELECT id, type, actor_login, repo_name, created_at_ts, CAST(created_at_ts AS DATE) AS event_date
FROM flat"""

PICKED_ROW_PER_ID_SQL = f"WITH {sqlparts.SILVER_CTES} SELECT * FROM picked"

SILVER_ROWS_SQL = f"WITH {sqlparts.SILVER_CTES} SELECT * FROM silver"

WAREHOUSE_SOURCE_ROWS_SQL = f"""
WITH {sqlparts.SILVER_CTES}
SELECT id, type, actor_login, repo_name, created_at_ts FROM silver"""

BRONZE_ID_UNIQUENESS_SQL = """
WITH per_id AS (SELECT id, count(*) AS n FROM bronze_events GROUP BY id)
SELECT sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS duplicated_ids,
       (sum(n) - count(*))::BIGINT AS extra_rows, sum(n) = count(*) AS passed
FROM per_id"""

SILVER_CHANGES_SQL = f"""
WITH {sqlparts.silver_ctes("(SELECT * FROM bronze_events WHERE file_hour < '2024-06-21-00')", "old_")},
{sqlparts.SILVER_CTES},
ids AS (SELECT DISTINCT id FROM bronze_events WHERE file_hour >= '2024-06-21-00' AND id IS NOT NULL),
o AS (SELECT * FROM old_silver WHERE id IN (SELECT id FROM ids)),
n AS (SELECT * FROM silver WHERE id IN (SELECT id FROM ids))
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'removed'
            WHEN o.type = n.type AND o.actor_login = n.actor_login AND o.repo_name = n.repo_name
                 AND o.created_at_ts = n.created_at_ts AND o.event_date = n.event_date THEN 'unchanged'
            ELSE 'replaced' END AS change,
       o.event_date AS old_event_date, n.event_date AS new_event_date
FROM o FULL OUTER JOIN n ON o.id = n.id"""
