"""Silver and gold jobs against their DuckDB reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from eventlake.jobs import gold, raw, reports, silver
from tests.oracle import assert_same, duck

CASES = [
    (silver.flatten_events, silver.FLATTENED_BRONZE_SQL),
    (silver.dedupe_by_id, silver.PICKED_ROW_PER_ID_SQL),
    (silver.bronze_to_silver, silver.SILVER_ROWS_SQL),
    (silver.warehouse_load, silver.WAREHOUSE_SOURCE_ROWS_SQL),
    (silver.check_unique_id, silver.BRONZE_ID_UNIQUENESS_SQL),
    (silver.silver_incremental_upsert, silver.SILVER_ROWS_SQL),
    (silver.silver_change_log, silver.SILVER_CHANGES_SQL),
    (gold.stg_events, gold.STAGING_AFTER_REFRESH_SQL),
    (gold.partitioned_upsert, gold.STAGING_AFTER_REFRESH_SQL),
    (gold.upsert_delete_insert, gold.STAGING_AFTER_FULL_UPSERT_SQL),
    (gold.dim_actors, gold.ACTOR_DIMENSION_SQL),
    (gold.dim_repos, gold.REPO_DIMENSION_SQL),
    (gold.dim_event_types, gold.EVENT_TYPE_DIMENSION_SQL),
    (gold.fact_events, gold.STAGED_FACT_SQL),
    (gold.silver_to_gold, gold.GOLD_FACT_SQL),
    (gold.gold_incremental_run, gold.INSERTED_FACT_ROWS_SQL),
    (gold.lakehouse_build, gold.SILVER_FACT_SQL),
    (gold.gold_repair, gold.REPAIRED_FACT_SQL),
    (gold.erase_account, gold.ERASURE_RECEIPT_SQL),
    (gold.table_roundtrip, gold.WAREHOUSE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


REPORT_CASES = [
    (reports.time_text_audit, reports.TIME_TEXT_SHAPES_SQL),
    (reports.silver_drop_reasons, reports.DROP_REASON_COUNTS_SQL),
    (reports.duplicate_id_report, reports.DUPLICATE_IDS_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVALS_SQL),
    (reports.type_vocabulary_drift, reports.TYPE_VOCABULARY_SQL),
    (reports.login_spelling_variants, reports.LOGIN_VARIANTS_SQL),
    (reports.layer_reconciliation_by_day, reports.LAYER_ROWS_BY_DAY_SQL),
    (reports.test_not_null, reports.NOT_NULL_FAILURES_SQL),
    (reports.test_unique, reports.REPEATED_STAGING_IDS_SQL),
    (reports.test_accepted_values, reports.UNACCEPTED_SOURCE_TYPES_SQL),
    (reports.warehouse_test_suite, reports.DATA_TEST_FAILURES_SQL),
    (reports.staging_drift, reports.STAGING_DRIFT_SQL),
    (reports.dim_growth_by_day, reports.DIMENSION_GROWTH_SQL),
    (reports.lookback_loss_report, reports.LOOKBACK_LOSSES_SQL),
    (reports.fact_dimension_misses, reports.DIMENSION_MISSES_SQL),
    (reports.hourly_event_counts, reports.HOURLY_COUNTS_SQL),
    (reports.daily_active_actors, reports.DAILY_ACTIVITY_SQL),
    (reports.top_repos_daily, reports.TOP_TEN_REPOS_PER_DAY_SQL),
    (reports.actor_activity_summary, reports.ACTOR_SUMMARY_SQL),
    (reports.repo_activity_summary, reports.REPO_SUMMARY_SQL),
    (reports.category_share_daily, reports.CATEGORY_SHARES_SQL),
    (reports.actor_repo_edges, reports.ACTOR_REPO_EDGES_SQL),
    (reports.actor_sessions, reports.ACTOR_SESSIONS_SQL),
    (silver.bronze_gate, reports.BRONZE_GATE_REPORT_SQL),
    (raw.archive_file_consistency, raw.ARCHIVE_FILE_CONSISTENCY_SQL),
    (raw.hour_availability, raw.HOUR_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)
