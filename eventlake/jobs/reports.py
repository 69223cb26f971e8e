"""Report jobs: bronze audits, cross-layer reconciliation and gold analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.config import DEFAULT_AS_OF, FACT_COLUMNS, SOURCE_COLUMNS, STAGING_COLUMNS
from eventlake.jobs import sqlparts
from eventlake.jobs.common import bronze, prepare, silver_view, table
from eventlake.jobs.gold import fact_view, gold_view
from eventlake.operators import activity, analytics, approx, audit, graph, models, quality, raw


def _source(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "warehouse_events").select(*SOURCE_COLUMNS)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "staged_events").select(*STAGING_COLUMNS)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return gold_view(spark, root).select(*FACT_COLUMNS)


# -- bronze audits ---------------------------------------------------------

def time_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """created_at texts by digit shape and parse outcome."""
    prepare(spark)
    return audit.time_text_audit(bronze(spark, root))


def silver_drop_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row: kept, or the first reason cleaning dropped it."""
    prepare(spark)
    return audit.silver_drop_reasons(bronze(spark, root))


def duplicate_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ids with several copies: copies, versions, landing hours."""
    prepare(spark)
    return audit.duplicate_id_report(bronze(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landing hour and lag in whole hours."""
    prepare(spark)
    return audit.late_arrival_report(bronze(spark, root))


def type_vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Raw type texts against the silver list, the accepted list and the category map."""
    prepare(spark)
    return audit.type_vocabulary_drift(bronze(spark, root))


def login_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Logins that differ only by case or surrounding spaces."""
    prepare(spark)
    return audit.login_spelling_variants(bronze(spark, root))


def layer_reconciliation_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, rows in bronze, silver, the warehouse source and staging."""
    prepare(spark)
    return audit.layer_reconciliation_by_day(bronze(spark, root), silver_view(spark, root),
                                             _source(spark, root), _staged(spark, root))


# -- warehouse data tests --------------------------------------------------

def test_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of the not-null test on the five source columns."""
    prepare(spark)
    return quality.test_not_null(_source(spark, root), list(SOURCE_COLUMNS))


def test_unique(spark: SparkSession, root: str) -> DataFrame:
    """Staging event ids held by more than one row."""
    prepare(spark)
    return quality.test_unique(_staged(spark, root), "event_id")


def test_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Source type values outside the accepted list, with counts."""
    prepare(spark)
    return quality.test_accepted_values(_source(spark, root), "type", value_name="type_value")


def warehouse_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 23 declared data tests over the source and gold tables."""
    prepare(spark)
    staged = _staged(spark, root)
    return quality.warehouse_test_suite(
        _source(spark, root), staged, table(spark, root, "known_actors"),
        table(spark, root, "known_repos"), models.dim_event_types(staged),
        fact_view(spark, root))


# -- gold analytics --------------------------------------------------------

def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, distinct actors and repos per UTC hour and category of the gold build."""
    prepare(spark)
    return analytics.hourly_event_counts(_fact(spark, root))


def daily_active_actors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct actors and repos and fact rows per UTC day of the gold build."""
    prepare(spark)
    return analytics.daily_active_actors(_fact(spark, root))


def top_repos_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest repositories of each day by fact rows, ties broken by name."""
    prepare(spark)
    return analytics.top_repos_daily(_fact(spark, root))


def actor_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: fact rows, repositories, active days, first and last event."""
    prepare(spark)
    return analytics.actor_activity_summary(_fact(spark, root))


def repo_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: fact rows by category, actors, first and last event."""
    prepare(spark)
    return analytics.repo_activity_summary(_fact(spark, root))


def category_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, each category's fact rows and share of the day."""
    prepare(spark)
    return analytics.category_share_daily(_fact(spark, root))


def actor_repo_edges(spark: SparkSession, root: str) -> DataFrame:
    """Weighted actor-to-repository edges of the gold fact."""
    prepare(spark)
    return analytics.actor_repo_edges(_fact(spark, root))


def actor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per actor, bursts of gold fact activity separated by gaps of more than an hour."""
    prepare(spark)
    return analytics.actor_sessions(_fact(spark, root))


def actor_repo_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the actor-repository graph of the gold fact."""
    prepare(spark)
    return graph.actor_repo_components(_fact(spark, root))


def influence_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Actors and repositories of the gold fact with their standing in the network of who works where."""
    prepare(spark)
    return graph.influence(_fact(spark, root))


def fact_dimension_misses(spark: SparkSession, root: str) -> DataFrame:
    """Per day and kind, fact rows whose dimension lookup came back null."""
    prepare(spark)
    staged = _staged(spark, root)
    fact = models.fact_events(staged, table(spark, root, "known_actors"),
                              table(spark, root, "known_repos"), models.dim_event_types(staged),
                              keep_staged=True)
    return analytics.fact_dimension_misses(fact)


def staging_drift(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows that differ from the warehouse source row of the same id."""
    prepare(spark)
    return analytics.staging_drift(_staged(spark, root), _source(spark, root))


def dim_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per staging day: active logins and repos, and those new to the dimensions."""
    prepare(spark)
    return analytics.dim_growth_by_day(_staged(spark, root), table(spark, root, "known_actors"),
                                       table(spark, root, "known_repos"))


def lookback_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows older than the hourly look-back that staging never received."""
    prepare(spark)
    return analytics.lookback_loss_report(_source(spark, root), _staged(spark, root), DEFAULT_AS_OF)


# -- approximate analytics -------------------------------------------------

def approx_daily_active_actors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct actors per day (HyperLogLog++, 1% standard error)."""
    prepare(spark)
    return approx.approx_daily_active_actors(_fact(spark, root))


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows and estimated 50th, 90th, 99th percentile delay."""
    prepare(spark)
    return approx.approx_lateness_quantiles(bronze(spark, root))


def approx_top_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories holding more than 1% of the fact rows, with their counts."""
    prepare(spark)
    return approx.heavy_hitter_repos(_fact(spark, root))



# Reference SQL (DuckDB) stating what the jobs above return.
TIME_TEXT_SHAPES_SQL = f"""
SELECT regexp_replace(created_at, '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
       count(*) FILTER (WHERE ({sqlparts.PARSED_TIME}) IS NOT NULL) AS parsed,
       min(created_at) AS example
FROM bronze_events GROUP BY 1"""

DROP_REASON_COUNTS_SQL = f"""
WITH {sqlparts.SILVER_CTES},
judged AS (
  SELECT id, CASE
      WHEN rn > 1 THEN 'duplicate'
      WHEN id IS NULL OR type IS NULL OR actor_login IS NULL OR repo_name IS NULL THEN 'null_field'
      WHEN created_at_ts IS NULL THEN 'bad_time'
      WHEN type NOT IN {sqlparts.SILVER_TYPES_SQL} THEN 'type_filtered'
      ELSE 'kept' END AS reason
  FROM ranked
), reasons AS (
  SELECT * FROM (VALUES ('duplicate'), ('null_field'), ('bad_time'), ('type_filtered'), ('kept')) t(reason)
)
SELECT r.reason, count(j.id)::BIGINT AS row_count, count(DISTINCT j.id)::BIGINT AS ids
FROM reasons r LEFT JOIN judged j ON j.reason = r.reason GROUP BY r.reason"""

DUPLICATE_IDS_SQL = """
WITH versions AS (
  SELECT id, file_hour, count(*) AS n FROM bronze_events
  GROUP BY id, type, actor, repo, payload, public, created_at, org, year, month, day, file_hour
)
SELECT id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions,
       count(DISTINCT file_hour)::BIGINT AS file_hours, count(*) = 1 AS identical
FROM versions GROUP BY id HAVING sum(n) >= 2"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT file_hour, {sqlparts.PARSED_TIME} AS ts FROM bronze_events)
SELECT file_hour,
       ((epoch(strptime(file_hour, '%Y-%m-%d-%H')) - epoch(date_trunc('hour', ts))) / 3600)::BIGINT AS lag_hours,
       count(*) AS row_count
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2"""

TYPE_VOCABULARY_SQL = f"""
SELECT type, count(*) AS row_count,
       coalesce(type IN {sqlparts.SILVER_TYPES_SQL}, false) AS in_silver_list,
       coalesce(type IN {sqlparts.ACCEPTED_TYPES_SQL}, false) AS in_accepted_list,
       CASE WHEN type IN ('PushEvent', 'CreateEvent', 'ReleaseEvent') THEN 'Code'
            WHEN type IN ('PullRequestEvent', 'PullRequestReviewCommentEvent') THEN 'PR'
            WHEN type IN ('IssuesEvent', 'IssueCommentEvent') THEN 'Issue'
            ELSE 'Other' END AS category
FROM bronze_events GROUP BY type"""

LOGIN_VARIANTS_SQL = """
SELECT lower(trim(actor.login, ' ')) AS norm_login, count(DISTINCT actor.login) AS spellings,
       count(*) AS row_count, count(DISTINCT actor.id) AS actor_ids
FROM bronze_events WHERE actor.login IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT actor.login) >= 2"""

LAYER_ROWS_BY_DAY_SQL = f"""
WITH {sqlparts.SILVER_CTES}, {sqlparts.SOURCE_CTE}, {sqlparts.STAGED_CTE},
b AS (SELECT CAST(created_at_ts AS DATE) AS d, count(*) AS n FROM flat WHERE created_at_ts IS NOT NULL GROUP BY 1),
s AS (SELECT event_date AS d, count(*) AS n FROM silver GROUP BY 1),
w AS (SELECT CAST(created_at_ts AS DATE) AS d, count(*) AS n FROM src WHERE created_at_ts IS NOT NULL GROUP BY 1),
g AS (SELECT event_day AS d, count(*) AS n FROM staged WHERE event_day IS NOT NULL GROUP BY 1),
days AS (SELECT d FROM b UNION SELECT d FROM s UNION SELECT d FROM w UNION SELECT d FROM g)
SELECT days.d AS calendar_day, coalesce(b.n, 0)::BIGINT AS bronze_rows, coalesce(s.n, 0)::BIGINT AS silver_rows,
       coalesce(w.n, 0)::BIGINT AS source_rows, coalesce(g.n, 0)::BIGINT AS staging_rows
FROM days LEFT JOIN b USING (d) LEFT JOIN s USING (d) LEFT JOIN w USING (d) LEFT JOIN g USING (d)"""

NOT_NULL_FAILURES_SQL = f"""
WITH {sqlparts.SOURCE_CTE}
SELECT 'id' AS column_name, * FROM src WHERE id IS NULL
UNION ALL SELECT 'type', * FROM src WHERE type IS NULL
UNION ALL SELECT 'actor_login', * FROM src WHERE actor_login IS NULL
UNION ALL SELECT 'repo_name', * FROM src WHERE repo_name IS NULL
UNION ALL SELECT 'created_at_ts', * FROM src WHERE created_at_ts IS NULL"""

REPEATED_STAGING_IDS_SQL = """
SELECT event_id, count(*) AS occurrences FROM staged_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""

UNACCEPTED_SOURCE_TYPES_SQL = f"""
SELECT type AS type_value, count(*) AS occurrences FROM warehouse_events
WHERE type IS NOT NULL AND type NOT IN {sqlparts.ACCEPTED_TYPES_SQL} GROUP BY type"""

DATA_TEST_FAILURES_SQL = f"""
WITH {sqlparts.STAGED_FACT_CTES},
types AS (SELECT DISTINCT event_type FROM staged_events),
t AS (
  SELECT 'source' AS table_name, 'id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE id IS NULL) AS failures FROM warehouse_events
  UNION ALL SELECT 'source', 'type', 'not_null', count(*) FILTER (WHERE type IS NULL) FROM warehouse_events
  UNION ALL SELECT 'source', 'actor_login', 'not_null', count(*) FILTER (WHERE actor_login IS NULL) FROM warehouse_events
  UNION ALL SELECT 'source', 'repo_name', 'not_null', count(*) FILTER (WHERE repo_name IS NULL) FROM warehouse_events
  UNION ALL SELECT 'source', 'created_at_ts', 'not_null', count(*) FILTER (WHERE created_at_ts IS NULL) FROM warehouse_events
  UNION ALL SELECT 'source', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM warehouse_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL SELECT 'source', 'type', 'accepted_values', count(DISTINCT type) FILTER (WHERE type NOT IN {sqlparts.ACCEPTED_TYPES_SQL}) FROM warehouse_events
  UNION ALL SELECT 'staging', 'event_id', 'not_null', count(*) FILTER (WHERE event_id IS NULL) FROM staged_events
  UNION ALL SELECT 'staging', 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM staged_events
  UNION ALL SELECT 'staging', 'actor_login', 'not_null', count(*) FILTER (WHERE actor_login IS NULL) FROM staged_events
  UNION ALL SELECT 'staging', 'repo_name', 'not_null', count(*) FILTER (WHERE repo_name IS NULL) FROM staged_events
  UNION ALL SELECT 'staging', 'created_at_ts', 'not_null', count(*) FILTER (WHERE created_at_ts IS NULL) FROM staged_events
  UNION ALL SELECT 'staging', 'event_day', 'not_null', count(*) FILTER (WHERE event_day IS NULL) FROM staged_events
  UNION ALL SELECT 'staging', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM staged_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
  UNION ALL SELECT 'staging', 'event_type', 'accepted_values', count(DISTINCT event_type) FILTER (WHERE event_type NOT IN {sqlparts.ACCEPTED_TYPES_SQL}) FROM staged_events
  UNION ALL SELECT 'dim_actors', 'actor_login', 'not_null', count(*) FILTER (WHERE actor_login IS NULL) FROM known_actors
  UNION ALL SELECT 'dim_actors', 'actor_login', 'unique', (SELECT count(*) FROM (SELECT actor_login FROM known_actors WHERE actor_login IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_repos', 'repo_name', 'not_null', count(*) FILTER (WHERE repo_name IS NULL) FROM known_repos
  UNION ALL SELECT 'dim_repos', 'repo_name', 'unique', (SELECT count(*) FROM (SELECT repo_name FROM known_repos WHERE repo_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_event_types', 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM types
  UNION ALL SELECT 'dim_event_types', 'event_type', 'unique', 0
  UNION ALL SELECT 'fact', 'event_id', 'not_null', count(*) FILTER (WHERE event_id IS NULL) FROM fact
  UNION ALL SELECT 'fact', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM fact WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT table_name, column_name, test, failures::BIGINT AS failures, failures = 0 AS passed FROM t"""

STAGING_DRIFT_SQL = f"""
WITH {sqlparts.SOURCE_CTE}, {sqlparts.STAGED_CTE}
SELECT s.event_id,
       s.event_type IS DISTINCT FROM w.type AS type_changed,
       s.actor_login IS DISTINCT FROM w.actor_login AS login_changed,
       s.repo_name IS DISTINCT FROM w.repo_name AS repo_changed,
       s.created_at_ts IS DISTINCT FROM w.created_at_ts AS time_changed,
       CAST(s.created_at_ts AS DATE) IS DISTINCT FROM CAST(w.created_at_ts AS DATE) AS day_moved
FROM staged s JOIN src w ON s.event_id = w.id
WHERE s.event_type IS DISTINCT FROM w.type OR s.actor_login IS DISTINCT FROM w.actor_login
   OR s.repo_name IS DISTINCT FROM w.repo_name OR s.created_at_ts IS DISTINCT FROM w.created_at_ts"""

DIMENSION_GROWTH_SQL = """
WITH active AS (
  SELECT event_day, count(DISTINCT actor_login) AS active_actors, count(DISTINCT repo_name) AS active_repos
  FROM staged_events GROUP BY event_day
), fa AS (
  SELECT event_day, count(*) AS n FROM (
    SELECT actor_login, min(event_day) AS event_day FROM staged_events WHERE actor_login IS NOT NULL GROUP BY 1)
  WHERE actor_login NOT IN (SELECT actor_login FROM known_actors) GROUP BY 1
), fr AS (
  SELECT event_day, count(*) AS n FROM (
    SELECT repo_name, min(event_day) AS event_day FROM staged_events WHERE repo_name IS NOT NULL GROUP BY 1)
  WHERE repo_name NOT IN (SELECT repo_name FROM known_repos) GROUP BY 1
)
SELECT a.event_day, a.active_actors, a.active_repos, coalesce(fa.n, 0)::BIGINT AS new_actors,
       coalesce(fr.n, 0)::BIGINT AS new_repos
FROM active a LEFT JOIN fa USING (event_day) LEFT JOIN fr USING (event_day)"""

LOOKBACK_LOSSES_SQL = f"""
WITH {sqlparts.SOURCE_CTE}
SELECT *, ((epoch(TIMESTAMP '2024-06-21 19:00:00') - epoch(date_trunc('hour', created_at_ts))) / 3600)::BIGINT
         AS hours_before_cutoff
FROM src
WHERE created_at_ts < TIMESTAMP '2024-06-21 19:00:00'
  AND (id IS NULL OR id NOT IN (SELECT event_id FROM staged_events WHERE event_id IS NOT NULL))"""

DIMENSION_MISSES_SQL = f"""
WITH {sqlparts.STAGED_FACT_CTES},
k AS (
  SELECT event_day, 'actor' AS kind, staged_login IS NULL AS src_null FROM fact WHERE actor_login IS NULL
  UNION ALL SELECT event_day, 'repo', staged_repo IS NULL FROM fact WHERE repo_name IS NULL
  UNION ALL SELECT event_day, 'category', event_type IS NULL FROM fact WHERE event_category IS NULL
)
SELECT event_day, kind, count(*) AS misses, count(*) FILTER (WHERE src_null) AS source_nulls
FROM k GROUP BY 1, 2"""

HOURLY_COUNTS_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES}
SELECT event_hour, event_category, count(*) AS events, count(DISTINCT actor_login) AS actors,
       count(DISTINCT repo_name) AS repos
FROM fact GROUP BY 1, 2"""

DAILY_ACTIVITY_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES}
SELECT event_day, count(DISTINCT actor_login) AS actors, count(DISTINCT repo_name) AS repos,
       count(*) AS events
FROM fact GROUP BY 1"""

TOP_TEN_REPOS_PER_DAY_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES},
per AS (
  SELECT event_day, repo_name, count(*) AS events, count(DISTINCT actor_login) AS actors
  FROM fact WHERE repo_name IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY events DESC, repo_name ASC) AS day_rank FROM per
)
SELECT event_day, day_rank::INTEGER AS day_rank, repo_name, events, actors FROM ranked WHERE day_rank <= 10"""

ACTOR_SUMMARY_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES}
SELECT actor_login, count(*) AS events, count(DISTINCT repo_name) AS repos,
       count(DISTINCT event_day) AS active_days, min(created_at_ts) AS first_seen,
       max(created_at_ts) AS last_seen
FROM fact WHERE actor_login IS NOT NULL GROUP BY 1"""

REPO_SUMMARY_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES}
SELECT repo_name, count(*) AS events, count(DISTINCT actor_login) AS actors,
       count(*) FILTER (WHERE event_category = 'Code') AS code_events,
       count(*) FILTER (WHERE event_category = 'PR') AS pr_events,
       count(*) FILTER (WHERE event_category = 'Issue') AS issue_events,
       count(*) FILTER (WHERE event_category = 'Other') AS other_events,
       min(created_at_ts) AS first_seen, max(created_at_ts) AS last_seen
FROM fact WHERE repo_name IS NOT NULL GROUP BY 1"""

CATEGORY_SHARES_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES},
per AS (SELECT event_day, event_category, count(*) AS events FROM fact GROUP BY 1, 2)
SELECT event_day, event_category, events, events / sum(events) OVER (PARTITION BY event_day) AS share
FROM per"""

ACTOR_REPO_EDGES_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES}
SELECT actor_login, repo_name, count(*) AS events, min(created_at_ts) AS first_seen,
       max(created_at_ts) AS last_seen
FROM fact WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL GROUP BY 1, 2"""

BRONZE_GATE_REPORT_SQL = """
SELECT column_name, true AS present, nulls::BIGINT AS nulls, nulls = 0 AS passed FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls FROM bronze_events
  UNION ALL SELECT 'type', count(*) FILTER (WHERE type IS NULL) FROM bronze_events
  UNION ALL SELECT 'actor', count(*) FILTER (WHERE actor IS NULL) FROM bronze_events
  UNION ALL SELECT 'repo', count(*) FILTER (WHERE repo IS NULL) FROM bronze_events
  UNION ALL SELECT 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM bronze_events)"""

ACTOR_SESSIONS_SQL = f"""
WITH {sqlparts.GOLD_FACT_CTES},
e AS (
  SELECT actor_login, created_at_ts,
         CASE WHEN lag(created_at_ts) OVER w IS NULL
                   OR created_at_ts - lag(created_at_ts) OVER w > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS new_session
  FROM fact WHERE actor_login IS NOT NULL AND created_at_ts IS NOT NULL
  WINDOW w AS (PARTITION BY actor_login ORDER BY created_at_ts)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY actor_login ORDER BY created_at_ts, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS session
  FROM e
)
SELECT actor_login, min(created_at_ts) AS session_start, max(created_at_ts) AS session_end,
       count(*) AS events
FROM s GROUP BY actor_login, session"""


def actor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's new actors that come back on each later day."""
    prepare(spark)
    return analytics.actor_retention(_fact(spark, root))


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """Commits carried in push events, by repository."""
    prepare(spark)
    return raw.commit_log(bronze(spark, root))


def release_contents(spark: SparkSession, root: str) -> DataFrame:
    """The commits that went into each release, as material for release notes."""
    prepare(spark)
    return activity.release_contents(bronze(spark, root))


def time_to_close(spark: SparkSession, root: str) -> DataFrame:
    """How long each issue and pull request stayed open."""
    prepare(spark)
    return activity.time_to_close(bronze(spark, root))


ACTOR_RETENTION_SQL = f"""
WITH {sqlparts.SOURCE_CTE}, seen AS (
  SELECT DISTINCT actor_login, CAST(created_at_ts AS DATE) AS event_day FROM src
  WHERE actor_login IS NOT NULL AND created_at_ts IS NOT NULL
), first_seen AS (
  SELECT actor_login, min(event_day) AS cohort_day FROM seen GROUP BY 1
), sizes AS (
  SELECT cohort_day, count(*) AS cohort_size FROM first_seen GROUP BY 1
)
SELECT cohort_day, CAST(event_day - cohort_day AS INTEGER) AS days_since, count(*) AS active_actors,
       cohort_size, count(*) / cohort_size AS retention
FROM seen JOIN first_seen USING (actor_login) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, event_day, cohort_size"""
