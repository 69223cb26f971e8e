"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

Each job module keeps the reference SQL of its jobs as ``*_SQL`` constants
built from these pieces.  The SQL reads the input tables registered as
views under their names, and states results in UTC (naive timestamps).
"""

# Strict ISO-8601 read of bronze created_at, converted to a naive UTC timestamp.
PARSED_TIME = r"""CASE WHEN regexp_full_match(created_at,
      '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
    THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$')
                                       THEN created_at ELSE created_at || 'Z' END AS TIMESTAMPTZ))
  END"""

SILVER_TYPES_SQL = ("('PushEvent', 'CreateEvent', 'ReleaseEvent', 'IssuesEvent', "
                    "'IssueCommentEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')")
ACCEPTED_TYPES_SQL = ("('PushEvent', 'PullRequestEvent', 'IssuesEvent', 'CreateEvent', "
                      "'ReleaseEvent', 'IssueCommentEvent', 'PullRequestReviewCommentEvent')")

CATEGORY_OF_EVENT_TYPE = """CASE
    WHEN event_type IN ('PushEvent', 'CreateEvent', 'ReleaseEvent') THEN 'Code'
    WHEN event_type IN ('PullRequestEvent', 'PullRequestReviewCommentEvent') THEN 'PR'
    WHEN event_type IN ('IssuesEvent', 'IssueCommentEvent') THEN 'Issue'
    ELSE 'Other' END"""

def silver_ctes(source: str = "bronze_events", prefix: str = "") -> str:
    """CTEs over bronze rows of ``source``: {prefix}flat (every row flattened),
    {prefix}ranked / {prefix}picked (the per-id pick) and {prefix}silver (the cleaned rows)."""
    p = prefix
    return f"""{p}flat AS (
  SELECT id, type, actor.login AS actor_login, repo.name AS repo_name,
         {PARSED_TIME} AS created_at_ts, file_hour, actor.id AS actor_id
  FROM {source}
), {p}ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY (id IS NOT NULL AND type IS NOT NULL AND actor_login IS NOT NULL
              AND repo_name IS NOT NULL AND created_at_ts IS NOT NULL) DESC,
             created_at_ts DESC NULLS LAST, type ASC NULLS LAST,
             actor_login ASC NULLS LAST, repo_name ASC NULLS LAST) AS rn
  FROM {p}flat
), {p}picked AS (
  SELECT id, type, actor_login, repo_name, created_at_ts, CAST(created_at_ts AS DATE) AS event_date
  FROM {p}ranked WHERE rn = 1
), {p}silver AS (
  SELECT id, type, lower(trim(actor_login, ' ')) AS actor_login,
         lower(trim(repo_name, ' ')) AS repo_name, created_at_ts, event_date
  FROM {p}picked
  WHERE id IS NOT NULL AND type IS NOT NULL AND actor_login IS NOT NULL
    AND repo_name IS NOT NULL AND created_at_ts IS NOT NULL
    AND type IN {SILVER_TYPES_SQL}
)"""


# flat: every bronze row flattened; picked: the per-id pick; silver: the cleaned rows.
SILVER_CTES = silver_ctes()

# The warehouse source and staged_events with naive UTC times.
SOURCE_CTE = """src AS (
  SELECT id, type, actor_login, repo_name, timezone('UTC', created_at_ts) AS created_at_ts
  FROM warehouse_events
)"""
STAGED_CTE = """staged AS (
  SELECT event_id, event_type, actor_login, repo_name,
         timezone('UTC', created_at_ts) AS created_at_ts, event_day,
         timezone('UTC', event_hour) AS event_hour
  FROM staged_events
)"""

# The fact of a full gold build from the warehouse source.
GOLD_FACT_CTES = f"""{SOURCE_CTE}, stg AS (
  SELECT id AS event_id, type AS event_type, actor_login, repo_name, created_at_ts,
         CAST(created_at_ts AS DATE) AS event_day, date_trunc('hour', created_at_ts) AS event_hour
  FROM src
), fact AS (
  SELECT event_id, actor_login, event_type,
         CASE WHEN event_type IS NULL THEN NULL ELSE {CATEGORY_OF_EVENT_TYPE} END AS event_category,
         repo_name, created_at_ts, event_day, event_hour
  FROM stg
)"""

# The fact over staged_events and the known dimensions.
STAGED_FACT_CTES = f"""{STAGED_CTE}, fact AS (
  SELECT s.event_id, a.actor_login, s.event_type,
         CASE WHEN s.event_type IS NOT NULL THEN {CATEGORY_OF_EVENT_TYPE} END AS event_category,
         r.repo_name, s.created_at_ts, s.event_day, s.event_hour,
         s.actor_login AS staged_login, s.repo_name AS staged_repo
  FROM staged s
  LEFT JOIN known_actors a ON s.actor_login = a.actor_login
  LEFT JOIN known_repos r ON s.repo_name = r.repo_name
)"""
