"""Vocabularies and defaults shared by the cleaning, model and test code.

Three event-type lists exist and they deliberately disagree: the silver
filter keeps ``PullRequestReviewEvent`` but not ``PullRequestEvent``; the
accepted-values data test does the opposite; the category map sends
``PullRequestReviewEvent`` to ``Other``.  They are kept separate so the
disagreement stays visible in the type-vocabulary and data-test reports.
"""

from __future__ import annotations

# Event types kept by the silver cleaning step (exact, case-sensitive match).
SILVER_TYPES: tuple[str, ...] = (
    "PushEvent",
    "CreateEvent",
    "ReleaseEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "PullRequestReviewEvent",
    "PullRequestReviewCommentEvent",
)

# Event types accepted by the warehouse accepted-values data test.
ACCEPTED_TYPES: tuple[str, ...] = (
    "PushEvent",
    "PullRequestEvent",
    "IssuesEvent",
    "CreateEvent",
    "ReleaseEvent",
    "IssueCommentEvent",
    "PullRequestReviewCommentEvent",
)

# Category of each event type; every other value (and null) is "Other".
CATEGORY_BY_TYPE: dict[str, str] = {
    "PushEvent": "Code",
    "CreateEvent": "Code",
    "ReleaseEvent": "Code",
    "PullRequestEvent": "PR",
    "PullRequestReviewCommentEvent": "PR",
    "IssuesEvent": "Issue",
    "IssueCommentEvent": "Issue",
}
OTHER_CATEGORY = "Other"
CATEGORIES: tuple[str, ...] = ("Code", "PR", "Issue", "Other")

# Top-level bronze columns the bronze gate requires.
BRONZE_REQUIRED: tuple[str, ...] = ("id", "type", "actor", "repo", "created_at")

# Columns of each layer, in order.
SILVER_COLUMNS: tuple[str, ...] = (
    "id", "type", "actor_login", "repo_name", "created_at_ts", "event_date",
)
SOURCE_COLUMNS: tuple[str, ...] = (
    "id", "type", "actor_login", "repo_name", "created_at_ts",
)
STAGING_COLUMNS: tuple[str, ...] = (
    "event_id", "event_type", "actor_login", "repo_name",
    "created_at_ts", "event_day", "event_hour",
)
FACT_COLUMNS: tuple[str, ...] = (
    "event_id", "actor_login", "event_type", "event_category", "repo_name",
    "created_at_ts", "event_day", "event_hour",
)

# The week of archive hours the scheduled jobs cover by default.
SPAN_START = "2024-06-15T00:00:00Z"
SPAN_END = "2024-06-21T23:00:00Z"

# The hourly run the incremental jobs use when no as_of is given.
DEFAULT_AS_OF = "2024-06-21T20:30:00Z"
