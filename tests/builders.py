"""Small hand-made bronze and staging rows for edge-case tests.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from eventlake.sources.tables import BRONZE_SCHEMA


def bronze_row(id, type="PushEvent", login="ada", repo="org/repo", created_at="2024-06-18T13:45:02Z",
               file_hour="2024-06-18-13", actor_id=1, actor=True, repo_struct=True, payload=None):
    actor_value = (actor_id, login, login, None, None) if actor else None
    repo_value = (10, repo, None) if repo_struct else None
    y, m, d = (int(x) for x in file_hour[:10].split("-"))
    return (id, type, actor_value, repo_value, payload, True, created_at, None, y, m, d, file_hour)


def bronze_frame(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


STAGING_DDL = ("event_id string, event_type string, actor_login string, repo_name string, "
               "created_at_ts timestamp, event_day date, event_hour timestamp")


def staging_row(event_id, ts: str, type="PushEvent", login="ada", repo="org/repo"):
    t = dt.datetime.fromisoformat(ts)
    return (event_id, type, login, repo, t, t.date(), t.replace(minute=0, second=0, microsecond=0))


SOURCE_DDL = "id string, type string, actor_login string, repo_name string, created_at_ts timestamp"


def source_row(id, ts: str, type="PushEvent", login="ada", repo="org/repo"):
    return (id, type, login, repo, dt.datetime.fromisoformat(ts))
