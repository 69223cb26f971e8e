"""Cleaning, gates and models on hand-made rows (edge cases of each step)."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlake.operators import clean, models, quality
from eventlake.plans import silver as silver_plan
from tests.builders import (
    SOURCE_DDL,
    STAGING_DDL,
    bronze_frame,
    bronze_row,
    source_row,
    staging_row,
)


def silver_of(spark, rows):
    return {r.id: r for r in clean.clean_events(bronze_frame(spark, rows)).collect()}


def test_names_are_trimmed_of_spaces_only_and_lower_cased(spark):
    out = silver_of(spark, [
        bronze_row("1", login="  Ada ", repo="Org/Repo"),
        bronze_row("2", login="   "),
        bronze_row("3", login="\tBob"),
    ])
    assert out["1"].actor_login == "ada" and out["1"].repo_name == "org/repo"
    assert out["2"].actor_login == ""
    assert out["3"].actor_login == "\tbob"


def test_type_filter_is_exact(spark):
    out = silver_of(spark, [
        bronze_row("1", type="pushevent"), bronze_row("2", type="WatchEvent"),
        bronze_row("3", type="PullRequestEvent"), bronze_row("4", type=" PushEvent "),
        bronze_row("5", type="PullRequestReviewEvent"),
    ])
    assert set(out) == {"5"}


@pytest.mark.parametrize("text,expected", [
    ("2024-05-20T23:30:00-02:00", dt.datetime(2024, 5, 21, 1, 30)),
    ("2024-05-20 23:30:00", dt.datetime(2024, 5, 20, 23, 30)),
    ("2024-05-20T23:30:00.250Z", dt.datetime(2024, 5, 20, 23, 30, 0, 250000)),
    ("2024-02-30T00:00:00Z", None),
    ("2024-06-31T00:00:00Z", None),
    ("not-a-date", None),
    ("", None),
    ("2024", None),
    ("2024-05-20T23:30:00+0500", None),
])
def test_event_time_parsing(spark, text, expected):
    out = silver_of(spark, [bronze_row("1", created_at=text)])
    if expected is None:
        assert out == {}
    else:
        assert out["1"].created_at_ts == expected
        assert out["1"].event_date == expected.date()


def test_pick_prefers_complete_then_latest(spark):
    out = silver_of(spark, [
        bronze_row("1", login=None, created_at="2024-06-18T15:00:00Z"),
        bronze_row("1", login="ada", created_at="2024-06-18T13:00:00Z"),
        bronze_row("2", created_at="2024-06-18T13:00:00Z", type="PushEvent"),
        bronze_row("2", created_at="2024-06-18T14:00:00Z", type="CreateEvent"),
    ])
    assert out["1"].actor_login == "ada"
    assert out["2"].type == "CreateEvent"


def test_pick_runs_before_the_filters(spark):
    # The later copy wins the id but is not a silver type, so the id leaves silver.
    out = silver_of(spark, [
        bronze_row("1", type="PushEvent", created_at="2024-06-18T13:00:00Z"),
        bronze_row("1", type="pushevent", created_at="2024-06-18T14:00:00Z"),
    ])
    assert out == {}


def test_reference_event_without_login_is_dropped_and_with_login_kept(spark):
    row = bronze_row("123", login=None, repo="test/repo", created_at="2024-05-20T12:00:00Z")
    assert silver_of(spark, [row]) == {}
    out = silver_of(spark, [bronze_row("123", login="tester", repo="test/repo",
                                       created_at="2024-05-20T12:00:00Z")])
    assert out["123"].event_date == dt.date(2024, 5, 20)


def test_bronze_gate_fails_on_top_level_null_not_on_nested(spark):
    ok = bronze_frame(spark, [bronze_row("1", login=None)])
    quality.check_bronze_gate(ok)
    bad = bronze_frame(spark, [bronze_row("1", actor=False)])
    with pytest.raises(quality.GateError) as err:
        quality.check_bronze_gate(bad)
    failed = [r for r in err.value.report if not r["passed"]]
    assert [r["column_name"] for r in failed] == ["actor"]


def test_bronze_gate_reports_missing_column(spark):
    df = bronze_frame(spark, [bronze_row("1")]).drop("repo")
    report = {r.column_name: r for r in quality.bronze_gate_report(df).collect()}
    assert report["repo"].present is False and report["repo"].passed is False
    assert report["id"].passed is True


def test_failed_gate_writes_nothing(spark, scratch):
    df = bronze_frame(spark, [bronze_row("1", actor=False)])
    target = f"{scratch}/silver"
    with pytest.raises(quality.GateError):
        silver_plan.build_silver(spark, df, target)
    from eventlake.sources.storage import path_exists
    assert not path_exists(spark, target)


def test_silver_gate_catches_duplicates_and_types(spark):
    df = spark.createDataFrame(
        [("1", "PushEvent", "a", "r", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1)),
         ("1", "WatchEvent", "a", "r", dt.datetime(2024, 1, 1), dt.date(2024, 1, 1))],
        "id string, type string, actor_login string, repo_name string, created_at_ts timestamp, "
        "event_date date")
    report = {r.check: r.failures for r in quality.silver_gate_report(df).collect()}
    assert report["unique_id"] == 1 and report["type_domain"] == 1


def test_event_hour_floors_and_lookbacks(spark):
    src = spark.createDataFrame([
        source_row("a", "2024-05-21T10:59:59"), source_row("b", "2024-05-21T11:00:00"),
        source_row("c", "2024-05-21T15:00:00"), source_row("d", "2024-05-21T12:59:59"),
    ], SOURCE_DDL)
    staged = {r.event_id: r for r in models.staging_projection(src).collect()}
    assert staged["d"].event_hour == dt.datetime(2024, 5, 21, 12)
    batch = models.staging_batch(src, "2024-05-21T12:30:00Z")
    assert sorted(r.event_id for r in batch.collect()) == ["b", "c", "d"]


def test_dimension_lookback_uses_yesterday(spark):
    staging = spark.createDataFrame([
        staging_row("1", "2024-05-19T10:00:00", login="old"),
        staging_row("2", "2024-05-20T10:00:00", login="new"),
    ], STAGING_DDL)
    dim = models.dim_actors(staging, spark.createDataFrame([("kept",)], "actor_login string"),
                            "2024-05-21T08:00:00Z")
    assert sorted(r.actor_login for r in dim.collect()) == ["kept", "new"]


def test_fact_misses_show_as_null_and_null_type_has_no_category(spark):
    staging = spark.createDataFrame([
        staging_row("1", "2024-05-20T10:00:00", login="ghost"),
        staging_row("2", "2024-05-20T11:00:00", type=None),
    ], STAGING_DDL)
    actors = spark.createDataFrame([("ada",)], "actor_login string")
    repos = spark.createDataFrame([("org/repo",)], "repo_name string")
    types = models.dim_event_types(staging)
    cats = {r.event_type: r.event_category for r in types.collect()}
    assert cats[None] == "Other"
    fact = {r.event_id: r for r in models.fact_events(staging, actors, repos, types).collect()}
    assert fact["1"].actor_login is None and fact["1"].repo_name == "org/repo"
    assert fact["2"].event_category is None and fact["2"].actor_login == "ada"


def test_plans_use_no_python_udf(spark, sf001):
    from eventlake.jobs import raw, reports, silver

    for df in (silver.flatten_events(spark, sf001), raw.check_raw_events(spark, sf001),
               reports.silver_drop_reasons(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bronze_scan_reads_only_needed_columns(spark, sf001):
    from eventlake.jobs import reports

    plan = reports.type_vocabulary_drift(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<type:string>" in plan


def test_lookback_filter_reaches_the_scan(spark, sf001):
    from eventlake.jobs.common import table

    src = table(spark, sf001, "warehouse_events")
    plan = models.staging_batch(src, "2024-06-21T20:30:00Z")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at_ts), GreaterThanOrEqual(created_at_ts" in plan
