"""Texts at the edge of the line, time and blank rules, and first runs on empty storage."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from eventlake.functions.rawjson import is_blank
from eventlake.functions.timeparse import parse_event_time
from eventlake.operators.audit import silver_drop_reasons
from eventlake.plans import gold
from eventlake.sources.archive import read_archive_lines
from eventlake.sources.tables import BRONZE_SCHEMA, read_landed_bronze

from .builders import source_row

SOURCE = "id string, type string, actor_login string, repo_name string, created_at_ts timestamp"


def test_a_line_end_is_no_part_of_a_time(spark):
    times = spark.createDataFrame([("2024-06-21T10:00:00Z\n",), ("2024-06-21T10:00:00\n",), ("2024-06-21T10:00:00Z",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [True, True, False]


def test_only_ascii_white_space_is_blank(spark):
    lines = spark.createDataFrame([(" ",), (" ",), ("\x85",), ("",), (" \t\r\n\x0b\f",)], "line string")
    assert [r[0] for r in lines.select(is_blank("line")).collect()] == [False, False, False, True, True]


def test_lines_end_at_lf_alone(spark, tmp_path):
    folder = tmp_path / "ar+chive" / "feed-00"
    folder.mkdir(parents=True)
    (folder / "2024-06-21-10.json.gz").write_bytes(gzip.compress(b"a\rb\r\n\x0b\nc\n"))
    rows = sorted(tuple(r) for r in read_archive_lines(spark, str(tmp_path / "ar+chive")).collect())
    assert rows == [("feed-00/2024-06-21-10.json.gz", i + 1, line) for i, line in enumerate(["a\rb\r", "\x0b", "c"])]


def test_landed_records_survive_odd_lines(spark, tmp_path):
    folder = tmp_path / "feed=feed-00" / "year=2024" / "month=6" / "day=21" / "hour=5"
    folder.mkdir(parents=True)
    # Made-up lines: a CR between JSON tokens, and a line that is blank by the line checks' rule.
    (folder / "part-0.txt.gz").write_bytes(gzip.compress(b'{"id": "1",\r"type": "PushEvent", "payload": {"a": 1}}\n\x0b\f\n'))
    rows = read_landed_bronze(spark, str(tmp_path)).select("id", "type", "payload", "file_hour").collect()
    assert [tuple(r) for r in rows] == [("1", "PushEvent", '{"a":1}', "2024-06-21-05")]


def test_a_missing_id_is_a_null_field(spark):
    row = {f.name: None for f in BRONZE_SCHEMA.fields}
    counts = {r.reason: r.row_count for r in silver_drop_reasons(spark.createDataFrame([tuple(row.values())], BRONZE_SCHEMA)).collect()}
    assert counts["null_field"] == 1 and counts["duplicate"] == 0


def test_first_run_loads_everything(spark, tmp_path):
    rows = [source_row(str(i), f"2024-06-{10 + i:02d} 12:00:00", login=f"actor{i}") for i in range(8)]
    source = spark.createDataFrame(rows, SOURCE)
    built = gold.build_gold(spark, source, gold.GoldTables(str(tmp_path / "full")))
    tables = gold.GoldTables(str(tmp_path / "first"))
    gold.incremental_run(spark, source, tables, "2024-06-17T13:30:00Z")
    fact = spark.read.parquet(tables.fact).select(*built.columns)
    assert fact.count() == 8 and fact.exceptAll(built).isEmpty() and built.exceptAll(fact).isEmpty()
    assert spark.read.parquet(tables.dim_actors).agg(F.count("*")).first()[0] == 8
