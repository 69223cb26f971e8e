"""Tracing raw lines to silver and inferring their schema, against plain Python versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake.functions.rawjson import allow_repeated_keys
from eventlake.jobs import gold, raw
from eventlake.operators import raw as raw_ops
from eventlake.operators import rawschema
from tests.rawjudge import judge
from tests.test_raw_lines import EDGE_LINES, lines_frame

# Made-up lines for the types of fields; not real events.
TYPED_LINES = [line.replace("{", '{"id":"1","type":"T","created_at":"x","actor":{},"repo":{},', 1) for line in [
    '{"n":1,"f":1,"e":1,"big":12345678901234567890,"mixed":{"a":1},"only_null":null,"a.b":1,"c[":{"d\\\\e":true}}',
    '{"n":2,"f":1.0,"e":1e2,"big":1,"mixed":[{"a":1}],"only_null":null,"N":"upper","":{"":0}}',
    '{"n":null,"f":2,"list":[{"x":1},{"x":null,"y":[[1],[2.5]]},null],"empty":{},"none":[],"text":["a",1]}',
]]


class Integer(str):
    """A number written without fraction or exponent."""


class Number(str):
    """Any other number."""


def plain_schema(lines: list[str]) -> Counter:
    kinds, counts = defaultdict(set), Counter()
    names = {dict: "object", list: "array", bool: "boolean", str: "string", Integer: "integer", Number: "number"}
    for line in lines:
        seen = set()

        def walk(value, path: str) -> None:
            if path:
                seen.add(path)
                kinds[path] |= {names[type(value)]} - {None} if value is not None else set()
            if isinstance(value, dict):
                for key, item in value.items():
                    name = "".join(f"\\{c}" if c in "\\.[" else c for c in key)
                    walk(item, f"{path}.{name}" if path else name or "\0")
            if isinstance(value, list):
                for item in value:
                    walk(item, f"{path}[]")

        if judge(line)[0] == "valid":
            walk(json.loads(line, parse_int=Integer, parse_float=Number), "")
            counts.update(seen)

    types = {}
    for path in sorted(kinds, key=len):
        found = kinds[path]
        types[path] = found.copy().pop() if len(found) == 1 else "number" if found == {"integer", "number"} else "string"
    strings = [p for p, kind in types.items() if kind == "string"]
    return Counter({(path.lstrip("\0"), types[path], n): 1 for path, n in counts.items()
                    if not any(path.startswith((f"{p}.", f"{p}[]")) for p in strings)})


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schema_of_stored_lines(spark, request, folder):
    root = request.getfixturevalue(folder)
    lines = [r.line for r in spark.read.parquet(f"{root}/archive_lines.parquet").collect()]
    assert Counter(tuple(r) for r in raw.infer_bronze_schema(spark, root).collect()) == plain_schema(lines)


def test_schema_of_odd_fields_and_rows_under_it(spark, scratch):
    allow_repeated_keys(spark)
    spark.sparkContext.setCheckpointDir(scratch)
    lines = EDGE_LINES + TYPED_LINES
    valid = raw_ops.judge_lines(lines_frame(spark, lines)).where("valid")
    fields = rawschema.infer_fields(valid.select("value"))
    assert Counter((r.field_path, r.json_type, r.line_count) for r in fields.collect()) == plain_schema(lines)
    typed = valid.select("line_no", F.from_json("line", rawschema.struct_of(fields)).alias("e"))
    row = typed.where(F.col("line_no") == len(lines) - 2).first().e.asDict(True)
    assert (row["n"], row["f"], row["a.b"], row["c["], json.loads(row["mixed"])) == (1, 1.0, 1, {"d\\e": True}, {"a": 1})
    last = typed.where(F.col("line_no") == len(lines)).first().e.asDict(True)
    assert last["list"] == [{"x": 1, "y": None}, {"x": None, "y": [[1.0], [2.5]]}, None] and last["text"] == ["a", "1"]


def test_schema_of_no_lines(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    fields = rawschema.infer_fields(spark.createDataFrame([], "s string").select(F.parse_json("s").alias("value")))
    assert fields.collect() == [] and len(rawschema.struct_of(fields)) == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traced_lines_match_the_gold_fact_and_the_plain_rules(spark, request, folder):
    root = request.getfixturevalue(folder)
    trace = {(r.path, r.line_no): r for r in raw.archive_line_trace(spark, root).collect()}
    lines = spark.read.parquet(f"{root}/archive_lines.parquet").collect()
    assert len(trace) == len({(r.path, r.line_no) for r in lines})
    landed = {f"{r.feed}/{r.hour_label}.json.gz" for r in raw.ingest_archive_hours(spark, root).where("status = 'landed'").collect()}
    copies = defaultdict(list)
    for line in lines:
        row, (kind, value) = trace[line.path, line.line_no], judge(line.line)
        if kind != "valid" or line.path not in landed:
            want = kind if kind == "blank" else "bad" if kind != "valid" else "not_landed"
            assert (row.fate, row.kept_path, row.kept_line_no) == (want, None, None)
            assert row.id == (value["id"] if kind == "valid" else None)
        else:
            copies[value["id"]].append(row)
    for rows in copies.values():
        assert len({(r.kept_path, r.kept_line_no) for r in rows}) == 1
        assert [(r.path, r.line_no) for r in rows if r.fate != "duplicate"] == [(rows[0].kept_path, rows[0].kept_line_no)]
    kept = Counter(r.id for r in trace.values() if r.fate == "kept")
    assert kept == Counter(r.event_id for r in gold.archive_to_gold(spark, root).select("event_id").collect())
