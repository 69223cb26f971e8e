"""The nested schema of JSON values, found from the values themselves, and rows read under it.

Values are taken apart level by level: the fields of all objects and elements
of all arrays of one depth, with their kinds, are counted before the next
depth is looked at.  A field's place is its path, so each path belongs to one
level, and a level's result is as small as the schema.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.rawjson import json_kind, let, object_entries

NODE = "struct<parent:string,path:string,value:variant>"
CONTAINERS = ("object", "array")
PLAIN_TYPES = {"boolean": T.BooleanType(), "integer": T.LongType(), "number": T.DoubleType()}


def _node(parent: Column, path: Column, value: Column) -> Column:
    return F.struct(parent.alias("parent"), path.alias("path"), value.alias("value"))


def _below(node: Column) -> Column:
    """The fields of an object or the elements of an array; none of anything else."""
    path, value = node["path"], node["value"]

    def named(entry: Column) -> Column:
        key = F.regexp_replace(entry["key"], r"([\\.\[])", r"\\$1")
        return _node(path, F.when(path.isNull(), key).otherwise(F.concat(path, F.lit("."), key)), entry["value"])

    fields = F.transform(F.map_entries(object_entries(value)), named)
    items = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: _node(path, F.concat(path, F.lit("[]")), v))
    return F.coalesce(fields, items, F.array().cast(f"array<{NODE}>"))


def _kind(value: Column) -> Column:
    """The JSON kind, with 'integer' for numbers written without fraction or exponent.

    A number with a zero fraction reads as a short decimal, a whole number as
    a bigint or, from 19 digits on, a decimal; beyond 38 digits all are 'number'.
    """
    whole = F.schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|2\d|3\d),0\))$")
    return F.coalesce(let(json_kind(value), lambda kind: F.when((kind == "number") & whole, "integer").otherwise(kind)),
                      F.lit("null"))


def _types(level: DataFrame) -> DataFrame:
    """Parent, path, JSON type and number of rows of every path in a level's ``nodes``."""
    seen = F.flatten(F.transform("nodes", lambda n: F.array(*[
        F.struct(n["parent"].alias("parent"), n["path"].alias("path"), kind.alias("kind"))
        for kind in (F.lit("any"), _kind(n["value"]))])))
    counts = level.select(F.inline(F.array_distinct(seen))).groupBy("parent", "path", "kind").count()
    kinds = F.collect_set(F.when(~F.col("kind").isin("any", "null"), F.col("kind")))
    return counts.groupBy("parent", "path").agg(
        kinds.alias("kinds"), F.sum(F.when(F.col("kind") == "any", F.col("count"))).alias("line_count")).select(
        "parent", F.col("path").alias("field_path"),
        F.when(F.size("kinds") == 1, F.element_at("kinds", 1))
        .when(F.array_contains("kinds", "number") & F.array_contains("kinds", "integer") & (F.size("kinds") == 2), "number")
        .otherwise("string").alias("json_type"), "line_count")


def infer_fields(values: DataFrame) -> DataFrame:
    """Every field path below the objects in ``value``: parent path, path, JSON type and rows that have it.

    A path with values of several kinds is a 'string', and what lies below it
    has no row.  Each row of ``values`` counts once for a path.
    """
    top = _node(F.lit(None).cast("string"), F.lit(None).cast("string"), F.col("value"))
    level, above, found = values.select(F.array(top).alias("nodes")), None, []
    held = []
    while True:
        level = level.select(F.flatten(F.transform("nodes", _below)).alias("nodes")).where(F.size("nodes") > 0)
        level = level.persist(StorageLevel.MEMORY_AND_DISK)
        types = _types(level)
        if above is not None:
            types = types.join(above.where(F.col("json_type").isin(*CONTAINERS)).select(F.col("field_path").alias("parent")),
                               "parent", "left_semi")
        above = types.checkpoint()
        found.append(above)
        held = [*held, level][-2:]
        if len(held) == 2:
            held[0].unpersist()
        if above.isEmpty():
            level.unpersist()
            break
    out = found[0]
    for types in found[1:]:
        out = out.unionByName(types)
    return out


def struct_of(fields: DataFrame) -> T.StructType:
    """The Spark type of objects with these fields (a schema, so it is held whole).

    Objects and arrays that never hold anything are read as text and as arrays of text.
    """
    below: dict[str | None, list[tuple[str, str]]] = {}
    for row in fields.select("parent", "field_path", "json_type").sort("field_path").collect():
        below.setdefault(row.parent, []).append((row.field_path, row.json_type))

    def name(path: str, parent: str | None) -> str:
        key, out = path[0 if parent is None else len(parent) + 1:], ""
        while key:
            key = key[key[0] == "\\":]
            out, key = out + key[0], key[1:]
        return out

    def type_of(path: str | None, kind: str) -> T.DataType:
        if kind == "array":
            return T.ArrayType(type_of(*below[path][0]) if path in below else T.StringType())
        if kind == "object" and path in below:
            return T.StructType([T.StructField(name(p, path), type_of(p, k)) for p, k in below[path]])
        return PLAIN_TYPES.get(kind, T.StringType())

    return type_of(None, "object") if below else T.StructType([])
