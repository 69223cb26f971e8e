"""Checks of raw archive lines against the raw event schema, as column expressions.

A line is parsed to a ``VARIANT`` on the JVM; no Python runs per line.

Strictness comes from two details of Spark's variant parser:

* it ignores text after the first JSON value, so each line is parsed as the
  first item of a two-item array whose second item is a marker.  A line that
  closes the array itself (``{...}, 0] junk``) must hold the marker's digits to
  pass.  Only such lines are parsed again with another marker, which then
  cannot match.
* it rejects repeated object keys unless
  ``spark.sql.variant.allowDuplicateKeys`` is on, in which case the last value
  wins; :func:`allow_repeated_keys` switches that on for the session.

Each parse result is bound once with :func:`let` (a one-element
``transform``), so the checks that read it many times do not repeat the
parse, and the expression tree stays small enough to compile.

A non-blank line is valid when it is one JSON object whose ``id``, ``type`` and
``created_at`` are strings and whose ``actor`` and ``repo`` are objects.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

INVALID_JSON = "invalid_json"
SCHEMA = "schema"

# Blank: empty, or only space, tab, CR, LF, VT or FF (Java's ASCII \s class).
_BLANK = r"\A\s*\z"
_MARKER = 7_203_685_477_219  # any integer that lines rarely hold
_INTEGER_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key keep its last value instead of failing the parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def is_blank(line: Column | str) -> Column:
    return _col(line).rlike(_BLANK)


def _wrapped(line: Column, marker: int) -> Column:
    """The line parsed as the first item of ``[line, marker]`` (a VARIANT array)."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f"\n,{marker}]")))


def _is_marker(parsed: Column, marker: int) -> Column:
    """True when the parsed array is exactly ``[value, marker]``.

    Items are read by path, which does not re-encode the (possibly large)
    first item.
    """
    second = F.try_variant_get(parsed, "$[1]", "variant")
    third = F.try_variant_get(parsed, "$[2]", "variant")
    return (
        (F.schema_of_variant(second) == "BIGINT")
        & (F.try_variant_get(second, "$", "bigint") == marker)
        & F.schema_of_variant(third).isNull()
    )


def parse_value(line: Column | str) -> Column:
    """The line's single JSON value as a VARIANT, or null when it is not exactly one value.

    The second parse runs only when the first one passed and the line holds its marker.
    """
    c = _col(line)

    def check_second(p0: Column) -> Column:
        second_ok = let(_wrapped(c, 1), lambda p1: F.coalesce(_is_marker(p1, 1), F.lit(False)))
        ok = F.coalesce(_is_marker(p0, _MARKER), F.lit(False)) & (~c.contains(str(_MARKER)) | second_ok)
        return F.when(ok, F.try_variant_get(p0, "$[0]", "variant"))

    return let(_wrapped(c, _MARKER), check_second)


def _kind_of_schema(s: Column) -> Column:
    return (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.isNotNull(), F.lit("number"))
    )


def json_kind(value: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' for a VARIANT value."""
    return let(F.schema_of_variant(value), _kind_of_schema)


def field(value: Column, name: str) -> Column:
    """A top-level field of a VARIANT object as a VARIANT (null when absent)."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def _has_kind(value: Column, name: str, kind: str) -> Column:
    return F.coalesce(json_kind(field(value, name)) == kind, F.lit(False))


def matches_event_schema(value: Column) -> Column:
    """True when a parsed value is an object with the five required typed keys.

    Field lookups on anything but an object give null, so the field checks
    alone also establish that the value is an object.
    """
    return (
        _has_kind(value, "id", "string")
        & _has_kind(value, "type", "string")
        & _has_kind(value, "created_at", "string")
        & _has_kind(value, "actor", "object")
        & _has_kind(value, "repo", "object")
    )


def string_at(value: Column, path: str) -> Column:
    """The JSON string at ``path``, null when missing or of another JSON type."""
    v = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_at(value: Column, path: str) -> Column:
    """The JSON integer at ``path`` as a bigint, null when missing or not an integer."""
    v = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(v).rlike(_INTEGER_SCHEMA), F.try_variant_get(v, "$", "bigint"))


def object_entries(value: Column) -> Column:
    """A VARIANT object as map<string, variant> (null for non-objects)."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def judge_line(line: Column | str) -> Column:
    """Struct (blank, value, reason) for one raw line.

    ``reason`` is null for blank and valid lines, else 'invalid_json' when
    the line is not one JSON value or 'schema' when the value does not match
    the raw event schema.
    """
    c = _col(line)
    blank = is_blank(c)

    def verdict(value: Column) -> Column:
        reason = (
            F.when(blank, F.lit(None).cast("string"))
            .when(value.isNull(), F.lit(INVALID_JSON))
            .when(~matches_event_schema(value), F.lit(SCHEMA))
        )
        return F.struct(blank.alias("blank"), value.alias("value"), reason.alias("reason"))

    return let(F.when(~blank, parse_value(c)), verdict)
