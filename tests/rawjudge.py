"""A brute-force judge of raw archive lines in plain Python, to test the Spark checks against."""

from __future__ import annotations

import json
import re

BLANK = re.compile(r"[ \t\r\n\x0b\x0c]*")
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


def judge(line: str):
    """('blank' | 'valid' | 'invalid_json' | 'schema', parsed value or None)."""
    if BLANK.fullmatch(line):
        return "blank", None
    try:
        value = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "invalid_json", None
    ok = (isinstance(value, dict)
          and all(isinstance(value.get(k), str) for k in ("id", "type", "created_at"))
          and all(isinstance(value.get(k), dict) for k in ("actor", "repo")))
    return ("valid" if ok else "schema"), value


def json_kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def integer(v):
    if isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]:
        return v
    return None


def string(v):
    return v if isinstance(v, str) else None
