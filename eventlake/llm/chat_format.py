"""Chats of any layout, formatted as training text with a loss mask.

A record's layout is recognised by a fingerprint: a hash of its nested field
paths.  Each known layout has a declarative mapping to turns of a role and a
text.  Turns are then written with a template whose control strings are escaped
wherever they occur in a role or a text, so the written text can be read back
exactly.  All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
OPEN, CLOSE = "<turn>", "</turn>\n"
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Listed:
    """Turns stand in a list (``items``; ``$`` for the record itself, which is then one turn)."""

    example: str
    items: str
    role: str
    text: str


@dataclass(frozen=True)
class Fixed:
    """Turns stand in fields of their own: (role, path) in order.  Absent and empty ones are no turns."""

    example: str
    turns: tuple[tuple[str, str], ...]


LAYOUTS: dict[str, Listed | Fixed] = {
    "turn": Listed('{"role": "", "text": ""}', "$", "$.role", "$.text"),
    "message": Listed('{"role": "", "content": ""}', "$", "$.role", "$.content"),
    "messages": Listed('{"messages": [{"role": "", "content": ""}]}', "$.messages", "$.role", "$.content"),
    "shared": Listed('{"conversations": [{"from": "", "value": ""}]}', "$.conversations", "$.from", "$.value"),
    "prompt": Fixed('{"prompt": "", "completion": ""}', (("user", "$.prompt"), ("assistant", "$.completion"))),
    "answer": Fixed('{"prompt": "", "response": ""}', (("user", "$.prompt"), ("assistant", "$.response"))),
    "instruction": Fixed('{"instruction": "", "output": ""}',
                         (("user", "$.instruction"), ("assistant", "$.output"))),
    "instruction with input": Fixed('{"instruction": "", "input": "", "output": ""}',
                                    (("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    "system and prompt": Fixed('{"system": "", "prompt": "", "response": ""}',
                               (("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.response"))),
}


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a VARIANT record, whatever the types of its values."""
    paths = F.regexp_replace(F.schema_of_variant(record), r"(?<=[:<] ?)[A-Z][A-Z_]*(\([0-9, ]+\))?(?=[,>]|$)", "*")
    return F.xxhash64(paths)


def _turns(record: Column, layout: Listed | Fixed) -> Column:
    def text(value: Column, path: str) -> Column:
        return F.coalesce(F.try_variant_get(value, path, "string"), F.lit(""))

    if isinstance(layout, Fixed):
        turns = F.array(*[F.struct(F.lit(role).alias("role"), text(record, path).alias("text"))
                          for role, path in layout.turns])
        return F.filter(turns, lambda t: t["text"] != "")
    items = (F.array(record) if layout.items == "$"
             else F.try_variant_get(record, layout.items, "array<variant>"))
    return F.transform(items, lambda m: F.struct(text(m, layout.role).alias("role"), text(m, layout.text).alias("text")))


def canonical_turns(records: DataFrame, record_col: str,
                    layouts: dict[str, Listed | Fixed] = LAYOUTS) -> DataFrame:
    """``records`` plus ``layout`` (a name, or null if unknown) and ``turns`` (none if unknown).

    ``record_col`` is a VARIANT.  Common other names of a role become its canonical one.
    """
    known = records.withColumn("__print", fingerprint(F.col(record_col)))
    name, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for key, layout in layouts.items():
        same = F.col("__print") == fingerprint(F.parse_json(F.lit(layout.example)))
        name = F.when(same, F.lit(key)).otherwise(name)
        turns = F.when(same, _turns(F.col(record_col), layout)).otherwise(turns)
    canonical = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return known.withColumn("layout", name).withColumn("turns", F.transform(turns, lambda t: F.struct(
        F.coalesce(F.try_element_at(canonical, t["role"]), t["role"]).alias("role"), t["text"].alias("text"))
    )).drop("__print")


def gather(records: DataFrame, chat_cols: Sequence[str], order_col: str) -> DataFrame:
    """One row for each chat with the turns of all its records, in the order of ``order_col``.

    Records at the same place are ordered by their turns; repeated ones all
    stay.  A chat becomes one text, so it has to fit into a row.
    """
    parts = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("at"), "turns")))
    return records.groupBy(*chat_cols).agg(F.flatten(F.transform(parts, lambda p: p["turns"])).alias("turns"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn>)", r"<\\$1$2")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>)", "<$1$2")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def _many_lines(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_turns(chats: DataFrame, learn_from: Sequence[str] = ("assistant",)) -> DataFrame:
    """``chats`` with ``turns`` written out: ``segments`` of text, each under the loss mask or not.

    ``formatted`` is their text in a row.  Only the texts of ``learn_from`` roles are under the mask.
    """
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), _escape(_one_line(t["role"])), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(_escape(t["text"]).alias("text"), t["role"].isin(*learn_from).alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))))
    return chats.withColumn("segments", segments).drop("turns").withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, unescaped."""
    parts = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    head = len(OPEN)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(_many_lines(_unescape(F.substring(part, F.lit(head + 1), line - head - 1))).alias("role"),
                        _unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(parts, turn)


def read_learned(segments: Column) -> Column:
    """The unescaped texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"]))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted chats, to compare them with their sources."""
    told = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return formatted.withColumn("read", read_turns(F.col("formatted"))).withColumn(
        "learned", read_learned(F.col("segments"))).select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def format_rows(rows: DataFrame, chat_col: str = "conv_id", order_col: str = "turn",
                fields: Sequence[str] = ("role", "text")) -> DataFrame:
    """Formats chats stored one turn a row: ``chat_col``, ``segments`` and ``formatted``."""
    records = rows.select(chat_col, order_col, F.to_variant_object(F.struct(*fields)).alias("record"))
    return format_turns(gather(canonical_turns(records, "record"), [chat_col], order_col))
