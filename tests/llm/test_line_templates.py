"""Dropping recurring templates against the same rules in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from eventlake.llm.line_templates import drop_recurring_lines


def parts_of(line: str) -> tuple[tuple, list[tuple], int]:
    """A line's leaf, its parts (the whole first), and the number of its words without digits."""
    words = re.sub(r"\S*[0-9]\S*", "*", line).strip(" ").split(" ")
    leaf, rest = (len(words), *words[:2]), words[2:]
    count = min(len(rest), 8)
    cuts = [len(rest) * i // count for i in range(count + 1)] if count else [0]
    return leaf, [tuple(words), *((leaf, i, tuple(rest[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))], \
        sum(w != "*" for w in words)


def plain_drop(texts: list[str | None], least: int = 5) -> list[str | None]:
    lines = {(text, place): parts_of(line) for text in set(texts) - {None}
             for place, line in enumerate(text.split("\n")) if line.strip(" ")}

    def templates(keys: set) -> dict:
        """Lines with the whole or half of their segments in ``keys``, and those parts."""
        found = {at: [p for p in parts if p in keys] for at, (_, parts, _) in lines.items()}
        return {at: held for at, held in found.items()
                if held and (lines[at][1][0] in held or 2 * len(held) >= len(lines[at][1]) - 1)}

    texts_with = defaultdict(set)
    for (text, _), (_, parts, _) in lines.items():
        for part in parts:
            texts_with[part].add(text)
    shared = templates({part for part, held in texts_with.items() if len(held) > 1})

    size, own = defaultdict(int), defaultdict(int)
    for (text, place), (leaf, _, _) in lines.items():
        size[text] += leaf[0]
        own[text] += leaf[0] * ((text, place) not in shared)
    documents, needed = defaultdict(set), {}
    for (text, place), held in shared.items():
        (n, *_), parts, known = lines[text, place]
        for part in held:
            speaks = own[text] > 0 and 2 * own[text] >= size[text] - n
            documents[part].add(text if speaks else None)
            if part is parts[0]:
                take = max(2, least - known // 4)
            else:
                take = 2 * max(2, least - int((2 + (n - 2) / (len(parts) - 1)) / 4))
            needed[part] = min(take, needed.get(part, take))
    dropped = templates({part for part, held in documents.items() if len(held) >= needed[part]})
    return [None if t is None else "\n".join(line for i, line in enumerate(t.split("\n")) if (t, i) not in dropped)
            for t in texts]


def words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(n))


@pytest.mark.parametrize("template", [
    "Read today {} times by people near you", "Written by {} for the daily news of {}", "Posted by user {}", "Page 12 of 80"])
def test_templates_with_variable_fields_go(spark, template):
    draw = random.Random(4)
    own = [f"{words(draw, 12)}\n{words(draw, 9)}" for _ in range(60)]
    texts = [f"{text}\n{template.format(*(words(draw, 1) for _ in range(3)))}" for text in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id: r.text for r in drop_recurring_lines(spark, docs).collect()} == dict(enumerate(own))


def test_equals_the_rules_in_plain_python(spark):
    draw = random.Random(12)
    shared = [words(draw, n) for n in (1, 2, 3, 4, 5, 8, 14, 30)]
    texts: list[str | None] = [None, "", "\n", " "]
    for _ in range(250):
        lines = [words(draw, draw.choice([1, 3, 6, 12, 20])) for _ in range(draw.randint(0, 4))]
        for line in draw.sample(shared, draw.randint(0, 3)):
            changed = line.split(" ")
            if draw.random() < 0.5:
                changed[draw.randrange(len(changed))] = draw.choice(["n1", "n22", words(draw, 1)])
            lines.insert(draw.randint(0, len(lines)), " ".join(changed))
        texts.append("\n".join(lines))
    for text in draw.sample(texts[4:], 20):  # near copies, and exact ones of some
        changed = text.split(" ")
        changed[draw.randrange(len(changed))] = "other"
        texts += [" ".join(changed), text, text]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id int, text string, N_dropped_lines int")
    out = drop_recurring_lines(spark, docs.repartition(4))
    assert out.columns == ["doc_id", "text", "n_dropped_lines"]
    got, want = {r.doc_id: r.text for r in out.collect()}, plain_drop(texts)
    assert got == dict(enumerate(want))
    assert sum(a != b for a, b in zip(texts, want)) > 50
