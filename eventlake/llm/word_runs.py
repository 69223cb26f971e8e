"""Finding and collapsing passages that repeat themselves: one phrase over and over.

A run with period q holds words that agree with those q further on.  Its length
is at least ``repeats`` periods, so that stretch of agreeing words is at least
``repeats - 1`` periods long, and some gram of that length is a seed for it.
Lags are taken in octaves: for those from s to 2s - 1, the seeds are grams of
2s words.  Such a gram covers a whole period, so in a run it occurs again at
exactly one period's distance, and only neighbouring occurrences need to be
paired.  A pair is extended to both sides along its lag; a table with the
furthest word covered at each lag leaves out pairs of a run found before.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree before the first that differs."""
    at, block, end = 0, 32, min(len(left), len(right))
    while at < end:
        differ = left[at:min(at + block, end)] != right[at:min(at + block, end)]
        if differ.any():
            return at + int(differ.argmax())
        at, block = at + block, 2 * block
    return end


def _next_octave(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the grams twice as long, and the places and distances of their neighbouring occurrences."""
    joined = grams[:-size] * (int(grams.max()) + 1) + grams[size:]
    order = np.argsort(joined, kind="stable")
    sorted_ = joined[order]
    new = sorted_[1:] != sorted_[:-1]
    names = np.zeros(len(joined), np.int64)
    names[order[1:]] = np.cumsum(new)
    return names, order[:-1][~new], (order[1:] - order[:-1])[~new]


def find_runs(words: np.ndarray, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    A run has at least ``least`` words and ``repeats`` periods (three or more),
    has no smaller period, and can't be extended to either side.
    """
    if repeats < 3:
        raise ValueError("seeds are sure to find runs of three or more periods only")
    found, covered, grams, size = [], {}, words.astype(np.int64), 1
    while repeats * size <= len(words):
        grams, places, lags = _next_octave(grams, size)
        if not len(places):
            break
        seeds = (lags >= size) & (lags < 2 * size)
        for at, lag in sorted(zip(places[seeds].tolist(), lags[seeds].tolist())):
            if at < covered.get(lag, 0):
                continue
            start = at - _agreeing(words[:at][::-1], words[:at + lag][::-1])
            covered[lag] = at + _agreeing(words[at:], words[at + lag:])
            length = covered[lag] + lag - start
            if length >= max(least, repeats * lag):
                found.append((start, length, lag))
        size *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsing(least: int, repeats: int) -> Callable[[pa.Array], list[pa.Array]]:
    def collapse(text: str) -> tuple[list[dict], bytes]:
        words, numbers = text.encode().split(), {}
        runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least, repeats)
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        if runs:
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        return [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words)

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        runs, collapsed = [], []
        for text in texts_of(texts):
            found, left = collapse(text or "")
            runs.append(found)
            collapsed.append(left)
        return [pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return compute


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``docs`` plus ``runs`` and ``collapsed_text``, the words outside each run's repetitions.

    Words are what ASCII white space separates, numbered from 0.  Each run keeps
    its first period, unless another run covers that too.  Kept words are joined
    by one space.  Null and empty texts have no runs and an empty collapsed
    text.  Columns of ``docs`` with these two names are replaced, others and
    repeated rows stay.
    """
    added = T.StructType([T.StructField("runs", T._parse_datatype_string(RUNS)),
                          T.StructField("collapsed_text", T.StringType())])
    return with_computed(docs, text_col, added, lambda: _collapsing(least, repeats))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (ties: the first), and digests of all runs and of what is kept."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period")))))
    length = -F.col("longest.shortness")
    written = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(written, lambda run: F.concat(run, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
