"""Quality rules on documents and on the hosts they come from.

Each document is measured over its whole text and judged by a few rules.  Rule
failures are then counted for each host, and a host's failure rate is shrunk
towards that of all hosts with a beta prior fitted to them, so a host with few
documents isn't condemned by one of them.  The rate decides over borderline
documents: the limits are tighter on hosts that fail more than others, and a bit
wider on those that fail less.  Documents of hosts that mostly fail go too,
however they look themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed
from eventlake.session import run_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
SENT_HOSTS = 100_000  # a few MB of names
TIGHTEST, WIDEST = 0.5, 1.25  # limits of a host, by those of an average one
MEASURED = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])


def words_in_repeats(words: list[bytes], window: int = WINDOW) -> int:
    """How many words stand in a window of words that occurs twice or more, the first time included."""
    if len(words) <= window:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.uint64, len(words))
    if len(codes) == len(words):
        return 0
    # Numbers for runs of 2, 4 and 8 words; equal numbers are equal runs, not just equal hashes.
    run = 1
    while run < window:
        ids = ids[:-run] << np.uint64(32) | ids[run:]
        values, ids, counts = np.unique(ids, return_inverse=True, return_counts=True)
        if len(values) == len(ids):
            return 0
        ids, run = ids.astype(np.uint64), 2 * run
    starts = np.flatnonzero(counts[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text in the order of ``MEASURES``; words end at ASCII white space."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    seen: set[bytes] = set()
    lines = repeated = 0
    for line in data.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            repeated += line in seen
            seen.add(line)
    gaps = len(data) - sum(map(len, words))
    return (len(words), len(text or "") - gaps, sum(map(data.count, (bytes([s]) for s in SYMBOLS))), repeated,
            words_in_repeats(words), lines)


def _measuring() -> Callable[[pa.Array], list[pa.Array]]:
    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = np.array([measure_text(t) for t in texts_of(texts)], np.int64).reshape(-1, len(MEASURES))
        return [pa.array(column) for column in rows.T]

    return compute


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus the columns ``MEASURES``; a null text counts as empty."""
    return with_computed(docs, text_col, MEASURED, _measuring)


def base_failed() -> Column:
    """Too short, or over 30 % of the words in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def strain() -> Column:
    """How close to its limits a text is, over 1 beyond them: a symbol for every fifth word, 30 % of the lines repeated."""
    return F.greatest(F.coalesce(F.try_divide(5 * F.col("n_symbols"), "n_words"), F.lit(0.0)),
                      F.coalesce(F.try_divide(10 * F.col("n_dup_lines"), 3 * F.col("n_lines")), F.lit(0.0)))


def rule_failed() -> Column:
    """The base rules, or more symbols or repeated lines than an average host is allowed."""
    return base_failed() | (strain() > 1)


def host_verdicts(measured: DataFrame, host_col: str = "source", reject_over: float = 0.6) -> DataFrame:
    """For each host: documents, failures, the shrunk failure rate, its ``allowance``, and whether it is rejected.

    The prior's mean and weight come from the hosts' own rates by the method
    of moments: the less the rates differ beyond chance, the more it weighs.  The
    allowance is the host's shrunk rate of good documents over that of all hosts.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(
        F.count("*").alias("n_docs"), F.count_if(rule_failed()).alias("n_failed"))
    n, k = F.col("n_docs"), F.col("n_failed")
    overall = hosts.agg((F.sum(k) / F.sum(n)).alias("mean"), F.count("*").alias("hosts"), F.sum(n).alias("docs"),
                        F.sum(k * k / n).alias("squares"), F.sum(n * n).alias("sizes"))
    mean, docs = F.col("mean"), F.col("docs")
    chance = mean * (1 - mean)
    # Variance of the hosts' true rates, as in one-way analysis of variance.
    between = ((F.col("squares") - docs * mean * mean - (F.col("hosts") - 1) * chance)
               / F.nullif(docs - F.col("sizes") / docs, F.lit(0)))
    weight = F.when(between > 0, F.greatest(F.lit(1.0), chance / between - 1)).otherwise(F.lit(1e6))
    prior = overall.select(mean, F.least(weight, F.lit(1e6)).alias("weight"))
    stored = run_dir(measured.sparkSession, "hosts")
    hosts.crossJoin(F.broadcast(prior)).select(  # one row
        "host", "n_docs", "n_failed", mean, ((k + mean * F.col("weight")) / (n + F.col("weight"))).alias("failure_rate")
    ).withColumn("allowance", F.coalesce(F.try_divide(1 - F.col("failure_rate"), 1 - mean), F.lit(1.0))
                 ).withColumn("rejected", F.col("failure_rate") > reject_over).drop("mean").write.parquet(stored)
    return measured.sparkSession.read.parquet(stored)


def judge(measured: DataFrame, hosts: DataFrame, host_col: str = "source") -> DataFrame:
    """``measured`` plus ``base_failed`` and ``kept``: neither the document nor its host fails.

    Only borderline documents are joined with all hosts.  The others need no more
    than the rejected ones, of which up to ``SENT_HOSTS`` are sent to the documents,
    so their texts aren't dealt out by host.  Documents without a host form one host.
    """
    hosts = hosts.select(F.col("host").alias("__host"), F.col("rejected").alias("__rejected"),
                         F.least(F.greatest("allowance", F.lit(TIGHTEST)), F.lit(WIDEST)).alias("__allowance"))
    rejected = hosts.where("__rejected")
    if rejected.count() <= SENT_HOSTS:
        rejected = F.broadcast(rejected)
    borderline = ~base_failed() & (strain() > TIGHTEST) & (strain() <= WIDEST)
    judged = [measured.where(part).join(found, measured[host_col].eqNullSafe(F.col("__host")), "left")
              for part, found in ((~borderline, rejected), (borderline, hosts))]
    within = ~base_failed() & (strain() <= F.coalesce("__allowance", F.lit(1.0)))
    return judged[0].unionByName(judged[1]).withColumn("base_failed", base_failed()).withColumn(
        "kept", within & ~F.coalesce("__rejected", F.lit(False))).drop("__host", "__rejected", "__allowance")
