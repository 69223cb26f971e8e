"""Groups of near-duplicate documents by SimHash fingerprints.

Two documents are linked if their 64-bit fingerprints differ in few bits; a
group is everything that links reach.  The search runs on distinct fingerprints
in shards of a vantage-point tree: each node splits the fingerprints by their
distance to one of them.  By the triangle inequality a link can only cross a
split from a narrow band outside the radius, so just that band is also sent to
the inner side, and every linked pair meets in a shard.  The tree is laid out on
a sample, which decides about balance, not about results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.batches import texts_of, with_computed
from eventlake.session import run_dir

SAMPLED = 512  # fingerprints of each shard in the sample, about
LEAF = 1024  # fingerprints that are compared one by one
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a text: a bit is set if it is in over half of the shingles' hashes.

    Words end at ASCII white space, and only A to Z are lower-cased.  A text of
    fewer words is one shingle; without words the fingerprint is zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprinting(shingle: int) -> Callable[[pa.Array], list[pa.Array]]:
    return lambda texts: [pa.array(np.array([simhash(t, shingle) for t in texts_of(texts)], np.uint64).view(np.int64))]


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``fingerprint``, the 64 bits as a signed number."""
    added = T.StructType([T.StructField("fingerprint", T.LongType())])
    return with_computed(docs, text_col, added, lambda: _fingerprinting(shingle))


def distance(prints: np.ndarray, other: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ other)


@dataclass(frozen=True)
class Node:
    """A split by distance to ``vantage``: up to ``radius`` is inside."""

    vantage: np.uint64
    radius: int
    inner: Node | int
    outer: Node | int


def grow(sample: np.ndarray, most: int, bits: int) -> tuple[Node | int, int]:
    """A tree whose leaves hold about ``most`` of the sample, and its number of leaves."""
    leaves = 0
    draw = np.random.default_rng(3)

    def split(prints: np.ndarray) -> Node | int:
        nonlocal leaves
        if len(prints) > most:
            best = None
            for vantage in draw.choice(prints, 4):
                away = distance(prints, vantage)
                radius = int(np.median(away))
                inside, outside = away <= radius + bits, away > radius
                size = max(np.count_nonzero(inside), np.count_nonzero(outside))
                if best is None or size < best[0]:
                    best = size, vantage, radius, inside, outside
            size, vantage, radius, inside, outside = best
            if size < 0.9 * len(prints):
                return Node(vantage, radius, split(prints[inside]), split(prints[outside]))
        leaves += 1
        return leaves - 1

    return split(sample), leaves


def shards_of(prints: np.ndarray, node: Node | int, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with those of ``prints`` that belong to it or may link into it."""
    if not len(prints):
        return
    if isinstance(node, int):
        yield node, prints
        return
    away = distance(prints, node.vantage)
    yield from shards_of(prints[away <= node.radius + bits], node.inner, bits)
    yield from shards_of(prints[away > node.radius], node.outer, bits)


def linked(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The prints that link to others, each with the first of its group.

    Each print looks once through those not grouped yet, so neither time nor
    memory grows with the number of pairs in a dense group.
    """
    members, firsts = [], []
    left = np.unique(prints)
    while len(left) > 1:
        first, left = left[0], left[1:]
        group, at = [first], 0
        while at < len(group):
            near = distance(left, group[at]) <= bits
            if near.any():
                group.extend(left[near])
                left = left[~near]
            at += 1
        if len(group) > 1:
            members += group[1:]
            firsts += [first] * (len(group) - 1)
    return np.array(members, np.uint64), np.array(firsts, np.uint64)


def _routing(tree: Node | int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, prints in shards_of(batch.column(0).to_numpy().view(np.uint64), tree, bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(prints), shard, np.int32)), pa.array(prints.view(np.int64))],
                    names=["shard", "fingerprint"])

    return route


def _link_shard(rows: pa.Table, bits: int) -> pa.Table:
    """Links within a shard, which is split further by a tree of its own."""
    prints = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
    tree, _ = grow(prints, LEAF, bits)
    found = [linked(part, bits) for _, part in shards_of(prints, tree, bits)]
    members, firsts = (np.concatenate(side) for side in zip(*found))
    return pa.table({"a": members.view(np.int64), "b": firsts.view(np.int64)})


def links(spark: SparkSession, prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all groups; not every pair is listed."""
    # Shards grow with the root of their number: each level of the tree sends its bands twice.
    shard = 30 * isqrt(prints.count()) + 1
    share = int(min(1, SAMPLED / shard) * (1 << 20))
    sample = np.array([r[0] for r in prints.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < share).collect()], np.int64)
    tree, _ = grow(np.sort(sample).view(np.uint64), SAMPLED, bits)
    return (prints.mapInArrow(_routing(tree, bits), "shard int, fingerprint bigint")
            .groupBy("shard").applyInArrow(lambda rows: _link_shard(rows, bits), "a bigint, b bigint"))


def connect(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """For each node of the edges ``a``, ``b``: ``node`` and the smallest ``root`` it reaches.

    In every round each node points to the smallest node it or its neighbours
    know, and then takes over that one's pointer, so chains halve.  Rounds are
    written to the shared folder, and end when nothing changes.
    """
    stored = run_dir(spark, "links")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.parquet(f"{stored}/edges")
    both = spark.read.parquet(f"{stored}/edges")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root"))
    turn = 0
    while True:
        roots.write.parquet(f"{stored}/roots-{turn}")
        roots = spark.read.parquet(f"{stored}/roots-{turn}")
        if turn and not roots.where("changed").limit(1).count():
            return roots.select("node", "root")
        told = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("told"))
        nearer = roots.select("node", F.col("root").alias("old")).join(told, "node").select(
            "node", "old", F.least("old", "told").alias("via"))
        onward = roots.select(F.col("node").alias("via"), F.col("root").alias("onward"))
        new = F.least("via", "onward")
        roots = nearer.join(onward, "via").select("node", new.alias("root"), (new < F.col("old")).alias("changed"))
        turn += 1


def group_documents(spark: SparkSession, docs: DataFrame, shingle: int = 3, bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id``, the smallest id of the document's group.

    Null and empty texts share the fingerprint zero and are linked like others.
    """
    stored = run_dir(spark, "fingerprints")
    with_fingerprints(docs.select(id_col, text_col), shingle, text_col).drop(text_col).write.parquet(stored)
    printed = spark.read.parquet(stored)
    first = printed.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    roots = connect(spark, links(spark, first.select("fingerprint"), bits))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
