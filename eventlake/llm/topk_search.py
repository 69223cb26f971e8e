"""Exact search for the highest inner products of whole-number vectors.

Candidates are taken longest first.  The longest of all are multiplied with every
query at once, which gives each query a score to beat.  A vector that is too
short to reach it, whatever its direction, isn't sent to that query; queries with
like needs share a block, so that most short vectors go to few blocks or none.

Vectors are also turned into the axes of the corpus's singular value
decomposition, where a few leading coordinates hold most of a product: these are
multiplied first, and by Cauchy-Schwarz the rest can add no more than the product
of the residual lengths.  Only candidates that may still enter a query's list are
scored in full.

Queries in blocks meet candidates in slices, so every task holds one of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import run_dir

LONGEST = 2048  # vectors that every query is compared with first; sent to all tasks
QUERY_BLOCK = 16384
LEVELS = 64  # of scores to beat that queries are sorted into
PART = 2048  # queries of a block compared at a time
STEP = 1024  # candidates scored at a time
EXACT = 2.0 ** 53  # up to here doubles hold every whole number


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: components as floor(scale * x).  Leaves out null, empty and non-finite vectors."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))


def rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """The right singular vectors of all vectors, strongest first, from summed outer products.

    Tasks add up their vectors' products, and others the tasks' results, row by
    row of the matrix; the driver gets one matrix.
    """
    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())],
                                         names=["row", "total"])

    def add(key: tuple, group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in group["total"])
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "total": pa.array([total.tobytes()], pa.binary())})

    parts = vectors.select("vector").mapInArrow(outer, "row int, total binary")
    rows = sorted(parts.groupBy("row").applyInArrow(add, "row int, total binary").collect())
    return np.linalg.eigh(np.array([np.frombuffer(r.total) for r in rows]))[1][:, ::-1]


class Candidates:
    """Vectors sorted by length, longest first, and turned into the axes of a decomposition."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> None:
        lengths = _lengths(rows)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.rows, self.lengths, self.axes = ids[order], rows[order], lengths[order], axes
        self.lead = max(1, len(axes) // 4)
        self.turned = self.rows @ axes
        self.rest = _lengths(self.turned[:, self.lead:])

    def best(self, query_ids: np.ndarray, queries: np.ndarray, to_beat: np.ndarray, k: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the query, id, score) of each query's ``k`` best rows that aren't its own and score ``to_beat`` or more.

        Ties go to the smaller id.
        """
        reach, rows = _lengths(queries), self.rows
        if self.lengths.max(initial=0) * reach.max(initial=0) * 2 < EXACT:
            queries, rows = queries.astype(np.float64), rows.astype(np.float64)
        turned = queries @ self.axes
        rest = _lengths(turned[:, self.lead:])
        floor = to_beat.astype(np.float64)
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)]
        for at in range(0, len(rows), STEP):
            part = slice(at, at + STEP)
            slack = 1e-6 * (1 + reach * self.lengths[at])
            open_ = np.flatnonzero(reach * self.lengths[at] + slack >= floor)
            if not len(open_):
                continue
            bound = turned[open_, :self.lead] @ self.turned[part, :self.lead].T
            bound += np.outer(rest[open_], self.rest[part])
            hopeful = np.flatnonzero((bound >= (floor - slack)[open_, None]).any(axis=0))
            if not len(hopeful):
                continue
            scores = queries[open_] @ rows[part][hopeful].T
            ids = self.ids[part][hopeful]
            enters = (scores >= floor[open_, None]) & (query_ids[open_, None] != ids[None])
            number, column = np.nonzero(enters)
            if not len(number):
                continue
            found = [open_[number], ids[column], scores[number, column]]
            kept = [np.concatenate(pair) for pair in zip(kept, found)]
            order = np.lexsort((kept[1], -kept[2], kept[0]))
            kept = [x[order] for x in kept]
            starts = np.searchsorted(kept[0], np.arange(len(queries)))
            rank = np.arange(len(order)) - starts[kept[0]]
            last = rank == k - 1
            floor[kept[0][last]] = np.maximum(floor[kept[0][last]], kept[2][last])
            kept = [x[rank < k] for x in kept]
        return kept[0], kept[1], kept[2].astype(np.int64)


def _with_needs(queries: DataFrame, longest: Candidates, k: int) -> DataFrame:
    """``queries`` plus ``to_beat``, the lowest score a match can have, and ``need``, the length it takes to reach that."""
    size = len(longest.axes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), size)
            to_beat = np.full(len(ids), -np.inf)
            for at in range(0, len(ids), PART):
                number, _, score = longest.best(ids[at:at + PART], rows[at:at + PART], to_beat[at:at + PART], k)
                full = np.bincount(number, minlength=len(ids[at:at + PART])) == k
                lowest = np.full(len(full), np.inf)
                np.minimum.at(lowest, number, score)
                to_beat[at:at + PART][full] = lowest[full]
            # A little less than exact, so that rounding keeps no match away.
            need = np.where(to_beat > 0, to_beat / np.maximum(_lengths(rows), 1e-300) * (1 - 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(to_beat), pa.array(need)],
                                             names=["id", "vector", "to_beat", "need"])

    return queries.select("id", "vector").mapInArrow(compare, "id bigint, vector array<bigint>, to_beat double, need double")


def _blocks(queries: DataFrame, n: int) -> tuple[Column, Column]:
    """A query's block, and the number of blocks that a vector of some ``length`` is sent to: these are the first ones.

    Blocks are numbered by level, those of queries with the least needs first.
    """
    levels = min(LEVELS, ceil(n / QUERY_BLOCK))
    cuts = queries.agg(F.percentile_approx("need", [i / levels for i in range(1, levels)] or [0.0])).first()[0] or []
    level = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col("need")))
    sizes = sorted(queries.groupBy(level.alias("level")).agg(F.min("need").alias("need"), F.count("*").alias("n")).collect())
    block, sent_to, first = F.lit(0), F.lit(0), 0
    for found in sizes:
        held = ceil(found.n / QUERY_BLOCK)
        block = F.when(level == found.level, first + F.pmod(F.xxhash64("id"), F.lit(held))).otherwise(block)
        sent_to = F.when(F.col("length") >= found.need, first + held).otherwise(sent_to)
        first += held
    return block.cast("int"), sent_to


def _search(whole: DataFrame, is_query: Column, size: int, n: int, k: int, id_col: str) -> DataFrame:
    """``query_id``, ``id_col`` and ``score`` of all matches of vectors of one size that may be among the ``k`` best."""
    spark = whole.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    whole = whole.where(F.size("vector") == size).withColumn("length", F.sqrt(squares))
    axes = rotation(whole, size)
    top = whole.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "vector").toArrow()
    longest = Candidates(top["id"].to_numpy(), _matrix(top["vector"], size), axes)
    stored = run_dir(spark, "queries")
    _with_needs(whole.where(is_query), longest, k).write.parquet(stored)
    queries = spark.read.parquet(stored)
    block, sent_to = _blocks(queries, queries.count())
    slices = isqrt(n // 100) + 1
    asking = queries.select("id", "vector", "to_beat", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    rows = whole.withColumn("blocks", sent_to).where("blocks > 0").select(
        "id", "vector", F.lit(None).cast("double").alias("to_beat"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(slices)).cast("int").alias("slice"))

    def search(group: pa.Table) -> pa.Table:
        asks = group["to_beat"].is_valid().to_numpy()
        ids, matrix = group["id"].to_numpy(), _matrix(group["vector"], size)
        candidates = Candidates(ids[~asks], matrix[~asks], axes)
        ids, matrix, to_beat = ids[asks], matrix[asks], group["to_beat"].to_numpy()[asks]
        found = []
        for at in range(0, len(ids), PART):
            number, match, score = candidates.best(ids[at:at + PART], matrix[at:at + PART], to_beat[at:at + PART], k)
            found.append(pa.table({"query_id": ids[at:at + PART][number], id_col: match, "score": score}))
        return pa.concat_tables(found) if found else _NONE.rename_columns(["query_id", id_col, "score"])

    return asking.unionByName(rows).groupBy("block", "slice").applyInArrow(search, f"query_id bigint, `{id_col}` bigint, score bigint")


_NONE = pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "id", "score")})


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of each query's ``k`` best other rows.

    ``is_query`` is a condition on ``id``.  Vectors are compared with those of
    their own size; every size is searched by itself, so there should be few.
    Rows that repeat an id are matches of their own, but not of that id's query.
    """
    whole = whole_vectors(vectors, id_col, vector_col, scale)
    sizes = whole.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if(is_query).alias("queries")).where("queries > 0").collect()
    found = [_search(whole, is_query, s["size"], s["n"], k, id_col) for s in sizes]
    if not found:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, `{id_col}` bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")
