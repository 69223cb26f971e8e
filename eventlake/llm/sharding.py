"""Dealing rows into shards on a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring, its virtual nodes.  A row's key is
hashed to a cell of the ring, and the row goes clockwise to the first node
whose shard has room.  Full shards pass rows on, so no shard exceeds its load,
and since most rows stay with the first node they meet, a change of the number
of shards moves few.

Rows of one cell are alike to the ring, so the walk needs only the number of
rows in each: it runs over at most ``2 * CELLS`` numbers, however many rows
there are, and Spark then looks up each row's place by its rank in its cell.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlake.session import run_dir

CELL_BITS = 16
CELLS = 1 << CELL_BITS
PART_ROWS = 100_000  # of a cell that are ranked in one group; more only if every cell holds that many

PLAN = "cell int, part int, places array<struct<first:bigint,shard:int,slot:bigint>>"


def ring_of(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big") % CELLS

    return sorted((cell(shard, node), shard) for shard in range(shards) for node in range(nodes))


def walk(groups: Sequence[tuple[int, int, int]], ring: list[tuple[int, int]],
         room: list[int]) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    """Where the rows of each (cell, part, number of rows) go, taken clockwise from cell 0.

    Yields the cell, the part and, for each stretch of its ranks, (first rank,
    shard, slot of that rank).  ``room`` is what each shard may hold.
    """
    taken = [0] * len(room)
    for cell, part, rows in groups:
        at, done, places = bisect_left(ring, (cell, -1)), 0, []
        while done < rows:
            shard = ring[at % len(ring)][1]
            if fits := min(rows - done, room[shard] - taken[shard]):
                places.append((done, shard, taken[shard]))
                taken[shard] += fits
                done += fits
            at += 1
        yield cell, part, places


def deal_rows(spark: SparkSession, rows: DataFrame, shards: int, key: str, slack: float = 0.0,
              nodes: int = 256) -> DataFrame:
    """``rows`` plus ``shard`` (from 0) and ``slot``, the row's gapless number in its shard (from 0).

    No shard holds more than ``1 + slack`` times its even share; without slack,
    the shards' numbers of rows differ by one at most.  More slack moves fewer
    rows when ``shards`` changes.  Rows with equal or null keys count each for
    itself and may be split.  With unique keys the result depends on the keys
    alone.  Columns of ``rows`` named shard or slot are replaced; pass the
    columns that are needed, since all of them are shuffled.
    """
    stored = run_dir(spark, "sharding")
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")])
    hashed = F.xxhash64(F.col(f"`{key}`"))
    (rows.select(given.alias("given"), F.col(f"`{key}`").alias("key"), F.monotonically_increasing_id().alias("row"),
                 F.shiftrightunsigned(hashed, 64 - CELL_BITS).cast("int").alias("cell"))
     .write.parquet(stored))
    placed = spark.read.parquet(stored)

    # A key that very many rows share fills one cell, which is then ranked in parts.
    loads = [(r.cell, r["count"]) for r in placed.groupBy("cell").count().collect()]
    total = sum(n for _, n in loads)
    most = max(PART_ROWS, 4 * total // CELLS)
    split = spark.createDataFrame([(cell, 1 + n // most) for cell, n in loads if n > most], "cell int, parts int")
    part = F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0)).cast("int")
    placed = placed.join(F.broadcast(split), "cell", "left").withColumn("part", part).drop("parts")
    groups = sorted(tuple(r) for r in placed.groupBy("cell", "part").count().collect())

    held = max(total, int(total * (1 + slack)))
    room = [held // shards + (shard < held % shards) for shard in range(shards)]
    plan = spark.createDataFrame(list(walk(groups, ring_of(shards, nodes), room)), PLAN)
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy("key", "row")) - 1
    place = F.element_at(F.filter("places", lambda p: p["first"] <= F.col("rank")), -1)
    return (placed.withColumn("rank", rank).join(F.broadcast(plan), ["cell", "part"])
            .select("given", "rank", place.alias("place"))
            .select("given.*", "place.shard", (F.col("place.slot") + F.col("rank") - F.col("place.first")).alias("slot")))
