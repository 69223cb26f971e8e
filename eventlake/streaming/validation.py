"""Streaming validation of archive files, one verdict per file.

Lines of a file may arrive over several micro-batches.  A streaming
aggregation keyed by path keeps each file's running counts and its first
bad line in the state store (checkpointed), and emits, in update mode, the
files that got lines in the batch.  A file is judged in the batch that brings
its line count to what the collector's manifest reports; lines beyond that
count replace the verdict.  ``foreachBatch`` writes a batch's rows to a folder of
their own, so a batch that is run again replaces only that folder and a stop at
any point loses and repeats no verdict.  Files whose count is missing or never
reached are judged when the stream has ended.

The state holds one small row per file, however many lines it has, and each of
its partitions costs several small files per batch.  So it has few partitions
(:data:`STATE_PARTITIONS`), while lines are checked and counted before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.raw import judge_lines
from eventlake.session import shuffle_partitions
from eventlake.sources import storage

VERDICT_COLUMNS = ("path", "lines", "blank_lines", "valid_lines", "first_bad_line",
                   "first_bad_reason", "accepted")

VERDICT_SCHEMA = ("path string, lines bigint, blank_lines bigint, valid_lines bigint, first_bad_line bigint, "
                  "first_bad_reason string, accepted boolean, judged boolean, batch bigint")

STATE_PARTITIONS = 8


def running_verdicts(lines_stream: DataFrame) -> DataFrame:
    """Per-path running verdicts of a stream of raw lines (a stateful streaming aggregate)."""
    j = judge_lines(lines_stream).drop("value")
    bad = F.col("reason").isNotNull()
    agg = j.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("valid").alias("valid_lines"),
        F.min(F.when(bad, F.struct("line_no", "reason"))).alias("_fb"))
    return agg.select("path", "lines", "blank_lines", "valid_lines",
                      F.col("_fb.line_no").alias("first_bad_line"),
                      F.col("_fb.reason").alias("first_bad_reason"),
                      F.col("_fb").isNull().alias("accepted"))


def start_validation_stream(spark: SparkSession, lines_stream: DataFrame, manifests: DataFrame, verdicts_path: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judge archive files as their lines arrive; read the results with :func:`read_verdicts`.

    ``manifests`` holds each file's ``path`` and ``line_count``, and is read anew for each batch.
    """
    expected = manifests.groupBy("path").agg(F.max("line_count").alias("line_count"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        judged = batch.join(expected, "path", "left").withColumn(
            "judged", F.coalesce(F.col("lines") >= F.col("line_count"), F.lit(False)))
        storage.write_table(judged.select(*VERDICT_COLUMNS, "judged"), f"{verdicts_path}/batch={epoch_id}")

    writer = (running_verdicts(lines_stream).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with shuffle_partitions(spark, STATE_PARTITIONS):  # a stream keeps the settings it starts with
        return writer.start()


def read_verdicts(spark: SparkSession, verdicts_path: str, ended: bool = False) -> DataFrame:
    """The verdict of each file whose lines have all arrived; once the stream has ``ended``, of every file."""
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(verdicts_path)
    return (verdicts.where(F.lit(True) if ended else F.col("judged")).groupBy("path")
            .agg(F.max_by(F.struct(*VERDICT_COLUMNS), "batch").alias("last")).select("last.*"))
