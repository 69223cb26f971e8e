"""Session settings and shared storage for job outputs.

Jobs never write next to their inputs.  Tables a job builds go to a fresh
folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.  Only a local session without that setting
gets a private folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC so dates and hour floors are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def case_sensitive(spark: SparkSession) -> Iterator[None]:
    """For a time, columns whose names differ only by case are different ones."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


@contextmanager
def shuffle_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """For a time, shuffles have at most ``most`` partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a private folder; a cluster
    session without it is an error, because a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running jobs"
            )
        path = tempfile.mkdtemp(prefix="eventlake-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/eventlake/{job}-{uuid.uuid4().hex[:12]}"
