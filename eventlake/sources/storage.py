"""Writers for partitioned Parquet tables.

Tables are plain Parquet folders.  Replacing a table that the same plan
reads would fail and could leave the folder empty, so merged data is first
written to a staging folder made by this run, then published from there:

* whole-table replacement overwrites the target from the staged copy;
* partition replacement uses dynamic partition overwrite, so only the
  partitions that receive rows are rewritten, and partitions that must end
  empty are overwritten with no rows through a static ``INSERT OVERWRITE``.

A run can be stopped at any point.  A table whose first write was not finished
counts as absent (:func:`is_complete`).  Publishing partitions is not atomic, so
the staged copy ends with the list of the partitions it replaces; once that
list is whole, the next writer publishes the copy again before it reads the
table (:func:`finish_publishing`).  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet", sort_by: Sequence[str] | None = None) -> None:
    """Replace whatever is at ``path`` with ``df``.

    Rows are rebalanced on the partition columns first, so each task writes a
    few partitions instead of every task writing every partition.  With
    ``sort_by`` each file is sorted, which makes Parquet min/max statistics
    selective for range filters on those columns.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a first write of the table at ``path`` was finished, not just begun."""
    return path_exists(spark, f"{path}/_SUCCESS")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the current run created itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


_STAGED = ".__staged-"


def staging_path(target: str) -> str:
    """A fresh sibling folder of ``target`` for this run's staged rows."""
    return f"{target.rstrip('/')}{_STAGED}{uuid.uuid4().hex[:12]}"


def replace_via_staging(spark: SparkSession, df: DataFrame, target: str,
                        partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` (which may read ``target``) to a staging folder, then replace ``target``.

    Returns the table as read back from ``target``.
    """
    staged = staging_path(target)
    write_table(df, staged, partition_by)
    schema = df.schema
    write_table(read_back(spark, staged, schema), target, partition_by)
    remove_own_folder(spark, staged)
    return read_back(spark, target, schema)


def _folder_value(spark: SparkSession, value) -> str:
    """The folder name Spark writes for a partition value (dates ISO, text escaped)."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(text)


def append_rows(rows: DataFrame, path: str, partition_col: str,
                sort_by: Sequence[str] | None = None) -> None:
    """Append ``rows`` to the partitioned table at ``path`` as new files (nothing for no rows)."""
    if rows.isEmpty():
        return
    out = rows.hint("rebalance", partition_col)
    if sort_by:
        out = out.sortWithinPartitions(partition_col, *sort_by)
    out.write.mode("append").partitionBy(partition_col).parquet(path)


def append_new_keys(spark: SparkSession, path: str, values: DataFrame, key: str) -> None:
    """Add the rows of ``values`` whose key the table at ``path`` lacks (creating it if absent).

    Only new keys are written, as new files; replaying the same values adds
    nothing, because the keys are then already present.  The table isn't
    broadcast, since it only grows.
    """
    if not is_complete(spark, path):
        write_table(values, path)
        return
    current = read_back(spark, path)
    new = values.select(*current.columns).join(current.select(key).hint("merge"), key, "left_anti")
    new.write.mode("append").parquet(path)


def publish_partitions(spark: SparkSession, merged: DataFrame, target: str, partition_col: str,
                       touched: Iterable, sort_by: Sequence[str] | None = None) -> None:
    """Replace the ``touched`` partitions of ``target`` with ``merged``.

    ``merged`` must hold every row the touched partitions should keep and
    nothing else.  It is written to a staging folder first.  Touched
    partitions that receive no rows are emptied and removed; all other
    partitions keep their files.  No touched partition value may be null.
    """
    _stage_and_publish(spark, merged, target, partition_col, sort_by,
                       sorted(_folder_value(spark, value) for value in set(touched)))


def publish_table(spark: SparkSession, rows: DataFrame, target: str) -> None:
    """Replace the unpartitioned table at ``target`` with ``rows``, which may read it.

    A run stopped meanwhile is made good as for partitions.
    """
    _stage_and_publish(spark, rows, target, None, None, [])


def _stage_and_publish(spark: SparkSession, rows: DataFrame, target: str, partition_col: str | None,
                       sort_by: Sequence[str] | None, folders: list[str]) -> None:
    finish_publishing(spark, target)
    staged = staging_path(target)
    write_table(rows, staged, [partition_col] if partition_col else [], sort_by=sort_by)
    replaced = {"schema": rows.schema.jsonValue(), "partition_col": partition_col, "sort_by": list(sort_by or []),
                "folders": folders}
    _write_file(spark, f"{staged}/{_REPLACED}", json.dumps(replaced))
    _publish(spark, staged, target, replaced)
    # Without its list a half-removed copy can't be taken for a whole one.
    remove_own_folder(spark, f"{staged}/{_REPLACED}")
    remove_own_folder(spark, staged)


_REPLACED = "_replaced.json"  # in a staged copy, hidden from its readers: what it replaces


def _write_file(spark: SparkSession, path: str, text: str) -> None:
    """A small file that is either whole or not there."""
    jvm = spark.sparkContext._jvm
    part, whole = jvm.org.apache.hadoop.fs.Path(f"{path}.part"), jvm.org.apache.hadoop.fs.Path(path)
    fs = whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(part, whole)


def finish_publishing(spark: SparkSession, target: str) -> None:
    """Publish again what a stopped run had staged whole for ``target``, before the table is read.

    The stopped run's folder is marked as done and left for the storage's owner to delete.
    """
    jvm = spark.sparkContext._jvm
    table = jvm.org.apache.hadoop.fs.Path(target)
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    beside = fs.listStatus(table.getParent()) if fs.exists(table.getParent()) else []
    for staged in (found.getPath().toString() for found in beside
                   if found.getPath().getName().startswith(f"{table.getName()}{_STAGED}")):
        if path_exists(spark, f"{staged}/{_REPLACED}") and not path_exists(spark, f"{staged}/_published"):
            content = fs.open(jvm.org.apache.hadoop.fs.Path(f"{staged}/{_REPLACED}"))
            _publish(spark, staged, target, json.loads(jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8")))
            content.close()
            _write_file(spark, f"{staged}/_published", "")


def _publish(spark: SparkSession, staged: str, target: str, replaced: dict) -> None:
    """Put the staged partitions in place of the target's; doing it again gives the same table."""
    schema, partition_col = StructType.fromJson(replaced["schema"]), replaced["partition_col"]
    if partition_col is None:
        write_table(read_back(spark, staged, schema), target)
        return
    filled = {folder for folder in replaced["folders"] if path_exists(spark, f"{staged}/{partition_col}={folder}")}
    if filled:
        # The staged files are already grouped by partition, so they are copied
        # into place without another shuffle (a local sort keeps file order).
        rows = read_back(spark, staged, schema)
        if replaced["sort_by"]:
            rows = rows.sortWithinPartitions(partition_col, *replaced["sort_by"])
        (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(target))
    emptied = [folder for folder in replaced["folders"] if folder not in filled]
    if emptied and path_exists(spark, target):
        _empty_partitions(spark, target, schema, partition_col, emptied)


def _empty_partitions(spark: SparkSession, target: str, schema, partition_col: str,
                      values: Sequence) -> None:
    """Overwrite partitions, given by folder name, with no rows, which removes them, via a temporary external table."""
    name = f"eventlake_publish_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != partition_col]
    part = schema[partition_col]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + [part])
    location = target.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) "
              f"LOCATION '{location}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        for value in values:
            text = utils.unescapePathName(value).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = '{text}') "
                      f"SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
