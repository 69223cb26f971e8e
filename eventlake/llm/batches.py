"""Adding computed columns to a DataFrame in Arrow batches, other columns passing through."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_ROWS = 1000  # of a batch; texts can be long, and a task holds several batches at a time

Compute = Callable[[pa.Array], Sequence[pa.Array]]


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The values one by one, so a batch is never held a second time as Python strings."""
    return (value.as_py() for value in column)


def with_computed(df: DataFrame, column: str, added: StructType, setup: Callable[[], Compute]) -> DataFrame:
    """``df`` plus the ``added`` columns that ``setup()(batch of column)`` returns.

    ``setup`` runs once in each task.  Columns of ``df`` that carry an added
    name (in any case) are replaced; all others pass through unchanged.  The
    session's Arrow batches are made smaller if they could hold many long texts.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= MOST_ROWS:
        conf.set(BATCH_ROWS, str(MOST_ROWS))
    taken = {f.name.lower() for f in added.fields}
    if column.lower() in taken:
        raise ValueError(f"the input column {column!r} would be replaced")
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
    at = [c.lower() for c in kept.columns].index(column.lower())
    names = [*kept.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column(at))], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))
