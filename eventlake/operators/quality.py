"""Data-quality checks: run-time gates and the declared warehouse data tests.

Each check returns a DataFrame (of counts or of offending rows).  Gates fold
all their counts into one aggregate, collect the few-row report and raise
:class:`GateError` carrying it when a check fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.config import ACCEPTED_TYPES, BRONZE_REQUIRED, SILVER_COLUMNS, SILVER_TYPES


class GateError(ValueError):
    """A quality gate failed; ``report`` holds the gate's report rows."""

    def __init__(self, gate: str, report: list[dict]):
        self.gate = gate
        self.report = report
        failed = [r for r in report if not r.get("passed", True)]
        super().__init__(f"{gate} failed: {failed}")


GATE_REPORT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("present", T.BooleanType()),
    T.StructField("nulls", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def null_count_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per required column: present in the schema, top-level nulls, passed.

    A struct whose fields are all null is not null.  Absent columns report
    0 nulls and fail.  One aggregate over the present columns.
    """
    spark = df.sparkSession
    present = [c for c in columns if c in df.columns]
    if present:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                     F.col(c).cast("bigint").alias("nulls"))
            for c in present
        ])).alias("r")).select("r.*")
    else:
        rows = spark.createDataFrame([], "column_name string, present boolean, nulls bigint")
    absent = [c for c in columns if c not in df.columns]
    if absent:
        rows = rows.unionByName(spark.createDataFrame(
            [(c, False, 0) for c in absent], "column_name string, present boolean, nulls bigint"))
    return rows.withColumn("passed", F.col("present") & (F.col("nulls") == 0))


def bronze_gate_report(bronze: DataFrame, required: Sequence[str] = BRONZE_REQUIRED) -> DataFrame:
    """The bronze gate's report: the five required top-level fields."""
    return null_count_report(bronze, required)


def assert_report(gate: str, report: DataFrame | list[dict]) -> list[dict]:
    rows = report if isinstance(report, list) else [r.asDict() for r in report.collect()]
    if not all(r["passed"] for r in rows):
        raise GateError(gate, rows)
    return rows


def check_bronze_gate(bronze: DataFrame, required: Sequence[str] = BRONZE_REQUIRED) -> list[dict]:
    """Run the bronze gate; raise :class:`GateError` with the report on a failure."""
    return assert_report("bronze gate", bronze_gate_report(bronze, required))


def silver_gate_report(silver: DataFrame, allowed: Iterable[str] = SILVER_TYPES) -> DataFrame:
    """The silver gate's report: nulls per column, types outside ``allowed``, id uniqueness.

    All counts come from one aggregate; the uniqueness test compares the row
    count with the distinct id count.
    """
    allowed = list(allowed)
    absent = [c for c in SILVER_COLUMNS if c not in silver.columns]
    if absent:
        return silver.sparkSession.createDataFrame(
            [(f"missing:{c}", 1, False) for c in absent], "check string, failures bigint, passed boolean")
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in SILVER_COLUMNS]
    aggs.append(F.count_if(~F.col("type").isin(allowed)).alias("type_domain"))
    aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct("id"))).alias("unique_id"))
    counts = silver.agg(*aggs)
    names = [f"not_null:{c}" for c in SILVER_COLUMNS] + ["type_domain", "unique_id"]
    return (counts.select(F.explode(F.array(*[
                F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("bigint").alias("failures"))
                for n in names])).alias("r"))
            .select("r.*")
            .withColumn("passed", F.col("failures") == 0))


def check_silver_gate(silver: DataFrame, allowed: Iterable[str] = SILVER_TYPES) -> list[dict]:
    return assert_report("silver gate", silver_gate_report(silver, allowed))


def check_unique_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Total rows against distinct key values (null counts as one value).

    Columns: total_rows, distinct_ids, duplicated_ids, extra_rows, passed.
    A grouped count combines map-side before the shuffle on the key.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_ids"),
                F.count_if(F.col("n") >= 2).alias("duplicated_ids"))
            .withColumn("extra_rows", F.col("total_rows") - F.col("distinct_ids"))
            .withColumn("passed", F.col("total_rows") == F.col("distinct_ids")))


def test_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row where a tested column is null, once per such column, with its values.

    One scan: each row carries the names of its null columns and is exploded
    over them.
    """
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())
    return (df.select(F.explode(failing).alias("column_name"), *df.columns)
              .select("column_name", *df.columns))


def test_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Each non-null value held by two or more rows, with its row count."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def test_accepted_values(df: DataFrame, column: str, values: Iterable[str] = ACCEPTED_TYPES,
                         value_name: str = "value", count_name: str = "occurrences") -> DataFrame:
    """Each distinct non-null value outside ``values`` (exact match), with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(F.col(column).alias(value_name))
              .agg(F.count(F.lit(1)).alias(count_name)))


SUITE_SCHEMA = "table_name string, column_name string, test string, failures bigint"


def table_tests(table_name: str, df: DataFrame, not_null: Sequence[str] = (),
                unique: Sequence[str] = (), accepted: dict[str, Sequence[str]] | None = None
                ) -> DataFrame:
    """Failure counts of the declared tests of one table, as suite rows.

    not_null counts null rows; unique counts distinct non-null values seen
    more than once; accepted_values counts distinct non-null values outside
    the list.  Not-null and accepted-values share one aggregate; each unique
    test is a grouped count on its key.
    """
    accepted = accepted or {}
    parts: list[DataFrame] = []
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{i}") for i, c in enumerate(not_null)]
    aggs += [F.count_distinct(F.when(~F.col(c).isin(list(v)), F.col(c))).alias(f"av_{i}")
             for i, (c, v) in enumerate(accepted.items())]
    if aggs:
        counts = df.agg(*aggs)
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("test"),
                            F.col(f"nn_{i}").cast("bigint").alias("failures"))
                   for i, c in enumerate(not_null)]
        entries += [F.struct(F.lit(c).alias("column_name"), F.lit("accepted_values").alias("test"),
                             F.col(f"av_{i}").cast("bigint").alias("failures"))
                    for i, c in enumerate(accepted)]
        parts.append(counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    for c in unique:
        dup = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("failures")))
        parts.append(dup.select(F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "test", "failures")


def suite_result(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of per-table test rows with the passed flag."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def warehouse_test_suite(source: DataFrame, staging: DataFrame, dim_actors: DataFrame,
                         dim_repos: DataFrame, dim_event_types: DataFrame, fact: DataFrame,
                         accepted: Sequence[str] = ACCEPTED_TYPES) -> DataFrame:
    """The 23 declared tests over the warehouse source and the five gold tables.

    Every test runs even when others fail; one row per test with its failure
    count and passed flag.
    """
    return suite_result([
        table_tests("source", source,
                    not_null=["id", "type", "actor_login", "repo_name", "created_at_ts"],
                    unique=["id"], accepted={"type": accepted}),
        table_tests("staging", staging,
                    not_null=["event_id", "event_type", "actor_login", "repo_name",
                              "created_at_ts", "event_day"],
                    unique=["event_id"], accepted={"event_type": accepted}),
        table_tests("dim_actors", dim_actors, not_null=["actor_login"], unique=["actor_login"]),
        table_tests("dim_repos", dim_repos, not_null=["repo_name"], unique=["repo_name"]),
        table_tests("dim_event_types", dim_event_types, not_null=["event_type"], unique=["event_type"]),
        table_tests("fact", fact, not_null=["event_id"], unique=["event_id"]),
    ])


def report_frame(spark: SparkSession, rows: list[dict], schema) -> DataFrame:
    """A small report already collected by a gate, as a DataFrame."""
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
