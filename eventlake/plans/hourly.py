"""One scheduled hour end to end, in the order the hourly schedule runs it.

1. ingest: check the hour's archive file of every feed and land accepted ones;
2. bronze to silver: gate, clean and rewrite silver from bronze and the hour just landed;
3. warehouse load: publish silver as the five-column source table;
4. gold: the incremental run at ``as_of`` (half an hour after the hour ends)
   over the existing staging and dimensions.

The result is the run log: one row per step and measure, with a row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.timeparse import as_utc
from eventlake.plans import gold as gold_plan
from eventlake.plans import ingest
from eventlake.plans import silver as silver_plan
from eventlake.sources import storage
from eventlake.sources.tables import read_landed_bronze

RUN_LOG_SCHEMA = "step string, measure string, row_count bigint"


def as_of_for_hour(hour_start: str | dt.datetime) -> dt.datetime:
    """The scheduled run time of an archive hour: 30 minutes after the hour ends."""
    return as_utc(hour_start) + dt.timedelta(minutes=90)


def hourly_run(spark: SparkSession, hour_start: str | dt.datetime, files: DataFrame,
               lines: DataFrame, bronze: DataFrame, gold: gold_plan.GoldTables, out: str) -> DataFrame:
    """Run one hour's ingest, silver rebuild, warehouse load and incremental gold refresh."""
    start = as_utc(hour_start)
    as_of = as_of_for_hour(start)
    status = ingest.ingest_archive_hours(spark, files, lines, f"{out}/bronze_landing",
                                         f"{out}/ingest_status", start, start)
    # Events that bronze holds already are merged by id.
    landed = read_landed_bronze(spark, f"{out}/bronze_landing")
    silver = silver_plan.build_silver(spark, bronze.unionByName(landed), f"{out}/silver")
    source = gold_plan.load_warehouse(spark, silver, f"{out}/warehouse_events")
    inserted = gold_plan.incremental_run(spark, source, gold, as_of, batch_path=f"{out}/fact_inserted")

    log = (status.groupBy(F.lit("ingest").alias("step"),
                          F.concat(F.lit("hours_"), F.col("status")).alias("measure"))
           .agg(F.count(F.lit(1)).alias("row_count")))
    log = log.unionByName(status.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("row_count"))
                          .select(F.lit("ingest").alias("step"), F.lit("landed_lines").alias("measure"),
                                  "row_count"))
    for step, measure, df in (
        ("bronze_to_silver", "silver_rows", silver),
        ("warehouse_load", "source_rows", source),
        ("gold", "staging_rows", storage.read_back(spark, gold.staging)),
        ("gold", "dim_actors_rows", storage.read_back(spark, gold.dim_actors)),
        ("gold", "dim_repos_rows", storage.read_back(spark, gold.dim_repos)),
        ("gold", "fact_rows_inserted", inserted),
        ("gold", "fact_rows", storage.read_back(spark, gold.fact)),
    ):
        log = log.unionByName(df.agg(F.count(F.lit(1)).alias("row_count"))
                              .select(F.lit(step).alias("step"), F.lit(measure).alias("measure"),
                                      "row_count"))
    storage.write_table(log.select("step", "measure", F.col("row_count").cast("bigint")), f"{out}/run_log")
    return storage.read_back(spark, f"{out}/run_log")
