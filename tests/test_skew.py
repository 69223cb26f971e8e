"""Results stay exact when one id or one actor holds a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.jobs import gold, reports, silver
from eventlake.sources.tables import BRONZE_SCHEMA
from tests.oracle import assert_same, duck

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Made-up tables: id 'hot' has a third of the bronze rows, actor 'bot' most of the rest."""
    root = str(tmp_path_factory.mktemp("skewed"))
    n = 30_000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 7 == 0, F.lit("WatchEvent")).otherwise(F.lit("PushEvent")).alias("type"),
        F.struct(F.col("id").alias("id"),
                 F.when(F.col("id") % 5 == 0, F.lit(None)).when(F.col("id") % 2 == 0, F.lit("Bot"))
                  .otherwise(F.concat(F.lit("user"), (F.col("id") % 50).cast("string"))).alias("login"),
                 F.lit(None).cast("string").alias("display_login"), F.lit(None).cast("string").alias("url"),
                 F.lit(None).cast("string").alias("avatar_url")).alias("actor"),
        F.struct((F.col("id") % 40).alias("id"), F.concat(F.lit("org/r"), (F.col("id") % 40).cast("string"))
                 .alias("name"), F.lit(None).cast("string").alias("url")).alias("repo"),
        F.lit(None).cast("string").alias("payload"), F.lit(True).alias("public"),
        F.format_string("2024-06-%02d %02d:%02d:00", 15 + F.col("id") % 7, F.col("id") % 24,
                        F.col("id") % 60).alias("created_at"),
        F.lit(None).cast("struct<id:bigint,login:string>").alias("org"),
        F.lit(2024).alias("year"), F.lit(6).alias("month"), (15 + F.col("id") % 7).cast("int").alias("day"),
        F.format_string("2024-06-%02d-%02d", 15 + F.col("id") % 7, F.col("id") % 24).alias("file_hour"))
    spark.createDataFrame(base.rdd, BRONZE_SCHEMA).write.parquet(f"{root}/bronze_events.parquet")
    wh = spark.read.parquet(f"{root}/bronze_events.parquet").select(
        "id", "type", F.lower(F.trim("actor.login")).alias("actor_login"), F.col("repo.name").alias("repo_name"),
        F.to_timestamp("created_at").alias("created_at_ts"))
    wh.write.parquet(f"{root}/warehouse_events.parquet")
    return root


CASES = [
    (silver.bronze_to_silver, silver.SILVER_ROWS_SQL),
    (silver.dedupe_by_id, silver.PICKED_ROW_PER_ID_SQL),
    (reports.silver_drop_reasons, reports.DROP_REASON_COUNTS_SQL),
    (reports.duplicate_id_report, reports.DUPLICATE_IDS_SQL),
    (reports.login_spelling_variants, reports.LOGIN_VARIANTS_SQL),
    (gold.silver_to_gold, gold.GOLD_FACT_SQL),
    (reports.hourly_event_counts, reports.HOURLY_COUNTS_SQL),
    (reports.top_repos_daily, reports.TOP_TEN_REPOS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_skewed_results_match_sql(spark, skewed, job, sql):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        assert_same(job(spark, skewed), duck(skewed), sql)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
