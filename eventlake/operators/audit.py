"""Audit reports over landed bronze and across layers.

Every report is a grouped aggregate (partial aggregation before the
shuffle) over columns the report needs; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.config import ACCEPTED_TYPES, SILVER_COLUMNS, SILVER_TYPES
from eventlake.functions.categories import categorise_event
from eventlake.functions.text import digit_shape, normalise_name
from eventlake.functions.timeparse import event_day, event_hour, file_hour_start, parse_event_time
from eventlake.operators import clean

DROP_REASONS = ("duplicate", "null_field", "bad_time", "type_filtered", "kept")


def time_text_audit(bronze: DataFrame) -> DataFrame:
    """created_at texts by digit shape: rows, rows that parse, smallest example."""
    ts = parse_event_time("created_at")
    return (bronze.groupBy(digit_shape("created_at").alias("shape"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(ts.isNotNull()).alias("parsed"),
                 F.min("created_at").alias("example")))


def fate_of_pick(allowed=SILVER_TYPES) -> Column:
    """'kept', or the first reason why the cleaning drops an id's picked row."""
    return (F.when(F.col("id").isNull() | F.col("type").isNull() | F.col("actor_login").isNull()
                   | F.col("repo_name").isNull(), F.lit("null_field"))
             .when(F.col("created_at_ts").isNull(), F.lit("bad_time"))
             .when(~F.col("type").isin(list(allowed)), F.lit("type_filtered"))
             .otherwise(F.lit("kept")))


def line_trace(events: DataFrame, landed: DataFrame) -> DataFrame:
    """The fate of every archive line, and the line whose copy of its event was picked.

    ``events`` holds each line's place, ``blank``, ``valid`` and event fields;
    ``landed`` the paths of landed files.  The pick is that of the cleaning; it
    carries the line's place along, which also decides between equal copies.
    """
    lines = events.join(landed.select("path", F.lit(True).alias("landed")), "path", "left")
    used = F.col("valid") & F.col("landed")
    flat = lines.where(used).select(
        "id", "type", "actor_login", "repo_name", parse_event_time("created_at").alias("created_at_ts"),
        "path", "line_no").withColumn("event_date", event_day("created_at_ts"))
    picked = clean.best_per_id(flat, carry=["path", "line_no"]).select(
        F.col("id").alias("picked_id"), F.col("path").alias("kept_path"), F.col("line_no").alias("kept_line_no"),
        fate_of_pick().alias("picked_fate"))
    is_pick = (F.col("path") == F.col("kept_path")) & (F.col("line_no") == F.col("kept_line_no"))
    fate = (F.when(F.col("blank"), "blank").when(~F.col("valid"), "bad").when(F.col("landed").isNull(), "not_landed")
             .when(is_pick, F.col("picked_fate")).otherwise("duplicate"))
    return (lines.join(picked, used & (F.col("id") == F.col("picked_id")), "left")
            .select("path", "line_no", "id", fate.alias("fate"), "kept_path", "kept_line_no"))


def silver_drop_reasons(bronze: DataFrame, allowed=SILVER_TYPES) -> DataFrame:
    """Every bronze row accounted for: kept in silver, or the first reason it was dropped.

    Copies are grouped on the six flattened columns; the one group per id
    that equals the pick contributes one row judged by the filters, and all
    other copies are duplicates.  Reasons with no rows show zero.
    """
    flat = clean.flatten_events(bronze)
    copies = flat.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    pick = clean.dedupe_by_id(flat).select(*[F.col(c).alias(f"p_{c}") for c in SILVER_COLUMNS])
    marked = copies.join(pick, F.col("id").eqNullSafe(F.col("p_id")), "left")
    is_pick = F.lit(True)
    for c in SILVER_COLUMNS:
        if c != "id":
            is_pick = is_pick & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    verdict = fate_of_pick(allowed)
    parts = F.array(
        F.struct(F.lit("duplicate").alias("reason"),
                 (F.col("copies") - F.when(is_pick, 1).otherwise(0)).alias("n")),
        F.struct(verdict.alias("reason"), F.when(is_pick, 1).otherwise(0).alias("n")))
    exploded = marked.select("id", F.explode(parts).alias("p")).where(F.col("p.n") > 0)
    counts = exploded.groupBy(F.col("p.reason").alias("reason")).agg(
        F.sum("p.n").cast("bigint").alias("row_count"), F.count_distinct("id").alias("ids"))
    spark = bronze.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(DROP_REASONS)], "reason string, ord int")
    return (reasons.join(counts, "reason", "left")
            .select("reason",
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids")))


def duplicate_id_report(bronze: DataFrame) -> DataFrame:
    """Ids held by two or more bronze rows: copies, distinct versions, landing hours.

    Ids with copies are found first from the id column alone; only their rows
    are then grouped on every column (nulls equal), so full rows of unique
    ids are never shuffled for the version count.
    """
    repeated = (bronze.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select("id"))
    rows = bronze.join(repeated, "id", "left_semi")
    versions = rows.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy("id").agg(
                F.sum("n").cast("bigint").alias("copies"),
                F.count(F.lit(1)).alias("versions"),
                F.count_distinct("file_hour").alias("file_hours"))
            .withColumn("identical", F.col("versions") == 1))


def late_arrival_report(bronze: DataFrame) -> DataFrame:
    """Rows per landing hour and whole-hour lag between event hour and file hour."""
    ts = parse_event_time("created_at")
    lag = ((F.unix_seconds(file_hour_start("file_hour")) - F.unix_seconds(event_hour(ts))) / 3600)
    return (bronze.where(ts.isNotNull())
            .groupBy("file_hour", lag.cast("bigint").alias("lag_hours"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def type_vocabulary_drift(bronze: DataFrame) -> DataFrame:
    """Each raw type text with its row count and its standing in the three vocabularies."""
    return (bronze.groupBy("type").agg(F.count(F.lit(1)).alias("row_count"))
            .select("type", "row_count",
                    F.coalesce(F.col("type").isin(list(SILVER_TYPES)), F.lit(False)).alias("in_silver_list"),
                    F.coalesce(F.col("type").isin(list(ACCEPTED_TYPES)), F.lit(False)).alias("in_accepted_list"),
                    categorise_event("type").alias("category")))


def login_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Normalised logins reached by two or more raw spellings, with rows and actor ids."""
    rows = bronze.where(F.col("actor.login").isNotNull()).select(
        F.col("actor.login").alias("login"), F.col("actor.id").alias("actor_id"))
    return (rows.groupBy(normalise_name("login").alias("norm_login"))
            .agg(F.count_distinct("login").alias("spellings"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("actor_id").alias("actor_ids"))
            .where(F.col("spellings") >= 2))


def _count_by_day(df: DataFrame, day, name: str) -> DataFrame:
    return (df.where(day.isNotNull()).groupBy(day.alias("calendar_day"))
            .agg(F.count(F.lit(1)).alias(name)))


def layer_reconciliation_by_day(bronze: DataFrame, silver: DataFrame, source: DataFrame,
                                staging: DataFrame) -> DataFrame:
    """Per UTC day, row counts of bronze (readable times), silver, warehouse source and staging."""
    layers = ["bronze_rows", "silver_rows", "source_rows", "staging_rows"]
    parts = [
        _count_by_day(bronze, event_day(parse_event_time("created_at")), "bronze_rows"),
        _count_by_day(silver, F.col("event_date"), "silver_rows"),
        _count_by_day(source, event_day("created_at_ts"), "source_rows"),
        _count_by_day(staging, F.col("event_day"), "staging_rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "calendar_day", "full")
    return out.select("calendar_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in layers])


def layer_row_counts(judged_lines: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Row counts at each layer of one build, from raw lines to silver."""
    raw = judged_lines.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if("blank").alias("raw_blank_lines"),
        F.count_if("valid").alias("raw_valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("raw_bad_lines"))
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("id").alias("bronze_ids"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))

    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("layer"), F.col(c).cast("bigint").alias("row_count"))
            for c in df.columns])).alias("r")).select("r.*")

    return rows(raw).unionByName(rows(b)).unionByName(rows(s))


def silver_changes(old_silver: DataFrame, new_silver: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """How merging a batch changed silver, per id the batch carried.

    ``change`` is 'inserted' (absent before, present after), 'removed'
    (present before, absent after: a better copy failed the filters),
    'replaced' (present in both with different values) or 'unchanged'.
    Ids absent both before and after are left out.
    """
    ids = batch_ids.select("id").where(F.col("id").isNotNull()).distinct()
    value_cols = [c for c in SILVER_COLUMNS if c != "id"]
    old = old_silver.join(ids, "id", "left_semi").select(
        "id", F.struct(*value_cols).alias("old"))
    new = new_silver.join(ids, "id", "left_semi").select(
        "id", F.struct(*value_cols).alias("new"))
    both = old.join(new, "id", "full")
    change = (F.when(F.col("old").isNull(), F.lit("inserted"))
               .when(F.col("new").isNull(), F.lit("removed"))
               .when(F.col("old") == F.col("new"), F.lit("unchanged"))
               .otherwise(F.lit("replaced")))
    return both.select(
        "id", change.alias("change"),
        F.col("old.event_date").alias("old_event_date"),
        F.col("new.event_date").alias("new_event_date"))
