"""Bronze -> silver cleaning steps, each a ``DataFrame -> DataFrame`` function.

The order matters and is kept: flatten, pick one row per id, drop rows with
a missing value, normalise names, keep the silver event types.  Because the
pick runs before the filters, a copy that the filters would drop can still
win its id, and the id then leaves silver.  The pick is stable: complete rows
first, then the latest time, then the smallest type, login and repo name
(code-point order, nulls last).

The pick is a grouped ``min`` over a sort-key struct, not a window: the
aggregate combines map-side, so an id with very many copies never lands in
one task whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.config import SILVER_COLUMNS, SILVER_TYPES
from eventlake.functions.text import normalise_name
from eventlake.functions.timeparse import event_day, parse_event_time

FLAT_KEYS = ("id", "type", "actor_login", "repo_name", "created_at_ts")


def flatten_events(bronze: DataFrame) -> DataFrame:
    """Bronze -> six flat silver columns; no row dropped, nothing normalised."""
    ts = parse_event_time(F.col("created_at"))
    return bronze.select(
        F.col("id"),
        F.col("type"),
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        ts.alias("created_at_ts"),
    ).withColumn("event_date", event_day("created_at_ts"))


def complete(cols: Iterable[str] = FLAT_KEYS) -> Column:
    """True when none of ``cols`` is null."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def pick_key(extra: Iterable[str] = ()) -> Column:
    """Sort key of the per-id pick; the smallest key wins.

    Struct ordering puts null fields first, so every nullable field is
    preceded by its own is-null flag to send nulls last.
    """
    fields = [
        (~complete()).alias("k_incomplete"),
        F.col("created_at_ts").isNull().alias("k_ts_null"),
        (-F.unix_micros("created_at_ts")).alias("k_ts_desc"),
        F.col("type").isNull().alias("k_type_null"),
        F.col("type").alias("k_type"),
        F.col("actor_login").isNull().alias("k_login_null"),
        F.col("actor_login").alias("k_login"),
        F.col("repo_name").isNull().alias("k_repo_null"),
        F.col("repo_name").alias("k_repo"),
    ]
    fields += [F.col(c) for c in extra]
    return F.struct(*fields)


def best_per_id(flat: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One row per id: the stable pick over flattened rows.

    ``carry`` names extra columns to keep; they join the sort key after the
    pick fields, so rows still tied are ordered by them too.
    """
    carry = list(carry)
    keep = ["created_at_ts", "event_date", *carry]
    best = flat.groupBy("id").agg(F.min(F.struct(pick_key().alias("k"), *[F.col(c) for c in keep])).alias("b"))
    return best.select(
        "id",
        F.col("b.k.k_type").alias("type"),
        F.col("b.k.k_login").alias("actor_login"),
        F.col("b.k.k_repo").alias("repo_name"),
        *[F.col(f"b.{c}").alias(c) for c in keep],
    )


def dedupe_by_id(flat: DataFrame) -> DataFrame:
    """Keep the picked row of each id, before any filter or normalisation."""
    return best_per_id(flat).select(*SILVER_COLUMNS)


def drop_incomplete(df: DataFrame, cols: Iterable[str] = FLAT_KEYS) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.where(complete(cols))


def normalise_names(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from login and repo name and lower-case them."""
    return (df.withColumn("actor_login", normalise_name("actor_login"))
              .withColumn("repo_name", normalise_name("repo_name")))


def filter_event_types(df: DataFrame, allowed: Iterable[str] = SILVER_TYPES) -> DataFrame:
    """Keep rows whose type is exactly one of ``allowed``."""
    return df.where(F.col("type").isin(list(allowed)))


def silver_from_best(best: DataFrame, allowed: Iterable[str] = SILVER_TYPES) -> DataFrame:
    """Filters and normalisation applied to picked rows: the silver rows."""
    return (best.transform(drop_incomplete)
                .transform(normalise_names)
                .transform(lambda d: filter_event_types(d, allowed))
                .select(*SILVER_COLUMNS))


def clean_events(bronze: DataFrame, allowed: Iterable[str] = SILVER_TYPES) -> DataFrame:
    """Bronze -> silver: flatten, pick one row per id, drop incomplete, normalise, filter."""
    return silver_from_best(best_per_id(flatten_events(bronze)), allowed)
