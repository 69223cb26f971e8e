"""Jobs over the raw archive: listings, line checks, landing and volume monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.jobs.common import bronze, prepare, silver_view, table, workdir
from eventlake.operators import audit, feeds, raw, rawschema, volume
from eventlake.plans import ingest
from eventlake.session import case_sensitive
from eventlake.sources import storage


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "archive_lines").select("path", "line_no", "line")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "archive_files")


def check_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file: line counts, the first bad line and its reason, accepted."""
    prepare(spark)
    return raw.check_raw_events(_lines(spark, root))


def parse_event_json(spark: SparkSession, root: str) -> DataFrame:
    """Typed event fields of every non-blank raw line, with its verdict."""
    prepare(spark)
    return raw.parse_event_json(_lines(spark, root))


def bad_line_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every bad raw line with its reason and text, written as a quarantine table."""
    prepare(spark)
    path = f"{workdir(spark, 'quarantine')}/bad_lines"
    storage.write_table(raw.bad_lines(_lines(spark, root)), path)
    return storage.read_back(spark, path).select("path", "line_no", "reason", "line")


def raw_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines per top-level key and JSON type of its value."""
    prepare(spark)
    return raw.raw_key_profile(_lines(spark, root))


def cross_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Event ids carried by more than one valid raw line."""
    prepare(spark)
    return raw.cross_file_duplicates(_lines(spark, root))


def sampled_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the bad-line share estimated from a 1% uniform sample of lines."""
    prepare(spark)
    return raw.sampled_line_audit(_lines(spark, root))


def archive_file_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Listed file sizes against the bytes of the lines read, per path."""
    prepare(spark)
    return volume.archive_file_consistency(_files(spark, root), _lines(spark, root))


def hour_availability(spark: SparkSession, root: str) -> DataFrame:
    """Every expected feed hour with its listing, if any."""
    prepare(spark)
    return volume.hour_availability(_files(spark, root))


def hour_volume_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid events and distinct ids per feed and hour, zero when missing."""
    prepare(spark)
    return volume.hour_volume_by_feed(_files(spark, root), _lines(spark, root)).drop("hour_start")


def hour_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Feed hours whose volume departs from the expectation for their hour of day and weekday."""
    prepare(spark)
    path = f"{workdir(spark, 'volumes')}/hour_volumes"
    storage.write_table(volume.hour_volume_by_feed(_files(spark, root), _lines(spark, root)), path)
    return volume.hour_volume_anomalies(storage.read_back(spark, path))


def ingest_archive_hours(spark: SparkSession, root: str) -> DataFrame:
    """Check each expected feed hour, land accepted hours as bronze text; one status row each."""
    prepare(spark)
    out = workdir(spark, "ingest")
    return ingest.ingest_archive_hours(spark, _files(spark, root), _lines(spark, root),
                                       f"{out}/bronze", f"{out}/ingest_status")


def _all_lines(spark: SparkSession, root: str) -> DataFrame:
    return _lines(spark, root).unionByName(table(spark, root, "mirror_lines").select("path", "line_no", "line"))


def feed_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Events that one collector's hour lacks and another's holds, to spot partial downloads."""
    prepare(spark)
    return feeds.feed_agreement(table(spark, root, "file_manifests"), _all_lines(spark, root))


def merge_mirrored_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All collectors' accepted files merged to complete hours without repeated events, and landed."""
    prepare(spark)
    merged = feeds.merge_feeds(table(spark, root, "file_manifests"), _all_lines(spark, root))
    landed = feeds.land_merged(spark, merged, f"{workdir(spark, 'merged-feeds')}/bronze")
    return landed.select("source", "hour_label", "id", "feeds", "path", "line_no", "line")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts from raw lines through bronze to silver."""
    prepare(spark)
    return audit.layer_row_counts(raw.judge_lines(_lines(spark, root)), bronze(spark, root),
                                  silver_view(spark, root))


def archive_line_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line's fate on its way to silver, with the line whose copy of the event was kept."""
    prepare(spark)
    path = f"{workdir(spark, 'line-trace')}/events"
    events = raw.event_fields(raw.judge_lines(_lines(spark, root)), "path", "line_no", "blank", "valid", "reason")
    storage.write_table(events, path)  # without the lines' texts
    events = storage.read_back(spark, path)
    landed = ingest.judged_hour_status(_files(spark, root), events).where("status = 'landed'")
    return audit.line_trace(events, landed)


def infer_bronze_schema(spark: SparkSession, root: str) -> DataFrame:
    """The fields of valid lines with their types; bronze is also read and written under this schema."""
    prepare(spark)
    lines = raw.judge_lines(_lines(spark, root)).where("valid")
    fields = rawschema.infer_fields(lines.select("value"))
    if schema := rawschema.struct_of(fields):
        typed = lines.select("path", "line_no", F.from_json("line", schema).alias("event"))
        with case_sensitive(spark):
            storage.write_table(typed, f"{workdir(spark, 'typed-bronze')}/events")
    return fields.select("field_path", "json_type", "line_count")


# Reference SQL (DuckDB) stating what the jobs above return where JSON parsing is not involved.
ARCHIVE_FILE_CONSISTENCY_SQL = """
WITH per_path AS (
  SELECT path, count(*) AS line_count, sum(octet_length(encode(line)) + 1) AS line_bytes
  FROM archive_lines GROUP BY path
)
SELECT coalesce(f.path, p.path) AS path, f.path IS NOT NULL AS listed,
       coalesce(p.line_count, 0)::BIGINT AS line_count, coalesce(p.line_bytes, 0)::BIGINT AS line_bytes,
       f.size_bytes,
       f.path IS NOT NULL AND coalesce(f.size_bytes = coalesce(p.line_bytes, 0), false) AS matches
FROM archive_files f FULL OUTER JOIN per_path p ON f.path = p.path"""

HOUR_AVAILABILITY_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-06-15 00:00:00', TIMESTAMP '2024-06-21 23:00:00',
                                INTERVAL 1 HOUR)) AS hour_start
), grid AS (
  SELECT feed, hour_start, strftime(hour_start, '%Y-%m-%d-%H') AS hour_label
  FROM (SELECT DISTINCT feed FROM archive_files), hours
)
SELECT g.feed, g.hour_label, g.hour_start, f.path IS NOT NULL AS present, f.size_bytes,
       timezone('UTC', f.modified_at) AS modified_at
FROM grid g LEFT JOIN archive_files f ON f.path = g.feed || '/' || g.hour_label || '.json.gz'"""
