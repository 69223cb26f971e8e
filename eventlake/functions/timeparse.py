"""Event-time parsing and the clock arithmetic of the incremental models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.  No offset means UTC.  ``\z``, unlike
# ``$``, doesn't let a line end follow.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 event text to a UTC timestamp; anything else is null.

    The shape is checked first, so loose forms Spark would otherwise accept
    (``'2024'``, ``'+0500'``, a bare time) give null, and impossible dates such
    as ``2024-06-31`` give null through ``try_to_timestamp``.  Text without an
    offset is read as UTC whatever the session zone is.
    """
    t = F.col(text) if isinstance(text, str) else text
    with_zone = F.when(t.rlike(_HAS_OFFSET), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_EVENT_TIME), F.try_to_timestamp(with_zone))


def event_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp (UTC in a UTC session)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def event_hour(ts: Column | str) -> Column:
    """Timestamp floored to the hour; never rounds up."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c)


def file_hour_start(label: Column | str) -> Column:
    """Start of an archive hour from its ``yyyy-MM-dd-HH`` label (UTC)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.to_timestamp(F.concat(c, F.lit(" +00:00")), "yyyy-MM-dd-HH XXX")


def as_utc(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime from ISO text or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def hour_cutoff(as_of: str | dt.datetime) -> dt.datetime:
    """Start of the clock hour before ``as_of``: the staging and fact look-back."""
    t = as_utc(as_of)
    return t.replace(minute=0, second=0, microsecond=0) - dt.timedelta(hours=1)


def day_cutoff(as_of: str | dt.datetime) -> dt.date:
    """The day before ``as_of``'s date: the dimension look-back."""
    return as_utc(as_of).date() - dt.timedelta(days=1)


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal that does not depend on the session zone."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"))
