"""Text expressions: name normalisation and shape profiling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces (tabs stay), then lower-case.

    An all-space value becomes the empty string, not null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def digit_shape(c: Column | str) -> Column:
    """The text with every ASCII digit replaced by '9', e.g. '9999-99-99T99:99:99Z'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "[0-9]", "9")


def feed_of_path(c: Column | str) -> Column:
    """The feed name of an archive path: the text before its first '/'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "/", 1)
