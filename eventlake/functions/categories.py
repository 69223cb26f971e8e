"""Event-type vocabularies as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.config import ACCEPTED_TYPES, CATEGORY_BY_TYPE, OTHER_CATEGORY, SILVER_TYPES


def categorise_event(type_col: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """'Code', 'PR', 'Issue' or 'Other' for an event type; null and unknown give 'Other'.

    The match is exact and case-sensitive.
    """
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    mapping = CATEGORY_BY_TYPE if mapping is None else mapping
    expr = None
    for category in dict.fromkeys(mapping.values()):
        types = [t for t, cat in mapping.items() if cat == category]
        expr = (F.when if expr is None else expr.when)(c.isin(types), F.lit(category))
    return F.lit(OTHER_CATEGORY) if expr is None else expr.otherwise(F.lit(OTHER_CATEGORY))


def in_list(type_col: Column | str, values: Iterable[str]) -> Column:
    """Exact membership; null stays null."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return c.isin(list(values))


def in_silver_types(type_col: Column | str) -> Column:
    return in_list(type_col, SILVER_TYPES)


def in_accepted_types(type_col: Column | str) -> Column:
    return in_list(type_col, ACCEPTED_TYPES)
