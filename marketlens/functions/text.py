"""Text cleaning for product names and shop locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode space, including the no-break space.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def clean_name(name_raw: Column) -> Column:
    """Drop every literal '...' (left to right, non-overlapping), then strip outer whitespace.

    The single ellipsis character stays, as do inner spaces, case and accents.
    """
    return strip_unicode(F.replace(name_raw, F.lit("..."), F.lit("")))


def clean_location(location_raw: Column) -> Column:
    """Strip outer whitespace from a shop location; NULL and '' pass through."""
    return strip_unicode(location_raw)
