"""Time buckets and text normalisation shared by the operators.

All buckets are UTC: the jobs run with ``spark.sql.session.timeZone=UTC``
(see :mod:`telemetra.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path-safe text form of a window start, as the window job labels partitions.
WINDOW_LABEL_FORMAT = "yyyy-MM-dd HH_mm"

MICROS_PER_MINUTE = 60_000_000


def window_label(start: Column) -> Column:
    """Format a window start as ``yyyy-MM-dd HH_mm``."""
    return F.date_format(start, WINDOW_LABEL_FORMAT)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the hour."""
    return F.date_trunc("hour", ts)


def bucket_index(micros: Column, width: int) -> Column:
    """Number of the bucket of ``width`` that a long falls in, counted from zero (floor division)."""
    below = F.when(micros % F.lit(width) < 0, F.lit(1)).otherwise(F.lit(0))
    return F.call_function("div", micros, F.lit(width)) - below


def minute_index(ts: Column) -> Column:
    """Whole minutes since the epoch (floor), as a long."""
    return bucket_index(F.unix_micros(ts), MICROS_PER_MINUTE)


def normalise_status(status: Column) -> Column:
    """Status trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))


def normalise_key(key: Column) -> Column:
    """Device key trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(key, r"^\s+|\s+$", ""))


def finite_or_null(x: Column) -> Column:
    """NULL in place of NaN, so that min, max and mean skip it."""
    return F.when(~F.isnan(x), x)
