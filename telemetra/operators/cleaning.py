"""Which decoded readings are usable, and why the others were rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.codec import is_json_object

# Status that marks a reading as a failed measurement (compared exactly).
EXCLUDED_STATUSES = ("error",)


def is_clean(excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> Column:
    """Both measures present (NaN counts as present) and a usable status.

    A NULL status is not usable; the status comparison is exact, so
    ``ERROR`` or ``" ok"`` pass.
    """
    return (F.col("temperature").isNotNull()
            & F.col("event_duration").isNotNull()
            & F.col("status").isNotNull()
            & ~F.col("status").isin(*excluded))


def clean_readings(decoded: DataFrame,
                   excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Keep clean readings; NULL device ids and NULL event times are kept.

    The tested fields pass through a one-element generator, so that they are
    converted once: a plain filter would convert them, and the rows it keeps
    would convert them again.
    """
    tested = ["event_duration", "temperature", "status"]
    others = [c for c in decoded.columns if c not in tested]
    return (decoded.select(*others, F.inline(F.array(F.struct(*tested))))
            .where(is_clean(excluded)).select(*decoded.columns))


def rejection_reason(value: Column | None = None,
                     excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> Column:
    """First reason a decoded record is not clean, or NULL when it is clean.

    Expects the decoded columns next to the raw ``value``.
    """
    value = F.col("value") if value is None else value
    return (F.when(value.isNull() | ~is_json_object(value), F.lit("unparseable"))
            .when(F.col("temperature").isNull(), F.lit("missing_temperature"))
            .when(F.col("event_duration").isNull(), F.lit("missing_duration"))
            .when(F.col("status").isNull(), F.lit("missing_status"))
            .when(F.col("status").isin(*excluded), F.lit("error_status")))
