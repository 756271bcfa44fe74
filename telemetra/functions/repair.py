"""Decoding of topic records that break the payload format in known ways.

Repaired are field names in another case, numbers sent as text, times sent as ISO
8601 text and times in milliseconds. The payload is parsed once, into a map of
whatever fields it has; the plain and the repaired reading both come from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.codec import (READING_COLUMNS, epoch_seconds_to_timestamp, parse_fields, payload_number,
                                       payload_status)

#: Seconds from which on a time is taken to be in milliseconds (year 5138).
MILLISECONDS_FROM = 1e11

JSON_NUMBER = r"^\s*(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*$"
ISO_TIME = r"^\s*(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?)(Z|[+-]\d\d(?::?\d\d)?)?\s*$"


def _named(fields: Column, name: str) -> Column:
    """The field called `name`, or else the first that differs from it in case only."""
    alike = F.filter(F.map_entries(fields), lambda field: F.lower(field["key"]) == name)
    return F.when(F.map_contains_key(fields, name), fields[name]).otherwise(F.get(alike, F.lit(0))["value"])


def _quoted(field: Column, pattern: str) -> Column:
    """The field's text if it is a string that matches the pattern, else NULL."""
    text = payload_status(field)
    return F.when(text.rlike(pattern), text)


def _number(field: Column) -> Column:
    """The field as a double when it is a number, or a number in quotes."""
    return F.coalesce(payload_number(field), F.regexp_extract(_quoted(field, JSON_NUMBER), JSON_NUMBER, 1).cast("double"))


def _time(field: Column) -> Column:
    """The field as a timestamp: seconds or milliseconds since 1970, or ISO 8601 text (UTC unless it says otherwise)."""
    number = _number(field)
    seconds = F.when(F.abs(number) >= F.lit(MILLISECONDS_FROM), number / 1000).otherwise(number)
    text = _quoted(field, ISO_TIME)
    day, time, offset = (F.regexp_extract(text, ISO_TIME, i) for i in (1, 2, 3))
    offset = F.regexp_replace(F.regexp_replace(offset, r"^$", "Z"), r"^([+-]\d\d):?(\d\d)?$", "$1:$2")
    offset = F.regexp_replace(offset, ":$", ":00")
    iso = F.concat(day, F.lit("T"), F.regexp_replace(time, ",", "."), offset)
    return F.coalesce(epoch_seconds_to_timestamp(seconds), iso.try_cast("timestamp"))


def repair_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic records as repaired readings, with ``_changed``: whether the plain decode gives another one."""
    parsed = messages.select(*[F.col(c).alias(f"_kept_{c}") for c in keep], F.col("key").cast("string").alias("device_id"),
                             F.explode_outer(parse_fields(F.col("value"))).alias("_fields"))
    fields = F.col("_fields")
    plain = {"event_time": epoch_seconds_to_timestamp(payload_number(fields["timestamp"])),
             "event_duration": payload_number(fields["event_duration"]),
             "temperature": payload_number(fields["temperature"]), "status": payload_status(fields["status"])}
    repaired = {"event_time": _time(_named(fields, "timestamp")), "event_duration": _number(_named(fields, "event_duration")),
                "temperature": _number(_named(fields, "temperature")), "status": payload_status(_named(fields, "status"))}
    both = parsed.select(*[F.col(f"_kept_{c}").alias(c) for c in keep], "device_id",
                         *[column.alias(name) for name, column in repaired.items()],
                         F.struct(*[column.alias(name) for name, column in plain.items()]).alias("_plain"))
    changed = ~F.struct(*plain).eqNullSafe(F.col("_plain"))
    return both.select(*keep, *READING_COLUMNS, changed.alias("_changed"))
