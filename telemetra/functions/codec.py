"""Keyed JSON payload codec.

A topic record carries the device id as its UTF-8 key and one JSON object as
its value: ``timestamp`` (epoch seconds), ``temperature``, ``event_duration``
and ``status``. Decoding is permissive: a field of another JSON type becomes
NULL while the other fields survive, unknown fields are ignored, names are
case-sensitive, and a value that is not a JSON object nulls all four fields.
Everything here is a Spark expression, so decoding runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of the payload object, in the order the producer writes them.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("event_duration", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

# The same fields as variants, which keep the kind of a JSON value: a status sent
# as a number is not text, and a quoted "NaN" is not a number.
_PAYLOAD_PARSE_SCHEMA = ("struct<timestamp: variant, temperature: variant, "
                         "event_duration: variant, status: variant, _end: variant>")

# Field of the object that marks the end of a parsed record value.
END_MARKER = "_end"

# A clean reading, as archived.
READING_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_duration", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

# A topic record, as the Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Microseconds from which on a time no longer fits a timestamp.
MICROS_LIMIT = 2.0**63


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp rounded to the nearest microsecond.

    NaN, infinities and values beyond the timestamp range give NULL.
    """
    micros = F.round(seconds * F.lit(1_000_000.0))
    return F.when(F.abs(micros) < F.lit(MICROS_LIMIT), F.timestamp_micros(micros.cast("long")))


def timestamp_to_epoch_seconds(ts: Column) -> Column:
    """Timestamp to epoch seconds as a double with microsecond precision."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double, exact to the microsecond.

    Times over 292,000 years apart are subtracted as doubles.
    """
    a, b = F.unix_micros(later), F.unix_micros(earlier)
    return F.coalesce(F.try_subtract(a, b), a.cast("double") - b.cast("double")) / F.lit(1_000_000.0)


def payload_text(value: Column) -> Column:
    """The record value as text (bytes taken as UTF-8)."""
    return value.cast("string")


def _parse_object(value: Column, schema: str) -> Column:
    """The record value as a one-element array when it is exactly one JSON object, else NULL.

    Broken text, text after the object and quoting with apostrophes give NULL. The
    parser stops at the first complete list, so the value is listed together with a
    marker: text that ends the list early hides the marker.
    """
    listed = F.concat(F.lit("["), payload_text(value), F.lit(f',{{"{END_MARKER}":true}}]'))
    parsed = F.from_json(listed, f"array<{schema}>", {"allowSingleQuotes": "false"})
    # handed on through an array, so that the text is parsed once
    whole = F.filter(F.array(parsed), lambda objects: (F.size(objects) == 2)
                     & F.get(objects, F.lit(1))[END_MARKER].isNotNull())
    return F.get(F.transform(whole, lambda objects: F.slice(objects, 1, 1)), F.lit(0))


def parse_payload(value: Column) -> Column:
    """The payload's fields as variants, in a one-element array; NULL unless the value is one JSON object.

    Read the fields with :func:`payload_number` and :func:`payload_status`.
    """
    return _parse_object(value, _PAYLOAD_PARSE_SCHEMA)


def parse_fields(value: Column) -> Column:
    """All fields of the payload, by name, as variants: a map in a one-element array; NULL unless one JSON object."""
    return _parse_object(value, "map<string, variant>")


def payload_number(field: Column) -> Column:
    """The parsed field as a double when it was a JSON number, else NULL."""
    # text and booleans would convert; objects and arrays give NULL by themselves
    return F.when(~F.schema_of_variant(field).isin("STRING", "BOOLEAN"), F.try_variant_get(field, "$", "double"))


def payload_status(status: Column) -> Column:
    """The parsed status as text when it was a JSON string, else NULL."""
    return F.when(F.schema_of_variant(status) == F.lit("STRING"),
                  F.variant_get(status, "$", "string"))


def payload_text_field(value: Column, name: str) -> Column:
    """Field ``name`` of the payload if it is a JSON string, else NULL."""
    fields = F.get(_parse_object(value, f"struct<`{name}`: variant, {END_MARKER}: variant>"), F.lit(0))
    return payload_status(fields[name])


def payload_fields(value: Column) -> Column:
    """Top-level fields of the value as a map of name to raw text.

    NULL unless the value is a JSON object; a JSON null field maps to NULL.
    """
    return F.get(_parse_object(value, "map<string,string>"), F.lit(0))


def is_json_object(value: Column) -> Column:
    """True when the record value parses as a JSON object."""
    return payload_fields(value).isNotNull()


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records into readings, one row per record, no filtering.

    ``keep`` names record columns (e.g. ``partition``, ``offset``,
    ``timestamp``) carried alongside the five reading columns. The value is
    parsed once and its fields come out of a one-element generator: filters
    on the decoded fields then stay above the parse, instead of being pushed
    below it and parsing the JSON text again for every predicate.
    """
    parsed = messages.select(
        *[F.col(c).alias(f"_kept_{c}") for c in keep],
        F.col("key").cast("string").alias("device_id"),
        F.inline_outer(parse_payload(F.col("value"))),
    )
    return parsed.select(
        *[F.col(f"_kept_{c}").alias(c) for c in keep],
        "device_id",
        epoch_seconds_to_timestamp(payload_number(F.col("timestamp"))).alias("event_time"),
        payload_number(F.col("event_duration")).alias("event_duration"),
        payload_number(F.col("temperature")).alias("temperature"),
        payload_status(F.col("status")).alias("status"),
    )


# Non-finite doubles are written as bare JSON tokens (NaN, Infinity), which the
# decoder reads back as numbers; to_json would quote them as strings.
_NON_FINITE_FIELD = r'"(timestamp|temperature|event_duration)":"(NaN|Infinity|-Infinity)"'


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode readings as topic records: UTF-8 ``key`` and JSON ``value`` bytes.

    NULL fields are omitted from the object; a NULL device id gives a NULL key.
    Decoding the result with :func:`decode_messages` returns the readings.
    """
    payload = F.struct(
        timestamp_to_epoch_seconds(F.col("event_time")).alias("timestamp"),
        F.col("temperature").alias("temperature"),
        F.col("event_duration").alias("event_duration"),
        F.col("status").alias("status"),
    )
    text = F.regexp_replace(F.to_json(payload), _NON_FINITE_FIELD, '"$1":$2')
    return readings.select(
        F.col("device_id").cast("binary").alias("key"),
        text.cast("binary").alias("value"),
    )
