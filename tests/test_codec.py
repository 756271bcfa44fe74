"""Decoding, cleaning and encoding of topic records, on small hand-built records."""

import json
import math

import pytest
from pyspark.sql import functions as F

from telemetra.functions.codec import MESSAGE_SCHEMA, decode_messages, encode_readings
from telemetra.operators.cleaning import clean_readings, rejection_reason
from telemetra.sources import archive

T0 = 1704067200  # 2024-01-01 00:00:00 UTC
BASE = {"timestamp": T0 + 10.25, "temperature": 21.5, "event_duration": 9.5, "status": "ok"}


def record(spark, value, key="device_id_1"):
    raw = value if value is None or isinstance(value, bytes) else value.encode()
    rows = [(None if key is None else key.encode(), raw, "t", 0, 0, None, 0)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def payload(**changes):
    body = dict(BASE)
    for k, v in changes.items():
        if v is _ABSENT:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_ABSENT = object()


def decoded_row(spark, value, key="device_id_1"):
    return decode_messages(record(spark, value, key)).first()


def clean_count(spark, value, key="device_id_1"):
    return clean_readings(decode_messages(record(spark, value, key))).count()


def test_plain_record_is_kept_with_fraction_of_second(spark):
    row = decoded_row(spark, payload())
    assert row.device_id == "device_id_1"
    assert row.event_time.timestamp() == pytest.approx(T0 + 10.25)
    assert clean_count(spark, payload()) == 1


def test_time_rounds_to_its_own_minute(spark):
    df = decode_messages(record(spark, payload(timestamp=T0 + 63.9)))
    minute = df.select(F.date_trunc("minute", "event_time").alias("m")).first().m
    assert minute.timestamp() == T0 + 60


@pytest.mark.parametrize("status,kept", [("warning", 1), ("ERROR", 1), ("degraded", 1),
                                         (" ok", 1), ("error", 0), (None, 0)])
def test_status_rules(spark, status, kept):
    assert clean_count(spark, payload(status=status)) == kept


def test_absent_status_is_dropped(spark):
    assert clean_count(spark, payload(status=_ABSENT)) == 0


@pytest.mark.parametrize("field", ["temperature", "event_duration"])
def test_missing_measure_is_dropped(spark, field):
    assert clean_count(spark, payload(**{field: None})) == 0
    assert clean_count(spark, payload(**{field: _ABSENT})) == 0


def test_quoted_number_is_another_type(spark):
    row = decoded_row(spark, payload(temperature="21.5"))
    assert row.temperature is None and row.event_duration == 9.5


def test_non_string_status_is_null(spark):
    assert decoded_row(spark, payload(status=5)).status is None


@pytest.mark.parametrize("value", ['{"timestamp": 1704067210.25, "temperature": 21', "",
                                   "heartbeat 1704067210", "[1, 2]", None])
def test_unparseable_values_null_everything(spark, value):
    row = decoded_row(spark, value)
    assert (row.event_time, row.temperature, row.event_duration, row.status) == (None,) * 4
    assert clean_count(spark, value) == 0


def test_extra_and_case_variant_fields_are_ignored(spark):
    body = payload()[:-1] + ', "Temperature": 99, "fw": "1.0"}'
    row = decoded_row(spark, body)
    assert row.temperature == 21.5


@pytest.mark.parametrize("ts", ['"2024-01-01T00:00:10Z"', "NaN", "1e30"])
def test_unusable_time_is_null_but_reading_kept(spark, ts):
    body = payload().replace(str(T0 + 10.25), ts)
    row = decoded_row(spark, body)
    assert row.event_time is None
    assert clean_count(spark, body) == 1


def test_null_key_and_nan_duration_are_kept(spark):
    assert clean_count(spark, payload(), key=None) == 1
    body = payload().replace("9.5", "NaN")
    assert math.isnan(decoded_row(spark, body).event_duration)
    assert clean_count(spark, body) == 1


def test_rejection_reasons_are_first_that_applies(spark):
    cases = [(None, "unparseable"), ("oops", "unparseable"),
             (payload(temperature=None, status="error"), "missing_temperature"),
             (payload(event_duration="x"), "missing_duration"),
             (payload(status=_ABSENT), "missing_status"),
             (payload(status="error"), "error_status"), (payload(), None)]
    for value, reason in cases:
        df = decode_messages(record(spark, value), keep=("value",))
        assert df.select(rejection_reason(F.col("value"))).first()[0] == reason, value


def test_encode_then_decode_returns_the_readings(spark):
    rows = [("device_id_1", T0 + 0.000001, 21.5, float("nan"), "ok"),
            (None, T0 + 1234.567891, None, 9.25, "warning"),
            ("0000000042", T0 + 5.0, float("nan"), 1.0, None)]
    readings = spark.createDataFrame(rows, "device_id string, t double, temperature double, "
                                           "event_duration double, status string")
    readings = readings.select("device_id", F.timestamp_micros(F.round(F.col("t") * 1e6).cast("long"))
                               .alias("event_time"), "event_duration", "temperature", "status")
    back = decode_messages(encode_readings(readings)).collect()
    want = sorted(readings.collect(), key=lambda r: str(r.device_id))
    got = sorted(back, key=lambda r: str(r.device_id))
    for a, b in zip(want, got):
        assert a.device_id == b.device_id and a.event_time == b.event_time and a.status == b.status
        for x, y in ((a.temperature, b.temperature), (a.event_duration, b.event_duration)):
            assert (x is None and y is None) or (math.isnan(x) and math.isnan(y)) or x == y


def test_encoded_nan_is_a_bare_json_number(spark):
    readings = spark.createDataFrame(
        [("d", None, float("nan"), 1.0, "ok")],
        "device_id string, event_time timestamp, event_duration double, temperature double, status string")
    text = encode_readings(readings).select(F.col("value").cast("string")).first()[0]
    assert '"event_duration":NaN' in text and "timestamp" not in text


def test_zero_padded_id_survives_partitioned_round_trip(spark, scratch):
    readings = spark.createDataFrame(
        [("007", None, 1.0, 2.0, "ok"), ("0000000042", None, 1.0, 2.0, "ok"), (None, None, 1.0, 2.0, "ok")],
        "device_id string, event_time timestamp, event_duration double, temperature double, status string")
    archive.write_partitioned(readings, f"{scratch}/a", ["device_id"])
    ids = sorted(archive.read_archive(spark, f"{scratch}/a").select("device_id").collect(),
                 key=lambda r: str(r[0]))
    assert [r[0] for r in ids] == ["0000000042", "007", None]


@pytest.mark.parametrize("field, column", [("timestamp", "event_time"), ("temperature", "temperature"),
                                           ("event_duration", "event_duration")])
@pytest.mark.parametrize("quoted", ["NaN", "Infinity", "-INF", "7.5"])
def test_quoted_numbers_are_no_numbers(spark, field, column, quoted):
    row = decoded_row(spark, payload(**{field: quoted}))
    assert row[column] is None and row["status"] == "ok"


# Deliberately broken values, made up for the test.
@pytest.mark.parametrize("value", [payload() + " trailing", payload() + payload(), payload() + "," + payload(),
                                   payload().replace('"', "'"), f"[{payload()}]"])
def test_only_one_whole_object_decodes(spark, value):
    decoded = decode_messages(record(spark, value), keep=("value",))
    row = decoded.withColumn("reason", rejection_reason()).first()
    assert [row[c] for c in ("event_time", "event_duration", "temperature", "status")] == [None] * 4
    assert row["reason"] == "unparseable"
