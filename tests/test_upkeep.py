"""Alerts, error runs, backfill, compaction, repair and the device registry on small made-up readings."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from telemetra.functions.codec import MESSAGE_SCHEMA, READING_SCHEMA
from telemetra.functions.repair import repair_messages
from telemetra.operators.daily import trimmed_p95
from telemetra.plans import report_jobs
from telemetra.sources import archive
from telemetra.streaming import outlier_stream
from tests.sql_check import assert_same_rows, rows_of_spark

START = datetime(2024, 3, 11, tzinfo=timezone.utc)


def record(offset, device="d", **fields):
    value = fields.pop("raw", None) or json.dumps(fields)
    return (device and device.encode(), value.encode(), "t", 0, offset, START + timedelta(seconds=offset), 0)


def messages(spark, records):
    return spark.createDataFrame(records, MESSAGE_SCHEMA)


def test_devices_without_deviation_raise_no_alert(spark):
    rows = ([("flat", None, 2.0, 1.0, "ok")] * 3 + [("once", None, 2.0, 1.0, "ok")] + [(None, None, x, 1.0, "ok") for x in (1.0, 2.0)]
            + [("d", None, x, 1.0, "ok") for x in (1.0, 2.0, 3.0, float("nan"))])
    baseline = outlier_stream.duration_baseline(spark.createDataFrame(rows, READING_SCHEMA))
    assert [tuple(r) for r in baseline.collect()] == [("d", 2.0, 1.0)]
    sent = [record(i, device, timestamp=i, temperature=1, event_duration=x, status="ok")
            for i, (device, x) in enumerate([("d", 5), ("d", -1), ("d", 4.999), ("flat", 9), (None, 9), ("new", 9)])]
    alerts = outlier_stream.outlier_alerts(messages(spark, sent), baseline).collect()
    assert sorted((r.offset, r.z) for r in alerts) == [(0, 3.0), (1, -3.0)]


def plain_episodes(readings):
    """Runs of errors in {device: [(time, temperature, status), ...]}, each in order."""
    found = []
    for device, own in readings.items():
        i = 0
        while i < len(own):
            j = i
            while j < len(own) and own[j][2] == "error":
                j += 1
            if j > i:
                after = own[j][0] if j < len(own) else None
                found.append((device, own[i][0], own[j - 1][0], j - i, after, None if after is None else float(after - own[i][0]),
                              own[i - 1][1] if i else None))
            i = max(j, i + 1)
    return found


ODD_IDS = ["", None, " a ", "a", "~", "~a", "007", "__HIVE_DEFAULT_PARTITION__", "x/y=%z", "é\n1", '"q",\\']


def odd_readings(spark, copies=2):
    rows = [(device, START + timedelta(minutes=i), math.nan if i % 3 else 1.0, -0.5, "ok")
            for i, device in enumerate(ODD_IDS) for _ in range(copies)]
    return spark.createDataFrame(rows + [("a", None, 1.0, 1.0, "ok")], READING_SCHEMA)


GOOD = {"timestamp": 1710115200.25, "temperature": 20.5, "event_duration": 3, "status": "ok"}


# Deliberately broken payloads, made up for the test; each stands for the reading GOOD.
@pytest.mark.parametrize("broken", [
    {"temperature": " 20.5 "}, {"event_duration": "3"}, {"event_duration": "0.3e1"}, {"timestamp": "1710115200.25"},
    {"timestamp": 1710115200250}, {"timestamp": "1710115200250"}, {"timestamp": "2024-03-11T00:00:00.25Z"},
    {"timestamp": "2024-03-11T00:00:00.250"}, {"timestamp": "2024-03-11T01:30:00.25+01:30"},
    {"timestamp": "2024-03-10T22:00:00.25-0200"}, {"timestamp": " 2024-03-11 02:00:00,25+02 "},
])
def test_broken_formats_are_repaired(spark, broken):
    plain, repaired = (json.dumps(x) for x in (GOOD, GOOD | broken))
    rows = repair_messages(messages(spark, [record(0, raw=plain), record(1, raw=repaired)]), keep=("offset",))
    good, mended = rows.orderBy("offset").drop("offset").collect()
    assert mended == good[:5] + (True,) and not good._changed and None not in good


def test_field_names_in_another_case(spark):
    sent = ['{"Timestamp":5,"TEMPERATURE":1,"temperature":2,"Event_Duration":"7","event_DURATION":8,"Status":"ok"}',
            '{"timestamp":5,"temperature":null,"Temperature":2,"event_duration":7,"status":"ok"}', "[1]", '{"status":"x"} y']
    rows = repair_messages(messages(spark, [record(i, raw=raw) for i, raw in enumerate(sent)]), keep=("offset",)).orderBy("offset")
    found = [(r.temperature, r.event_duration, r.status, r._changed) for r in rows.collect()]
    assert found == [(2.0, 7.0, "ok", True), (None, 7.0, "ok", False), (None, None, None, False), (None, None, None, False)]


def test_what_is_no_number_stays_broken(spark):
    for text in ("NaN", "1,5", "0x10", "", "+1", "01", "1.", "true"):
        row = repair_messages(messages(spark, [record(0, raw=json.dumps(GOOD | {"temperature": text}))])).first()
        assert row.temperature is None and not row._changed


def test_report_update_replaces_affected_dates_alone(spark, scratch):
    def day(date, n, wild=0):
        return [("d", START + timedelta(days=date, minutes=i), 1.0 + i % 2 + wild * i, 1.0, "ok") for i in range(n)]
    old, new = (spark.createDataFrame(rows, READING_SCHEMA) for rows in (day(0, 9) + day(1, 9), day(1, 4, wild=9)))
    path = f"{scratch}/report"
    archive.write_report_csv(trimmed_p95(old, 5), path, ["date"])
    files = lambda: sorted(r[0] for r in spark.read.text(path).select("_metadata.file_path").distinct().collect())
    before = files()
    report_jobs.update_report(spark, path, old, new, threshold=5)
    assert sum(name in before for name in files()) == 1
    # by this threshold no device is busy on the affected date any more
    report_jobs.update_report(spark, path, old, new, threshold=1000)
    assert [r.date.day for r in archive.read_report_csv(spark, path).collect()] == [11]
