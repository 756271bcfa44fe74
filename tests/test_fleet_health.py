"""Fleet outages, firmware errors, duration drift and filled minute series, against SQL and small cases."""

from datetime import datetime, timedelta, timezone

import pytest

from telemetra.operators import drift
from telemetra.plans import fleet_health_jobs as jobs
from tests.conftest import sf_dir
from tests.sql_check import assert_matches_sql

START = datetime(2024, 3, 4, 23, 55, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


@pytest.mark.parametrize("job,sql", [
    (jobs.devices_down_timeline, jobs.DEVICES_DOWN_TIMELINE_SQL),
    (jobs.weekly_duration_drift, jobs.WEEKLY_DURATION_DRIFT_SQL),
    (jobs.firmware_error_rates, jobs.FIRMWARE_ERROR_RATES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql_with_devices_split_over_chunks(spark, job, sql):
    assert_matches_sql(job(spark, sf_dir("odd"), chunks=13), sql, sf_dir("odd"))


def test_drift_counts_equal_durations_together(spark):
    def readings(values):
        return spark.createDataFrame([("a", v) for v in values] + [("only here" + str(values[0]), 1.0), (None, 1.0)],
                                     "device_id string, event_duration double")
    old, new = readings([1.0, 1.0, 2.0, float("nan")]), readings([2.0, 1.0, 3.0, 3.0])
    row = drift.duration_drift(old, new, chunks=4).collect()
    assert [tuple(r) for r in row] == [("a", 3, 4, 1.0, 2.0, 0.5, False)]


def test_firmware_holds_until_the_next_one(spark):
    rows = [("a", at(i), at(i), "t", 0, i, fw, 1.0, status) for i, (fw, status) in enumerate(
        [(None, "ok"), ("1", "ok"), (None, "error"), (None, "ok"), ("2", None), (None, "error")])]
    decoded = spark.createDataFrame(rows, "device_id string, event_time timestamp, timestamp timestamp, topic string, "
                                          "partition int, offset long, fw string, event_duration double, status string")
    for chunks in (1, 6):
        found = drift.firmware_error_rates(decoded, chunks=chunks).collect()
        assert {r.firmware: (r.devices, r.readings, r.error_readings) for r in found} == {
            None: (1, 1, 0), "1": (1, 3, 1), "2": (1, 2, 1)}
