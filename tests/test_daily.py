"""Gate, trim and percentile rules, and iterative clipping, on hand-built device-days."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetra.operators import daily
from telemetra.operators.clipping import iterative_sigma_clip_p95
from telemetra.sources import tables

T0 = 1704067200


def one_day(spark, durations, repeat=1):
    rows = []
    for i, d in enumerate(durations):
        rows += [("dev", float(T0 + i), float(d), 20.0, "ok")] * repeat
    df = spark.createDataFrame(rows, "device_id string, t double, event_duration double, "
                                     "temperature double, status string")
    return df.select("device_id", F.timestamp_seconds("t").alias("event_time"),
                     "event_duration", "temperature", "status")


def p95(spark, durations, gate=5, repeat=1):
    rows = daily.trimmed_p95(one_day(spark, durations, repeat), threshold=gate).collect()
    return [r.event_duration_p95 for r in rows]


@pytest.mark.parametrize("durations,expected", [
    (list(range(1, 21)), [19.0]),              # an observed value, not 19.05
    (list(range(1, 21)) + [1000], [19.0]),     # the outlier is trimmed
    (list(range(1, 10)) + [1000], [1000.0]),   # ten rows cannot hold an outlier
    ([5] * 10, []),                            # zero deviation empties the strict band
    (list(range(1, 6)), []),                   # the gate is strict
    (list(range(1, 10)) + [float("nan")], []),  # NaN spoils the mean
])
def test_gate_trim_percentile(spark, durations, expected):
    assert p95(spark, durations) == expected


def test_repeated_rows_do_not_pass_the_gate(spark):
    assert p95(spark, list(range(1, 6)), repeat=2) == []


def test_distinct_count_skips_rows_with_nulls(spark):
    df = one_day(spark, [1, 2, 3]).unionByName(
        one_day(spark, [4]).withColumn("status", F.lit(None).cast("string")))
    row = daily.daily_distinct_readings(df).first()
    assert (row.rows, row.distinct_readings) == (4, 3)


def test_outlier_counts_report_band(spark):
    row = daily.trimmed_outlier_counts(one_day(spark, list(range(1, 21)) + [1000]), 5).first()
    assert (row.readings, row.kept, row.removed) == (21, 20, 1)
    assert row.lower < 1 and row.upper < 1000


def brute_clip(values, sigmas=3.0):
    x = pd.Series(values, dtype=float)
    passes = 0
    while True:
        passes += 1
        m, s = x.mean(skipna=False), x.std(ddof=1, skipna=False)
        if len(x) < 2 or not s > 0 or math.isnan(s):
            return None
        kept = x[(x > m - sigmas * s) & (x < m + sigmas * s)]
        if len(kept) == 0:
            return None
        if len(kept) == len(x):
            ordered = sorted(kept)
            return passes, len(kept), ordered[math.ceil(0.95 * len(kept)) - 1]
        x = kept


def test_iterative_clip_matches_brute_force_on_hand_made_days(spark):
    heavy = list(range(1, 31)) + [200, 400, 1000]
    got = iterative_sigma_clip_p95(one_day(spark, heavy), threshold=5).first()
    assert (got.passes, got.kept, got.p95) == brute_clip(heavy)


def test_iterative_clip_matches_brute_force_on_archive(spark):
    from tests.conftest import sf_dir
    readings = tables.reading_archive(spark, sf_dir("sf0.01"))
    got = {(r.device_id, r.date): (r.passes, r.kept, r.p95)
           for r in iterative_sigma_clip_p95(readings, threshold=200).collect()}
    pdf = daily.device_days(readings).toPandas()
    counts = pdf.drop_duplicates(["device_id", "event_time", "event_duration", "temperature", "status"]) \
        .dropna().groupby(["device_id", "date"]).size()
    want = {}
    for key, n in counts.items():
        if n > 200:
            res = brute_clip(pdf[(pdf.device_id == key[0]) & (pdf.date == key[1])].event_duration.tolist())
            if res:
                want[key] = res
    assert want and got == want


def test_busy_day_is_spread_over_join_keys(spark):
    readings = one_day(spark, [1.0, 2.0, 3.0, 4.0] * 50 + [900.0])
    trimmed = daily.sigma_trimmed_readings(readings, threshold=5)
    assert trimmed.count() == 200
    plan = trimmed._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in next(line for line in plan.splitlines() if "Join Inner" in line)


def test_report_keeps_device_ids_as_they_are(spark, scratch):
    from telemetra.sources.archive import REPORT_SCHEMA, read_report_csv, write_report_csv
    day = pd.Timestamp("2024-03-04").date()
    ids = {" device_id_5 ", "device_id_5", "\tdevice"}
    values = {"date": day, "event_duration_p95": 1.0}
    rows = [tuple({"device_id": i, **values}[f] for f in REPORT_SCHEMA.fieldNames()) for i in ids]
    write_report_csv(spark.createDataFrame(rows, REPORT_SCHEMA), f"{scratch}/report")
    assert {r.device_id for r in read_report_csv(spark, f"{scratch}/report").collect()} == ids
