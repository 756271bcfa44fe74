"""Batch jobs over the clean-reading archive (``reading_archive``).

Each job takes a session and the folder holding the tables, and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra import session as sess
from telemetra.functions.codec import READING_SCHEMA
from telemetra.operators import daily as ops
from telemetra.operators.windows import window_stats
from telemetra.sources import archive, tables

_DAYS = """days AS (
  SELECT *, CAST(event_time AS DATE) AS date FROM reading_archive
  WHERE device_id IS NOT NULL AND event_time IS NOT NULL)"""

_DISTINCT_ROW = """CASE WHEN event_time IS NOT NULL AND event_duration IS NOT NULL
    AND temperature IS NOT NULL AND status IS NOT NULL AND device_id IS NOT NULL
    THEN (device_id, event_time, event_duration, temperature, status) END"""

_BUSY = f"""busy AS (
  SELECT device_id, date, avg(event_duration) AS avg_event_duration,
         stddev_samp(event_duration) AS stddev_event_duration, count(*) AS readings
  FROM days GROUP BY device_id, date
  HAVING count(DISTINCT {_DISTINCT_ROW}) > 200)"""


def _nan(x: str) -> str:
    # NaN test by text: some NaN bit patterns escape DuckDB's isnan().
    return f"(lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan'))"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    return tables.reading_archive(spark, folder)


MINUTE_WINDOW_STATS_BATCH_SQL = """
SELECT {'start': date_trunc('minute', event_time),
        'end': date_trunc('minute', event_time) + INTERVAL 1 minute} AS window,
       device_id, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events,
       strftime(date_trunc('minute', event_time), '%Y-%m-%d %H_%M') AS window_start
FROM reading_archive WHERE event_time IS NOT NULL
GROUP BY date_trunc('minute', event_time), device_id
"""


def minute_window_stats_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and one-minute window of archived readings, no watermark."""
    return window_stats(_readings(spark, folder), "1 minute")


DAILY_DISTINCT_READINGS_SQL = f"""
WITH {_DAYS}
SELECT device_id, date, count(*) AS rows, count(DISTINCT {_DISTINCT_ROW}) AS distinct_readings
FROM days GROUP BY device_id, date
"""


def daily_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day: rows and distinct readings, the percentile report's gate."""
    return ops.daily_distinct_readings(_readings(spark, folder))


BUSY_DEVICE_DAYS_SQL = f"""
WITH {_DAYS}, {_BUSY}
SELECT device_id, date, avg_event_duration, stddev_event_duration FROM busy
"""


def busy_device_days(spark: SparkSession, folder: str,
                     threshold: int = ops.DEFAULT_THRESHOLD) -> DataFrame:
    """Device-days above the distinct-reading threshold, with mean and deviation."""
    return ops.busy_device_days(_readings(spark, folder), threshold)


SIGMA_TRIMMED_READINGS_SQL = f"""
WITH {_DAYS}, {_BUSY}
SELECT d.device_id, d.event_time, d.event_duration, d.temperature, d.status, d.date,
       (d.event_duration - b.avg_event_duration) / b.stddev_event_duration AS z
FROM days d JOIN busy b USING (device_id, date)
WHERE d.event_duration > b.avg_event_duration - 3 * b.stddev_event_duration
  AND d.event_duration < b.avg_event_duration + 3 * b.stddev_event_duration
"""


def sigma_trimmed_readings(spark: SparkSession, folder: str,
                           threshold: int = ops.DEFAULT_THRESHOLD) -> DataFrame:
    """Readings of busy device-days strictly within three deviations of the mean."""
    return ops.sigma_trimmed_readings(_readings(spark, folder), threshold)


TRIMMED_OUTLIER_COUNTS_SQL = f"""
WITH {_DAYS}, {_BUSY}
SELECT device_id, date, b.readings,
       count(*) FILTER (WHERE d.event_duration > b.avg_event_duration - 3 * b.stddev_event_duration
                          AND d.event_duration < b.avg_event_duration + 3 * b.stddev_event_duration) AS kept,
       b.readings - kept AS removed,
       any_value(b.avg_event_duration - 3 * b.stddev_event_duration) AS lower,
       any_value(b.avg_event_duration + 3 * b.stddev_event_duration) AS upper
FROM days d JOIN busy b USING (device_id, date)
GROUP BY device_id, date, b.readings
"""


def trimmed_outlier_counts(spark: SparkSession, folder: str,
                           threshold: int = ops.DEFAULT_THRESHOLD) -> DataFrame:
    """Per busy device-day, how many readings the trim removes, and the band."""
    return ops.trimmed_outlier_counts(_readings(spark, folder), threshold)


def _exact_rank_sql(source: str, keys: str, value: str, probs: dict[str, float],
                    count_as: str | None = None) -> str:
    picks = ",\n       ".join(
        f"min({value}) FILTER (WHERE rn >= ceil({p} * n)) AS {name}" for name, p in probs.items())
    if count_as:
        picks = f"any_value(n) AS {count_as}, " + picks
    return f"""
SELECT {keys}, {picks}
FROM (SELECT {keys}, {value},
             row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
             count(*) OVER (PARTITION BY {keys}) AS n
      FROM {source}) ranked
GROUP BY {keys}
"""


DAILY_P95_UNTRIMMED_SQL = f"""
WITH {_DAYS}, kept AS (SELECT * FROM days WHERE NOT {_nan('event_duration')})
{_exact_rank_sql('kept', 'device_id, date', 'event_duration', {'event_duration_p95': 0.95},
                 count_as='readings')}
"""


def daily_p95_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day, approximate p95 of durations without gating or trimming."""
    return ops.daily_p95_untrimmed(_readings(spark, folder))


DAILY_DURATION_PERCENTILES_EXACT_SQL = f"""
WITH {_DAYS}, kept AS (SELECT * FROM days WHERE NOT {_nan('event_duration')})
{_exact_rank_sql('kept', 'device_id, date', 'event_duration',
                 {'p50': 0.5, 'p90': 0.9, 'p95': 0.95, 'p99': 0.99})}
"""


def daily_duration_percentiles_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day, exact p50, p90, p95 and p99 of durations."""
    return ops.daily_duration_percentiles_exact(_readings(spark, folder))


FLATLINE_DEVICE_DAYS_SQL = f"""
WITH {_DAYS}
SELECT device_id, date, min(temperature) AS temperature, count(*) AS readings
FROM days WHERE NOT {_nan('temperature')}
GROUP BY device_id, date
HAVING min(temperature) = max(temperature) AND count(*) >= 20
"""


def flatline_device_days(spark: SparkSession, folder: str, min_readings: int = 20) -> DataFrame:
    """Device-days whose temperature never changes (a stuck sensor)."""
    return ops.flatline_device_days(_readings(spark, folder), min_readings)


DAILY_TEMPERATURE_PROFILE_SQL = f"""
WITH {_DAYS}
SELECT device_id, date, count(*) AS readings,
       min(temperature) FILTER (WHERE NOT {_nan('temperature')}) AS min_temperature,
       max(temperature) FILTER (WHERE NOT {_nan('temperature')}) AS max_temperature,
       avg(temperature) FILTER (WHERE NOT {_nan('temperature')}) AS avg_temperature,
       avg(CASE WHEN lower(trim(status)) = 'warning' THEN 1.0 ELSE 0.0 END) AS warning_share
FROM days GROUP BY device_id, date
"""


def daily_temperature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day: count, temperature range and mean, warning share."""
    return ops.daily_temperature_profile(_readings(spark, folder))


DAILY_TRIMMED_P95_REPORT_SQL = f"""
WITH {_DAYS}, {_BUSY},
kept AS (
  SELECT d.device_id, d.date, d.event_duration FROM days d JOIN busy b USING (device_id, date)
  WHERE d.event_duration > b.avg_event_duration - 3 * b.stddev_event_duration
    AND d.event_duration < b.avg_event_duration + 3 * b.stddev_event_duration)
{_exact_rank_sql('kept', 'device_id, date', 'event_duration', {'event_duration_p95': 0.95})}
"""


def daily_trimmed_p95_report(spark: SparkSession, folder: str,
                             threshold: int = ops.DEFAULT_THRESHOLD,
                             report_path: str | None = None) -> DataFrame:
    """Write the daily trimmed p95 report as CSV and return it as read back.

    The archive is read with its declared schema, so ids stay text.
    """
    sess.configure(spark)
    readings = archive.read_with_schema(
        spark, tables.table_path(folder, "reading_archive"), READING_SCHEMA)
    report = ops.trimmed_p95(readings, threshold)
    path = report_path or sess.scratch_path(spark, "trimmed-p95-report")
    archive.write_report_csv(report, path)
    return archive.read_report_csv(spark, path)


ARCHIVE_PARTITION_ROUND_TRIP_SQL = """
SELECT device_id, event_time, event_duration, temperature, status FROM reading_archive
"""


def archive_partition_round_trip(spark: SparkSession, folder: str,
                                 path: str | None = None) -> DataFrame:
    """Write the archive partitioned by device id and read it back unchanged."""
    readings = _readings(spark, folder)
    target = path or sess.scratch_path(spark, "archive-round-trip")
    archive.write_partitioned(readings, target, ["device_id"])
    return archive.read_archive(spark, target)
