"""Jobs that look for failing machines: outages across the fleet, bad firmware, drifting durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.functions.codec import decode_messages, payload_text_field
from telemetra.operators import drift, episodes
from telemetra.operators.cleaning import clean_readings
from telemetra.plans.topic_jobs import DECODED_SQL
from telemetra.plans.upkeep_jobs import DEVICE_ERROR_EPISODES_SQL, device_error_episodes
from telemetra.sources import tables

DEVICES_DOWN_TIMELINE_SQL = f"""
WITH episodes AS ({DEVICE_ERROR_EPISODES_SQL}),
lasting AS (SELECT * FROM episodes WHERE recovered_at IS NULL OR recovered_at > started_at),
changes AS (
  SELECT moment, sum(change) AS change
  FROM (SELECT started_at AS moment, 1 AS change FROM lasting
        UNION ALL SELECT recovered_at, -1 FROM lasting WHERE recovered_at IS NOT NULL)
  GROUP BY moment HAVING sum(change) <> 0)
SELECT moment AS from_time, lead(moment) OVER (ORDER BY moment) AS to_time,
       CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS devices_down
FROM changes
"""


def devices_down_timeline(spark: SparkSession, folder: str, chunks: int | None = None) -> DataFrame:
    """How many devices were in error at once, and from when to when: one broken device or the whole fleet."""
    return episodes.devices_down(device_error_episodes(spark, folder, chunks=chunks), chunks=chunks)


WEEKLY_DURATION_DRIFT_SQL = f"""
WITH {DECODED_SQL},
counted AS (
  SELECT device_id, event_duration AS x, sum(b) AS b, sum(a) AS a
  FROM (SELECT device_id, event_duration, 1 AS b, 0 AS a FROM reading_archive
        UNION ALL SELECT device_id, event_duration, 0, 1 FROM clean)
  WHERE device_id IS NOT NULL AND CAST(event_duration AS VARCHAR) <> 'nan' GROUP BY ALL),
placed AS (
  SELECT *, sum(b) OVER upto AS cb, sum(a) OVER upto AS ca,
         sum(b) OVER (PARTITION BY device_id) AS n, sum(a) OVER (PARTITION BY device_id) AS m
  FROM counted WINDOW upto AS (PARTITION BY device_id ORDER BY x))
SELECT device_id, CAST(n AS BIGINT) AS readings_before, CAST(m AS BIGINT) AS readings_after,
       min(x) FILTER (WHERE cb >= ceil(n / 2)) AS median_before, min(x) FILTER (WHERE ca >= ceil(m / 2)) AS median_after,
       max(abs(cb / n - ca / m)) AS distance, max(abs(cb / n - ca / m)) > 1.36 * sqrt((n + m) / (n * m)) AS drifted
FROM placed WHERE n > 0 AND m > 0 GROUP BY device_id, n, m
"""


def weekly_duration_drift(spark: SparkSession, folder: str, chunks: int | None = None) -> DataFrame:
    """Devices whose durations are distributed differently in the topic than in the archive before it."""
    sess.configure(spark)
    after = clean_readings(decode_messages(tables.device_messages(spark, folder)))
    return drift.duration_drift(tables.reading_archive(spark, folder), after, chunks=chunks)


FIRMWARE_ERROR_RATES_SQL = f"""
WITH {DECODED_SQL},
named AS (
  SELECT *, CASE WHEN is_obj THEN CASE WHEN json_type(v, '$.fw') = 'VARCHAR' THEN json_extract_string(v, '$.fw') END END AS fw
  FROM decoded WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
carried AS (
  SELECT *, last_value(fw IGNORE NULLS) OVER (
    PARTITION BY device_id ORDER BY event_time, "timestamp", topic, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS firmware
  FROM named)
SELECT firmware, count(DISTINCT device_id) AS devices, count(*) AS readings,
       count(*) FILTER (WHERE status = 'error') AS error_readings,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_share,
       avg(event_duration) FILTER (WHERE NOT isnan(event_duration)) AS avg_event_duration
FROM carried GROUP BY firmware
"""


def firmware_error_rates(spark: SparkSession, folder: str, chunks: int | None = None) -> DataFrame:
    """Per firmware version, its devices, error share and mean duration, to catch a bad release."""
    sess.configure(spark)
    messages = tables.device_messages(spark, folder).withColumn("fw", payload_text_field(F.col("value"), "fw"))
    decoded = decode_messages(messages, keep=("timestamp", "topic", "partition", "offset", "fw"))
    return drift.firmware_error_rates(decoded, chunks=chunks)
