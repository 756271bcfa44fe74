"""Batch jobs over a dump of the device topic (``device_messages``).

Records are decoded and cleaned exactly as the streaming archive does (see
:mod:`telemetra.functions.codec` and :mod:`telemetra.operators.cleaning`).
The ``*_SQL`` constants state the results in DuckDB SQL over views named
after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.functions.codec import decode_messages, is_json_object
from telemetra.operators import activity, dedupe, fleet, lateness, payload_audit, topic_audit
from telemetra.operators.cleaning import clean_readings, rejection_reason
from telemetra.operators.windows import sliding_window_stats as sliding_stats
from telemetra.sources import archive, keyed_table, tables

POSITION = ("topic", "partition", "offset", "timestamp")

# Decoding and cleaning in DuckDB: the shared start of every SQL below.
DECODED_SQL = """
raw AS (
  SELECT *, CAST(key AS VARCHAR) AS device_id,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM device_messages),
obj AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
  FROM raw),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN CASE WHEN json_type(v, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(v, '$.timestamp') AS DOUBLE) END END AS ts_num,
    CASE WHEN is_obj THEN CASE WHEN json_type(v, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(v, '$.temperature') AS DOUBLE) END END AS temperature,
    CASE WHEN is_obj THEN CASE WHEN json_type(v, '$.event_duration') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(v, '$.event_duration') AS DOUBLE) END END AS event_duration,
    CASE WHEN is_obj THEN CASE WHEN json_type(v, '$.status') = 'VARCHAR'
         THEN json_extract_string(v, '$.status') END END AS status
  FROM obj),
decoded AS (
  SELECT *, CASE WHEN abs(ts_num) < 9223372036854.775
                 THEN make_timestamp(CAST(round(ts_num * 1000000) AS BIGINT)) END AS event_time
  FROM typed),
clean AS (
  SELECT * FROM decoded
  WHERE temperature IS NOT NULL AND event_duration IS NOT NULL AND status IS NOT NULL
    AND status <> 'error')"""


def _nan(x: str) -> str:
    # NaN test by text: some NaN bit patterns escape DuckDB's isnan().
    return f"(lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan'))"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    sess.configure(spark)
    return tables.device_messages(spark, folder)


def _decoded(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_messages(_messages(spark, folder), keep)


def _clean(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return clean_readings(_decoded(spark, folder, keep))


DECODE_DEVICE_MESSAGES_SQL = f"""
WITH {DECODED_SQL}
SELECT device_id, event_time, event_duration, temperature, status FROM decoded
"""


def decode_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded into the five reading columns, unfiltered."""
    return _decoded(spark, folder)


QUARANTINE_REJECTED_MESSAGES_SQL = f"""
WITH {DECODED_SQL}
SELECT "partition", "offset", v AS value,
       CASE WHEN NOT is_obj THEN 'unparseable'
            WHEN temperature IS NULL THEN 'missing_temperature'
            WHEN event_duration IS NULL THEN 'missing_duration'
            WHEN status IS NULL THEN 'missing_status'
            ELSE 'error_status' END AS reason
FROM decoded
WHERE NOT (temperature IS NOT NULL AND event_duration IS NOT NULL AND status IS NOT NULL
           AND status <> 'error')
"""


def quarantine_rejected_messages(spark: SparkSession, folder: str,
                                 path: str | None = None) -> DataFrame:
    """Records that cleaning drops, with the first reason, written as their own table."""
    decoded = _decoded(spark, folder, keep=("partition", "offset", "value"))
    rejected = (decoded.withColumn("reason", rejection_reason(F.col("value")))
                .where(F.col("reason").isNotNull())
                .select("partition", "offset",
                        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
                        "reason"))
    target = path or sess.scratch_path(spark, "quarantine")
    rejected.write.mode("append").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "value", "reason")


DROP_REDELIVERED_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", "timestamp", timestampType
FROM device_messages
"""


def drop_redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic position; retries at other offsets are kept."""
    return dedupe.drop_redelivered_records(_messages(spark, folder))


DEDUPE_CLEAN_READINGS_SQL = f"""
WITH {DECODED_SQL}
SELECT device_id, event_time, event_duration, temperature, status, count(*) AS copies
FROM clean GROUP BY device_id, event_time, event_duration, temperature, status
"""


def dedupe_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct clean readings, each with the number of rows it stands for."""
    return dedupe.dedupe_readings(_clean(spark, folder))


def _declared(spark: SparkSession, folder: str) -> list[payload_audit.DeclaredField]:
    rules = tables.schema_rules(spark, folder)
    return payload_audit.declared_fields(rules, payload_audit.EVENT_DATASET)


def _field_check_sql(name: str, kind: str) -> str:
    numbers = "('DOUBLE', 'BIGINT', 'UBIGINT')"
    right = f"json_type(v, '$.{name}') IN {numbers}" if kind == "double" else \
        f"json_type(v, '$.{name}') = 'VARCHAR'"
    allowed = f"""(SELECT allowed_values FROM schema_rules
                WHERE dataset = 'device_event' AND field_name = '{name}')"""
    return f"""
SELECT '{name}' AS field_name, count(*) AS checked,
       count(*) FILTER (WHERE json_type(v, '$.{name}') IS NULL) AS absent,
       count(*) FILTER (WHERE json_type(v, '$.{name}') = 'NULL') AS null_value,
       count(*) FILTER (WHERE json_type(v, '$.{name}') <> 'NULL' AND NOT ({right})) AS wrong_type,
       count(*) FILTER (WHERE json_type(v, '$.{name}') = 'VARCHAR' AND {allowed} IS NOT NULL
                          AND NOT list_contains({allowed}, json_extract_string(v, '$.{name}')))
         AS not_allowed
FROM objects"""


PAYLOAD_CONFORMANCE_SQL = f"""
WITH {DECODED_SQL}, objects AS (SELECT v FROM obj WHERE is_obj)
{' UNION ALL '.join(_field_check_sql(n, k) for n, k in
                    [('timestamp', 'double'), ('temperature', 'double'),
                     ('event_duration', 'double'), ('status', 'string')])}
"""


def payload_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared payload field: absent, JSON null, wrong type, value not allowed."""
    fields = [f for f in _declared(spark, folder) if f.name != "device_id"]
    return payload_audit.payload_conformance(_messages(spark, folder), fields)


UNEXPECTED_PAYLOAD_FIELDS_SQL = f"""
WITH {DECODED_SQL},
objects AS (SELECT row_number() OVER () AS rid, key, v FROM obj WHERE is_obj),
names AS (SELECT DISTINCT rid, key, unnest(json_keys(v)) AS field_name FROM objects)
SELECT field_name, count(*) AS records, count(DISTINCT key) AS devices
FROM names
WHERE field_name NOT IN (SELECT field_name FROM schema_rules WHERE dataset = 'device_event')
GROUP BY field_name
"""


def unexpected_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Undeclared payload field names, with records and devices holding them."""
    declared = [f.name for f in _declared(spark, folder)]
    return payload_audit.unexpected_payload_fields(_messages(spark, folder), declared)


STATUS_VALUE_CENSUS_SQL = f"""
WITH {DECODED_SQL}
SELECT status, count(*) AS records,
       CASE WHEN status IS NULL THEN NULL
            ELSE list_contains((SELECT allowed_values FROM schema_rules
                                WHERE dataset = 'device_event' AND field_name = 'status'), status)
       END AS allowed
FROM decoded GROUP BY status
"""


def status_value_census(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw status value sent, counted, flagged when outside the declared set."""
    status = next(f for f in _declared(spark, folder) if f.name == "status")
    return payload_audit.status_value_census(_decoded(spark, folder), status.allowed or ())


IMPLAUSIBLE_EVENT_TIMES_SQL = f"""
WITH {DECODED_SQL}
SELECT "partition", "offset", device_id, event_time,
       (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS skew_seconds
FROM decoded
WHERE is_obj AND (event_time IS NULL
                  OR epoch_us(event_time) - epoch_us("timestamp") > 86400000000
                  OR epoch_us("timestamp") - epoch_us(event_time) > 30 * 86400000000)
"""


def implausible_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Object payloads whose event time is missing, over a day ahead or 30 days behind."""
    messages = _messages(spark, folder).withColumn("_object", is_json_object(F.col("value")))
    decoded = decode_messages(messages, keep=("partition", "offset", "timestamp", "_object"))
    return payload_audit.implausible_event_times(decoded)


KEY_VARIANTS_SQL = """
WITH keys AS (
  SELECT CAST(key AS VARCHAR) AS key, count(*) AS records FROM device_messages
  WHERE key IS NOT NULL GROUP BY 1),
normal AS (
  SELECT *, lower(regexp_replace(key, '^\\s+|\\s+$', '', 'g')) AS normal_key FROM keys)
SELECT key, normal_key, records FROM normal
WHERE normal_key IN (SELECT normal_key FROM normal GROUP BY normal_key HAVING count(*) > 1)
"""


def key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Device keys that differ from another only by case or surrounding spaces."""
    return payload_audit.key_variants(_messages(spark, folder))


OVERSIZED_PAYLOADS_SQL = """
SELECT CAST(key AS VARCHAR) AS key, count(*) AS records,
       max(octet_length(value)) AS max_bytes, sum(octet_length(value))::BIGINT AS total_bytes
FROM device_messages WHERE value IS NOT NULL AND octet_length(value) > 1024
GROUP BY 1
"""


def oversized_payloads(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Per key, the records whose payload is longer than ``limit`` bytes."""
    return payload_audit.oversized_payloads(_messages(spark, folder), limit)


def approx_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, an estimate of distinct reporting devices and the exact readings."""
    return fleet.approx_daily_active_devices(_clean(spark, folder))


APPROX_FLEET_DURATION_QUANTILES_SQL = f"""
WITH {DECODED_SQL},
kept AS (SELECT CAST(event_time AS DATE) AS date, event_duration FROM clean
         WHERE event_time IS NOT NULL AND NOT {_nan('event_duration')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY event_duration) AS rn,
                  count(*) OVER (PARTITION BY date) AS n FROM kept)
SELECT date, any_value(n) AS readings,
       min(event_duration) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(event_duration) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95,
       min(event_duration) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM ranked GROUP BY date
"""


def approx_fleet_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, approximate fleet-wide p50, p95 and p99 of clean durations."""
    return fleet.approx_fleet_duration_quantiles(_clean(spark, folder))


TOP_DEVICES_DAILY_SQL = f"""
WITH {DECODED_SQL},
counts AS (SELECT CAST(event_time AS DATE) AS date, device_id, count(*) AS readings
           FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY readings DESC, device_id) AS INTEGER) AS rank,
                  sum(readings) OVER (PARTITION BY date) AS total FROM counts)
SELECT date, rank, device_id, readings, readings / total AS share FROM ranked WHERE rank <= 10
"""


def top_devices_daily(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the ten devices with most clean readings and their share."""
    return fleet.top_devices_daily(_clean(spark, folder), k)


FLEET_DAILY_SUMMARY_SQL = f"""
WITH {DECODED_SQL},
d AS (SELECT *, CAST(event_time AS DATE) AS date,
             (temperature IS NOT NULL AND event_duration IS NOT NULL AND status IS NOT NULL
              AND status <> 'error') AS ok
      FROM decoded WHERE event_time IS NOT NULL)
SELECT date, count(*) AS records, count(*) FILTER (WHERE ok) AS clean,
       1 - (count(*) FILTER (WHERE ok)) / count(*) AS rejected_share,
       count(DISTINCT device_id) FILTER (WHERE ok) AS devices,
       avg(temperature) FILTER (WHERE ok) AS avg_temperature
FROM d GROUP BY date
"""


def fleet_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per day: records, clean readings, rejected share, devices, temperature."""
    return fleet.fleet_daily_summary(_decoded(spark, folder))


TOPIC_OFFSET_COVERAGE_SQL = """
WITH spans AS (
  SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
         min("offset") AS min_offset, max("offset") AS max_offset
  FROM device_messages GROUP BY 1, 2),
keys AS (SELECT topic, "partition", max(n) AS top FROM
           (SELECT topic, "partition", key, count(*) AS n FROM device_messages GROUP BY 1, 2, 3)
         GROUP BY 1, 2)
SELECT topic, "partition", records, distinct_offsets, min_offset, max_offset,
       max_offset - min_offset + 1 - distinct_offsets AS missing,
       records - distinct_offsets AS repeated, top / records AS top_key_share
FROM spans JOIN keys USING (topic, "partition")
"""


def topic_offset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: the offsets a dump holds, gaps, repeats and key skew."""
    return topic_audit.topic_offset_coverage(_messages(spark, folder))


REPLAY_FROM_OFFSETS_SQL = f"""
WITH {DECODED_SQL}
SELECT device_id, event_time, event_duration, temperature, status FROM clean
"""


def replay_from_offsets(spark: SparkSession, folder: str,
                        start: str | dict[int, int] = topic_audit.EARLIEST,
                        path: str | None = None) -> DataFrame:
    """Rebuild the clean archive from chosen starting offsets (here: earliest).

    The rebuilt readings are appended to an archive partitioned by device id
    and returned as read back.
    """
    messages = topic_audit.from_offsets(_messages(spark, folder), start)
    clean = clean_readings(decode_messages(messages))
    target = path or sess.scratch_path(spark, "replayed-archive")
    archive.write_partitioned(clean, target, ["device_id"])
    return archive.read_archive(spark, target)


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {DECODED_SQL},
d AS (SELECT device_id, CAST(event_time AS DATE) AS date,
             (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS delay
      FROM clean WHERE event_time IS NOT NULL)
SELECT device_id, date, count(*) AS readings,
       count(*) FILTER (WHERE delay > 60) AS late_1m, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay < 0) AS ahead, max(delay) AS max_delay, min(delay) AS min_delay
FROM d GROUP BY device_id, date
"""


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day, how long readings took to reach the broker."""
    return activity.arrival_delay_profile(_clean(spark, folder, keep=("timestamp",)))


SLIDING_WINDOW_STATS_SQL = f"""
WITH {DECODED_SQL},
w AS (SELECT device_id, temperature, event_duration,
             date_trunc('minute', event_time) - to_minutes(k) AS window_start
      FROM clean, range(0, 5) r(k) WHERE event_time IS NOT NULL)
SELECT device_id, window_start, window_start + INTERVAL 5 minute AS window_end,
       avg(temperature) AS avg_temperature, avg(event_duration) AS avg_event_duration,
       count(*) AS num_events
FROM w GROUP BY device_id, window_start
"""


def sliding_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, five-minute windows sliding every minute over clean readings."""
    return sliding_stats(_clean(spark, folder), "5 minutes", "1 minute")


DEVICE_ACTIVITY_SESSIONS_SQL = f"""
WITH {DECODED_SQL},
t AS (SELECT device_id, event_time,
             CASE WHEN lag(event_time) OVER w IS NULL
                    OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000
                  THEN 1 ELSE 0 END AS starts
      FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL
      WINDOW w AS (PARTITION BY device_id ORDER BY event_time)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY event_time, starts DESC
                                  ROWS UNBOUNDED PRECEDING) AS session FROM t)
SELECT device_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS num_events
FROM s GROUP BY device_id, session
"""


def device_activity_sessions(spark: SparkSession, folder: str,
                             gap_seconds: float = 300.0) -> DataFrame:
    """Each device's readings split into sessions at silences over five minutes."""
    return activity.activity_sessions(_clean(spark, folder), gap_seconds)


REPORTING_GAPS_SQL = f"""
WITH {DECODED_SQL},
t AS (SELECT DISTINCT device_id, event_time FROM clean
      WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""


def reporting_gaps(spark: SparkSession, folder: str, limit_seconds: float = 600.0) -> DataFrame:
    """Every silence longer than ten minutes between a device's clean readings."""
    return activity.reporting_gaps(_clean(spark, folder), limit_seconds)


SILENT_DEVICES_SQL = f"""
WITH {DECODED_SQL},
last AS (SELECT device_id, max(event_time) AS last_seen FROM clean
         WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY device_id)
SELECT device_id, last_seen,
       (epoch_us((SELECT max(last_seen) FROM last)) - epoch_us(last_seen)) / 1e6 AS silent_seconds
FROM last
WHERE epoch_us((SELECT max(last_seen) FROM last)) - epoch_us(last_seen) > 3600000000
"""


def silent_devices(spark: SparkSession, folder: str, silence_seconds: float = 3600.0) -> DataFrame:
    """Devices whose last clean reading is over an hour older than the newest."""
    return activity.silent_devices(_clean(spark, folder), silence_seconds)


LATEST_DEVICE_STATE_SQL = f"""
WITH {DECODED_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY device_id
                 ORDER BY event_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
             count(*) OVER (PARTITION BY device_id) AS readings
      FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL)
SELECT device_id, event_time, event_duration, temperature, status, readings FROM r WHERE rn = 1
"""


def latest_device_state(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The most recent clean reading of each device, kept in a current-state table."""
    clean = _clean(spark, folder, keep=("timestamp", "partition", "offset"))
    target = path or sess.scratch_path(spark, "device-state")
    keyed_table.append_changes(activity.latest_state_changes(clean), target, batch_id=0)
    return activity.merge_latest_states(keyed_table.read_changes(spark, target))


ROLLING_DURATION_MEAN_SQL = f"""
WITH {DECODED_SQL}
SELECT "partition", "offset", device_id, event_time, event_duration,
       avg(event_duration) OVER (PARTITION BY device_id
         ORDER BY event_time, "timestamp", "partition", "offset"
         ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_mean
FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL
"""


def rolling_duration_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean reading, the mean duration over it and the device's nine before."""
    clean = _clean(spark, folder, keep=("timestamp", "partition", "offset"))
    return activity.rolling_duration_mean(clean)


DAILY_STATUS_MIX_SQL = f"""
WITH {DECODED_SQL},
d AS (SELECT device_id, CAST(event_time AS DATE) AS date, lower(trim(status)) AS s
      FROM decoded WHERE event_time IS NOT NULL)
SELECT device_id, date,
       count(*) FILTER (WHERE s = 'ok') AS ok, count(*) FILTER (WHERE s = 'warning') AS warning,
       count(*) FILTER (WHERE s = 'error') AS error,
       count(*) FILTER (WHERE s IS NOT NULL AND s NOT IN ('ok', 'warning', 'error')) AS other,
       count(*) FILTER (WHERE s IS NULL) AS missing, count(*) AS total
FROM d GROUP BY device_id, date
"""


def daily_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day, decoded readings by normalised status, errors included."""
    return activity.daily_status_mix(_decoded(spark, folder))


MINUTE_COVERAGE_DAILY_SQL = f"""
WITH {DECODED_SQL}
SELECT device_id, CAST(event_time AS DATE) AS date,
       count(DISTINCT date_trunc('minute', event_time)) AS active_minutes,
       count(DISTINCT date_trunc('minute', event_time)) / 1440.0 AS coverage
FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""


def minute_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per device-day, the distinct minutes with at least one clean reading."""
    return activity.minute_coverage_daily(_clean(spark, folder))


LATE_READING_AUDIT_SQL = f"""
WITH {DECODED_SQL},
w AS (SELECT *, max(epoch_us(event_time)) OVER (
                  ORDER BY "timestamp", "partition", "offset", topic
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM clean WHERE event_time IS NOT NULL)
SELECT "partition", "offset", device_id, event_time, "timestamp" AS broker_time,
       (max_before - 60000000 - epoch_us(event_time)) / 1e6 AS behind_seconds
FROM w WHERE max_before IS NOT NULL AND epoch_us(event_time) < max_before - 60000000
"""


def late_reading_audit(spark: SparkSession, folder: str, delay_seconds: float = 60.0) -> DataFrame:
    """Clean readings behind a one-minute watermark taken in broker arrival order."""
    return lateness.late_reading_audit(_clean(spark, folder, keep=POSITION), delay_seconds)


def streaming_late_drop(spark: SparkSession, folder: str, trigger_seconds: float = 60.0,
                        delay_seconds: float = 60.0) -> DataFrame:
    """Clean readings the minute-statistics stream would drop as too late.

    Records are taken as read by one-minute triggers in broker-time order.
    """
    return lateness.streaming_late_drop(_clean(spark, folder, keep=POSITION),
                                        trigger_seconds, delay_seconds)


DEVICE_CLOCK_SKEW_SQL = f"""
WITH {DECODED_SQL},
s AS (SELECT device_id, (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS skew
      FROM clean WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY skew) AS rn,
             count(*) OVER (PARTITION BY device_id) AS n FROM s)
SELECT device_id, any_value(n) AS readings,
       min(skew) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_skew,
       count(*) FILTER (WHERE skew < 0) / any_value(n) AS ahead_share,
       count(*) FILTER (WHERE skew < -86400) AS far_ahead
FROM r GROUP BY device_id
"""


def device_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: median broker-minus-event delay, share ahead, and far-ahead readings."""
    return activity.device_clock_skew(_clean(spark, folder, keep=("timestamp",)))
