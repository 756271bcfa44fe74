"""Report jobs: the column check, publishing readings, and the percentile report
built from the topic or updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.functions.codec import READING_COLUMNS, READING_SCHEMA, decode_messages, encode_readings
from telemetra.operators import daily as ops
from telemetra.operators.cleaning import clean_readings
from telemetra.operators.clipping import iterative_sigma_clip_p95 as clip_p95
from telemetra.operators.payload_audit import declared_fields
from telemetra.plans.topic_jobs import DECODED_SQL
from telemetra.sources import archive, tables, topic

STATS_DATASET = "minute_stats"


class MissingColumnsError(ValueError):
    """A table lacks columns its declared schema requires."""


def required_columns(rules: DataFrame, dataset: str) -> list[str]:
    """Names of the required fields of ``dataset`` in the schema rules."""
    return [f.name for f in declared_fields(rules, dataset) if f.required]


def check_required_columns(table: DataFrame, required: list[str]) -> None:
    """Raise naming every required column missing from ``table`` (exact names)."""
    missing = [c for c in required if c not in table.columns]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def required_column_check(spark: SparkSession, folder: str, table_path: str | None = None,
                          preview_rows: int = 10) -> DataFrame:
    """Check the minute statistics table's columns, then preview ten of its rows.

    The schema is inferred from the stored files, partition folders included,
    so the check sees the table as written; it is printed before the check.
    """
    sess.configure(spark)
    table = spark.read.parquet(table_path or tables.table_path(folder, "minute_stats"))
    table.printSchema()
    check_required_columns(table, required_columns(tables.schema_rules(spark, folder), STATS_DATASET))
    return table.limit(preview_rows)


def publish_readings(spark: SparkSession, folder: str, bootstrap_servers: str | None = None,
                     topic_name: str = "device-readings", dump_path: str | None = None,
                     acks: str = "all", retries: int = 3, idempotence: bool = True) -> DataFrame:
    """Encode archived readings as keyed JSON records and publish them.

    With ``bootstrap_servers`` the records go to the Kafka topic; otherwise
    they are appended to a Parquet topic dump, which is read back.
    """
    sess.configure(spark)
    records = encode_readings(tables.reading_archive(spark, folder))
    if bootstrap_servers:
        topic.publish(records, bootstrap_servers, topic_name, acks, retries, idempotence)
        return records
    path = dump_path or sess.scratch_path(spark, "published-topic")
    topic.write_topic_dump(records, path, topic_name)
    return spark.read.parquet(path).select("key", "value")


def _trimmed_p95_ctes(source: str, prefix: str, threshold: int = ops.DEFAULT_THRESHOLD) -> str:
    """DuckDB CTEs ``<prefix>_report`` computing the trimmed p95 report over ``source``."""
    return f"""
{prefix}_days AS (
  SELECT *, CAST(event_time AS DATE) AS date FROM {source}
  WHERE device_id IS NOT NULL AND event_time IS NOT NULL),
{prefix}_busy AS (
  SELECT device_id, date, avg(event_duration) AS m, stddev_samp(event_duration) AS s
  FROM {prefix}_days GROUP BY device_id, date
  HAVING count(DISTINCT CASE WHEN event_duration IS NOT NULL AND temperature IS NOT NULL
                             AND status IS NOT NULL
                        THEN (device_id, event_time, event_duration, temperature, status) END)
         > {threshold}),
{prefix}_kept AS (
  SELECT d.device_id, d.date, d.event_duration,
         row_number() OVER (PARTITION BY d.device_id, d.date ORDER BY d.event_duration) AS rn,
         count(*) OVER (PARTITION BY d.device_id, d.date) AS n
  FROM {prefix}_days d JOIN {prefix}_busy b USING (device_id, date)
  WHERE d.event_duration > b.m - 3 * b.s AND d.event_duration < b.m + 3 * b.s),
{prefix}_report AS (
  SELECT device_id, date, min(event_duration) FILTER (WHERE rn >= ceil(0.95 * n)) AS event_duration_p95
  FROM {prefix}_kept GROUP BY device_id, date)"""


TOPIC_TO_TRIMMED_P95_SQL = f"""
WITH {DECODED_SQL}, {_trimmed_p95_ctes('clean', 't')}
SELECT * FROM t_report
"""


def topic_to_trimmed_p95(spark: SparkSession, folder: str,
                         threshold: int = ops.DEFAULT_THRESHOLD,
                         archive_path: str | None = None,
                         report_path: str | None = None) -> DataFrame:
    """Decode and clean the topic, archive it, then write the trimmed p95 report.

    The clean archive is written partitioned by device id and read back with
    its declared schema; the report replaces any previous one.
    """
    sess.configure(spark)
    root = sess.scratch_path(spark, "topic-report")
    archived = archive_path or f"{root}/archive"
    report_at = report_path or f"{root}/report"
    clean = clean_readings(decode_messages(tables.device_messages(spark, folder)))
    archive.write_partitioned(clean, archived, ["device_id"])
    report = ops.trimmed_p95(archive.read_archive(spark, archived), threshold)
    archive.write_report_csv(report, report_at)
    return archive.read_report_csv(spark, report_at)


UPSERT_DAILY_PERCENTILE_REPORT_SQL = f"""
WITH {DECODED_SQL},
arch AS (SELECT device_id, event_time, event_duration, temperature, status FROM reading_archive),
newr AS (SELECT device_id, event_time, event_duration, temperature, status FROM clean),
affected AS (SELECT DISTINCT CAST(event_time AS DATE) AS date FROM newr WHERE event_time IS NOT NULL),
both_sources AS (SELECT * FROM arch UNION ALL SELECT * FROM newr),
scoped AS (SELECT * FROM both_sources
           WHERE CAST(event_time AS DATE) IN (SELECT date FROM affected)),
{_trimmed_p95_ctes('arch', 'old')},
{_trimmed_p95_ctes('scoped', 'upd')}
SELECT * FROM old_report WHERE date NOT IN (SELECT date FROM affected)
UNION ALL
SELECT * FROM upd_report
"""


def update_report(spark: SparkSession, report_path: str, archived: DataFrame,
                  new_readings: DataFrame, threshold: int = ops.DEFAULT_THRESHOLD) -> None:
    """Recompute the report, stored by date, for the dates present in ``new_readings`` only.

    The device-days of those dates are recomputed from the archive and the new
    readings together and replace the dates' folders; others aren't touched. A date
    that is left without busy devices is emptied. When ``archived`` carries a
    ``date`` partition column (see
    :func:`telemetra.sources.archive.write_archive_by_day`), the join on the
    affected dates prunes the archive's other days at run time (dynamic
    partition pruning), so only those days are read.
    """
    sess.ensure_checkpoint_dir(spark)
    new_readings = sess.stored_once(new_readings.select(*READING_COLUMNS), "new-readings")
    affected = (new_readings.where(F.col("event_time").isNotNull())
                .select(F.to_date("event_time").alias("date")).distinct())
    if "date" not in archived.columns:
        archived = archived.withColumn("date", F.to_date("event_time"))
    fresh = new_readings.withColumn("date", F.to_date("event_time"))
    scoped = (archived.select(*READING_COLUMNS, "date").join(affected, "date", "left_semi")
              .unionByName(fresh.select(*READING_COLUMNS, "date").where(F.col("date").isNotNull()))
              .select(*READING_COLUMNS))
    recomputed = ops.trimmed_p95(scoped, threshold).checkpoint()
    archive.write_report_csv(archive.with_emptied(recomputed, affected), report_path, ["date"])


def upsert_daily_percentile_report(spark: SparkSession, folder: str,
                                   threshold: int = ops.DEFAULT_THRESHOLD,
                                   report_path: str | None = None) -> DataFrame:
    """Build the report from the archive, then update it with the topic's readings."""
    sess.configure(spark)
    report_at = report_path or sess.scratch_path(spark, "percentile-report")
    archived = archive.read_with_schema(
        spark, tables.table_path(folder, "reading_archive"), READING_SCHEMA)
    archive.write_report_csv(ops.trimmed_p95(archived, threshold), report_at, ["date"])
    new_readings = clean_readings(decode_messages(tables.device_messages(spark, folder)))
    update_report(spark, report_at, archived, new_readings.select(*READING_COLUMNS), threshold)
    return archive.read_report_csv(spark, report_at)


def iterative_sigma_clip_p95(spark: SparkSession, folder: str,
                             threshold: int = ops.DEFAULT_THRESHOLD) -> DataFrame:
    """Per busy device-day of the archive: repeat the trim until stable, then exact p95."""
    sess.configure(spark)
    return clip_p95(tables.reading_archive(spark, folder), threshold)
