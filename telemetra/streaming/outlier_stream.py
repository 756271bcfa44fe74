"""Alerts for readings far from what the archive knows of their device.

The baseline is one row per device, computed once from the archive and stored;
each micro-batch joins its readings to it and appends the alerts. The query keeps
no state: the file sink's log and the checkpoint together write every alert once,
whatever the batches and however often the query restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from telemetra import session as sess
from telemetra.functions.codec import decode_messages
from telemetra.operators.cleaning import clean_readings
from telemetra.operators.daily import DEFAULT_SIGMAS, with_day_statistics
from telemetra.plans.topic_jobs import DECODED_SQL
from telemetra.sources import tables
from telemetra.sources.topic import read_topic_dump_stream
from telemetra.streaming.runner import DEFAULT_TRIGGER, run_available, with_trigger

ALERT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_duration", T.DoubleType()),
    T.StructField("baseline_mean", T.DoubleType()),
    T.StructField("baseline_deviation", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])


def duration_baseline(readings: DataFrame) -> DataFrame:
    """Per device: mean and sample deviation of duration, NaN ignored.

    Devices without a finite deviation above 0 have no baseline.
    """
    known = readings.where(F.col("device_id").isNotNull() & ~F.isnan("event_duration"))
    stats = known.groupBy("device_id").agg(F.avg("event_duration").alias("baseline_mean"),
                                           F.stddev_samp("event_duration").alias("baseline_deviation"))
    return stats.where((F.col("baseline_deviation") > 0) & (F.col("baseline_deviation") < F.lit(float("inf"))))


def outlier_alerts(messages: DataFrame, baseline: DataFrame, sigmas: float = DEFAULT_SIGMAS) -> DataFrame:
    """Clean readings of ``messages`` not strictly within ``sigmas`` deviations of their device's mean."""
    clean = clean_readings(decode_messages(messages, keep=("partition", "offset")))
    timed = clean.where(F.col("device_id").isNotNull() & ~F.isnan("event_duration"))
    x, mean, deviation = (F.col(c) for c in ("event_duration", "baseline_mean", "baseline_deviation"))
    outside = (x <= mean - F.lit(sigmas) * deviation) | (x >= mean + F.lit(sigmas) * deviation)
    return (with_day_statistics(timed, baseline, keys=["device_id"]).where(outside)
            .withColumn("z", (x - mean) / deviation).select(*ALERT_SCHEMA.fieldNames()))


def outlier_alerts_writer(messages: DataFrame, baseline: DataFrame, output_path: str, checkpoint_path: str,
                          trigger: str | None = DEFAULT_TRIGGER, sigmas: float = DEFAULT_SIGMAS) -> DataStreamWriter:
    """Stream writer appending alerts to their own Parquet table."""
    writer = (outlier_alerts(messages, baseline, sigmas).writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return with_trigger(writer, trigger)


OUTLIER_READING_ALERTS_SQL = f"""
WITH {DECODED_SQL},
baseline AS (
  SELECT device_id, avg(event_duration) AS m, stddev_samp(event_duration) AS s
  FROM reading_archive
  WHERE device_id IS NOT NULL AND lower(CAST(event_duration AS VARCHAR)) NOT IN ('nan', '-nan')
  GROUP BY device_id)
SELECT "partition", "offset", c.device_id, event_time, event_duration, m AS baseline_mean,
       s AS baseline_deviation, (event_duration - m) / s AS z
FROM clean c JOIN baseline b ON c.device_id = b.device_id AND s > 0 AND s < 'Infinity'::DOUBLE
WHERE lower(CAST(event_duration AS VARCHAR)) NOT IN ('nan', '-nan')
  AND NOT (event_duration > m - 3 * s AND event_duration < m + 3 * s)
"""


def outlier_reading_alerts(spark: SparkSession, folder: str, output_path: str | None = None,
                           checkpoint_path: str | None = None) -> DataFrame:
    """Stream the topic dump against the archive's baseline; read the alerts back."""
    sess.configure(spark)
    root = sess.scratch_path(spark, "outlier-alerts")
    output, checkpoint = output_path or f"{root}/alerts", checkpoint_path or f"{root}/checkpoint"
    duration_baseline(tables.reading_archive(spark, folder)).write.parquet(f"{root}/baseline")
    run_available(outlier_alerts_writer(read_topic_dump_stream(spark, folder),
                                        spark.read.parquet(f"{root}/baseline"), output, checkpoint))
    return spark.read.schema(ALERT_SCHEMA).parquet(output)
