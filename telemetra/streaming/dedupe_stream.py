"""Dropping repeated clean readings (producer retries) before they are archived.

State holds one entry per distinct reading and is evicted once the watermark
(greatest event time minus the delay) passes the reading's event time, so
it stays bounded. Readings that arrive behind the watermark are dropped as
too late, as Spark's watermarked deduplication does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from telemetra import session as sess
from telemetra.functions.codec import READING_COLUMNS, decode_messages
from telemetra.operators.cleaning import clean_readings
from telemetra.sources import archive
from telemetra.sources.topic import read_topic_dump_stream
from telemetra.plans.topic_jobs import DECODED_SQL
from telemetra.streaming.runner import DEFAULT_TRIGGER, run_available, with_trigger


def unique_readings(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Clean readings with a known event time, each distinct reading once."""
    clean = clean_readings(decode_messages(messages)).where(F.col("event_time").isNotNull())
    return clean.withWatermark("event_time", delay).dropDuplicates(READING_COLUMNS)


def dedupe_writer(messages: DataFrame, output_path: str, checkpoint_path: str,
                  trigger: str | None = DEFAULT_TRIGGER, delay: str = "10 minutes") -> DataStreamWriter:
    """Stream writer appending de-duplicated readings to an archive by device."""
    return with_trigger(archive.partitioned_stream(unique_readings(messages, delay), output_path, checkpoint_path, ("device_id",)), trigger)


def stream_dedupe_readings(spark: SparkSession, folder: str, output_path: str | None = None,
                           checkpoint_path: str | None = None) -> DataFrame:
    """Stream the topic dump through the de-duplicating archive; read it back."""
    sess.configure(spark)
    root = sess.scratch_path(spark, "dedupe-stream")
    output = output_path or f"{root}/archive"
    checkpoint = checkpoint_path or f"{root}/checkpoint"
    run_available(dedupe_writer(read_topic_dump_stream(spark, folder), output, checkpoint))
    return archive.read_archive(spark, output)


STREAM_DEDUPE_READINGS_SQL = f"""
WITH {DECODED_SQL}
SELECT DISTINCT device_id, event_time, event_duration, temperature, status
FROM clean WHERE event_time IS NOT NULL
"""
