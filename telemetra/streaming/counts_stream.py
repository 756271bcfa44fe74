"""Running per-device daily counts, kept in a keyed table updated every batch.

The aggregate runs in update mode: each batch emits the device-days whose
totals changed, and ``foreachBatch`` appends them to the keyed table's
change log under the batch id, so a retried batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from telemetra import session as sess
from telemetra.functions.codec import decode_messages
from telemetra.functions.labels import utc_date
from telemetra.operators.activity import latest_state_changes, merge_latest_states
from telemetra.operators.cleaning import clean_readings
from telemetra.sources import keyed_table
from telemetra.sources.topic import read_topic_dump_stream
from telemetra.plans.topic_jobs import DECODED_SQL
from telemetra.streaming.runner import DEFAULT_TRIGGER, run_available, with_trigger

KEYS = ["device_id", "date"]

COUNTS_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("readings", T.LongType()),
    T.StructField("last_event_time", T.TimestampType()),
])


def daily_counts(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Per device and UTC date: clean readings and the latest event time.

    Without ``delay`` the state keeps every device-day seen; with it (for
    example ``"2 days"``) a day's counts leave the state once the event-time
    watermark passes the day, and later readings of that day are dropped.
    """
    clean = clean_readings(decode_messages(messages)).where(F.col("event_time").isNotNull())
    if delay:
        clean = clean.withWatermark("event_time", delay)
    return (clean.groupBy("device_id", utc_date(F.col("event_time")).alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("event_time").alias("last_event_time")))


def daily_counts_writer(messages: DataFrame, table_path: str, checkpoint_path: str,
                        trigger: str | None = DEFAULT_TRIGGER,
                        delay: str | None = None) -> DataStreamWriter:
    """Stream writer upserting changed device-day totals into the keyed table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_changes(batch, table_path, batch_id)

    writer = (daily_counts(messages, delay).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(upsert))
    return with_trigger(writer, trigger)


def stream_daily_device_counts(spark: SparkSession, folder: str, table_path: str | None = None,
                               checkpoint_path: str | None = None) -> DataFrame:
    """Stream the topic dump into the keyed daily-count table; read its current rows."""
    sess.configure(spark)
    root = sess.scratch_path(spark, "daily-counts")
    table = table_path or f"{root}/table"
    checkpoint = checkpoint_path or f"{root}/checkpoint"
    keyed_table.create(spark, table, COUNTS_SCHEMA)
    run_available(daily_counts_writer(read_topic_dump_stream(spark, folder), table, checkpoint))
    return keyed_table.read_latest(spark, table, KEYS, COUNTS_SCHEMA).select(
        *COUNTS_SCHEMA.fieldNames())


STREAM_DAILY_DEVICE_COUNTS_SQL = f"""
WITH {DECODED_SQL}
SELECT device_id, CAST(event_time AS DATE) AS date, count(*) AS readings,
       max(event_time) AS last_event_time
FROM clean WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def device_state_writer(messages: DataFrame, table_path: str, checkpoint_path: str,
                        trigger: str | None = DEFAULT_TRIGGER) -> DataStreamWriter:
    """Stream writer keeping the current-state table of devices up to date.

    Each batch appends, per device, its newest reading and its reading count
    to the table's change log; :func:`read_device_state` merges the log (a
    maximum and a sum per device), so batches combine in any order and a
    retried batch replaces its own rows.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_changes(latest_state_changes(batch), table_path, batch_id)

    clean = clean_readings(decode_messages(messages, keep=("timestamp", "partition", "offset")))
    writer = (clean.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(upsert))
    return with_trigger(writer, trigger)


def read_device_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The current state of every device from the change log."""
    return merge_latest_states(keyed_table.read_changes(spark, table_path))
