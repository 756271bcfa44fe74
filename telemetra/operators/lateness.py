"""Which readings arrive too late for an event-time watermark.

Both views order readings by when the broker received them. The audit
applies a watermark taken over every earlier reading; the stream model
applies Spark's micro-batch rule, where a batch judges lateness against the
watermark in force in the batch before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.codec import seconds_between
from telemetra.functions.labels import bucket_index
from telemetra.operators.ordered import prior_running_max

ARRIVAL_ORDER = ["timestamp", "partition", "offset", "topic"]


def _collapse_copies(clean: DataFrame) -> DataFrame:
    """One row per topic position, with how many identical copies it had."""
    return (clean.groupBy("topic", "partition", "offset")
            .agg(F.first("timestamp").alias("timestamp"),
                 F.first("device_id").alias("device_id"),
                 F.first("event_time").alias("event_time"),
                 F.count(F.lit(1)).alias("_copies")))


def late_reading_audit(clean: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Readings whose event time is behind the watermark of all earlier arrivals.

    Expects topic, partition, offset and broker ``timestamp`` next to the
    reading columns. Readings are ordered by broker time, partition and
    offset; the watermark of a reading is the greatest event time of the
    readings strictly before it, minus the delay. Copies of one record
    (same topic position) are judged once and reported once each.
    """
    delay = int(round(delay_seconds * 1_000_000))
    records = _collapse_copies(clean.where(F.col("event_time").isNotNull()))
    records = records.withColumn("_et", F.unix_micros("event_time"))
    marked = prior_running_max(records, ARRIVAL_ORDER, "_et", "_max_before")
    late = marked.where(F.col("_max_before").isNotNull()
                        & (F.col("_et") < F.try_subtract(F.col("_max_before"), F.lit(delay))))
    watermark = F.col("_max_before") - F.lit(delay)
    return (late.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select("partition", "offset", "device_id", "event_time",
                    F.col("timestamp").alias("broker_time"),
                    seconds_between(F.timestamp_micros(watermark), F.col("event_time")).alias("behind_seconds")))


def streaming_late_drop(clean: DataFrame, trigger_seconds: float = 60.0,
                        delay_seconds: float = 60.0, width_seconds: float = 60.0) -> DataFrame:
    """Readings a watermarked window stream drops, given its micro-batches.

    Each record is read by the first trigger after it reached the broker;
    triggers fall on multiples of the interval, and a batch runs for every
    interval that received records, plus one empty batch after a batch that
    raised the watermark when the next interval is empty. The watermark in
    force in a batch is the greatest event time read by earlier batches
    minus the delay; a reading is dropped when its window ends at or before
    the watermark in force in the batch before its own. This models a stream
    that keeps up with its trigger and reads each record at the first
    trigger after it arrives.

    Returns the dropped readings with the batch (trigger) time and the
    watermark they were judged against.
    """
    trig = int(round(trigger_seconds * 1_000_000))
    delay = int(round(delay_seconds * 1_000_000))
    width = int(round(width_seconds * 1_000_000))
    readings = (clean.where(F.col("event_time").isNotNull())
                .withColumn("_batch", bucket_index(F.unix_micros("timestamp"), trig))
                .withColumn("_et", F.unix_micros("event_time")))
    batches = readings.groupBy("_batch").agg(F.max("_et").alias("_batch_max"))
    order = Window.orderBy("_batch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Greatest event time over batches before this one, and before the previous one.
    timeline = (batches
                .withColumn("_prev_batch", F.lag("_batch").over(order))
                .withColumn("_max_before", F.max("_batch_max").over(before))
                .withColumn("_max_before_prev", F.lag("_max_before").over(order)))
    judged = F.when(F.col("_prev_batch") == F.col("_batch") - 1, F.col("_max_before_prev")) \
        .otherwise(F.col("_max_before"))
    timeline = timeline.select("_batch", (judged - F.lit(delay)).alias("_watermark"))
    window_end = (bucket_index(F.col("_et"), width) + 1) * F.lit(width)
    dropped = (readings.join(timeline, "_batch")
               .where(F.col("_watermark").isNotNull() & (window_end <= F.col("_watermark"))))
    return dropped.select(
        "partition", "offset", "device_id", "event_time",
        F.col("timestamp").alias("broker_time"),
        F.timestamp_micros((F.col("_batch") + 1) * F.lit(trig)).alias("batch_time"),
        F.timestamp_micros("_watermark").alias("watermark"))
