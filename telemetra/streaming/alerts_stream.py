"""Alerting when a streaming query keeps processing slower than data arrives.

Progress events are grouped by query; per query, a small state carries the
current run of consecutive slow batches across micro-batches (start, last
trigger, length and the last event seen). Whenever a run reaches ``k``
batches, and every time it grows, the alert row is emitted in update mode
and upserted into a keyed table by (query_id, first_trigger).

Each group holds one query's events of one micro-batch, one per trigger of
that query, so group sizes follow the trigger count, not the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telemetra import session as sess
from telemetra.operators.progress import BATCH_ORDER, is_slow
from telemetra.sources import keyed_table
from telemetra.streaming.runner import DEFAULT_TRIGGER, run_available, with_trigger

ALERT_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("first_trigger", T.TimestampType()),
    T.StructField("last_trigger", T.TimestampType()),
    T.StructField("batches", T.LongType()),
])

# Run in progress: its first and last trigger, its length, and the ordering
# key of the last event applied (events at or before it are repeats).
STATE_SCHEMA = T.StructType([
    T.StructField("first_trigger", T.TimestampType()),
    T.StructField("last_trigger", T.TimestampType()),
    T.StructField("batches", T.LongType()),
    T.StructField("last_time", T.TimestampType()),
    T.StructField("last_batch", T.LongType()),
    T.StructField("last_run", T.StringType()),
])


def _advance(k: int):
    def step(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(events), ignore_index=True)
        batch = batch.sort_values(BATCH_ORDER, kind="mergesort")
        if state.exists:
            first, last, n, lt, lb, lr = state.get
        else:
            first, last, n, lt, lb, lr = None, None, 0, None, None, None
        out = {}  # one row per run, as it is after the batch
        for row in batch.itertuples(index=False):
            here = (row.trigger_time, row.batch_id, row.run_id)
            if lt is not None and here <= (lt, lb, lr):
                continue
            lt, lb, lr = here
            if row.slow:
                if n == 0:
                    first = row.trigger_time
                last, n = row.trigger_time, n + 1
                if n >= k:
                    out[first] = (key[0], first, last, n)
            else:
                first, last, n = None, None, 0
        state.update((first, last, n, lt, lb, lr))
        if out:
            yield pd.DataFrame(list(out.values()), columns=ALERT_SCHEMA.fieldNames())
    return step


def slow_run_alerts(progress: DataFrame, k: int = 3, delay: str = "1 hour") -> DataFrame:
    """Alert rows from a stream of progress events (update mode).

    Events logged twice are dropped first, with state bounded by a watermark
    on the trigger time.
    """
    events = (progress.withWatermark("trigger_time", delay).dropDuplicates()
              .select("query_id", *BATCH_ORDER, is_slow().alias("slow")))
    return events.groupBy("query_id").applyInPandasWithState(
        _advance(k), ALERT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def alerts_writer(progress: DataFrame, table_path: str, checkpoint_path: str,
                  trigger: str | None = DEFAULT_TRIGGER, k: int = 3) -> DataStreamWriter:
    """Stream writer upserting alert rows into a keyed table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_changes(batch, table_path, batch_id)

    writer = (slow_run_alerts(progress, k).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(upsert))
    return with_trigger(writer, trigger)


PROGRESS_SCHEMA = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("trigger_time", T.TimestampType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("input_rows_per_second", T.DoubleType()),
    T.StructField("processed_rows_per_second", T.DoubleType()),
    T.StructField("trigger_execution_ms", T.LongType()),
    T.StructField("add_batch_ms", T.LongType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("num_state_rows", T.LongType()),
    T.StructField("end_offsets", T.StringType()),
])


def stream_progress_alerts(spark: SparkSession, folder: str, table_path: str | None = None,
                           checkpoint_path: str | None = None, k: int = 3,
                           file_pattern: str = "query_progress.parquet") -> DataFrame:
    """Stream the progress events in ``folder`` through the alert job; read the alerts."""
    sess.configure(spark)
    root = sess.scratch_path(spark, "progress-alerts")
    table = table_path or f"{root}/table"
    checkpoint = checkpoint_path or f"{root}/checkpoint"
    source = (spark.readStream.schema(PROGRESS_SCHEMA)
              .option("pathGlobFilter", file_pattern).parquet(folder))
    keyed_table.create(spark, table, ALERT_SCHEMA)
    run_available(alerts_writer(source, table, checkpoint, k=k))
    return keyed_table.read_latest(spark, table, ["query_id", "first_trigger"],
                                   ALERT_SCHEMA).select(*ALERT_SCHEMA.fieldNames())
