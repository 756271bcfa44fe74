"""Streaming jobs over staged micro-batches: lateness, emit-once and restart."""

import datetime as dt
import json
import time

from telemetra.functions.codec import MESSAGE_SCHEMA
from telemetra.operators.lateness import streaming_late_drop
from telemetra.sources import archive

T0 = 1704067200
UTC = dt.timezone.utc


def batch_frame(spark, seconds, first_offset, broker_second):
    rows = []
    for i, s in enumerate(seconds):
        body = json.dumps({"timestamp": T0 + s, "temperature": 20.0,
                           "event_duration": 1.0, "status": "ok"})
        rows.append((b"dev", body.encode(), "t", 0, first_offset + i,
                     dt.datetime.fromtimestamp(T0 + broker_second, UTC), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


BATCHES = [[10, 70, 200], [20, 130], [30, 400]]


def stage(spark, root, batches):
    """One file per batch, written in order, so each file is one micro-batch."""
    offset = 0
    for i, seconds in enumerate(batches):
        batch_frame(spark, seconds, offset, 60 * i).coalesce(1).write.mode("append").parquet(f"{root}/src")
        offset += len(seconds)
        time.sleep(0.05)


def test_late_drop_model_agrees_with_the_stream(spark):
    frames = [batch_frame(spark, s, 10 * i, 60 * i) for i, s in enumerate(BATCHES)]
    messages = frames[0].unionByName(frames[1]).unionByName(frames[2])
    from telemetra.functions.codec import decode_messages
    from telemetra.operators.cleaning import clean_readings
    clean = clean_readings(decode_messages(messages, keep=("topic", "partition", "offset", "timestamp")))
    dropped = streaming_late_drop(clean).collect()
    assert [r.event_time.timestamp() - T0 for r in dropped] == [30]
