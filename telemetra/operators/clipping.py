"""Iterative sigma clipping per busy device-day.

Each pass recomputes mean and sample deviation of the readings still kept
and drops those outside the strict band; a device-day is finished at the
first pass that removes nothing (then its 95th percentile is taken) or when
nothing is left. Passes are Spark jobs over the readings of unfinished
device-days only, and each pass's survivors are checkpointed to the shared
checkpoint folder so that lineage stays short and a lost executor costs one
pass, not the whole loop. The loop runs until no device-day is unfinished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.functions.codec import READING_COLUMNS
from telemetra.operators.daily import (DAY_KEYS, DEFAULT_SIGMAS, DEFAULT_THRESHOLD,
                                       busy_device_days, device_days, in_band, with_day_statistics)
from telemetra.operators.ordered import exact_percentiles

RESULT_COLUMNS = [*DAY_KEYS, "passes", "kept", "p95"]


def iterative_sigma_clip_p95(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                             sigmas: float = DEFAULT_SIGMAS, probability: float = 0.95,
                             identity: list[str] = READING_COLUMNS) -> DataFrame:
    """Per busy device-day: passes run, readings kept, exact p95 of the kept ones."""
    sess.ensure_checkpoint_dir(readings.sparkSession)
    busy = busy_device_days(readings, threshold, identity).select(*DAY_KEYS)
    current = (device_days(readings).select(*DAY_KEYS, "event_duration")
               .join(busy, DAY_KEYS, "left_semi").checkpoint())
    finished_rows: list[DataFrame] = []
    finished: list[DataFrame] = []
    passes = 0
    while not current.isEmpty():
        passes += 1
        stats = (current.groupBy(*DAY_KEYS)
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.avg("event_duration").alias("avg_event_duration"),
                      F.stddev_samp("event_duration").alias("stddev_event_duration")))
        marked = with_day_statistics(current, stats).withColumn("_in", in_band(sigmas))
        outcome = (marked.groupBy(*DAY_KEYS)
                   .agg(F.first("_n").alias("_n"), F.count_if("_in").alias("_kept"))
                   .checkpoint())
        done = outcome.where((F.col("_kept") == F.col("_n")) & (F.col("_n") > 0))
        finished.append(done.select(*DAY_KEYS, F.lit(passes).alias("passes"),
                                    F.col("_n").alias("kept")))
        finished_rows.append(current.join(done.select(*DAY_KEYS), DAY_KEYS, "left_semi"))
        shrinking = outcome.where((F.col("_kept") > 0) & (F.col("_kept") < F.col("_n")))
        current = (marked.where("_in").select(*DAY_KEYS, "event_duration")
                   .join(shrinking, DAY_KEYS, "left_semi").checkpoint())
    if not finished:
        schema = "device_id string, date date, passes int, kept bigint, p95 double"
        return readings.sparkSession.createDataFrame([], schema)
    meta, rows = finished[0], finished_rows[0]
    for part, part_rows in zip(finished[1:], finished_rows[1:]):
        meta, rows = meta.unionByName(part), rows.unionByName(part_rows)
    p95 = exact_percentiles(rows, DAY_KEYS, "event_duration", {"p95": probability})
    return meta.join(p95, DAY_KEYS).select(
        *DAY_KEYS, F.col("passes").cast("int").alias("passes"),
        F.col("kept").cast("long").alias("kept"), "p95")
