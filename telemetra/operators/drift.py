"""Comparisons over a device's whole history that no single task has to hold.

Rows are range-partitioned into chunks of bounded size, whatever their device. Each
chunk is ordered by itself; one small row per chunk and device carries what the
chunks before it add up to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.operators.cleaning import EXCLUDED_STATUSES

#: Kolmogorov-Smirnov factor of a 5 % error level.
FIVE_PERCENT = 1.36


def _chunked(rows: DataFrame, by: list[str], chunks: int | None) -> DataFrame:
    """Rows in order of ``by``, with the number of their chunk, fixed by a checkpoint."""
    sess.ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(chunks, *by) if chunks else rows.repartitionByRange(*by)
    return dealt.withColumn("_chunk", F.spark_partition_id()).checkpoint()


def duration_drift(before: DataFrame, after: DataFrame, factor: float = FIVE_PERCENT,
                   chunks: int | None = None) -> DataFrame:
    """Per device found in both: medians of its durations, and how far their distributions lie apart.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic; ``drifted`` tells
    whether it exceeds ``factor`` times the root of (n + m) / (n m). Rows without a
    device or with a NULL or NaN duration are left out. Equal durations are counted
    before the shuffle.
    """
    sides = [rows.select("device_id", "event_duration", F.lit(i).cast("long").alias("_b"), F.lit(1 - i).cast("long").alias("_a"))
             for rows, i in ((before, 1), (after, 0))]
    counts = (sides[0].unionByName(sides[1]).where(F.col("device_id").isNotNull() & ~F.isnan("event_duration")
                                                   & F.col("event_duration").isNotNull())
              .groupBy("device_id", "event_duration").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a")))
    counts = _chunked(counts, ["device_id", "event_duration"], chunks)

    device = Window.partitionBy("device_id")
    earlier = device.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("device_id", "_chunk").agg(F.sum("_b").alias("_in_b"), F.sum("_a").alias("_in_a"))
              .select("device_id", "_chunk",
                      F.coalesce(F.sum("_in_b").over(earlier), F.lit(0)).alias("_start_b"),
                      F.coalesce(F.sum("_in_a").over(earlier), F.lit(0)).alias("_start_a"),
                      F.sum("_in_b").over(device).alias("n"), F.sum("_in_a").over(device).alias("m"))
              .where("n > 0 AND m > 0"))
    here = Window.partitionBy("device_id", "_chunk").orderBy("event_duration").rowsBetween(Window.unboundedPreceding, 0)
    upto_b, upto_a = (F.col(f"_start_{x}") + F.sum(f"_{x}").over(here) for x in "ba")
    placed = counts.join(totals, ["device_id", "_chunk"]).withColumns({"_upto_b": upto_b, "_upto_a": upto_a})
    n, m = F.col("n"), F.col("m")
    compared = placed.groupBy("device_id", "n", "m").agg(
        F.min(F.when(F.col("_upto_b") * 2 >= n, F.col("event_duration"))).alias("median_before"),
        F.min(F.when(F.col("_upto_a") * 2 >= m, F.col("event_duration"))).alias("median_after"),
        F.max(F.abs(F.col("_upto_b") / n - F.col("_upto_a") / m)).alias("distance"))
    limit = F.lit(factor) * F.sqrt((n + m) / (n.cast("double") * m))
    return compared.select("device_id", n.alias("readings_before"), m.alias("readings_after"), "median_before",
                           "median_after", "distance", (F.col("distance") > limit).alias("drifted"))


def firmware_error_rates(decoded: DataFrame, statuses: tuple[str, ...] = EXCLUDED_STATUSES,
                         chunks: int | None = None) -> DataFrame:
    """Per firmware version: devices, readings, errors and mean duration.

    Expects decoded readings with the record's position, its broker ``timestamp`` and
    ``fw``, the version it names (NULL if none). A version holds until the device names
    another; readings before a device's first one count under NULL. Readings without
    device or event time are left out. Rows are summed up by version within each
    chunk before a version is carried on to the next one.
    """
    order = ["event_time", "timestamp", "topic", "partition", "offset"]
    duration = F.when(~F.isnan("event_duration"), F.col("event_duration"))
    readings = (decoded.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
                .select("device_id", *order, "fw", duration.alias("_duration"),
                        F.coalesce(F.col("status").isin(*statuses), F.lit(False)).cast("long").alias("_error")))
    readings = _chunked(readings, ["device_id", *order], chunks)
    here = Window.partitionBy("device_id", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = (readings.withColumn("_fw", F.last("fw", ignorenulls=True).over(here))
              .groupBy("device_id", "_chunk", "_fw")
              .agg(F.count(F.lit(1)).alias("_readings"), F.sum("_error").alias("_errors"), F.sum("_duration").alias("_sum"),
                   F.count("_duration").alias("_timed"), F.max(F.struct(*order)).alias("_end")))
    # a chunk's last version is that of its latest reading
    ends = summed.groupBy("device_id", "_chunk").agg(F.max_by("_fw", "_end").alias("_last"))
    earlier = Window.partitionBy("device_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("device_id", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    sums = [F.sum(c).alias(c) for c in ("_readings", "_errors", "_sum", "_timed")]
    per_device = (summed.join(carried, ["device_id", "_chunk"])
                  .groupBy("device_id", F.coalesce("_fw", "_carried").alias("firmware")).agg(*sums))
    return per_device.groupBy("firmware").agg(F.count(F.lit(1)).alias("devices"), *sums).select(
        "firmware", "devices", F.col("_readings").alias("readings"), F.col("_errors").alias("error_readings"),
        (F.col("_errors") / F.col("_readings")).alias("error_share"),
        F.try_divide("_sum", "_timed").alias("avg_event_duration"))
