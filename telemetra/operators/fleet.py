"""Fleet-wide daily views of the clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.labels import utc_date
from telemetra.operators.cleaning import is_clean


def _dated(readings: DataFrame, need_device: bool = True) -> DataFrame:
    cond = F.col("event_time").isNotNull()
    if need_device:
        cond = cond & F.col("device_id").isNotNull()
    return readings.where(cond).withColumn("date", utc_date(F.col("event_time")))


def approx_daily_active_devices(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per day: estimated distinct devices (HyperLogLog++) and exact readings.

    The sketch is a fixed-size mergeable state, so the daily count stays
    cheap however many devices report.
    """
    return (_dated(clean).groupBy("date")
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("readings")))


def approx_fleet_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: readings and approximate p50, p95, p99 of non-NaN durations.

    Ranks are within ``n / accuracy`` of exact; the quantile sketch is merged
    across tasks, so one busy day is not gathered in one place.
    """
    q = F.percentile_approx("event_duration", [0.5, 0.95, 0.99], accuracy)
    return (_dated(clean, need_device=False).where(~F.isnan("event_duration"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("date", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def top_devices_daily(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` devices with most readings (ties by device id), with share.

    The rank filter becomes a partial per-task top-k before the shuffle
    (Spark's window group limit), so a day with many devices does not send
    all of them to one task.
    """
    counts = (_dated(clean).groupBy("date", "device_id")
              .agg(F.count(F.lit(1)).alias("readings")))
    totals = counts.groupBy("date").agg(F.sum("readings").alias("_total"))
    order = Window.partitionBy("date").orderBy(F.col("readings").desc(), F.col("device_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (ranked.join(totals, "date")
            .select("date", "rank", "device_id", "readings",
                    (F.col("readings") / F.col("_total")).alias("share")))


def fleet_daily_summary(decoded: DataFrame) -> DataFrame:
    """Per day: decoded records, clean readings, rejected share, devices, mean temperature."""
    clean = is_clean()
    return (_dated(decoded, need_device=False).groupBy("date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(clean).alias("clean"),
                 F.count_distinct(F.when(clean, F.col("device_id"))).alias("devices"),
                 F.avg(F.when(clean, F.col("temperature"))).alias("avg_temperature"))
            .select("date", "records", "clean",
                    (F.lit(1.0) - F.col("clean") / F.col("records")).alias("rejected_share"),
                    "devices", "avg_temperature"))
