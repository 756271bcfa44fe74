"""Per device-day statistics of archived readings.

The percentile report gates device-days by their number of distinct readings,
removes readings outside a strict band of three sample deviations around the
device-day mean, and reports the 95th percentile of what remains.

Every aggregate here is mergeable (counts, means, deviations, quantile
sketches), so Spark combines partial results before the shuffle and a device
that sends a large share of all readings does not concentrate them in one
task. The only join attaches one statistics row per device-day to its
readings; it is left to the planner (and AQE's skew handling) because the
statistics grow with devices times days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.codec import READING_COLUMNS
from telemetra.functions.labels import finite_or_null, normalise_status, utc_date

DAY_KEYS = ["device_id", "date"]
DEFAULT_THRESHOLD = 200
DEFAULT_SIGMAS = 3.0
DEFAULT_ACCURACY = 10_000


def device_days(readings: DataFrame) -> DataFrame:
    """Readings with a UTC ``date``, without NULL device ids or event times."""
    return (readings
            .where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
            .withColumn("date", utc_date(F.col("event_time"))))


def _distinct_count(identity: list[str]) -> Column:
    # count(DISTINCT a, b, ...) skips any row holding a NULL in those columns
    # and treats NaN as equal to NaN.
    return F.count_distinct(*[F.col(c) for c in identity])


def daily_distinct_readings(readings: DataFrame,
                            identity: list[str] = READING_COLUMNS) -> DataFrame:
    """Per device-day: all rows, and distinct fully non-NULL readings."""
    return (device_days(readings)
            .groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 _distinct_count(identity).alias("distinct_readings")))


def busy_device_days(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                     identity: list[str] = READING_COLUMNS,
                     with_counts: bool = False) -> DataFrame:
    """Device-days with more than ``threshold`` distinct readings (strict).

    Mean and sample deviation of duration use every row, repeats included;
    a NaN duration makes both NaN.
    """
    stats = (device_days(readings)
             .groupBy(*DAY_KEYS)
             .agg(_distinct_count(identity).alias("_distinct"),
                  F.count(F.lit(1)).alias("readings"),
                  F.avg("event_duration").alias("avg_event_duration"),
                  F.stddev_samp("event_duration").alias("stddev_event_duration"))
             .where(F.col("_distinct") > F.lit(threshold)))
    cols = DAY_KEYS + ["avg_event_duration", "stddev_event_duration"]
    return stats.select(*cols, *(["readings"] if with_counts else []))


def with_day_statistics(readings: DataFrame, stats: DataFrame, salts: int = 32,
                        keys: list[str] = DAY_KEYS) -> DataFrame:
    """Join readings to the statistics of their device-day (or other ``keys``).

    A device-day's readings are spread over ``salts`` keys, each with a copy of
    its one row of statistics, so a busy device-day is never one task's work.
    """
    spread = F.pmod(F.xxhash64(*readings.columns), F.lit(salts)).cast("int")
    copies = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return readings.withColumn("_salt", spread).join(copies, [*keys, "_salt"]).drop("_salt")


def sigma_band(sigmas: float = DEFAULT_SIGMAS) -> tuple[Column, Column]:
    """Lower and upper bound of the band around the device-day mean."""
    m, s = F.col("avg_event_duration"), F.col("stddev_event_duration")
    return m - F.lit(sigmas) * s, m + F.lit(sigmas) * s


def in_band(sigmas: float = DEFAULT_SIGMAS) -> Column:
    """Strictly inside the band; false for a zero, NULL or NaN deviation."""
    lower, upper = sigma_band(sigmas)
    x = F.col("event_duration")
    return F.coalesce((x > lower) & (x < upper), F.lit(False))


def sigma_trimmed_readings(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                           sigmas: float = DEFAULT_SIGMAS,
                           identity: list[str] = READING_COLUMNS) -> DataFrame:
    """Readings of busy device-days strictly inside the band, with their z-score."""
    stats = busy_device_days(readings, threshold, identity)
    joined = with_day_statistics(device_days(readings), stats)
    return (joined.where(in_band(sigmas))
            .select(*READING_COLUMNS, "date",
                    ((F.col("event_duration") - F.col("avg_event_duration"))
                     / F.col("stddev_event_duration")).alias("z")))


def trimmed_outlier_counts(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                           sigmas: float = DEFAULT_SIGMAS,
                           identity: list[str] = READING_COLUMNS) -> DataFrame:
    """Per busy device-day: rows, rows kept by the band, rows removed, the band."""
    stats = busy_device_days(readings, threshold, identity)
    lower, upper = sigma_band(sigmas)
    kept = (with_day_statistics(device_days(readings), stats)
            .groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(in_band(sigmas)).alias("kept"),
                 F.first(lower).alias("lower"),
                 F.first(upper).alias("upper")))
    return kept.select(*DAY_KEYS, "readings", "kept",
                       (F.col("readings") - F.col("kept")).alias("removed"),
                       "lower", "upper")


def approx_percentile(x: Column, probability: float = 0.95,
                      accuracy: int = DEFAULT_ACCURACY) -> Column:
    """An observed value within ``n / accuracy`` ranks of the exact percentile."""
    return F.percentile_approx(x, probability, accuracy)


def exact_percentile(column: str, probability: float) -> Column:
    """The ceil(p n)-th smallest value: the smallest v with at least p n values <= v.

    An aggregate that keeps a count per distinct value of each group; use it
    where groups are bounded (one row per micro-batch, say), and
    :func:`telemetra.operators.ordered.exact_percentiles` for readings.
    """
    return F.expr(f"percentile_disc({probability}) WITHIN GROUP (ORDER BY `{column}`)")


def trimmed_p95(readings: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                sigmas: float = DEFAULT_SIGMAS, probability: float = 0.95,
                accuracy: int = DEFAULT_ACCURACY,
                identity: list[str] = READING_COLUMNS) -> DataFrame:
    """Per busy device-day, the 95th percentile of duration inside the band."""
    trimmed = sigma_trimmed_readings(readings, threshold, sigmas, identity)
    return (trimmed.groupBy(*DAY_KEYS)
            .agg(approx_percentile(F.col("event_duration"), probability, accuracy)
                 .alias("event_duration_p95")))


def daily_p95_untrimmed(readings: DataFrame, probability: float = 0.95,
                        accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per device-day, approximate p95 of the non-NaN durations, no gate or trim."""
    return (device_days(readings)
            .where(~F.isnan("event_duration"))
            .groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("readings"),
                 approx_percentile(F.col("event_duration"), probability, accuracy)
                 .alias("event_duration_p95")))


def daily_duration_percentiles_exact(readings: DataFrame) -> DataFrame:
    """Per device-day, exact p50, p90, p95 and p99 of the non-NaN durations.

    Computed from value counts and a distributed running count (see
    :func:`telemetra.operators.ordered.exact_percentiles`), so a device-day
    with very many distinct durations is not held in one task's memory.
    """
    from telemetra.operators.ordered import exact_percentiles
    kept = device_days(readings).where(~F.isnan("event_duration"))
    return exact_percentiles(kept.select(*DAY_KEYS, "event_duration"), DAY_KEYS, "event_duration",
                             {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99})


def flatline_device_days(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Device-days of at least ``min_readings`` rows whose temperature never changes."""
    return (device_days(readings)
            .where(~F.isnan("temperature"))
            .groupBy(*DAY_KEYS)
            .agg(F.min("temperature").alias("_lo"), F.max("temperature").alias("_hi"),
                 F.count(F.lit(1)).alias("readings"))
            .where((F.col("_lo") == F.col("_hi")) & (F.col("readings") >= F.lit(min_readings)))
            .select(*DAY_KEYS, F.col("_lo").alias("temperature"), "readings"))


def daily_temperature_profile(readings: DataFrame) -> DataFrame:
    """Per device-day: rows, min/max/mean of non-NaN temperature, warning share."""
    t = finite_or_null(F.col("temperature"))
    warning = (normalise_status(F.col("status")) == F.lit("warning"))
    return (device_days(readings)
            .groupBy(*DAY_KEYS)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min(t).alias("min_temperature"),
                 F.max(t).alias("max_temperature"),
                 F.avg(t).alias("avg_temperature"),
                 (F.count_if(F.coalesce(warning, F.lit(False))) / F.count(F.lit(1)))
                 .alias("warning_share")))
