"""Removing repeats: redelivered topic records, repeated readings, repeated events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.codec import READING_COLUMNS

TOPIC_POSITION = ["topic", "partition", "offset"]


def drop_redelivered_records(messages: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """One row per topic position (topic, partition, offset).

    Rows sharing a position are copies of one record, so any of them is kept.
    Producer retries sit at other offsets and are all kept. The shuffle is
    keyed by position, which spreads evenly whatever the key skew. Records are
    sorted to compare them, so the number of tasks grows with theirs: about
    ``rows_per_task`` for each.
    """
    least = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, -(-messages.count() // rows_per_task))
    return messages.repartition(tasks, *TOPIC_POSITION).dropDuplicates(TOPIC_POSITION)


def dedupe_readings(readings: DataFrame, identity: list[str] = READING_COLUMNS) -> DataFrame:
    """One row per distinct reading, with ``copies``, the rows it stands for.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; text is
    compared exactly. Partial counts are combined before the shuffle.
    """
    return readings.groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL = NULL, NaN = NaN)."""
    return df.dropDuplicates()
