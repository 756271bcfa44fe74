"""Load the stored tables a job reads, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(table_path(folder, name))


def device_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, folder, "device_messages")


def reading_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings archived earlier: the five reading columns."""
    return read_table(spark, folder, "reading_archive")


def minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device one-minute statistics written earlier by the window job."""
    return read_table(spark, folder, "minute_stats")


def query_progress(spark: SparkSession, folder: str) -> DataFrame:
    """One progress event per micro-batch of the streaming jobs."""
    return read_table(spark, folder, "query_progress")


def schema_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Declared fields of the datasets."""
    return read_table(spark, folder, "schema_rules")
