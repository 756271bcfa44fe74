"""Partitioned Parquet archives and the CSV percentile report."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from telemetra.functions.codec import READING_SCHEMA

# A clean-reading archive laid out by day as well: the reading columns and the
# UTC date of the event time, usable as a partition column.
ARCHIVE_BY_DAY_SCHEMA = T.StructType(list(READING_SCHEMA.fields) + [
    T.StructField("date", T.DateType()),
])

# Declared layout of the window statistics table.
WINDOW_STATS_SCHEMA = T.StructType([
    T.StructField("window", T.StructType([
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ])),
    T.StructField("device_id", T.StringType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("avg_event_duration", T.DoubleType()),
    T.StructField("num_events", T.LongType()),
    T.StructField("window_start", T.StringType()),
])

# Declared layout of the daily percentile report.
REPORT_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("event_duration_p95", T.DoubleType()),
])


# Empty text has no folder name of its own: it would share that of NULL. It gets
# this mark, and so does text that could be mistaken for marked or NULL.
_MARK = "~"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def folder_value(text: Column) -> Column:
    """Text as stored in the name of a partition folder; see :func:`stored_value`."""
    marked = (text == "") | text.startswith(_MARK) | (text == _NULL_FOLDER)
    return F.when(marked, F.concat(F.lit(_MARK), text)).otherwise(text)


def stored_value(folder: Column) -> Column:
    """The text that :func:`folder_value` stored."""
    return F.regexp_replace(folder, f"^{_MARK}", "")


def with_folder_values(df: DataFrame, partition_by: list[str] | tuple[str, ...]) -> DataFrame:
    """``df`` with its text partition columns as stored in folder names."""
    text = [c for c in partition_by if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: folder_value(F.col(c)) for c in text})


def partitioned_stream(df: DataFrame, path: str, checkpoint_path: str,
                       partition_by: tuple[str, ...]) -> DataStreamWriter:
    """Stream writer appending Parquet partitioned by the given columns."""
    return (with_folder_values(df, partition_by).writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint_path)
            .partitionBy(*partition_by))


def with_emptied(rows: DataFrame, folders: DataFrame) -> DataFrame:
    """``rows``, and for each of ``folders`` (partition columns) that they leave empty a row of nulls.

    Replacing folders only touches those that receive rows; this makes a folder
    lose its old rows even if no new ones take their place. Readers skip such rows.
    """
    keys = folders.columns
    filled = rows.select(*keys).distinct()
    same = reduce(and_, [folders[c].eqNullSafe(filled[c]) for c in keys])
    return rows.unionByName(folders.join(filled, same, "left_anti"), allowMissingColumns=True)


#: Writer options: each task moves its own files to where the table has them.
PLACED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

#: Writer options: no checksum files beside files on local disks; Parquet pages have their own.
#: The cache would return the file system with checksums that Spark opened at its start.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      mode: str = "append", layout: str = "rebalance", by_task: bool = False) -> None:
    """Write Parquet partitioned by the given columns.

    ``mode="replace"`` replaces the folders that ``df`` has rows for, and no others.

    ``layout`` decides which task writes which folder:

    - ``"rebalance"`` (default): rows are shuffled on the partition columns
      with AQE's rebalance, which splits a folder that would be too large for
      one task (a very busy device) and packs small folders together, so a
      folder gets about one file per target partition size instead of one
      file per input task.
    - ``"spread"``: a range repartition on all partition columns into
      ``spark.sql.shuffle.partitions`` tasks; every folder is written by one
      task, and most outer folders (a device's) as a whole, so that they are
      moved as a whole. Meant for aggregated tables with many one-row folders,
      such as per-device, per-minute statistics.
    - ``"as_is"``: each task writes the folders of the rows it holds.

    A job that fails leaves nothing behind: finished files are put in place at the end,
    folders that the table lacks as a whole. With ``by_task`` each task puts its own files in
    place. Use it where many folders exist already and a failed job can simply be repeated:
    files for existing folders are moved one by one. For new folders it takes longer, since
    each is made twice. Folders are replaced as a whole at the end either way.
    """
    if layout == "rebalance":
        df = df.hint("rebalance", *partition_by)
    elif layout == "spread":
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *partition_by)
    writer = with_folder_values(df, partition_by).write.partitionBy(*partition_by).options(**NO_CHECKSUM_FILES)
    if by_task or mode == "replace":  # files to replace others wait in a folder aside
        writer = writer.options(**PLACED_BY_TASKS)
    if mode == "replace":
        writer, mode = writer.option("partitionOverwriteMode", "dynamic"), "overwrite"
    writer.mode(mode).parquet(path)


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType,
                     text_folders: tuple[str, ...] = ()) -> DataFrame:
    """Read Parquet with declared column types.

    Partition values come back as the declared types, so a device id such
    as ``0000000042`` stays text instead of becoming the number 42.
    ``text_folders`` names the text columns that :func:`write_partitioned` or
    :func:`partitioned_stream` stored in folder names.
    """
    return spark.read.schema(schema).parquet(path).select(
        *[stored_value(F.col(c)).alias(c) if c in text_folders else c for c in schema.fieldNames()])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean-reading archive written partitioned by device id."""
    return read_with_schema(spark, path, READING_SCHEMA, ("device_id",))


def write_archive_by_day(readings: DataFrame, path: str, mode: str = "append") -> None:
    """Write readings partitioned by UTC date and device id.

    Jobs that touch a few days (the incremental report) then read only those
    days' folders: a filter or a join on ``date`` prunes the others.
    """
    dated = readings.withColumn("date", F.to_date("event_time"))
    write_partitioned(dated, path, ["date", "device_id"], mode)


def read_archive_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by :func:`write_archive_by_day`, date included."""
    return read_with_schema(spark, path, ARCHIVE_BY_DAY_SCHEMA, ("device_id",))


def read_window_stats(spark: SparkSession, path: str,
                      partition_by: tuple[str, ...] = ("device_id", "window_start")) -> DataFrame:
    """Read a window statistics table written partitioned by device and label, or as ``partition_by`` says."""
    stats = read_with_schema(spark, path, WINDOW_STATS_SCHEMA, partition_by)
    return stats.where(F.col("window").isNotNull())  # rows of emptied folders


# Every value is quoted, so ids may hold quotes, commas and line breaks; NULL is
# written as a text that no id has, so that empty ids stay empty.
_CSV = {"header": True, "escape": '"', "nullValue": "\x00NULL", "emptyValue": ""}


def write_report_csv(report: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write the report as CSV with a header, replacing the previous report.

    With ``partition_by`` only the partitions present in ``report`` are
    replaced (dynamic partition overwrite); the others stay as they are.
    """
    writer = report.select(*REPORT_SCHEMA.fieldNames()).write.options(
        **_CSV, quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if partition_by:
        writer = (writer.mode("overwrite").partitionBy(*partition_by)
                  .option("partitionOverwriteMode", "dynamic"))
    else:
        writer = writer.mode("overwrite")
    writer.csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV report back with its declared types."""
    report = spark.read.options(**_CSV, multiLine=True).schema(REPORT_SCHEMA).csv(path)
    # a report has no rows without a device but those of emptied folders
    return report.select(*REPORT_SCHEMA.fieldNames()).where(F.col("device_id").isNotNull())
