"""A keyed table kept current by appending each batch's changes.

Parquet has no in-place update, so the table is a change log: every batch
writes its rows into its own ``batch_id=<n>`` partition (re-running a batch
replaces only that partition, so a retried batch is written once), and
readers resolve the current row per key. Resolution is an aggregation by
key, so it runs distributed and combines partial results before the shuffle.
Compacting the log is rewriting the resolved table as a new log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def append_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of changed rows; a re-run of the same batch replaces it."""
    (changes.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table, so that readers find it before the first batch."""
    spark.createDataFrame([], _with_batch(schema)).write.mode("append") \
        .partitionBy(BATCH_COLUMN).parquet(path)


def read_changes(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every change row of every batch, with its ``batch_id``."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(_with_batch(schema)).parquet(path)


def read_latest(spark: SparkSession, path: str, keys: list[str],
                schema: T.StructType | None = None) -> DataFrame:
    """Current rows: for each key, the row written by the latest batch."""
    changes = read_changes(spark, path, schema)
    cols = [c for c in changes.columns if c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col(BATCH_COLUMN))
    resolved = changes.groupBy(*keys).agg(latest.alias("_row"))
    return resolved.select(*[F.col(c) for c in cols if c in keys],
                           *[F.col(f"_row.{c}").alias(c) for c in cols if c not in keys]
                           ).select(*cols)



def compact(spark: SparkSession, path: str, keys: list[str], target: str,
            schema: T.StructType | None = None) -> None:
    """Write the current rows of the table at ``path`` as a new one-batch log.

    The new log, at ``target``, holds one row per key under the latest batch
    id, so readers resolve it without scanning the old batches.
    """
    changes = read_changes(spark, path, schema)
    last = changes.select(F.max(BATCH_COLUMN)).first()[0]
    current = read_latest(spark, path, keys, schema)
    append_changes(current, target, 0 if last is None else int(last))
