"""Running aggregates along an ordering, per key, without sorting a key in one task.

A window partitioned by key sorts each key's rows in one task; a window with
no key sorts every row in one task. Instead the rows are range-partitioned on
(keys, ordering) into balanced chunks (Spark samples the keys, so one key
with a large share of the rows is split over several chunks), each chunk is
scanned in order by one task, and a small table with one row per chunk and
key carries the running value from earlier chunks. The scanned chunks are
checkpointed so chunk numbers stay fixed while both passes read them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra import session as sess

_LONG_MIN = np.iinfo(np.int64).min


def _to_python_safe(df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Prepare rows for a pandas step and remember how to undo it.

    Timestamps travel as microsecond longs (decoded clocks can lie beyond the
    years pandas holds), and floating columns get a NaN flag, since a NaN
    coming back from pandas would arrive as NULL.
    """
    stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    cols = [F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in df.columns]
    flags = [F.coalesce(F.isnan(c), F.lit(False)).alias(f"_nan_{c}") for c in floats]
    return df.select(*cols, *flags), stamps, floats


def _from_python_safe(df: DataFrame, stamps: list[str], floats: list[str]) -> DataFrame:
    out = [c for c in df.columns if not c.startswith("_nan_")]
    nan = F.lit(float("nan"))
    return df.select(*[F.timestamp_micros(c).alias(c) if c in stamps
                       else F.when(F.col(f"_nan_{c}"), nan).otherwise(F.col(c)).alias(c)
                       if c in floats else F.col(c) for c in out])


def _range_chunks(df: DataFrame, columns: list[str], chunks: int | None) -> DataFrame:
    """Range-partition on ``columns``; chunk i holds the i-th stretch of the order.

    Without an explicit count AQE may merge neighbouring small ranges, which
    keeps the chunks in order.
    """
    if chunks:
        return df.repartitionByRange(chunks, *columns)
    return df.repartitionByRange(*columns)


def _scan_chunk(keys: list[str], value: str, op: str):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        chunk = TaskContext.get().partitionId()
        last_key, carry = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            v = pdf[value].to_numpy(dtype=np.int64)
            if keys:
                k = list(zip(*[pdf[c].tolist() for c in keys]))
            else:
                k = [()] * len(pdf)
            starts = np.ones(len(pdf), dtype=bool)
            starts[1:] = [a != b for a, b in zip(k[1:], k[:-1])]
            continues = last_key is not None and k[0] == last_key
            prior = np.empty(len(pdf), dtype=np.int64)
            # running value before each row, restarting at every new key
            group = np.cumsum(starts) - 1
            if op == "max":
                run = pd.Series(v).groupby(group).cummax().to_numpy(dtype=np.int64)
                if continues:
                    first = group == 0
                    run[first] = np.maximum(run[first], carry)
                running = run
                prior[1:] = running[:-1]
                prior[starts] = _LONG_MIN
                if continues:
                    prior[0] = carry
            else:
                run = pd.Series(v).groupby(group).cumsum().to_numpy(dtype=np.int64)
                if continues:
                    run[group == 0] += carry
                running = run
                prior[1:] = running[:-1]
                prior[starts] = 0
                if continues:
                    prior[0] = carry
            last_key, carry = k[-1], int(running[-1])
            yield pdf.assign(_chunk=np.int32(chunk), _local_prior=prior)
    return scan


def prior_running(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  op: str = "max", chunks: int | None = None) -> DataFrame:
    """Add ``out``: the max (``op="max"``) or sum (``op="sum"``) of ``value`` over
    the rows with the same ``keys`` strictly earlier in ``order``.

    ``value`` is a long column; ``keys`` + ``order`` must identify each row.
    With no earlier row the max is NULL and the sum 0.
    """
    spark = df.sparkSession
    sess.ensure_checkpoint_dir(spark)
    df, stamps, floats = _to_python_safe(df)
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField("_chunk", T.IntegerType()), T.StructField("_local_prior", T.LongType())])
    scanned = (_range_chunks(df, [*keys, *order], chunks).sortWithinPartitions(*keys, *order)
               .mapInPandas(_scan_chunk(keys, value, op), schema).checkpoint())
    part = F.max(value) if op == "max" else F.sum(value)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    total_before = F.max("_part") if op == "max" else F.sum("_part")
    carry = (scanned.groupBy("_chunk", *keys).agg(part.alias("_part"))
             .withColumn("_before", total_before.over(earlier))
             .select("_chunk", *keys, "_before"))
    joined = scanned.join(carry, ["_chunk", *keys], "left")
    if op == "max":
        local = F.when(F.col("_local_prior") != F.lit(_LONG_MIN), F.col("_local_prior"))
        combined = F.greatest(local, F.col("_before"))
    else:
        combined = F.col("_local_prior") + F.coalesce(F.col("_before"), F.lit(0))
    result = joined.withColumn(out, combined.cast("long")).drop("_chunk", "_local_prior", "_before")
    return _from_python_safe(result, stamps, floats)


def prior_running_max(df: DataFrame, order: list[str], value: str, out: str,
                      chunks: int | None = None) -> DataFrame:
    """Max of ``value`` over all rows strictly earlier in ``order`` (NULL if none)."""
    return prior_running(df, [], order, value, out, "max", chunks)


def _rolling_chunk(keys: list[str], value: str, rows: int, context: dict):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # the key that the rows so far ended with, and its last values
        ended_with = None
        for pdf in batches:
            if pdf.empty:
                continue
            if ended_with is None:
                ended_with = context.get(int(pdf["_chunk"].iloc[0]), (None, []))
            done, ended_with = roll(pdf, *ended_with)
            yield done

    def roll(pdf: pd.DataFrame, ctx_key: tuple | None, ctx: list) -> tuple[pd.DataFrame, tuple]:
        v = pdf[value].to_numpy(dtype=np.float64)
        n = len(v)
        k = list(zip(*[pdf[c].tolist() for c in keys]))
        idx = np.arange(n)
        starts = np.ones(n, dtype=bool)
        starts[1:] = [a != b for a, b in zip(k[1:], k[:-1])]
        pos = idx - np.maximum.accumulate(np.where(starts, idx, 0))
        nan = np.isnan(v)
        finite = np.where(nan, 0.0, v)
        total, count, nans = np.zeros(n), np.zeros(n), np.zeros(n)
        for j in range(rows):
            ok = pos >= j
            src = np.maximum(idx - j, 0)
            total += np.where(ok, finite[src], 0.0)
            count += ok
            nans += ok & nan[src]
        earlier = list(ctx) if k[0] == ctx_key else []
        if earlier:
            newest = np.asarray(earlier, dtype=np.float64)[::-1]
            ctx_nan = np.isnan(newest)
            ctx_sum = np.concatenate(([0.0], np.cumsum(np.where(ctx_nan, 0.0, newest))))
            ctx_nans = np.concatenate(([0], np.cumsum(ctx_nan)))
            first = (idx < n) & (np.cumsum(starts) == 1)
            need = np.clip(rows - 1 - pos, 0, len(newest))
            need = np.where(first, need, 0)
            total += ctx_sum[need]
            count += need
            nans += ctx_nans[need]
        mean = np.where(nans > 0, 0.0, total / np.maximum(count, 1))
        last = v[n - 1 - pos[-1]:].tolist()
        tail = (earlier + last if len(last) == n else last)[-(rows - 1):] if rows > 1 else []
        return pdf.drop(columns=["_chunk"]).assign(_rolling=mean, _nan__rolling=nans > 0), (k[-1], tail)
    return scan


def rolling_mean(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                 rows: int = 10, chunks: int | None = None) -> DataFrame:
    """Add ``out``: the mean of ``value`` over each row and the ``rows - 1`` before
    it with the same keys, in ``order`` (NaN when any of them is NaN).

    Rows equal in keys and order must be exact copies. The first key of each
    chunk continues from the last ``rows - 1`` values of that key in earlier
    chunks; that context has at most one entry per chunk, so it is collected
    and shipped with the scan.
    """
    spark = df.sparkSession
    sess.ensure_checkpoint_dir(spark)
    df, stamps, floats = _to_python_safe(df)
    chunked = (_range_chunks(df, [*keys, *order], chunks)
               .withColumn("_chunk", F.spark_partition_id()).checkpoint())
    key = F.struct(*[F.col(c) for c in keys])
    ends = (chunked.groupBy("_chunk").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
            .collect())
    last_of = {r["_chunk"]: tuple(r["_last"]) for r in ends}
    first_of = {r["_chunk"]: tuple(r["_first"]) for r in ends}
    newest = Window.partitionBy("_chunk").orderBy(*[F.col(c).desc() for c in order])
    last_rows = chunked.join(
        spark.createDataFrame([(c, *k) for c, k in last_of.items()], chunked.select("_chunk", *keys).schema),
        ["_chunk", *keys], "left_semi")
    tails: dict[int, list[float]] = {}
    for r in (last_rows.withColumn("_rn", F.row_number().over(newest))
              .where(F.col("_rn") < rows).select("_chunk", "_rn", value).collect()):
        tails.setdefault(r["_chunk"], []).append((r["_rn"], r[value]))
    tails = {c: [x for _, x in sorted(vals, reverse=True)] for c, vals in tails.items()}
    context = {}
    for c in sorted(first_of):
        want, ctx = first_of[c], []
        for prev in range(c - 1, -1, -1):
            if last_of.get(prev) != want:
                break
            ctx = tails.get(prev, []) + ctx
            if len(ctx) >= rows - 1 or first_of.get(prev) != want:
                break
        if ctx:
            context[c] = (want, ctx[-(rows - 1):])
    schema = T.StructType([f for f in chunked.schema.fields if f.name != "_chunk"]
                          + [T.StructField("_rolling", T.DoubleType()),
                             T.StructField("_nan__rolling", T.BooleanType())])
    scanned = (chunked.sortWithinPartitions(*keys, *order)
               .mapInPandas(_rolling_chunk(keys, value, rows, context), schema))
    result = _from_python_safe(scanned, stamps, [*floats, "_rolling"])
    return result.withColumnRenamed("_rolling", out)


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows per (group, ``value``) as ``_n``, in chunks (``_chunk``) in value order, fixed by a checkpoint."""
    sess.ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return _range_chunks(counts, [*keys, value], None).withColumn("_chunk", F.spark_partition_id()).checkpoint()


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      probabilities: dict[str, float]) -> DataFrame:
    """Per group, the ceil(p n)-th smallest ``value`` for each named probability.

    Rows are first counted per (group, value), so repeats cost nothing more.
    NULL values, and groups with a NULL key, are left out.
    """
    return percentiles_of_counts(value_counts(df.where(F.col(value).isNotNull()), keys, value), keys, value, probabilities)


def percentiles_of_counts(counts: DataFrame, keys: list[str], value: str,
                          probabilities: dict[str, float]) -> DataFrame:
    """As :func:`exact_percentiles`, from :func:`value_counts`.

    Chunk totals tell which chunk of a group holds a wanted rank; only those chunks are
    ordered, each by itself. However large or varied a group is, no task holds more than
    a chunk. The ranks wanted grow with the groups, so they are joined by a shuffle and
    never pass through the driver.
    """
    counts = counts.where(F.col(value).isNotNull())
    group = Window.partitionBy(*keys)
    before = group.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (counts.groupBy(*keys, "_chunk").agg(F.sum("_n").alias("_in"))
              .withColumns({"_before": F.coalesce(F.sum("_in").over(before), F.lit(0)), "_total": F.sum("_in").over(group)}))
    ranks = {name: F.ceil(F.lit(p) * F.col("_total")) for name, p in probabilities.items()}
    holds = [(F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_in")) for rank in ranks.values()]
    wanted = chunks.where(reduce(or_, holds)).drop("_in")

    earlier = Window.partitionBy(*keys, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(wanted.hint("merge"), [*keys, "_chunk"]).withColumn(
        "_below", F.col("_before") + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return ranked.groupBy(*keys).agg(*[
        F.max(F.when((F.col("_below") < rank) & (F.col("_below") + F.col("_n") >= rank), F.col(value))).alias(name)
        for name, rank in ranks.items()])
