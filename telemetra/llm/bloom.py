"""A blocked Bloom filter of fixed size, built by Spark and probed in every task.

A key sets one bit in each of the four 64-bit words of one block. The filter
takes 32 bytes a block however many keys it holds; with more than about 25 keys
a block it lets through more and more of the others, never fewer of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _places(key: Column, blocks: int) -> list[Column]:
    """The block of a 64-bit hash, and its bit in each word of the block."""
    bits = [F.shiftright(key, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    return [F.pmod(F.shiftright(key, 24), F.lit(blocks)).cast("int"), *bits]


def bloom_filter(keys: DataFrame, blocks: int) -> Callable[[Column], Column]:
    """Filter of the hashes in column `key`: a function that tells of a hash column
    whether `keys` may hold it (true for all it holds; null counts as 0)."""
    block, *bits = _places(F.col("key"), blocks)
    words = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(f"w{i}")
             for i, bit in enumerate(bits)]
    filled = keys.dropna().groupBy(block.alias("block")).agg(*words).toPandas()
    table = np.zeros((blocks, 4), dtype=np.int64)
    table[filled["block"].to_numpy(dtype=np.int64)] = filled[["w0", "w1", "w2", "w3"]].to_numpy(dtype=np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def possible(block: pa.Array, w0: pa.Array, w1: pa.Array, w2: pa.Array, w3: pa.Array) -> pa.Array:
        bits = np.stack([w.to_numpy(zero_copy_only=False) for w in (w0, w1, w2, w3)], axis=1)
        wanted = np.left_shift(np.int64(1), bits.astype(np.int64))
        found = shared.value[block.to_numpy(zero_copy_only=False)]
        return pa.array((found & wanted == wanted).all(axis=1))

    return lambda key: possible(*_places(F.coalesce(key, F.lit(0).cast("long")), blocks))
