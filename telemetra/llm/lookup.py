"""Look-up of one value per key for rows of which a few keys may hold most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, values: DataFrame, key: str, spread: Column, busy: int = 1000) -> DataFrame:
    """`rows` with the columns of `values` (`key`, `n`: rows that have it, and others), null where it lacks the key.

    The `busy` keys with most rows are broadcast; no other key has more than one in
    `busy` of the rows, so the others can be shuffled. `spread` is what tells rows of
    one key apart; it must depend on the row alone. `key` is a string column.
    """
    found = [c for c in values.columns if c not in (key, "n")]
    most = values.orderBy(F.desc("n"), key).limit(busy)
    rows = rows.join(F.broadcast(most.select(F.col(key), F.struct(*found).alias("_busy"))), key, "left")
    # keys already found go anywhere, under a name that no key has
    rows = rows.withColumn("_key", F.when(F.col("_busy").isNull(), F.col(key))
                           .otherwise(F.concat(F.lit("\0"), F.xxhash64(spread))))
    others = values.select(F.col(key).alias("_key"), F.struct(*found).alias("_other"))
    value = F.coalesce("_busy", "_other")
    return (rows.join(others, "_key", "left").withColumns({c: value[c] for c in found})
            .drop("_key", "_busy", "_other"))
