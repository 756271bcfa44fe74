"""Join of documents whose word n-grams overlap, filtered by several global orders.

Two sets that are similar enough share tokens near the front of any order that is
the same for all sets. Three orders are used in turn, and only what passes one is
looked at under the next:

1. by hash: sets whose front tokens occur in too few other sets are left out;
2. rarest first, by counts over the sets that remain: sets that share a front
   token are candidates;
3. rarest first, ties broken another way: candidates must share a front token
   there too, before their whole sets are compared.

Every set is first paired with one leader, the most typical set that it shares a
token with. Only sets that this
leaves in different components are then paired with each other, so a large group
of near copies costs about one pair a document, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.llm.bloom import bloom_filter
from telemetra.llm.components import components
from telemetra.llm.word_hashes import hashed_words, mix, shingles
from telemetra.sources.tables import read_table

#: Similarity from which sets are linked, in fifths: intersection over union >= 4/5.
FIFTHS = 4


def _least_common(n: Column) -> Column:
    """Tokens that a set of n shares at least with any set it is linked to."""
    return F.ceil(n * FIFTHS / 5).cast("int")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Sets of `docs` (row, text): row, n (set size), digest (equal for equal sets), and
    the hashes of all distinct runs of `size` words in ascending order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                sets = [np.unique(shingles(words.hashes[a:b], size)) for a, b in zip(words.offsets, words.offsets[1:])]
                n = np.array([len(s) for s in sets], dtype=np.int32)
                digests = np.array([mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first_row, len(words)), pa.array(n), pa.array(digests.view(np.int64)),
                     pa.ListArray.from_arrays(np.r_[0, np.cumsum(n)].astype(np.int32),
                                              np.concatenate(sets).astype(np.uint64).view(np.int64))],
                    names=["row", "n", "digest", "tokens"])

    return docs.select("row", "text").mapInArrow(read, "row long, n int, digest long, tokens array<long>")


def _may_have_partners(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Digests of sets of whose first tokens by hash enough occur in other sets.

    The front is longer than one shared token needs, by a twentieth of the set;
    linked sets then share more than a twentieth of the smaller set there.
    """
    n = F.col("n")
    front = n - _least_common(n) + 1 + (n / 20).cast("int")
    # shuffled once, for counting and for what is counted, as long as both read the same rows and columns
    tokens = sets.filter("n > 0 and digest is not null").select("digest", F.explode(F.slice("tokens", 1, front)).alias("token")).repartition("token")
    repeated = tokens.groupBy("token").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low < high")
    found = tokens.join(repeated.select("token"), "token").groupBy("digest").agg(F.count("*").alias("shared"))
    # every copy of a set adds its tokens
    return (members.groupBy("digest", "n").agg(F.min("row").alias("row"), F.count("*").alias("copies")).join(found, "digest")
            .filter(F.col("shared") > F.col("copies") * (_least_common(n) / 20).cast("int")).select("digest", "row"))


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """Sets (digest, n, tokens) reduced to tokens that other sets have too, if enough are left:
    digest, n, tokens, and the front under two orders, rarest tokens first."""
    # shuffled once here as well
    tokens = (sets.filter("n is not null and digest is not null")
              .select("digest", "n", F.explode("tokens").alias("token")).repartition("token"))
    counts = tokens.groupBy("token").agg(F.count(F.when(F.col("n") > 0, F.col("digest"))).alias("sets")).filter("sets > 1")
    ordered = (tokens.join(counts, "token").groupBy("digest", "n")
               .agg(F.collect_list(F.struct("sets", "token")).alias("ordered"))
               .filter(F.size("ordered") >= _least_common(F.col("n"))))
    # tokens that no other set has come first in both orders, so they take up part of the front
    front = F.size("ordered") - _least_common(F.col("n")) + 1
    reordered = F.transform("ordered", lambda x: F.struct(x["sets"], F.xxhash64(x["token"]), x["token"].alias("token")))
    return ordered.select(
        "digest", "n", F.col("ordered.token").alias("tokens"),
        F.slice(F.array_sort("ordered"), 1, front)["token"].alias("front"),
        F.slice(F.array_sort(reordered), 1, front)["token"].alias("other_front"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of digests whose sets are similar enough."""
    sides = [sets.select(F.col("digest").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}"),
                         F.col("other_front").alias(f"front_{x}")) for x in "ab"]
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (pairs.join(sides[0], "a").join(sides[1], "b").filter(F.arrays_overlap("front_a", "front_b"))
            .filter(common * (5 + FIFTHS) >= (F.col("n_a") + F.col("n_b")) * FIFTHS).select("a", "b"))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Component of every set (digest, n, tokens) that is linked to another: node, component."""
    sets = _shared_tokens(sets).checkpoint()
    shared = F.size("tokens")
    # `left`: tokens from this one on, which are all that two sets can share if it is the first they share
    fronts = (sets.select("digest", "n", shared.alias("shared"), F.posexplode("front").alias("place", "token"))
              .withColumn("left", F.col("shared") - F.col("place")).drop("place"))

    leaders = fronts.groupBy("token").agg(F.min(F.struct(F.col("n") - F.col("shared"), "digest")).alias("leader"))
    stars = (fronts.join(leaders, "token").groupBy(F.col("digest").alias("b")).agg(F.min("leader").alias("leader"))
             .select(F.col("leader.digest").alias("a"), "b"))
    links = _linked(stars.filter("a != b"), sets).checkpoint()

    joined = components(links).withColumnRenamed("node", "digest")
    fronts = fronts.join(joined, "digest", "left").withColumn("component", F.coalesce("component", "digest")).checkpoint()
    mixed = (fronts.groupBy("token", "component").agg(F.count("*").alias("sets"))
             .groupBy("token").agg(F.count("*").alias("components"), F.max(F.struct("sets", "component")).alias("main"))
             .filter("components > 1").select("token", F.col("main.component").alias("main")))
    fronts = fronts.join(mixed, "token")
    a, b = (fronts.select("token", "main", *(F.col(c).alias(f"{c}_{x}") for c in ("digest", "n", "left", "component")))
            for x in "ab")
    # every pair across components has a side outside the token's main one
    rest = (a.filter("component_a != main").join(b.drop("main"), "token").filter("component_a != component_b")
            .filter((F.col("component_b") == F.col("main")) | (F.col("digest_a") < F.col("digest_b")))
            .filter(F.least("left_a", "left_b") * (5 + FIFTHS) >= (F.col("n_a") + F.col("n_b")) * FIFTHS)
            .select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")).distinct())
    return components(links.unionAll(_linked(rest, sets)))


def near_duplicates(docs: DataFrame, size: int = 5, blocks: int = 1 << 16) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked if their sets of word runs have an intersection of at
    least 4/5 of their union; `component_id` is the smallest doc_id that links
    lead to. A text of fewer than `size` words is one run; one without words, or
    null, is empty and linked to nothing. Equal rows share a component. `blocks`
    fixes the size of the filter (32 bytes each) for texts to read again.
    """
    sess.ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    sets = shingle_sets(docs, size)
    members = sets.select("row", "n", "digest").checkpoint()
    chosen = _may_have_partners(sets, members).checkpoint()
    again = docs.filter(bloom_filter(chosen.select(F.col("row").alias("key")), blocks)(F.col("row")))
    found = similar_sets(shingle_sets(again, size).drop("digest").join(chosen, "row")
                         .dropDuplicates(["digest"]).select("digest", "n", "tokens").checkpoint())

    labelled = (docs.select("doc_id", "row").join(members.distinct(), "row")
                .join(found.withColumnRenamed("node", "digest"), "digest", "left")
                .withColumn("label", F.when(F.col("n") > 0, F.coalesce("component", "digest")).otherwise(F.col("row"))))
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "label").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
