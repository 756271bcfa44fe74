"""Benchmark decontamination by spaced seeds.

A seed is the hash of some words of an eight-word span; each mask ignores fixed
positions, so a passage is still found when words at those positions were
replaced. Where a document and a benchmark item share a seed, the words around
it are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.tables import read_table

SPAN = 8
#: Positions of a span that each mask looks at.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 7))
#: Words compared at once around a hit, and the share of them that must agree.
WINDOW, AGREE = 13, 0.8
#: Benchmark seeds sent to every executor at once; a larger benchmark is searched in blocks.
SEEDS_AT_ONCE = 200_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(texts: DataFrame) -> DataFrame:
    """Every seed of column `words`, as columns `seed` and `at` (its first word), beside the others."""
    spans = texts.filter(F.size("words") >= SPAN).select("*", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)).alias("at"))
    hashes = [F.xxhash64(F.lit(i), *(F.get("words", F.col("at") + p) for p in mask)) for i, mask in enumerate(MASKS)]
    return spans.select("*", F.explode(F.array(*hashes)).alias("seed"))


def _agree() -> Column:
    """Whether some window of words around a shared seed has enough in common: `near`
    stands in the item, `here` in the document, which may begin `missing` words later."""
    same = F.transform("near", lambda word, i: F.coalesce(
        (F.get("here", i - F.col("missing")) == word).cast("int"), F.lit(0)))
    window = F.least(F.lit(WINDOW), F.size("near"))
    return F.exists(
        F.sequence(F.lit(1), F.size("near") - window + 1),
        lambda start: F.aggregate(F.slice(same, start, window), F.lit(0), lambda n, x: n + x) >= F.ceil(window * AGREE))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of `docs` (doc_id, text) and `benchmark` (item_id, text) that share a passage:
    doc_id, item_id, first_word (of the first shared seed in the document, from 0) and
    places (how many words of the document start a shared seed).

    A shared passage has 13 words in a row (or the whole item, from 8 words on) of
    which a fifth at most differ; case and punctuation don't count. Shorter items,
    null texts and empty ones match nothing. Rows that repeat an id give one pair.
    """
    reach = WINDOW - SPAN
    items = _seeds(benchmark.select("item_id", words_of(F.col("text")).alias("words"))).select(
        "seed", "item_id", F.col("at").alias("item_at"), F.least(F.lit(reach), "at").alias("before"),
        F.slice("words", F.greatest(F.col("at") - reach, F.lit(0)) + 1,
                F.least(F.lit(reach), "at") + SPAN + reach).alias("near"))
    blocks = -(-items.count() // SEEDS_AT_ONCE)
    if blocks == 0:
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word int, places long")
    found = _seeds(docs.select("doc_id", words_of(F.col("text")).alias("words")))
    hits = reduce(DataFrame.unionAll, (
        found.join(F.broadcast(items.filter(F.pmod("seed", F.lit(blocks)) == block)), "seed") for block in range(blocks)))
    # the comparison follows an aggregation, so that only places with a shared seed leave the compiled scan
    start = F.col("at") - F.col("before")
    places = hits.groupBy("doc_id", "item_id", "at", "item_at").agg(
        F.first("near").alias("near"), F.first(F.greatest(-start, F.lit(0))).alias("missing"),
        F.first(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("near"))).alias("here"))
    return places.filter(_agree()).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), F.count("*").alias("places"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they leak."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
