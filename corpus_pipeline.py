"""Turn a folder of documents into packed training sequences, stage by stage.

Every stage takes what the one before kept, and its result is written as Parquet
before the next one starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.llm.decontamination import benchmark_overlaps
from telemetra.llm.line_templates import drop_recurring_lines
from telemetra.llm.packing import pack
from telemetra.llm.quality import fit_on_labels, score_quality
from telemetra.llm.similarity_join import near_duplicates
from telemetra.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from table `labels`."""
    sess.configure(spark)
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    scored = score_quality(docs.select("text", F.struct("*").alias("document")), model)
    return scored.filter("predicted = 1").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across them; one that has no words left goes."""
    sess.configure(spark)
    shorter = drop_recurring_lines(docs).filter(r"dropped_lines = 0 or text rlike '\\S'")
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text").cast("long"))
                                     .otherwise(F.col("n_chars")))
    return shorter.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest doc_id."""
    sess.configure(spark)
    first = (near_duplicates(docs).filter("doc_id <=> component_id")
             .select(F.col("doc_id").alias("first_id")).distinct())
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of table `benchmark`."""
    sess.configure(spark)
    leaks = benchmark_overlaps(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    sess.configure(spark)
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered_parts=100_000)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to table `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = sess.scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
