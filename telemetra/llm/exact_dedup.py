"""Exact de-duplication that no single large group of copies can slow down.

Digests alone tell which texts may have copies. Those texts are merged in three
steps that each compare the whole text: within a task before the shuffle, among
the rows of one salt of a digest, and among the winners of all salts. A group
that holds a third of all rows thus reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.tables import read_table


def exact_copies(docs: DataFrame, salts: int = 64) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as empty. The largest doc_id of
    a group stays (`keep_id`); a null doc_id only stays if the group has no other.
    Rows that repeat a doc_id with the same text count apart, and are all kept
    or all dropped.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_sha256", F.sha2("text", 256))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt")
    repeated = (texts.groupBy("text_sha256", salt).agg(F.count("*").alias("n"))
                .groupBy("text_sha256").agg(F.sum("n").alias("n")).filter("n > 1").select("text_sha256"))
    single = texts.drop("text").join(repeated, "text_sha256", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")

    copies = texts.join(repeated, "text_sha256", "left_semi")
    winners = (copies.groupBy("text_sha256", "text", salt)
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .groupBy("text_sha256", "text")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    members = copies.join(winners, ["text_sha256", "text"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(members).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_copies(read_table(spark, folder, "documents"))
