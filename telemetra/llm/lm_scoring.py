"""Language-model scores by stupid backoff, with counts of the whole corpus.

A word's score is the relative frequency of the word pair it closes, or, if no
two documents have that pair, a fixed share of the word's own frequency. Texts
are dealt to blocks. Each block sends its distinct words and pairs, sorted, to
the ranges of hashes they fall in, which add them up and answer with one total
for each. A range's answer keeps the order of the question, so that neither
words nor texts travel with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.word_hashes import hashed_words
from telemetra.sources.tables import read_table

#: Share of a word's own frequency that it scores after an unknown pair.
BACKOFF = 0.4

#: Bytes of text for each block of texts and for each range of hashes; bounds what a task holds at once.
BLOCK_BYTES = 1 << 22


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, all lowest bytes first: leading zeros stand together and compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _terms(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, then of their pairs; the row that each is from; and which words close a pair.

    A pair's hash is its first word's, turned by one bit, XOR its second word's.
    """
    words, rows, start = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
    for batch in block.select(["text"]).to_batches():
        for found in hashed_words(batch.column(0)):
            words.append(found.hashes)
            rows.append(np.repeat(np.arange(len(found)) + start + found.first_row, np.diff(found.offsets)))
        start += batch.num_rows
    words, rows = np.concatenate(words), np.concatenate(rows)
    closing = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    first = words[closing - 1]
    pairs = (first << np.uint64(1) | first >> np.uint64(63)) ^ words[closing]
    return np.concatenate([words, pairs]), np.concatenate([rows, rows[closing]]), closing


def score_texts(docs: DataFrame, backoff: float = BACKOFF, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per doc_id of `docs` (doc_id, text): doc_id, words, log_score (sum over the
    words) and mean_score (per word; null without words).

    Counts are those of all texts given. A text's first word scores its own
    frequency. Null texts count as empty; rows that repeat a doc_id are scored as
    one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size, all_words = docs.agg(F.sum(F.octet_length("text")), F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()
    parts = (size or 0) // block_bytes + 1
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts if parts > 1 else 0)

    def ask(block: pa.Table) -> pa.Table:
        """The block's distinct terms by range: gaps between their hashes, and twice their count, plus one if
        several texts have them."""
        terms, rows, _ = _terms(block)
        found, at, place, n = np.unique(terms, return_index=True, return_inverse=True, return_counts=True)
        several = np.bincount(place, rows != rows[at][place], len(found)) > 0
        cuts = np.searchsorted(found, edges)
        return pa.table({
            "block": pa.array(np.full(parts, block["block"][0].as_py())), "part": pa.array(np.arange(parts)),
            "gaps": pa.array([_packed(np.diff(own, prepend=np.uint64(0))) for own in np.split(found, cuts)], pa.binary()),
            "counts": pa.array([_packed(own) for own in np.split(2 * n + several, cuts)], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        """The total of every term asked for, in the same order; 0 if only one text has it."""
        terms = [np.cumsum(_unpacked(gaps)) for gaps in asked["gaps"]]
        counts = np.concatenate([_unpacked(own) for own in asked["counts"]])
        found, place = np.unique(np.concatenate(terms), return_inverse=True)
        texts = np.bincount(place, 1 + counts % 2, len(found))
        totals = np.where(texts > 1, np.bincount(place, counts // 2, len(found)), 0)[place]
        return pa.table({
            "block": asked["block"], "part": asked["part"],
            "totals": pa.array(map(_packed, np.split(totals, np.cumsum([len(own) for own in terms])[:-1])), pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        terms, rows, closing = _terms(block)
        _, place, n = np.unique(terms, return_inverse=True, return_counts=True)
        shared = np.concatenate([_unpacked(own) for own in answers.sort_by("part")["totals"]])[place]
        words = len(terms) - len(closing)
        total = np.maximum(shared, n[place].astype(np.uint64))[:words]  # a text's own words are all in this block
        scores, pairs = np.log(total / (all_words or 1)), shared[words:]
        scores[closing] += np.log(backoff)
        known = closing[pairs > 0]
        scores[known] = np.log(pairs[pairs > 0] / total[known - 1])
        rows = rows[:words]
        return pa.table({"doc_id": block["doc_id"], "words": pa.array(np.bincount(rows, minlength=len(block))),
                         "score": pa.array(np.bincount(rows, scores, len(block)))})

    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("block"))
    asked = texts.groupBy("block").applyInArrow(ask, "block long, part long, gaps binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block long, part long, totals binary")
    scores = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, words long, score double")
    return scores.groupBy("doc_id").agg(F.sum("words").alias("words"), F.sum("score").alias("log_score")).withColumn(
        "mean_score", F.when(F.col("words") > 0, F.col("log_score") / F.col("words")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document under the counts of the whole corpus."""
    return score_texts(read_table(spark, folder, "documents"))
