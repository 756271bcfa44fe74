"""Ranked search over whole documents without an index of them.

The terms of all items form one Aho-Corasick automaton. A blank guards both ends
of every term, so that only whole terms of a text match. Documents are read
twice: once to count the documents that hold each term, once to score them. Only
the best documents of a task leave it, so what is shuffled doesn't grow with the
texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A term: ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The same for the bytes of a text: A-Z in lower case, what stands in no term a blank.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))

#: Numbers that scoring holds at once, for some documents and all items.
CELLS = 1 << 22


def distinct_terms(text: Column) -> Column:
    """The different terms of a text, in lower case; none for null."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(TERM), F.lit(0))
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


class Hits(NamedTuple):
    """What the automaton finds in some texts: all their terms (`length`, by text), and one
    entry per text and term found, ordered by text."""
    length: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


class TermScanner:
    """Finds given terms, numbered as listed, in many texts at once."""

    def __init__(self, terms: list[str]):
        self.size = len(terms)
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Hits:
        """Hits in texts; null counts as empty."""
        texts = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        plain = b" ".join([b"", *texts, b""]).translate(_PLAIN)
        blank = np.frombuffer(plain, np.uint8) == 32
        begins = np.flatnonzero(blank[:-1] & ~blank[1:])
        length = np.diff(np.searchsorted(begins, starts))
        # one character a byte, so that positions are those of the bytes
        matches = self.automaton.iter(plain.decode("latin-1")) if self.size else ()
        found = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2)
        text = np.searchsorted(starts, found[:, 0] - 1, side="right") - 1
        pairs, times = np.unique(text * max(self.size, 1) + found[:, 1], return_counts=True)
        return Hits(length, pairs // max(self.size, 1), pairs % max(self.size, 1), times)


class BestOfEach:
    """The `k` best documents of each of `items` items, equal scores by ascending document."""

    def __init__(self, k: int, items: int):
        self.k, self.items = k, items
        self.least = np.ones(items, np.int64)  # a lower score can't enter any more
        self.kept = np.empty((3, 0), np.int64)  # item, document, score
        self.new: list[np.ndarray] = []

    def add(self, documents: np.ndarray, scores: np.ndarray) -> None:
        """Enter documents with their scores for all items (one row a document)."""
        row, item = np.nonzero(scores >= self.least)
        self.new.append(np.stack([item, documents[row], scores[row, item]]))
        if sum(rows.shape[1] for rows in self.new) > CELLS // 4:
            self.settle()

    def settle(self) -> np.ndarray:
        """Drop what is not among the best, and return the rest."""
        rows = np.concatenate([self.kept, *self.new], axis=1)
        item, document, score = rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        self.kept, self.new = rows[:, rank < self.k], []
        return self.kept


def _scan_statistics(documents: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term at all, their terms with repeats, and how many documents hold each of `terms`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner(terms)
        holding, filled, total = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            hits = scanner.scan(batch.column(0))
            holding += np.bincount(hits.term, minlength=len(terms))
            filled += int((hits.length > 0).sum())
            total += int(hits.length.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, held]), pa.array(np.r_[filled, total, holding[held]])],
                                         names=["term", "n"])

    # one row a term at most
    counts = dict(documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
                  .toPandas().itertuples(index=False, name=None))
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(t, 0) for t in range(len(terms))], np.int64)


def _best_of_block(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Candidates (item_id, doc_id, score) for items (item_id, terms) that fit one automaton."""
    listed = items.toArrow()
    ids, per_item = listed.column("item_id").combine_chunks(), listed.column("terms").to_pylist()
    terms = sorted(set(chain.from_iterable(per_item)))
    number = {term: i for i, term in enumerate(terms)}
    uses = np.array([(number[term], item) for item, own in enumerate(per_item) for term in own],
                    np.int64).reshape(-1, 2)
    uses = uses[np.argsort(uses[:, 0], kind="stable")]
    first_use = np.searchsorted(uses[:, 0], np.arange(len(terms) + 1))

    filled, total, holding = _scan_statistics(documents, terms)
    weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = TermScanner(terms), BestOfEach(k, len(ids))
        items_of = np.diff(first_use)
        for batch in batches:
            hits = scanner.scan(batch.column(1))
            # a document without an id comes after all others of its score
            documents = batch.column(0).fill_null(np.iinfo(np.int64).max).to_numpy()
            mean = 50 + 50 * hits.length * filled // max(total, 1)
            value = weight[hits.term] * (10**9 * hits.times // (1000 * hits.times + 20 * mean[hits.text]))
            work = np.cumsum(np.bincount(hits.text, items_of[hits.term], len(documents)) + len(ids))
            cuts = np.r_[0, np.flatnonzero(np.diff(work // CELLS)) + 1, len(documents)]
            for a, b in zip(cuts, cuts[1:]):
                here = slice(*np.searchsorted(hits.text, [a, b]))
                n = items_of[hits.term[here]]
                use = np.arange(n.sum()) + np.repeat(first_use[hits.term[here]] - np.cumsum(n) + n, n)
                cell = np.repeat(hits.text[here] - a, n) * len(ids) + uses[use, 1]
                # sums stay far below 2**53, so doubles hold them exactly
                sums = np.bincount(cell, np.repeat(value[here], n), (b - a) * len(ids))
                best.add(documents[a:b], sums.astype(np.int64).reshape(b - a, len(ids)))
        item, document, points = best.settle()
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(item)), pa.array(document, mask=document == np.iinfo(np.int64).max), pa.array(points)],
            names=["item_id", "doc_id", "score"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"item_id {id_type}, doc_id long, score long")


def ranked_search(documents: DataFrame, items: DataFrame, k: int = 50, terms_at_once: int = 4_000_000) -> DataFrame:
    """The `k` best of `documents` (doc_id, text) for each of `items` (item_id, text): item_id, rank, doc_id, score.

    A document scores for every different term of the item that it holds: more the
    rarer the term is among documents, the more often it occurs, and the shorter the
    document is against the mean. Equal scores rank by ascending doc_id, a null one
    last; documents with score 0 are left out. Rows with the same item_id are one
    item with the terms of all. Repeated documents each count and rank. A null text
    has no terms; an item without terms, or an empty table, gives no rows. Other
    columns are ignored.

    Items beyond `terms_at_once` terms in all are searched in several scans, each
    with an automaton that fits a task.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (items.select("item_id", F.explode(distinct_terms(F.col("text"))).alias("term"))
             .groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    blocks = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 1) / terms_at_once)
    found = reduce(DataFrame.unionAll, (
        _best_of_block(documents, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
        for block in range(blocks)))
    # candidates come from every task, so they first compete in groups
    group = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", group).orderBy(*order)))
            .filter(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
