"""Quality classifier: logistic regression on hashed word n-grams.

Features are runs of one and two words, and runs of one to three word shapes
(capitals, symbols, length, repetition of the word before), hashed into a fixed
table. A feature's value is its count over the text's words, so a score is one
sparse dot product. Weights come from follow-the-regularised-leader updates, run
on shards of a bounded sample side by side and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.language_id import fold
from telemetra.llm.word_hashes import Words, constants, hashed_words, mix
from telemetra.sources.tables import read_table

TABLE_BITS = 18
#: A document whose score reaches this counts as good.
ACCEPT_FROM = 0.3

_PAIR = constants(3, seed=3)
_SHAPE = constants(4096, seed=4)


def _count_in_words(words: Words, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each word are marked."""
    sums = np.r_[0, np.cumsum(marked, dtype=np.int32)]
    return sums[words.ends] - sums[words.starts]


def _kinds(of: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in of]] = True
    return table


_CAPITALS = _kinds("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _kinds("0123456789")
_SYMBOLS = _kinds("!\"#$%&*+/:;<=>?@[\\]^_`{|}~")


def _shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape."""
    length = np.minimum(np.log2(words.ends - words.starts + 1).astype(np.int64), 7)
    repeated = np.r_[False, words.hashes[1:] == words.hashes[:-1]] if len(words.hashes) else np.zeros(0, dtype=bool)
    code = length
    for marks in (_CAPITALS, _DIGITS, _SYMBOLS):
        code = code * 3 + np.minimum(_count_in_words(words, marks[words.data]), 2)
    return _SHAPE[code * 2 + repeated]


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of the n-grams that start at each word (one row per kind of
    n-gram), and which of them end within the same text."""
    n = len(words.hashes)
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
    slots, valid = [], []
    for units, sizes in ((words.hashes, 2), (_shapes(words), 3)):
        total = np.zeros(n, dtype=np.uint64)
        for size in range(sizes):
            total[:n - size] += mix(units[size:] * _PAIR[size])
            slots.append((mix(total + np.uint64(size)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
            valid.append(left > size)
    return np.array(slots), np.array(valid)


@dataclass
class QualityModel:
    """Weights of the hashed features, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; a text without words has the bias alone."""
        scores = np.zeros(len(texts))
        for words in hashed_words(texts):
            slots, valid = features(words)
            sums = np.r_[0, np.cumsum((self.weights[slots] * valid).sum(axis=0, dtype=np.float64))]
            counts = np.diff(words.offsets)
            scores[words.first_row:words.first_row + len(words)] = (
                np.diff(sums[words.offsets]) / np.maximum(counts, 1))
        return 1 / (1 + np.exp(-np.clip(scores + self.bias, -30, 30)))


def _counted(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each text its features, how often each occurs, and its number of words.

    The texts' arrays are parts of one, with small numbers, so that many texts can be held.
    """
    slots, valid = features(words)
    length = np.diff(words.offsets)
    text = np.repeat(np.arange(len(words)) << TABLE_BITS, length)
    found, times = np.unique((text | slots)[valid], return_counts=True)
    at, times = (found & (2**TABLE_BITS - 1)).astype(np.int32), times.astype(np.int32)
    bounds = np.searchsorted(found, np.arange(len(words) + 1) << TABLE_BITS)
    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
        yield at[start:end], times[start:end], int(length[i])


def _train(examples: list[tuple[np.ndarray, np.ndarray, int, float]], epochs: int, rate: float,
           l1: float, l2: float) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates; the last one is the bias."""
    z, n = np.zeros((2, 2**TABLE_BITS + 1))
    order = np.random.default_rng(5)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((0.1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, times, length, label = examples[i]
            at, value = np.append(at, 2**TABLE_BITS), np.append(times / max(1, length), 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label
            gradient = error * value
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None))


def sampled(rows: DataFrame, max_rows: int) -> DataFrame:
    """All rows, or a random sample of about `max_rows` if there are more."""
    count = rows.count()
    return rows if count <= max_rows else rows.sample(max_rows / count, seed=7)


def fit(labelled: DataFrame, shards: int = 6, epochs: int = 4, rate: float = 1.0,
        l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Learn from columns `text` and `quality` (0 or 1); rows with a null label are left out.

    Every shard is held in one task, so give a bounded sample. Without labelled
    rows every text scores 0.5.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for words in hashed_words(batch.column(0)):
                examples += [(*counted, labels[words.first_row + i]) for i, counted in enumerate(_counted(words))]
        if examples:
            weights = _train(examples, epochs, rate, l1, l2).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"n": [len(examples)], "weights": [weights.tobytes()]})

    shares = (labelled.select("text", F.col("quality").cast("double")).filter("quality is not null")
              .repartition(shards).mapInArrow(train, "n long, weights binary").collect())
    if not shares:
        return QualityModel(np.zeros(2**TABLE_BITS, dtype=np.float32), 0.0)
    weights = np.average([np.frombuffer(s["weights"], dtype=np.float32) for s in shares], axis=0,
                         weights=[s["n"] for s in shares])
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def score_quality(docs: DataFrame, model: QualityModel, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from `accept_from` on) for column `text`, read whole.

    A null text counts as empty. Columns of these names that the input already
    has are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # texts stay as Arrow holds them: as Python strings they would take several times the memory
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= accept_from).cast("int"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> QualityModel:
    """Learn from `docs` (doc_id, text) by `labels` (doc_id, quality), from a random
    sample of about `max_documents` labels if there are more.

    A document with several labels counts once, with the mean of them.
    """
    chosen = sampled(labels.filter("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality")),
                     max_documents)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    scored = score_quality(docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out")),
                           fit_on_labels(docs, labels))
    return scored.select("doc_id", "held_out", "score", "predicted")
