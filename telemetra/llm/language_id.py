"""Language identification by words, backing off to character n-grams.

A word seen in training adds, for each language, the logarithm of its relative
frequency there. An unseen word is scored by the longest of its character
n-grams that training has seen (four characters first, then three, two, one).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.sources.tables import read_table

UNDETERMINED = "und"
LONGEST_NGRAM = 4

_WORD = re.compile(r"[^\W\d_]+")
_PART_SCHEMA = "lang string, size int, part string, n long"


def _ngrams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked; single characters are unmarked."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def _count_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch and language: how often each word (size 0) and each n-gram occurs."""
    for batch in batches:
        words: dict[str, Counter] = {}
        for text, lang in zip(batch["text"], batch["lang"]):
            words.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        rows = []
        for lang, counts in words.items():
            rows += [(lang, 0, word, n) for word, n in counts.items()]
            for size in range(1, LONGEST_NGRAM + 1):
                grams: Counter = Counter()
                for word, n in counts.items():
                    for gram in _ngrams(word, size):
                        grams[gram] += n
                rows += [(lang, size, gram, n) for gram, n in grams.items()]
        yield pd.DataFrame(rows, columns=["lang", "size", "part", "n"])


@dataclass
class LanguageModel:
    """Log frequencies by language: row `parts[size][part]` of `scores`; size 0 holds words."""

    languages: list[str]
    parts: list[dict[str, int]]
    scores: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        """Mean score of the longest n-grams of an unseen word that training has seen."""
        for size in range(LONGEST_NGRAM, 0, -1):
            known = self.parts[size]
            rows = [known[gram] for gram in _ngrams(word, size) if gram in known]
            if rows:
                return self.scores[rows].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        words = Counter(_WORD.findall(text.lower())) if text else {}
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        known = self.parts[0]
        rows, times = [], []
        total = np.zeros(len(self.languages))
        for word, n in words.items():
            row = known.get(word)
            if row is None:
                total += n * self.unseen(word)
            else:
                rows.append(row)
                times.append(n)
        total += np.asarray(times, dtype=np.float64) @ self.scores[rows] if rows else 0
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def fit(labelled: DataFrame, max_documents: int = 10_000, max_parts: int = 200_000) -> LanguageModel:
    """Learn from columns `text` and `lang`; rows with a null in either are left out.

    Beyond `max_documents` rows a random sample of about that many is used. Of
    words, and of n-grams of each size, the `max_parts` most frequent entries are
    kept, which bounds the model. Without labelled rows every text is undetermined.
    """
    labelled = labelled.select("text", "lang").dropna()
    rows = labelled.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in rows)
    documents = sum(row["count"] for row in rows)
    if documents > max_documents:
        labelled = labelled.sample(max_documents / documents, seed=7)
    counts = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)).alias(f"n{i}")
              for i, lang in enumerate(languages)]
    by_part = (labelled.mapInPandas(_count_parts, _PART_SCHEMA)
               .groupBy("size", "part").agg(F.sum("n").alias("total"), *counts)).persist()
    parts, scores, first = [], [], 0
    for size in range(LONGEST_NGRAM + 1):
        table = by_part.filter(F.col("size") == size).orderBy(F.desc("total"), "part").limit(max_parts).toPandas()
        parts.append({part: first + i for i, part in enumerate(table["part"])})
        seen = table.iloc[:, 3:].to_numpy(dtype=np.float64)
        scores.append(np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * len(table) + 1)))
        first += len(table)
    by_part.unpersist()
    return LanguageModel(languages, parts, np.concatenate(scores).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) for column `text`, read whole.

    A null text, or one without a letter, is `und` with score 0. Columns of these
    names that the input already has are replaced; ties go to the first language
    by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("_found")).select(*kept, "_found.*")


def fold(doc_id: str, folds: int) -> Column:
    """Which of `folds` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    model = fit(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
