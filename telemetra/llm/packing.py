"""Packing of tokenised documents into fixed windows by the sum-of-squares rule.

Each task packs its documents online. A document's full windows stand alone;
its rest goes to the fill level that keeps the sum of squared counts of
partially filled windows lowest, which keeps levels varied, so that later rests
find a window they complete. Windows still open at the end of a task complete
each other, cutting documents where needed, and the last one is split into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from telemetra.sources.tables import read_table

#: Distinct parts of texts whose ids a Python worker remembers before it starts afresh.
REMEMBERED_PARTS = 1_000_000
#: Texts encoded together.
TEXTS_AT_ONCE = 100
#: Pieces gathered before they are handed to Spark.
PIECES_AT_ONCE = 2_000

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, ids binary")


class WordIds:
    """Token ids (little-endian unsigned 32-bit) of texts.

    The vocabulary's tokens never span white space, so the ids of a text are
    those of its parts in order, and each distinct part is encoded once. New
    words are encoded together; every word ends in a token that marks its end.
    """

    def __init__(self, tokenizer: Tokenizer, remembered_parts: int = REMEMBERED_PARTS) -> None:
        self.tokenizer, self.remembered_parts = tokenizer, remembered_parts
        self.known: dict[str, bytes] = {"": b""}
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn_words(self, words: list[str]) -> None:
        """Encode words made of letters alone."""
        ids = self._encode(" ".join(words))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            data, start = ids.tobytes(), 0
            for word, end in zip(words, (4 * ends).tolist()):
                self.known[word] = data[start:end]
                start = end
        else:
            for word in words:
                self.known[word] = self._encode(word).tobytes()

    def _ends_apart(self, word: str) -> bool:
        """Whether punctuation after a word never shares a token with it: the word is of
        letters and digits, and still ends in one when normalised."""
        return word.isalnum() and (word.isascii() or self.tokenizer.normalizer is None
                                   or self.tokenizer.normalizer.normalize_str(word)[-1:].isalnum())

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of parts not seen before: words, with or without closing punctuation."""
        split = {}
        for part in parts:
            word = part.rstrip(punctuation)
            split[part] = (word.lower() if word.isascii() else word, part[len(word):])
        self._learn_words([w for w in {word for word, _ in split.values()} if w not in self.known and w.isalpha()])
        for part, (word, tail) in split.items():
            if tail not in self.known:
                self.known[tail] = self._encode(tail).tobytes()
            if word in self.known and (not word or not tail or self._ends_apart(word)):
                self.known[part] = self.known[word] + self.known[tail]
            else:
                self.known[part] = self._encode(part).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered_parts:
            self.known = {"": b""}
        split = [text.replace("\n", " ").replace("\t", " ").split(" ") for text in texts]
        self._learn({part for parts in split for part in parts if part not in self.known})
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=1)
def word_ids(vocabulary: str, remembered_parts: int) -> WordIds:
    """Ids by a tokenizer file's content, kept from task to task."""
    return WordIds(Tokenizer.from_str(vocabulary), remembered_parts)


class Packer:
    """Online sum-of-squares packing. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, dtype=np.int64)  # open windows by tokens filled
        self.open: dict[int, list[list[tuple]]] = {}

    def place(self, piece: tuple) -> list[tuple] | None:
        """Put a piece shorter than the window where it fits best; return a window it completes."""
        size, room = len(piece[2]) // 4, self.window - len(piece[2]) // 4
        filled, grown = self.levels[:room + 1], self.levels[size:]
        change = np.where(filled > 0, 2 * (grown - filled + 1), np.iinfo(np.int64).max)
        if filled[room] > 0:
            change[room] = 1 - 2 * filled[room]  # a complete window is no longer counted
        change[0] = 1 + 2 * grown[0]  # a new window
        level = int(change.argmin())
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        self.levels[level + size] += 1
        self.open.setdefault(level + size, []).append(pieces)
        return None

    def close(self) -> Iterator[list[tuple]]:
        """Complete the fullest open windows with pieces of the emptiest; split the last one."""
        left = [(level, pieces) for level in sorted(self.open) for pieces in self.open[level]]
        low, high = 0, len(left) - 1
        donor: list[tuple] = []
        while low <= high:
            level, pieces = left[high]
            high -= 1
            while level < self.window and (donor or low <= high):
                if not donor:
                    donor = left[low][1]
                    low += 1
                taken, donor = cut(donor, self.window - level)
                pieces += taken
                level += sum(len(p[2]) // 4 for p in taken)
            if level == self.window:
                yield pieces
            else:
                donor = pieces
        while donor:
            tokens = sum(len(p[2]) // 4 for p in donor)
            if tokens > self.window:
                taken, donor = cut(donor, self.window)
            else:
                taken, donor = cut(donor, 1 << (tokens.bit_length() - 1))
            yield taken


def cut(pieces: list[tuple], tokens: int) -> tuple[list[tuple], list[tuple]]:
    """Split pieces in two after `tokens` tokens, cutting a document where that falls inside."""
    taken, rest = [], []
    for doc, start, ids, total in pieces:
        here = min(tokens, len(ids) // 4)
        tokens -= here
        if here:
            taken.append((doc, start, ids[:4 * here], total))
        if 4 * here < len(ids):
            rest.append((doc, start + here, ids[4 * here:], total))
    return taken, rest


def pack(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
         with_ids: bool = True, remembered_parts: int = REMEMBERED_PARTS) -> DataFrame:
    """Pack columns `doc_id` and `text` into sequences of at most `window` tokens (a power of two).

    A document's tokens are those of the tokenizer file plus `end_id`; a null or
    empty text has that one alone. One row per piece of a document: its place in
    the document (`start`, `length`, of `doc_tokens`) and in the sequence
    (`sequence_id`, `offset`), and its ids, as little-endian unsigned 32-bit
    values if `with_ids`. Every token lies in exactly one piece. Repeated rows are packed
    each on their own; other columns are left out. Python workers remember the ids of
    `remembered_parts` words, also for their next task, in about 250 bytes each; give
    fewer if other work needs the executors' memory.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(vocabulary.value, remembered_parts), Packer(window)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def emit(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset,
                             ids if with_ids else None))
                offset += len(ids) // 4
            sequence += 1

        def taken() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 7 + [pa.binary()])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return batch

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                docs, texts = (column.to_pylist() for column in batch.slice(first, TEXTS_AT_ONCE).columns)
                yield from zip(docs, (ids + end for ids in words.encode([text or "" for text in texts])))

        for batch in batches:
            for doc, ids in encoded(batch):
                total = len(ids) // 4
                full = total - total % window
                for start in range(0, full, window):
                    emit([(doc, start, ids[4 * start:4 * (start + window)], total)])
                if full < total and (done := packer.place((doc, full, ids[4 * full:], total))):
                    emit(done)
                if len(rows) >= PIECES_AT_ONCE:
                    yield taken()
        for pieces in packer.close():
            emit(pieces)
        if rows:
            yield taken()

    return docs.select("doc_id", "text").mapInArrow(pack_task, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in 4096-token training sequences."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), vocabulary, with_ids=False).drop("ids")
