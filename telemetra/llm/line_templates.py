"""Line de-duplication with a log-template tree.

Lines are parsed to a leaf of a tree of fixed depth: by their number of words,
then by their leading words, where words with digits count as a variable field.
In a leaf, lines that agree with its most frequent line in most places share
that line's template, so other variable fields are generalised too; the same is
repeated on the lines left over. Lines whose template recurs across documents
are dropped, but for the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra import session as sess
from telemetra.llm.word_hashes import Words, constants, hashed_words, mix
from telemetra.sources.tables import read_table

LEADING_WORDS = 3
#: The words after the leading ones are summed up in this many bytes.
PLACES = 16
#: Words that lines with other differences than digits must have in common at least.
LEAST_FIXED = 9

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_STEPS = constants(LEADING_WORDS + 1, seed=6)


def _parse(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number, leaf and places (as two 64-bit columns) of every line that has enough words.

    The words after the leading ones fill up to `PLACES` places, one each, or more
    in a longer line. Fewer places take more bytes each: byte i belongs to place i
    modulo their number, which the lowest bits of the leaf tell (less one).
    """
    digits = np.r_[0, np.cumsum(_DIGIT[words.data])]
    fields = np.where(digits[words.ends] > digits[words.starts], np.uint64(1), words.hashes)
    text = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    breaks = np.r_[0, np.cumsum(words.data == 10)]
    line = breaks[words.starts]
    first = np.flatnonzero(np.r_[True, (np.diff(line) > 0) | (np.diff(text) > 0)])
    length = np.diff(np.r_[first, len(fields)])
    at = np.arange(len(fields)) - np.repeat(first, length)

    others = np.maximum(length - LEADING_WORDS, 1)
    filled = np.minimum(others, PLACES)
    later = np.flatnonzero(at >= LEADING_WORDS)
    own = np.repeat(np.arange(len(first)), length)[later]
    place = own * PLACES + (at[later] - LEADING_WORDS) * filled[own] // others[own]
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    sums = mix(np.add.reduceat(mix(fields[later] + at[later].astype(np.uint64)), starts))
    place, step = place[starts], filled[own[starts]]
    places = np.zeros(len(first) * PLACES, dtype=np.uint8)
    for i in range(8):
        fits = np.flatnonzero((i + 1) * step <= PLACES)
        places[place[fits] + i * step[fits]] = (sums[fits] >> np.uint64(8 * i)).astype(np.uint8)

    long = np.flatnonzero(length >= least_words)
    leaf = length[long].astype(np.uint64) * _STEPS[-1]
    for i in range(LEADING_WORDS):
        leaf = mix(leaf + fields[np.minimum(first[long] + i, len(fields) - 1)] * _STEPS[i])
    leaf = leaf & ~np.uint64(PLACES - 1) | (filled[long] - 1).astype(np.uint64)
    row = text[first[long]]
    text_starts = words.text_starts[row]
    return row, line[first[long]] - breaks[text_starts], leaf.view(np.int64), places.view(np.int64).reshape(-1, 2)[long]


def _first_alike(leaf: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each line, the line whose template it has: the first one, among those that
    have their own, with which three quarters of its filled places agree.

    Lines come leaf by leaf, the most frequent first, as rows of `PLACES` bytes.
    With the places dealt to one part more than may differ, lines that are alike
    have all of some part in common, so only those are compared.
    """
    filled = (leaf & (PLACES - 1)) + 1
    may_differ = filled // 4
    part = (np.arange(PLACES) % filled[:, None] % (may_differ + 1)[:, None]).astype(np.uint8)
    crowded = np.zeros(len(leaf), dtype=bool)
    sharing = []
    for i in range(PLACES // 4 + 1):
        rows = np.flatnonzero(may_differ >= i)
        own = np.where(part[rows] == i, places[rows], np.uint8(0)).view(np.uint64)
        key = mix(mix(mix(leaf[rows].view(np.uint64)) + own[:, 0]) + own[:, 1])
        order = np.argsort(key, kind="stable")
        key, rows = key[order], rows[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
        size = np.diff(np.r_[first, len(key)])
        start, end = np.zeros((2, len(leaf)), dtype=np.int64)
        start[rows], end[rows] = np.repeat(first, size), np.repeat(first + size, size)
        crowded[rows] |= np.repeat(size > 1, size)
        sharing.append((rows, start, end))

    found = np.where(crowded, -1, np.arange(len(leaf)))
    for line in np.flatnonzero(crowded):
        if found[line] < 0:
            near = np.concatenate([rows[start[line]:end[line]] for rows, start, end in sharing])
            near = near[found[near] < 0]
            n = filled[line]
            differ = (places[near] != places[line])[:, :PLACES // n * n].reshape(len(near), -1, n)
            found[near[differ.any(axis=1).sum(axis=1) <= may_differ[line]]] = line
    return found


def _whole_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by leaf, cut anew so that none ends within a leaf."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            leaf = batch.column("leaf").to_numpy()
            if held and held[-1].column("leaf")[0].as_py() == leaf[-1]:
                held.append(batch)
            else:
                last = int(np.searchsorted(leaf, leaf[-1]))
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _generalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines (leaf, p0, p1) that share a template, and the line it is taken from (t0, t1)."""
    for table in _whole_leaves(batches):
        leaf, p0, p1 = (table.column(name).to_numpy() for name in ("leaf", "p0", "p1"))
        found = _first_alike(leaf, np.stack([p0, p1], axis=1).view(np.uint8))
        filled = (leaf & (PLACES - 1)) + 1
        shared = np.bincount(found, minlength=len(found))[found] > 1
        others = np.flatnonzero(shared & (filled - filled // 4 + LEADING_WORDS >= LEAST_FIXED))
        yield pa.RecordBatch.from_pydict({"leaf": leaf[others], "p0": p0[others], "p1": p1[others],
                                          "t0": p0[found[others]], "t1": p1[found[others]]})


def parsed_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Lines of `docs` (doc_id, row, text): doc_id, row, line (number from 0), leaf and places (p0, p1)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(2)):
                if len(words.hashes):
                    row, line, leaf, places = _parse(words, least_words)
                    row = pa.array(row + words.first_row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), pa.array(line.astype(np.int32)),
                         pa.array(leaf), pa.array(places[:, 0].copy()), pa.array(places[:, 1].copy())],
                        names=["doc_id", "row", "line", "leaf", "p0", "p1"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row", "text").mapInArrow(
        parse, f"doc_id {kind}, row long, line int, leaf long, p0 long, p1 long")


def drop_recurring_lines(docs: DataFrame, least_documents: int = 2, least_words: int = 5,
                         least_varied: int = 5) -> DataFrame:
    """`docs` with recurring lines taken out of `text`, and their number in `dropped_lines`.

    A line recurs if at least `least_documents` documents have it, where all words
    with digits count as equal. Lines may also share a template with other words in
    places: they must agree in length, leading words and three quarters of the others,
    `LEAST_FIXED` words in all. As prose may agree by chance, that takes
    `least_varied` documents. The first line (by doc_id, then place) stays. Lines of
    fewer than `least_words` words always stay. Equal rows count as one document and are treated alike; a null text
    stays null.
    """
    sess.ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    lines = parsed_lines(docs.select("doc_id", F.col("_row").alias("row"), "text"), least_words).checkpoint()

    leaves = (lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("row").alias("low"), F.max("row").alias("high"))
              .filter((F.col("n") >= least_documents) & (F.col("low") < F.col("high"))).select("leaf"))
    shared = lines.join(leaves, "leaf")
    generalised = (shared.groupBy("leaf", "p0", "p1").agg(F.count("*").alias("n")).repartition("leaf")
                   .sortWithinPartitions("leaf", F.desc("n"), "p0", "p1")
                   .mapInArrow(_generalise, "leaf long, p0 long, p1 long, t0 long, t1 long"))
    exact, varied = F.xxhash64("leaf", "p0", "p1"), F.xxhash64(F.lit(1), "leaf", "t0", "t1")
    templates = F.when(F.col("t0").isNull(), F.array(F.struct(exact.alias("id"), F.lit(least_documents).alias("least")))).otherwise(
        F.array(F.struct(exact.alias("id"), F.lit(least_documents).alias("least")),
                F.struct(varied.alias("id"), F.lit(max(least_documents, least_varied)).alias("least"))))
    in_templates = shared.join(generalised, ["leaf", "p0", "p1"], "left").select(
        "row", "line", F.struct("doc_id", "row", "line").alias("place"), F.explode(templates).alias("template"))
    recurring = (in_templates.groupBy("template", "row").agg(F.min("place").alias("place"))
                 .groupBy("template").agg(F.count("*").alias("documents"), F.min("place").alias("first"))
                 .filter(F.col("documents") >= F.col("template.least")).drop("documents"))
    dropped = (in_templates.join(recurring, "template").filter("not place <=> first")
               .groupBy("row").agg(F.collect_set("line").alias("_dropped")).withColumnRenamed("row", "_row"))

    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    return docs.join(dropped, "_row", "left").withColumns({
        "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "dropped_lines": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")),
    }).drop("_row", "_dropped")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
