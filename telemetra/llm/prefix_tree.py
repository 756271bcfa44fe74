"""The tree of all openings that conversations share, and what sharing them saves.

Every turn becomes a digest, so a conversation is a short path. Paths are sorted
over all machines; those with a common opening are then neighbours, and the turns
that neighbours share say everything about the tree. Blocks of neighbours are
joined by union-find, longest shared opening first: every join makes the node
where the two sides part. An opening that reaches beyond its block stands in
several blocks; such nodes are few, and their parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra import session as sess

#: Bytes of a turn's digest.
WIDTH = 16

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Nodes of one block. `key` names a node that may go on in other blocks, `parent` such a parent.
_NODES = ("block long, key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, first_end long, ends string")


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): conv_id and `turns`, an
    array of key (digest of role and text) and words.

    Turns are ordered by `turn`, null first; turns with the same number by their
    digests. Null role or text counts as empty. Repeated rows are turns of their
    own; rows without conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(2 * WIDTH))
    listed = F.sort_array(F.collect_list(F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))))
    return (turns.filter("conv_id is not null").groupBy("conv_id").agg(listed.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda turn: F.struct(turn["key"], turn["words"]))))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * WIDTH:middle * WIDTH] == b[low * WIDTH:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def _opening_keys(path: bytes, turns: int) -> list[bytes]:
    """Names of the first 0 to `turns` turns of a path."""
    name = hashlib.blake2b(digest_size=WIDTH)
    keys = [name.digest()]
    for turn in range(turns):
        name.update(path[turn * WIDTH:(turn + 1) * WIDTH])
        keys.append(name.digest())
    return keys


class _Branch:
    """Neighbours that share an opening: the node at depth `top` and all that hangs below it."""

    __slots__ = ("first", "top", "size", "low", "leaves", "saved", "children", "below", "ends")

    def __init__(self, first: int, top: int, conv_id: int, leaf: bool):
        self.first, self.top, self.size, self.low, self.leaves = first, top, 1, conv_id, int(leaf)
        self.saved = 0  # words that members share with the one before, but for the first member
        self.children = 0
        self.below: list[int] = []  # numbers of the nodes whose parent is this one
        self.ends = [conv_id]  # conversations that end here


class _Forest:
    """Nodes of a block of sorted conversations. `shared[i]` is what conversation i shares with
    the one before it, `shared[-1]` what the last one shares with the one after; -1: there is none."""

    def __init__(self, block: int, ids: list[int], paths: list[bytes], words: list[list[int]], shared: list[int]):
        self.block, self.shared, self.size = block, shared, len(ids)
        self.spoken = [np.cumsum([0, *own]).tolist() for own in words]
        self.left = _opening_keys(paths[0], shared[0])
        self.right = _opening_keys(paths[-1], shared[-1])
        self.nodes: list[list] = []
        branches = [_Branch(i, len(own), ids[i], shared[i + 1] < len(own)) for i, own in enumerate(words)]
        leader = list(range(len(ids)))

        def find(i: int) -> int:
            while leader[i] != i:
                leader[i] = i = leader[leader[i]]
            return i

        for right in sorted(range(1, len(ids)), key=shared.__getitem__, reverse=True):
            a, b = find(right - 1), right
            leader[b] = a
            self._join(branches[a], branches[b], shared[right])
        self._climb(branches[0], -1)

    def _key(self, first: int, size: int, depth: int) -> bytes | None:
        """Name of a node that neighbouring blocks may hold as well."""
        if first == 0 and depth <= self.shared[0]:
            return self.left[depth]
        if first + size == self.size and depth <= self.shared[-1]:
            return self.right[depth]
        return None

    def _climb(self, branch: _Branch, depth: int) -> None:
        """Write the nodes of a branch from its top down to below `depth`, and go on from there."""
        before, spoken = self.shared[branch.first], self.spoken[branch.first]
        while branch.top > depth:
            top = branch.top
            key = self._key(branch.first, branch.size, top)
            said = spoken[max(top - 1, 0)]
            saved = branch.saved - (branch.size - 1) * said + (spoken[before] - said if before >= top else 0)
            ends = ",".join(map(str, branch.ends))
            for child in branch.below:
                self.nodes[child][2], self.nodes[child][5] = key, branch.low
            branch.below = [len(self.nodes)]
            self.nodes.append([
                self.block, key, None, branch.low, top, None, branch.size, branch.children, branch.leaves, saved,
                branch.ends[0] if branch.ends else None, ends if key else hashlib.sha256(ends.encode()).hexdigest()])
            branch.ends, branch.top = [], top - 1
            branch.children = int(before < top)  # a branch that an earlier block began counts there

    def _join(self, a: _Branch, b: _Branch, depth: int) -> None:
        """Join neighbours a and b, which part after `depth` turns."""
        self._climb(a, depth)
        self._climb(b, depth)
        a.saved += b.saved + self.spoken[b.first][depth]
        a.size, a.low, a.leaves, a.children = a.size + b.size, min(a.low, b.low), a.leaves + b.leaves, a.children + b.children
        a.below += b.below
        a.ends += b.ends


def _blocks(edges: dict[int, tuple[int, int]]):
    """Scan of sorted conversations (chunk, conv_id, path, words) that yields the nodes of each batch."""
    def nodes(held: pa.RecordBatch, number: int, before: int, after: int) -> pa.RecordBatch:
        chunk, ids, paths, words = (column.to_pylist() for column in held.columns)
        shared = [before, *map(shared_turns, paths, paths[1:]), after]
        forest = _Forest((chunk[0] << 32) + number, ids, paths, words, shared)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*forest.nodes), [pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string()])],
            names=[field.split()[0] for field in _NODES.split(", ")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, before, after = None, 0, -1, -1
        for batch in filter(len, batches):
            if held is None:
                before, after = edges[batch.column(0)[0].as_py()]
            else:
                between = shared_turns(held.column(2)[-1].as_py(), batch.column(2)[0].as_py())
                yield nodes(held, number, before, between)
                number, before = number + 1, between
            held = batch
        if held is not None:
            yield nodes(held, number, before, after)

    return scan


def _shared_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a chunk's first path shares with the one before, and its last with the one after."""
    for batch in batches:
        chunk, before, first, last, after = (column.to_pylist() for column in batch.columns)
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunk, pa.int64()),
             *(pa.array([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(*sides)], pa.int64())
               for sides in ((before, first), (last, after)))], names=["chunk", "before", "after"])


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lists of each key, which follow each other in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for next_key, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if next_key == key:
                digest.update(b"," + ends.encode())
                continue
            if key is not None:
                done.append((key, digest.hexdigest()))
            key, digest = next_key, hashlib.sha256(ends.encode())
        yield _hashed(done)
    if key is not None:
        yield _hashed([(key, digest.hexdigest())])


def _hashed(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([key for key, _ in rows], pa.binary()),
                                       pa.array([digest for _, digest in rows], pa.string())], names=["key", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per different opening of `conversations` (conv_id, turns as from :func:`turn_lists`).

    A node at depth d stands for the first d turns of its members; the root (depth
    0) has all conversations. Columns: conv_id, the smallest member; depth;
    parent_conv_id (null for the root); n_convs, its members; n_children; n_leaves,
    nodes without children in its subtree; saved_tokens, the words that storing each
    node of the subtree once saves; ends_sha256, digest of the comma-joined ids, in
    ascending order, of the members that end here.

    Ids are taken to be distinct and not null; null turns are none. Conversations
    without turns belong to the root alone. An empty table has no nodes. Columns
    beside these two are ignored. One conversation's turns (40 bytes each) have to
    fit a task; the number of conversations that share an opening doesn't matter.
    """
    sess.ensure_checkpoint_dir(conversations.sparkSession)
    turns = F.coalesce("turns", F.array().cast("array<struct<key: string, words: int>>"))
    paths = conversations.select("conv_id", F.unhex(F.array_join(turns["key"], "")).alias("path"), turns["words"].alias("words"))
    ordered = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
               .select(F.spark_partition_id().cast("long").alias("chunk"), "conv_id", "path", "words").checkpoint())

    # two paths a chunk, so one task can order them
    by_chunk = Window.orderBy("chunk")
    edges = (ordered.groupBy("chunk").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .select("chunk", F.lag("last").over(by_chunk).alias("before"), "first", "last", F.lead("first").over(by_chunk).alias("after"))
             .mapInArrow(_shared_across, "chunk long, before long, after long"))
    nodes = ordered.mapInArrow(_blocks({chunk: (before, after) for chunk, before, after in edges.collect()}), _NODES).checkpoint()

    parts = nodes.filter("key is not null")
    joined = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    ends = (parts.filter("first_end is not null").select("key", "first_end", "ends")
            .repartition("key").sortWithinPartitions("key", "first_end").mapInArrow(_hash_lists, "key binary, ends_sha256 string"))
    above = joined.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = (joined.join(ends, "key", "left").join(above, "parent", "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))

    # each block looks up its own parents, so that no parent with many children gathers them in one task
    looked_up = parts.select("block", "key").join(joined.select("key", F.col("conv_id").alias("above")), "key")
    own = (nodes.filter("key is null").drop("key").withColumnRenamed("parent", "key").join(looked_up, ["block", "key"], "left")
           .withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).withColumnRenamed("ends", "ends_sha256"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return own.select(*columns).unionByName(shared.select(*columns))
