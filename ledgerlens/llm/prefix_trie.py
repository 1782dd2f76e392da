"""The prefix trie of conversations: which openings are shared, and by whom.

Every turn becomes a digest, so a conversation is a string of digests, and
sorting these strings puts conversations with the same opening side by side.
Equal conversations are contracted to one sequence first.  Each task then takes
a range of the sorted sequences and links neighbours by the number of turns
that they share.  A union-find takes the links in descending depth: each merge
makes the node where the merged sequences part, so all branches are known once
the links are used up; nodes between two branches follow from their ends.

A node whose sequences go on in another task's range is open.  Tasks contract
their forests to these nodes, which are summed over all ranges by digest.  All
figures of a node are sums, and a node is counted as new only in the first
range that has it, so the sums are those of the whole trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, scratch_path

WORD = "[^ \\t-\\r]+"
_DIGEST = 16
_BATCH = 10_000
_EMPTY = hashlib.sha256(b"").hexdigest()
_SEQUENCES = "key binary, words array<int>, conv_id bigint, n bigint, ends string"
_NODES = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of digest and number of words, by
    turn (null first; ties by role, then text).  A null role or text is empty;
    rows without a conv_id belong to no conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = rows.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    turn = F.struct(F.row_number().over(order).alias("at"), digest.alias("digest"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    return turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))


def share_openings(convs: DataFrame, block: int = 20, longest: int = 3) -> DataFrame:
    """Gives every conversation the opening of its block's first one.

    In conversation c, the first h turns are replaced by those of conversation
    c - c % ``block``, as many as it has; h is the checksum of c's decimal
    digits modulo ``longest`` + 1."""
    h = (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int")
    heads = convs.where(F.col("conv_id") % block == 0).select(F.col("conv_id").alias("head"), F.slice("turns", 1, longest).alias("opening"))
    joined = convs.withColumn("head", F.col("conv_id") - F.col("conv_id") % block).join(heads, "head", "left")
    rest = F.filter("turns", lambda turn, at: at >= h)
    opening = F.filter(F.coalesce("opening", F.slice("turns", 1, 0)), lambda turn, at: at < h)
    return joined.select("conv_id", F.concat(opening, rest).alias("turns"))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


_SEQUENCE_TYPES = pa.schema([("key", pa.binary()), ("words", pa.list_(pa.int32())), ("conv_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())])
_NODE_TYPES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])


def _joined_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the copies of a conversation in a batch, sorted by key and
    conv_id, with their numbers joined by commas."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            key, ids = None, []
            for found, sizes, conv in _rows(iter([batch])):
                if found != key:
                    if ids:
                        yield key, words, ids[0], len(ids), ",".join(map(str, ids))
                    key, words, ids = found, sizes, []
                ids.append(conv)
            if ids:
                yield key, words, ids[0], len(ids), ",".join(map(str, ids))

    return _batches(rows(), _SEQUENCE_TYPES)


def _hashed_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence; ``ends`` becomes the digest of all numbers."""

    def rows() -> Iterator[tuple]:
        key = None
        for found, sizes, conv, count, ids in _rows(batches):
            if found != key:
                if key is not None:
                    yield key, words, least, n, digest.hexdigest()
                key, words, least, n, digest = found, sizes, conv, 0, hashlib.sha256()
            digest.update(("," + ids if n else ids).encode())
            n += count
        if key is not None:
            yield key, words, least, n, digest.hexdigest()

    return _batches(rows(), _SEQUENCE_TYPES)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common from the start."""
    low, high = 0, min(len(a), len(b)) // _DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * _DIGEST] == b[:middle * _DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _borders(sequences: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each partition's first sequence shares with the one before,
    and its last with the one after; -1 where there is none."""

    def per_border(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last = None
            for part, first, end in _rows(batches):
                yield part, -1 if last is None else shared_turns(last, first)
                last = end
        return _batches(rows(), pa.schema([("part", pa.int32()), ("before", pa.int64())]))

    # Two keys for each partition, whatever the number of conversations.
    ends = sequences.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key"), F.max("key")).coalesce(1).sortWithinPartitions("part")
    before = ends.mapInArrow(per_border, "part int, before bigint").collect()
    return {row.part: (row.before, after.before if after else -1) for row, after in zip_longest(before, before[1:])}


class _Node:
    """A node of one task's forest, above its sequences ``low`` to ``high``.
    ``saved`` is what the nodes below it save."""

    __slots__ = ("children", "conv", "depth", "ends", "high", "leaves", "low", "n", "parent", "saved")

    def __init__(self, depth: int, low: int, high: int, conv: int, n: int = 0, leaves: int = 0, ends: str | None = None) -> None:
        self.depth, self.low, self.high, self.conv, self.n, self.leaves, self.ends = depth, low, high, conv, n, leaves, ends
        self.children, self.saved, self.parent = 0, 0, None


class _Forest:
    """The nodes above one range of sorted, distinct sequences.

    ``before`` and ``after`` are the turns shared with the neighbours in other
    ranges.  A node in the range before counts there as a child and as text."""

    def __init__(self, keys: list[bytes], words: list[list[int]], before: int, after: int) -> None:
        self.keys, self.words, self.before, self.after = keys, words, before, after
        self.finished: list[_Node] = []

    def _is_new(self, node: _Node, depth: int) -> bool:
        return node.low > 0 or depth > self.before

    def _is_open(self, node: _Node, depth: int) -> bool:
        return node.low == 0 and depth <= self.before or node.high == len(self.keys) - 1 and depth <= self.after

    def _saving(self, node: _Node, depth: int) -> int:
        return (node.n - self._is_new(node, depth)) * self.words[node.low][depth - 1] if depth else 0

    def _digest(self, node: _Node, depth: int) -> bytes:
        return hashlib.md5(self.keys[node.low][:depth * _DIGEST]).digest()

    def _hang(self, node: _Node, parent: _Node) -> None:
        self.finished.append(node)
        node.parent = parent
        parent.high, parent.conv = max(parent.high, node.high), min(parent.conv, node.conv)
        parent.n, parent.leaves = parent.n + node.n, parent.leaves + node.leaves
        parent.children += self._is_new(node, parent.depth + 1)
        parent.saved += node.saved + sum(self._saving(node, depth) for depth in range(parent.depth + 1, node.depth + 1))

    def grow(self, convs: list[int], counts: list[int], ends: list[str]) -> None:
        """Merges the sequences from the deepest link to the root."""
        links = [shared_turns(a, b) for a, b in zip(self.keys, self.keys[1:])]
        tops = [_Node(len(key) // _DIGEST, i, i, conv, n, int(link * _DIGEST < len(key)), end)
                for i, (key, conv, n, link, end) in enumerate(zip(self.keys, convs, counts, [*links, self.after], ends, strict=True))]
        above = list(range(len(tops)))

        def find(i: int) -> int:
            while above[i] != i:
                above[i] = above[above[i]]
                i = above[i]
            return i

        # Links of equal depth go from left to right, so only the left side can already be their node.
        for i in sorted(range(len(links)), key=links.__getitem__, reverse=True):
            a, b, depth = find(i), find(i + 1), links[i]
            node = tops[a]
            if node.depth > depth:
                tops[a] = _Node(depth, node.low, node.high, node.conv)
                self._hang(node, tops[a])
            self._hang(tops[b], tops[a])
            above[b] = a
        top = tops[find(0)]
        if top.depth:
            root = _Node(0, top.low, top.high, top.conv)
            self._hang(top, root)
            top = root
        self.finished.append(top)

    def rows(self) -> Iterator[tuple]:
        """All nodes.  Those between a node and its parent have its sequences."""
        for node in self.finished:
            stop, saved, children, ends = node.parent.depth if node.parent else -1, node.saved, node.children, node.ends
            for depth in range(node.depth, stop, -1):
                saved += self._saving(node, depth)
                over = node if depth - 1 > stop else node.parent
                linked = over is not None and self._is_open(over, depth - 1)
                yield (self._digest(node, depth) if self._is_open(node, depth) else None, self._digest(node, depth - 1) if linked else None,
                       node.conv, depth, over.conv if over and not linked else None, node.n, children, node.leaves, saved, ends)
                children, ends = int(self._is_new(node, depth)), None


def prefix_trie(convs: DataFrame) -> DataFrame:
    """One row for every node: each distinct opening of ``convs`` (``conv_id``
    and ``turns``, as ``conversation_turns`` gives them), down from the root
    without turns.

    ``conv_id`` is the smallest of the ``n_convs`` conversations with the
    opening, ``depth`` its turns and ``parent_conv_id`` the parent's number
    (null at the root).  ``n_leaves`` are the nodes without children below it or
    itself; ``saved_tokens`` the words that are stored once instead of for every
    conversation, in its subtree; ``ends_sha256`` the digest of the numbers of
    the conversations that end there.  No conversations: no rows.  A whole
    conversation is a row of about 20 bytes a turn."""
    spark = convs.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.unhex(F.array_join("turns.digest", "")).alias("key")
    copies = convs.select(key, "turns.words", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_joined_copies, _SEQUENCES)
    sequences = copies.repartitionByRange("key").sortWithinPartitions("key", "conv_id").mapInArrow(_hashed_copies, _SEQUENCES).checkpoint()
    borders = _borders(sequences)

    def per_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(_rows(batches))
        if rows:
            part, keys, words, ids, counts, ends = map(list, zip(*rows, strict=True))
            forest = _Forest(keys, words, *borders[part[0]])
            forest.grow(ids, counts, ends)
            yield from _batches(forest.rows(), _NODE_TYPES)

    path = scratch_path(spark, "trie")
    sequences.select(F.spark_partition_id(), "*").mapInArrow(per_range, _NODES).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = nodes.where("node IS NOT NULL").groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    # As a table its size is known, so Spark can tell whether to send it to the many children of a hot node.
    whole.write.parquet(f"{path}/open")
    whole = spark.read.parquet(f"{path}/open")
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent"))
    return (nodes.where("node IS NULL").unionByName(whole).join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")))
