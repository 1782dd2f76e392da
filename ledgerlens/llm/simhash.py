"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Candidates come from an embedding: a fingerprint is cut into 21 segments of
three bits (the last has four), and its numbers of set bits per segment are a
point in space.  One
differing bit moves the point by one step along one axis, so the Manhattan
distance of two points never exceeds the fingerprints' bit distance.  Each
point is put into the grid cells within half the distance; two points that are
near enough meet in a cell.  Fingerprints that meet another one are verified
exactly, by the same halving on the bits themselves: two fingerprints within
``d`` bits have a 64-bit number within half of ``d`` of both.  Such numbers
link them without listing pairs, so a group of many variants costs no more
per document than a small one.

Both sides of every join grow with the documents, so all are merge joins: a
broadcast would collect one side in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 21
_UPPER = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


def fingerprint(text: str, size: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Each of the 64 bits is 1 if it is set in over half of the shingles' XXH64
    hashes, repeats included; 0 without words."""
    words = text.encode().translate(_UPPER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - size + 1)
    starts, stops = (np.append(0, ends)[:n]).tolist(), (ends[-n:] - 1).tolist()
    xxh64 = xxhash.xxh64_intdigest
    hashes = np.fromiter((xxh64(joined[a:b], seed) for a, b in zip(starts, stops, strict=True)), np.uint64, n)
    # Eight bits at a time, each counted in a byte of its own, up to 255 shingles before a byte is full.
    counts = np.zeros(64, np.int64)
    parts = np.arange(0, n, 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), parts)
        counts[bit::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > n).tolist()))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, seed: int = SEED) -> DataFrame:
    """Key and ``fingerprint`` (its 64 bits as a signed long) of every document."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", size, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(per_batch, f"`{key}` {kind}, fingerprint bigint")


def _cell(bits: Column) -> Column:
    """The point of a fingerprint: three bits for each segment's count, and one more than it."""
    cell = F.lit(0).cast("long")
    for i in range(SEGMENTS):
        segment = F.shiftrightunsigned(bits, 3 * i).bitwiseAND(F.lit(7 if i < SEGMENTS - 1 else 15))
        cell = cell + F.shiftleft((F.bit_count(segment) + 1).cast("long"), 3 * i)
    return cell


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (``fingerprint``, ``near``) that connect exactly the fingerprints
    within ``max_bits`` of each other, directly or through others.  ``near`` is
    the smallest fingerprint around a shared number, not always itself within
    the distance of all: it is linked to each through that number."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    steps = [0] + [s << (3 * i) for i in range(SEGMENTS) for s in (1, -1)]
    cells = distinct.select("fingerprint", F.explode(F.array(*[F.lit(s).cast("long") for s in steps])).alias("step"), _cell(F.col("fingerprint")).alias("at")).select("fingerprint", (F.col("at") + F.col("step")).alias("cell"))
    shared = cells.groupBy("cell").count().where("count > 1").select("cell")
    meeting = cells.join(shared.hint("merge"), "cell", "left_semi").select("fingerprint").distinct()
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    around = meeting.select("fingerprint", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("number"))
    if max_bits == 1:  # half of one bit: only pairs where one is the number itself
        own = distinct.select(F.col("fingerprint").alias("number"))
        return around.join(own.hint("merge"), "number", "left_semi").select("fingerprint", F.col("number").alias("near"))
    least = around.groupBy("number").agg(F.min("fingerprint").alias("near"), F.count("*").alias("n")).where("n > 1").select("number", "near")
    return around.join(least.hint("merge"), "number").select("fingerprint", "near").where("fingerprint != near").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, seed: int = SEED) -> DataFrame:
    """Key, ``fingerprint`` and ``component``: the smallest key among the
    documents reachable by fingerprints within ``max_bits`` bits, itself
    included.  Null and empty texts have fingerprint 0 and are linked alike."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, key, text, size, seed).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min(key).alias("least"))
    groups = components(links(distinct.select("fingerprint"), max_bits))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("group"))
    smallest = joined.groupBy("group").agg(F.min("least").alias("component"))
    named = joined.join(smallest.hint("merge"), "group").select("fingerprint", "component")
    return found.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component")
