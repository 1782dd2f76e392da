"""Removes passages that a document shares with an earlier one, line by line.

A passage is a run of lines with at least ``MIN_WORDS`` words.  The shortest
such runs from each line on, and up to each line, cover every passage; those
that an earlier document has too are found by their hashes and deleted, in
whatever order or number they occur and whichever documents share them.

Passages with something put in between or taken out are found by alignment.
Each shared line links its later documents to the first that has it, so even
the most common one yields no more pairs than it has documents.  Each pair is
aligned with a patience diff: lines that occur once in both anchor the
alignment, and equal lines next to an anchor extend it.  Aligned blocks of at
least ``MIN_WORDS`` words are deleted from the later document, too.  The first
document with a line always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
WORD = "[^ \\t-\\r]+"


def patience(later: list[int], earlier: list[int]) -> list[int]:
    """Positions in ``later`` that a patience diff aligns with ``earlier``."""
    aligned, todo = [], [(0, len(later), 0, len(earlier))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and later[a] == earlier[c]:
            aligned.append(a)
            a, c = a + 1, c + 1
        while a < b and c < d and later[b - 1] == earlier[d - 1]:
            b, d = b - 1, d - 1
            aligned.append(b)
        if a == b or c == d:
            continue
        once, there = Counter(later[a:b]), Counter(earlier[c:d])
        at = {line: i for i, line in enumerate(earlier[c:d], c) if there[line] == 1}
        anchors = _rising([(i, at[line]) for i, line in enumerate(later[a:b], a) if once[line] == 1 and line in at])
        # The stretch before each anchor; the one that starts with an anchor aligns it and what follows.
        for (i, j), (k, m) in zip([(a, c), *anchors], [*anchors, (b, d)], strict=True) if anchors else ():
            todo.append((i, k, j, m))
    return sorted(aligned)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in order, whose second numbers rise."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(last[pile - 1] if pile else -1)
        tops[pile:pile + 1], last[pile:pile + 1] = [place], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def _blocks(aligned: list[int], words: list[int], least: int) -> list[int]:
    """The aligned positions in runs of at least ``least`` words."""
    kept, run = [], []
    for at in [*aligned, None]:
        if run and at != run[-1] + 1:
            if sum(words[i] for i in run) >= least:
                kept += run
            run = []
        run.append(at)
    return kept


def shortest_runs(hashes: np.ndarray, words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (exclusive) and hashes of the shortest runs of lines with at
    least ``least`` words, from each line on and up to each line."""
    total, every = np.append(0, np.cumsum(words)), np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    runs = np.concatenate([np.column_stack([every, ends])[ends <= len(words)], np.column_stack([starts, every + 1])[starts >= 0]])
    first, end = np.unique(runs, axis=0).T
    mixed, at = np.zeros(len(first), np.uint64), first.copy()
    while (more := at < end).any():
        mixed[more] = (mixed[more] ^ hashes[at[more]].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed[more] ^= mixed[more] >> np.uint64(32)
        at += 1
    return first, end, mixed.view(np.int64)


def _repeated_runs(whole: DataFrame, kind: str, min_words: int) -> DataFrame:
    """``doc`` and ``at``: lines in runs that an earlier document has too."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, runs, lines, sizes = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
            for i in range(batch.num_rows):
                at, hashes, words = (column[i].values.to_numpy() for column in batch.columns[1:])
                first, end, run = shortest_runs(hashes, words, min_words)
                docs.append(len(run))
                runs.append(run)
                sizes.append(size := end - first)
                lines.append(at[np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)])
            owner = pa.array(np.repeat(np.arange(len(docs)), docs), pa.int64())
            stops = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(np.concatenate(runs)), pa.ListArray.from_arrays(stops, pa.array(np.concatenate(lines)))], names=["doc", "run", "lines"])

    runs = whole.select("doc", "lines.at", "lines.hash", "lines.words").mapInArrow(per_batch, f"doc {kind}, run bigint, lines array<int>")
    shared = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("run", "first")
    return runs.join(shared, "run").where("first < doc").select("doc", F.explode("lines").alias("at"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``key`` and ``removed``, sorted line numbers (from 0) to delete, of the
    documents that repeat something.  Lines without words count as blank: they
    are part of no alignment.  Rows with equal keys count as one document's."""
    line = F.posexplode(F.split(text, "\n")).alias("at", "line")
    lines = docs.select(F.col(key).alias("doc"), line).select("doc", "at", F.xxhash64(F.btrim("line", F.lit(" \t\r"))).alias("hash"), F.regexp_count("line", F.lit(WORD)).alias("words")).where("words > 0")
    # A set, so that a document delivered twice has its lines once.
    whole = lines.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("at", "hash", "words"))).alias("lines")).checkpoint()
    lines = whole.select("doc", F.explode("lines.hash").alias("hash"))
    shared = lines.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("hash", "first")
    # A hot line is a key of one row on the shared side, so Spark can split the other.
    pairs = lines.join(shared, "hash").where("first < doc").select("doc", "first").distinct()
    pairs = pairs.join(whole, "doc").join(whole.select(F.col("doc").alias("first"), F.col("lines.hash").alias("earlier")), "first").select("doc", "lines.at", "lines.hash", "lines.words", "earlier")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for at, later, words, earlier in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3, 4)), strict=True):
                removed.append([at[i] for i in _blocks(patience(later, earlier), words, min_words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.list_(pa.int32()))], names=["doc", "removed"])

    kind = docs.schema[key].dataType.simpleString()
    found = pairs.mapInArrow(align, f"doc {kind}, removed array<int>").select("doc", F.explode("removed").alias("at"))
    found = found.unionByName(_repeated_runs(whole, kind, min_words))
    return found.groupBy(F.col("doc").alias(key)).agg(F.array_sort(F.collect_set("at")).alias("removed"))


def delete_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``key``, ``text`` without the repeated passages, ``n_lines`` before and
    ``removed`` line numbers, for every document.  A null text stays null."""
    found = docs.select(key, text).join(repeated_lines(docs, key, text, min_words), key, "left")
    # As the output of a generator the text is split once, not for each line that is looked up.
    rows = found.select("*", F.inline(F.array(F.struct(F.split(text, "\n").alias("_lines")))))
    n_lines = F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines"))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "removed")
    kept = F.array_join(F.transform(places, lambda at: F.col("_lines")[at]), "\n")
    return rows.select(key, F.when(F.col("removed").isNull(), F.col(text)).otherwise(kept).alias(text), n_lines.alias("n_lines"),
                       F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
