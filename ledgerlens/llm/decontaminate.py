"""Benchmark passages inside documents, by a multi-pattern search over words.

Every ``WINDOW`` consecutive words of a benchmark item form a test string (an
item of fewer words is one).  The search is Wu and Manber's, with words as
characters: a table of shifts, indexed by a hash of two neighbouring words,
says how far the end of a test string must still be, so most positions are
never looked at; where the shift is zero, a bucket selects the test strings
that end with these two words, and a comparison confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import LOWER, WORD_BYTES, SpanHash, find_words, mixed, text_slices

WINDOW = 10
SHIFT_CELLS = 1 << 18
#: Text of benchmark items after which a broadcast pattern block is full; a
#: larger benchmark has several.
BLOCK_BYTES = 8 << 20
#: Window ends that one lane of the search looks at.
LANE = 512


class Patterns:
    """Test strings of one length in words, with shifts and buckets."""

    def __init__(self, strings: dict[bytes, set[str]], length: int) -> None:
        self.length, self.block = length, min(2, length)
        same: dict[tuple[str, ...], tuple[str, ...]] = {}  # most neighbours come from the same items
        self.strings, self.items = list(strings), [same.setdefault(x, x) for x in map(tuple, map(sorted, strings.values()))]
        vocabulary = list({word for string in self.strings for word in string.split(b" ")})
        hashes = dict(zip(vocabulary, _hashes(b" ".join(vocabulary)).tolist(), strict=True))
        words = np.array([[hashes[word] for word in string.split(b" ")] for string in self.strings], np.uint64)
        blocks = self.blocks(words.ravel()).reshape(words.shape)
        last = blocks[:, -1]
        order = np.argsort(last, kind="stable")
        self.ends, self.order, self.words = last[order], order, words[order]
        self.shifts = np.full(SHIFT_CELLS, length - self.block + 1, np.int64)
        for at in range(self.block - 1, length):
            cells = (blocks[:, at] % np.uint64(SHIFT_CELLS)).astype(np.int64)
            self.shifts[cells] = np.minimum(self.shifts[cells], length - 1 - at)

    @classmethod
    def of(cls, tables: dict) -> Patterns:
        """Patterns from the attributes of compiled ones."""
        made = cls.__new__(cls)
        vars(made).update(tables)
        return made

    def blocks(self, words: np.ndarray) -> np.ndarray:
        """For each word the hash of the block that ends with it."""
        if self.block == 1:
            return words
        before = np.append(np.zeros(1, np.uint64), words[:-1])[:len(words)]
        return mixed(before * np.uint64(3) + words)

    def search(self, words: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends of occurrences and their strings' numbers; ``begins`` and
        ``counts`` give the words of each document."""
        fits = counts >= self.length
        first, last = begins[fits] + self.length - 1, begins[fits] + counts[fits]
        lanes = (last - first + LANE - 1) // LANE
        of = np.repeat(np.arange(len(first)), lanes)
        at = first[of] + LANE * (np.arange(len(of)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, last[of])
        blocks, hits = self.blocks(words), []
        while len(at):
            shift = self.shifts[(blocks[at] % np.uint64(SHIFT_CELLS)).astype(np.int64)]
            hits.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        ends = np.concatenate(hits) if hits else np.zeros(0, np.int64)
        low, high = (np.searchsorted(self.ends, blocks[ends], side) for side in ("left", "right"))
        found, strings = [], []
        while len(ends := ends[low < high]):  # the next string of every bucket
            low, high = low[low < high], high[low < high]
            same = np.ones(len(ends), bool)
            for k in range(self.length):
                same[same] = words[ends[same] - k] == self.words[low[same], self.length - 1 - k]
            found.append(ends[same])
            strings.append(self.order[low[same]])
            low = low + 1
        return (np.concatenate(found), np.concatenate(strings)) if found else (np.zeros(0, np.int64),) * 2


def _words(text: str) -> list[bytes]:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]), WORD_BYTES)
    lower = LOWER[data].tobytes()
    return [lower[a:b] for a, b in zip(starts, ends, strict=True)]


def _hashes(string: bytes) -> np.ndarray:
    data, spans = np.frombuffer(string, np.uint8), SpanHash()
    spans.load(data)
    return spans(*find_words(data, np.array([0, len(data)]), WORD_BYTES)[:2])


def _pattern_blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for item in benchmark.select(F.col(key).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        block.append(tuple(item))
        size += len(item[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def compile_patterns(items: list[tuple[str | None, str]], window: int = WINDOW) -> list[Patterns]:
    """Search tables for the items' test strings, one for each length.  An item
    without an id still has occurrences, but no name to list."""
    by_length: dict[int, dict[bytes, set[str]]] = {}
    for item, text in items:
        words = _words(text)
        length = min(window, len(words))
        for at in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(b" ".join(words[at:at + length]), set()).update([] if item is None else [item])
    return [Patterns(strings, length) for length, strings in sorted(by_length.items())]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                        item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its key, ``n_words``, ``n_hit`` (words inside any
    occurrence of a test string) and ``items`` (sorted ids, as strings, of items
    with occurrences).  Null texts have no words.

    The benchmark is compiled once, and every Python worker holds its search tables."""
    context = docs.sparkSession.sparkContext
    # Plain attributes, as workers may not have this module to unpickle its classes.
    shared = [context.broadcast([vars(patterns) for patterns in compile_patterns(block, window)])
              for block in _pattern_blocks(benchmark, item_key, item_text)]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled, spans = [Patterns.of(tables) for block in shared for tables in block.value], SpanHash()
        for batch in batches:
            n_words, n_hit, items = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), [set() for _ in range(batch.num_rows)]
            slices = []
            for first, data, offsets in text_slices(batch.column(1)):
                starts, ends, rows = find_words(data, offsets, WORD_BYTES)
                counts = np.bincount(rows, minlength=len(offsets) - 1)
                n_words[first:first + len(counts)] = counts
                lower = LOWER[data]
                spans.load(lower)
                slices.append((first, lower, starts, ends, rows, counts, spans(starts, ends), np.zeros(len(starts) + 1, np.int64)))
            for patterns in compiled:
                for first, lower, starts, ends, rows, counts, words, cover in slices:
                    for end, string in zip(*patterns.search(words, np.cumsum(counts) - counts, counts), strict=True):
                        begin = end - patterns.length + 1
                        if b" ".join(lower[starts[i]:ends[i]].tobytes() for i in range(begin, end + 1)) == patterns.strings[string]:
                            cover[begin] += 1
                            cover[end + 1] -= 1
                            items[first + rows[end]].update(patterns.items[string])
            for first, _, _, _, rows, counts, _, cover in slices:
                n_hit[first:first + len(counts)] = np.bincount(rows, np.cumsum(cover[:-1]) > 0, len(counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_hit), pa.array([sorted(x) for x in items], pa.list_(pa.string()))], names=[key, "n_words", "n_hit", "items"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(per_batch, f"`{key}` {kind}, n_words bigint, n_hit bigint, items array<string>")
