"""Deletes phrases of 20 words that have occurred before, with Aho-Corasick automata.

Comparing all phrases would move the whole text many times over.  So each phrase
has an anchor, its group of eight words with the least hash: equal phrases have
equal anchors, and neighbouring phrases mostly share theirs.  Anchors that occur
once settle their phrases.  The others name the passages that may recur; these
are sent, cut where the anchor changes, to the shard of their anchor.  There the
recurring phrases are confirmed word by word and compiled into an automaton,
which reads all passages of the shard and reports every occurrence.

A passage that many documents share travels once for each task, with the places
where it was found.  An anchor with very many places, such as a common line in
ever-changing surroundings, has each of its phrases sent to a shard of its own,
so no shard grows with the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.words import VISIBLE_BYTES, SpanHash, find_words, mixed, text_slices

PHRASE_WORDS = 20
ANCHOR_WORDS = 8
#: From so many places on, an anchor's phrases go to shards of their own.
HOT_PLACES = 20_000
#: Passages of about so many words share an automaton, which then fits into a processor's cache.
SHARD_WORDS = 10_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray, offsets: np.ndarray, spans: SpanHash, size: int, group: int) -> tuple[np.ndarray, ...]:
    """Passages of consecutive phrases with one anchor: row, first word within
    the row, number of phrases and the anchor's hash."""
    starts, ends, rows = find_words(data, offsets, VISIBLE_BYTES)
    n = len(starts) - size + 1
    if n < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    spans.load(data)
    words = spans(starts, ends)
    value = np.zeros(len(words) - group + 1, np.uint64)
    for i in range(group):
        value = value * _BASE + words[i:len(value) + i]
    value = mixed(value)
    # The least of the groups in a phrase, the first of equals, over stretches of doubling length.
    place, length, groups = np.arange(len(value)), 1, size - group + 1
    while length < groups:
        step = min(length, groups - length)
        a, b = place[:-step], place[step:]
        place = np.where(value[a] <= value[b], a, b)
        length += step
    whole = rows[:n] == rows[size - 1:]
    first = np.flatnonzero(whole & np.append(True, (place[1:] != place[:-1]) | ~whole[:-1]))
    inside = np.append(0, np.cumsum(whole))
    count = inside[np.append(first[1:], n)] - inside[first]
    return rows[first], first - np.searchsorted(rows, rows[first]), count, value[place[first]]


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(", ")]


_PASSAGES = "shard bigint, words string, places binary"
_REMOVED = "row bigint, begin int, end int"
_SIGN = np.uint64(1 << 63)


def _packed(places: list[tuple[int, int, int]]) -> np.ndarray:
    """Document, row and first word of each place, in bytes that sort like the numbers."""
    return (np.array(places, np.int64).reshape(-1, 3).view(np.uint64) ^ _SIGN).astype(">u8")


def _unpacked(places: bytes) -> np.ndarray:
    return (np.frombuffer(places, ">u8").astype(np.uint64) ^ _SIGN).view(np.int64).reshape(-1, 3).T


_PLACE = np.dtype([("row", "<i8"), ("at", "<i4"), ("phrases", "<i4")])


def _binary(data: np.ndarray, stops: np.ndarray) -> pa.Array:
    """One binary value up to each of ``stops``, counted in items of ``data``."""
    offsets = np.append(0, stops * (data.nbytes // max(1, len(data)))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _anchored_passages(size: int, group: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``anchor`` and ``places`` of all passages, a row for each anchor of a batch."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = SpanHash()
        for batch in batches:
            ids, found, hashes = batch.column(0).to_numpy(), [np.zeros(0, _PLACE)], [np.zeros(0, np.int64)]
            for row, data, offsets in text_slices(batch.column(1)):
                rows, at, count, anchor = anchors(data, offsets, spans, size, group)
                places = np.empty(len(rows), _PLACE)
                places["row"], places["at"], places["phrases"] = ids[row + rows], at, count
                found.append(places)
                hashes.append(anchor.astype(np.uint64).view(np.int64))
            hashes, places = np.concatenate(hashes), np.concatenate(found)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)[:len(hashes)])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[last]), _binary(places[order], last + 1)], names=["anchor", "places"])

    return per_batch


_CANDIDATES = "row bigint, at int, phrases int, anchor bigint, hot boolean"


def _recurring_anchors(hot_places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Passages whose anchor has several places, from rows sorted by anchor.

    An anchor is held until its last row, or until it proves hot."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, places, hot_anchor = np.zeros(0, np.int64), np.zeros(0, _PLACE), None

        def passages(end: int) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, owners[1:end] != owners[:end - 1])[:end])
            n = np.diff(np.append(starts, end))
            n = np.repeat(n, n)
            hot = (n > hot_places) | (owners[:end] == hot_anchor if hot_anchor is not None else False)
            kept = np.flatnonzero((n > 1) | hot)
            return pa.RecordBatch.from_arrays([*(pa.array(places[name][kept]) for name in _PLACE.names), pa.array(owners[kept]), pa.array(hot[kept])], names=_names(_CANDIDATES))

        for batch in batches:
            if batch.num_rows:
                found = batch.column(1).to_pylist()
                sizes = np.fromiter(map(len, found), np.int64, len(found)) // _PLACE.itemsize
                owners = np.concatenate([owners, np.repeat(batch.column(0).to_numpy(), sizes)])
                places = np.concatenate([places, np.frombuffer(b"".join(found), _PLACE)])
                end = int(np.searchsorted(owners, owners[-1]))
                if len(owners) - end > hot_places:
                    hot_anchor, end = owners[-1], len(owners)
                yield passages(end)
                owners, places = owners[end:], places[end:]
        yield passages(len(owners))

    return per_task


def _cut_passages(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts candidate passages out of their documents; equal ones of a batch
    become one row with all their places, the first one first."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, bytes], list[tuple[int, int, int]]] = {}
            docs, rows = (column.fill_null(-1 << 63).to_pylist() for column in batch.columns[:2])
            stops = batch.column(3).offsets.to_pylist()
            passages = list(zip(*(column.to_pylist() for column in batch.column(3).flatten().flatten()), strict=True))
            for doc, row, text, a, b in zip(docs, rows, batch.column(2), stops, stops[1:], strict=False):
                words = text.as_py().encode().split()
                for at, phrases, anchor, hot in passages[a - stops[0]:b - stops[0]]:
                    if hot:
                        for start in range(at, at + phrases):
                            phrase = b" ".join(words[start:start + size])
                            found.setdefault((xxh64_intdigest(phrase) - (1 << 63), phrase), []).append((doc, row, start))
                    else:
                        found.setdefault((anchor, b" ".join(words[at:at + phrases + size - 1])), []).append((doc, row, at))
            data = _packed([place for group in found.values() for place in sorted(group)])
            places = _binary(data, np.cumsum([len(group) for group in found.values()], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([shard for shard, _ in found], pa.int64()), pa.array([words.decode() for _, words in found], pa.string()), places], names=_names(_PASSAGES))

    return per_batch


class _Letters(dict):
    """Gives every distinct word a character of its own."""

    def __missing__(self, word: str) -> str:
        n = len(self) + 1
        self[word] = letter = chr(n if n < 0xD800 else n + 0x800)
        return letter


def repeats_in(passages: list[tuple[str, bytes]], size: int) -> pa.RecordBatch:
    """Rows and spans of words to delete: those of every phrase in the passages
    (words and packed places) that has an earlier place."""
    letters = _Letters()
    texts = ["".join(map(letters.__getitem__, words.split(" "))) for words, _ in passages]
    n_places = np.array([len(places) for _, places in passages]) // 24
    docs, rows, starts = _unpacked(b"".join([places for _, places in passages]))
    order = np.lexsort((rows, docs))
    other = np.append(False, (docs[order][1:] != docs[order][:-1]) | (rows[order][1:] != rows[order][:-1]))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(other) << 32
    place += starts

    seen: Counter[str] = Counter()
    for text, n in zip(texts, n_places.tolist(), strict=True):
        for i in range(len(text) - size + 1):
            seen[text[i:i + size]] += n
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, phrase in enumerate(phrase for phrase, n in seen.items() if n > 1):
        automaton.add_word(phrase, number)
    removed = [np.zeros(0, np.int64)] * 3
    if len(automaton):
        automaton.make_automaton()
        hits = [list(automaton.iter(text)) for text in texts]
        n_hits = np.array(list(map(len, hits)))
        ends, phrases = np.array([hit for found in hits for hit in found], np.int64).T
        offsets = ends - size + 1
        # Every place of a passage has all its hits.
        of, first_hit = np.repeat(np.arange(len(passages)), n_places), np.cumsum(n_hits) - n_hits
        repeat = n_hits[of]
        at = np.repeat(np.arange(len(of)), repeat)
        hit = np.arange(len(at)) - np.repeat(np.cumsum(repeat) - repeat - first_hit[of], repeat)
        where = place[at] + offsets[hit]
        first = np.full(len(automaton), np.iinfo(np.int64).max)
        np.minimum.at(first, phrases[hit], where)
        later = where > first[phrases[hit]]
        at, word = at[later], (starts[at] + offsets[hit])[later]
        begins = np.append(True, (at[1:] != at[:-1]) | (word[1:] != word[:-1] + 1))[:len(at)]
        stops = np.append(begins[1:], True)[:len(at)]
        removed = [rows[at[begins]], word[begins], word[stops] + size]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(removed, (pa.int64(), pa.int32(), pa.int32()), strict=True)], names=_names(_REMOVED))


def _read_shards(size: int, hot_places: int, words_each: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads passages by shard, some shards at a time."""
    # What all places of an anchor can add; only a single phrase's shard has more.
    longest = words_each + hot_places * 2 * size

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        last, weight = None, 0
        for batch in batches:
            for shard, *passage in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if weight >= words_each and (shard != last or weight >= longest):
                    yield repeats_in(held, size)
                    # A shard that goes on has one phrase: its first place is all that the rest needs.
                    held = [(words, places[:24]) for words, places in held[begin:begin + 1]] if shard == last else []
                    begin, weight = 0, 0
                if shard != last:
                    last, begin = shard, len(held)
                held.append(passage)
                weight += passage[0].count(" ") + 1 + len(passage[1]) // 24
        if held:
            yield repeats_in(held, size)

    return per_task


def delete_repeated_phrases(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = PHRASE_WORDS, group: int = ANCHOR_WORDS,
                            hot_places: int = HOT_PLACES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``key``, ``text`` of the words that are left, joined by spaces, ``n_words``
    before and ``n_removed``, for every document.

    A word goes if any phrase of ``size`` words over it also starts earlier: in
    a document with a smaller ``key`` (a whole number; null comes first) or
    before it in the same one.  Words are runs of anything but white space, and
    phrases are judged on the text as it was.  Null texts have no words.  Of
    rows with one key and different texts, either may be the earlier one, but
    always the same; equal rows count as one document and fare alike."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(key, text).alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    passages = rows.select("row", "text").mapInArrow(_anchored_passages(size, group), "anchor bigint, places binary").repartition("anchor").sortWithinPartitions("anchor")
    recurring = passages.mapInArrow(_recurring_anchors(hot_places), _CANDIDATES).groupBy("row").agg(F.collect_list(F.struct("at", "phrases", "anchor", "hot")).alias("passages"))
    cut = rows.join(recurring, "row").select("doc", "row", "text", "passages").mapInArrow(_cut_passages(size), _PASSAGES)
    shards = cut.repartition("shard").sortWithinPartitions("shard", "places")
    removed = shards.mapInArrow(_read_shards(size, hot_places, shard_words), _REMOVED).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("removed"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, gone = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = text.as_py().encode().split()
                before.append(len(words))
                if spans:
                    left = np.ones(len(words), bool)
                    for span in spans:
                        left[span["begin"]:span["end"]] = False
                    words = [words[i] for i in np.flatnonzero(left).tolist()]
                gone.append(before[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], names=["doc", "text", "n_words", "n_removed"])

    kept = rows.join(removed, "row", "left").select("doc", "text", "removed").mapInArrow(keep, "doc bigint, text string, n_words bigint, n_removed bigint")
    return kept.select(F.col("doc").alias(key), F.col("text").alias(text), "n_words", "n_removed")
