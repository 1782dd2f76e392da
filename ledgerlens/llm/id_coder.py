"""Lossless coding of token ids: adaptive context mixing with a range coder.

For every id, four predictions compete: the id that last followed the previous
two ids, the one that last followed the previous id, and two caches of ids
seen so far, one for frequent and one for recent ids.  How often each has been
right lately, given its confidence, divides the coder's range between them and
a remainder in which every id has equal room.  An id seldom costs the 16 or 32
bits that it takes plainly.

Ids are cut into blocks that start from an empty model and carry a checksum:
each can be decoded alone, and a damaged one is found.  The blocks of a call
advance together, one id each per step, so NumPy does the work.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
LANES = 2048
_MAGIC = b"idmix01\n"
_TOP, _LOW = 1 << 48, 1 << 32
#: Cells (powers of two) of the tables for the previous two ids, the previous id, frequent and recent ids.
_SIZES = (2048, 1024, 64, 1024)


class _Model:
    """What each of ``n`` blocks has learnt; entries are 4 * id + confidence."""

    def __init__(self, n: int) -> None:
        self.tables = [np.zeros(n * size, np.int32) for size in _SIZES]
        self.bases = [np.arange(n) * size for size in _SIZES]
        self.rights = np.full(n * 14, 1 << 14, np.int64)
        self.base = np.arange(n) * 14
        self.before, self.last = np.zeros((2, n), np.int64)
        self.bounds, self.rows = np.zeros((6, n), np.int64), np.arange(n)

    def predict(self) -> None:
        """Guesses from the contexts and the bounds of the five shares of 2 ** 16."""
        self.at = [self.bases[0] + ((self.before * 40503 + self.last * 30011 >> 5) & _SIZES[0] - 1), self.bases[1] + (self.last & _SIZES[1] - 1)]
        two, one = self.tables[0][self.at[0]], self.tables[1][self.at[1]]
        self.entries, self.guesses = [two, one], [two >> 2, one >> 2]
        self.cells = [self.base + (two & 3), self.base + 4 + (one & 3) + 4 * (self.guesses[0] == self.guesses[1]), self.base + 12, self.base + 13]
        self.chances = [self.rights[c] for c in self.cells]
        self.bounds[5] = 65536
        for k, chance in enumerate(self.chances):
            self.bounds[k + 1] = self.bounds[k] + ((65536 - self.bounds[k]) * chance >> 16)

    def room(self, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the chosen shares."""
        flat, at = self.bounds.ravel(), share * len(self.rows) + self.rows
        start = flat[at]
        return start, flat[at + len(self.rows)] - start

    def slots(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (ids * 25173 >> 7) & _SIZES[2] - 1, ids & _SIZES[3] - 1

    def share_of(self, ids: np.ndarray, slots: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        share = np.where(self.tables[3][self.bases[3] + slots[1]] >> 2 == ids, 3, 4)
        share[self.tables[2][self.bases[2] + slots[0]] >> 2 == ids] = 2
        share[self.guesses[1] == ids] = 1
        share[self.guesses[0] == ids] = 0
        return share

    def learn(self, ids: np.ndarray, share: np.ndarray, slots: tuple[np.ndarray, np.ndarray]) -> None:
        for k, (cell, chance) in enumerate(zip(self.cells, self.chances, strict=True)):
            # Kept within [2 ** 11, 2 ** 16 - 2 ** 11], so that no share is ever empty.
            self.rights[cell] = np.where(share < k, chance, chance + ((np.where(share == k, 63488, 2048) - chance) >> 4))
        frequent = self.bases[2] + slots[0]
        for table, at, entry in ((0, self.at[0], self.entries[0]), (1, self.at[1], self.entries[1]), (2, frequent, self.tables[2][frequent])):
            sure = entry & 3
            self.tables[table][at] = np.where(entry >> 2 == ids, entry + (sure < 3), np.where(sure > 1, entry - 1, 4 * ids + 1))
        self.tables[3][self.bases[3] + slots[1]] = 4 * ids
        self.before, self.last = self.last, ids


def _encode_lanes(ids: np.ndarray, vocabulary: int) -> list[bytes]:
    """One coded block for each row of ``ids``."""
    n, steps = ids.shape
    model, low, span = _Model(n), np.zeros(n, np.int64), np.full(n, _TOP, np.int64)
    out, used, rows = np.zeros((n, 2 * steps + 8), np.uint32), np.ones(n, np.int64), np.arange(n)

    def narrow(of: np.ndarray, unit: np.ndarray, start: np.ndarray, width: np.ndarray | int) -> None:
        now = low[of] + unit * start
        over = now >= _TOP
        if over.any():
            out[of[over], used[of[over]] - 1] += 1
            now[over] -= _TOP
        low[of], span[of] = now, unit * width
        while len(of := of[span[of] < _LOW]):
            out[of, used[of]] = low[of] >> 32
            used[of] += 1
            low[of] = (low[of] & (_LOW - 1)) << 16
            span[of] <<= 16

    for step in range(steps):
        now = ids[:, step]
        model.predict()
        slots = model.slots(now)
        share = model.share_of(now, slots)
        start, width = model.room(share)
        narrow(rows, span >> 16, start, width)
        if len(rest := np.flatnonzero(share > 1)):
            kind = share[rest] - 2
            narrow(rest, span[rest] // np.array([_SIZES[2], _SIZES[3], vocabulary])[kind], np.choose(kind, [slots[0][rest], slots[1][rest], now[rest]]), 1)
        model.learn(now, share, slots)
    for shift in (32, 16, 0):
        out[rows, used] = low >> shift & 0xFFFF
        used += 1
    for at in range(out.shape[1] - 1, 0, -1):  # carries that met a full word
        out[:, at - 1] += out[:, at] >> 16
    return [row[1:end].astype("<u2").tobytes() for row, end in zip(out, used.tolist(), strict=True)]


def _decode_lanes(blocks: list[bytes], steps: int, vocabulary: int) -> np.ndarray:
    n = len(blocks)
    words = np.zeros((n, max(map(len, blocks)) // 2 + 4), np.int64)
    for row, block in zip(words, blocks, strict=True):
        row[:len(block) // 2] = np.frombuffer(block, "<u2")
    model, span, rows, used = _Model(n), np.full(n, _TOP, np.int64), np.arange(n), np.full(n, 3, np.int64)
    code, ids = words[:, 0] << 32 | words[:, 1] << 16 | words[:, 2], np.zeros((steps, n), np.int64)

    def narrow(of: np.ndarray, unit: np.ndarray, start: np.ndarray, width: np.ndarray | int) -> None:
        code[of] -= unit * start
        span[of] = unit * width
        while len(of := of[span[of] < _LOW]):
            code[of] = code[of] << 16 | words[of, np.minimum(used[of], words.shape[1] - 1)]
            used[of] += 1
            span[of] <<= 16

    for step in range(steps):
        model.predict()
        unit = span >> 16
        # Doubles divide exactly enough: quotient and divisor have 48 bits together.
        mark = np.minimum((code / unit).astype(np.int64), 65535)
        share = (mark >= model.bounds[1]).astype(np.int64)
        for bound in model.bounds[2:5]:
            share += mark >= bound
        start, width = model.room(share)
        narrow(rows, unit, start, width)
        now = np.where(share == 0, *model.guesses)
        if len(rest := np.flatnonzero(share > 1)):
            kind = share[rest] - 2
            total = np.array([_SIZES[2], _SIZES[3], vocabulary])[kind]
            unit = span[rest] // total
            place = np.minimum((code[rest] / unit).astype(np.int64), total - 1)
            narrow(rest, unit, place, 1)
            now[rest] = place
            for k in (0, 1):
                own = rest[kind == k]
                now[own] = _occupants(model, k + 2, own, place[kind == k])
        ids[step] = now
        model.learn(now, share, model.slots(now))
    return np.ascontiguousarray(ids.T)


def _occupants(model: _Model, table: int, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return model.tables[table][model.bases[table][rows] + slots] >> 2


def encode(ids: np.ndarray, vocabulary: int, block: int = BLOCK) -> bytes:
    """Codes ids below ``vocabulary`` (at most 2 ** 29).  Blocks are as long as
    ``block`` at most and shorter in short files, whose steps would otherwise
    have few blocks to share them."""
    ids = np.asarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary <= 1 << 29:
        raise ValueError("ids must lie between 0 and the vocabulary's size")
    blocks = -(-len(ids) // min(block, 1 + int(1.5 * len(ids) ** 0.5)))
    steps = -(-len(ids) // blocks) if blocks else 0
    padded = np.zeros(blocks * steps, np.int64)
    padded[:len(ids)] = ids
    lanes = padded.reshape(blocks, steps)
    coded = [x for at in range(0, blocks, LANES) for x in _encode_lanes(lanes[at:at + LANES], vocabulary)]
    sums = [zlib.crc32(x) for x in np.ascontiguousarray(lanes, "<u4")]
    return b"".join([_MAGIC, np.array([len(ids), vocabulary, blocks, steps], "<u8").tobytes(), np.array([list(map(len, coded)), sums], "<u4").tobytes(), *coded])


def decode(data: bytes) -> np.ndarray:
    """The ids of ``encode``; raises ValueError if a block is damaged."""
    if data[:8] != _MAGIC:
        raise ValueError("not a file of coded ids")
    n, vocabulary, blocks, steps = np.frombuffer(data, "<u8", 4, 8).tolist()
    sizes, sums = np.frombuffer(data, "<u4", 2 * blocks, 40).reshape(2, blocks)
    ends = 40 + 8 * blocks + np.cumsum(sizes.astype(np.int64))
    coded = [data[end - size:end] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
    parts = [_decode_lanes(coded[at:at + LANES], steps, vocabulary) for at in range(0, blocks, LANES)]
    lanes = np.concatenate(parts) if parts else np.zeros((0, 0), np.int64)
    damaged = [i for i, x in enumerate(np.ascontiguousarray(lanes, "<u4")) if zlib.crc32(x) != sums[i]]
    if damaged:
        raise ValueError(f"damaged blocks: {damaged}")
    return lanes.ravel()[:n]
