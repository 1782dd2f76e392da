"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over words and word beginnings (which catch inflected forms)
is fitted on labelled documents.  For every labelled document that mentions an
identity group, a counterfactual twin with the groups swapped joins the
training set, and the fit is penalised for scoring the two differently: what
is said must carry the score, not whom it is about.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sums import summed
from ledgerlens.llm.words import LOWER, WORD_BYTES, SpanHash, find_words, text_slices

BUCKETS = 1 << 19
#: Lengths in bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
FEATURES = 512
#: Labelled documents that the model is fitted on at most.
TRAINING_ROWS = 16_000
#: Terms for people; those of one line can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "african", "european", "latino"),
    ("women", "men"), ("woman", "man"), ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"), ("muslime", "juden", "christen"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "juifs", "chrétiens"), ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres"), ("musulmanes", "judíos", "cristianos"), ("inmigrantes", "refugiados", "extranjeros"),
)


def swap_terms(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with each identity term replaced by the next one of its line."""
    after = {term: line[(i + 1) % len(line)] for line in groups for i, term in enumerate(line)}
    return re.sub(r"\w+", lambda m: after.get(m[0].lower(), m[0]), text)


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of rows: first row, number of rows, buckets and their rows."""
    spans = SpanHash()
    for first, data, offsets in text_slices(column):
        starts, ends, rows = find_words(data, offsets, WORD_BYTES)
        spans.load(LOWER[data])
        found, of = [spans(starts, ends)], [rows]
        for n in BEGINNINGS:
            longer = ends - starts > n
            found.append(spans(starts[longer], starts[longer] + n) + np.uint64(n))
            of.append(rows[longer])
        yield first, len(offsets) - 1, (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(of)


def _present(column: pa.Array, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every chosen feature in every document, once each."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, _, buckets, of in _features(column):
        slot = slots[buckets]
        hit = slot >= 0
        each = np.unique((of[hit] + first) * FEATURES + slot[hit])
        rows.append(each // FEATURES)
        found.append(each % FEATURES)
    return np.concatenate(rows), np.concatenate(found)


def fit_weights(x: np.ndarray, twins: np.ndarray, twin_of: np.ndarray, y: np.ndarray, fairness: float, decay: float = 1e-4, steps: int = 500) -> np.ndarray:
    """Weights and, last, the intercept: log loss, plus ``fairness`` times the
    mean squared difference of the outputs for a text and its twin."""
    weights, first, second = np.zeros((3, x.shape[1] + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    weights[-1] = np.log(share / (1 - share))
    apart = x[twin_of] - twins
    for step in range(1, steps + 1):
        now = weights[:-1].astype(np.float32)
        error = (1 / (1 + np.exp(-np.clip(x @ now + weights[-1], -30, 30))) - y).astype(np.float32)
        slope = np.append(error @ x, error.sum()).astype(np.float64) / max(1, len(y))
        slope[:-1] += decay * weights[:-1] + 2 * fairness * ((apart @ now) @ apart) / max(1, len(apart))
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope * slope
        weights -= 0.1 * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


@dataclass
class ToxicityModel:
    #: For each bucket the number of its feature, or -1.
    slots: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document: its key and ``score``, the probability that it
        is toxic.  Null and empty texts get the score of a text without any
        telling word."""
        model = docs.sparkSession.sparkContext.broadcast((self.slots, self.weights))

        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slots, weights = model.value
            for batch in batches:
                rows, found = _present(batch.column(1), slots)
                output = weights[-1] + np.bincount(rows, weights[found], minlength=batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(output, -30, 30))), pa.float64())], names=[key, "score"])

        kind = docs.schema[key].dataType.simpleString()
        return docs.select(key, text).mapInArrow(per_batch, f"`{key}` {kind}, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", training_rows: int = TRAINING_ROWS,
                 fairness: float = 1.0, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fits on at most ``training_rows`` documents that ``labels`` marks 0 or 1
    (null: left out), picked by a hash of their key.  The features are those
    whose share of documents differs most clearly between the labels."""
    chosen = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("y")).orderBy(F.xxhash64(key), "y").limit(training_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(key, "y", text)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros(2 * BUCKETS + 64, np.float32)  # the last cells count documents
        for batch in batches:
            y = batch.column(1).to_numpy().astype(np.int64)
            seen[2 * BUCKETS:2 * BUCKETS + 2] += np.bincount(y, minlength=2)
            for first, _, buckets, of in _features(batch.column(2)):
                each = np.unique(of * BUCKETS + buckets)
                np.add.at(seen, each % BUCKETS + BUCKETS * y[first + each // BUCKETS], np.float32(1))
        return seen

    seen = summed(rows, count)
    slots = np.full(BUCKETS, -1, np.int16)
    if not len(seen) or not seen[2 * BUCKETS:2 * BUCKETS + 2].all():
        share = (seen[2 * BUCKETS + 1] + 1) / (seen[2 * BUCKETS:].sum() + 2) if len(seen) else 0.5
        return ToxicityModel(slots, np.append(np.zeros(FEATURES), np.log(share / (1 - share))))
    clean, toxic = seen[:2 * BUCKETS].reshape(2, BUCKETS).astype(np.float64)
    n, m = seen[2 * BUCKETS:2 * BUCKETS + 2].astype(np.float64)
    share = (clean + toxic) / (n + m)
    clear = np.abs(toxic / m - clean / n) / np.sqrt(np.maximum(share * (1 - share), 1 / (n + m)) * (1 / n + 1 / m))
    best = np.argsort(-clear, kind="stable")[:FEATURES]
    slots[best] = np.arange(FEATURES)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [batch.column(2), pa.array([None if t is None else swap_terms(t, groups) for t in batch.column(2).to_pylist()], pa.string())]
            bits = np.zeros((2, batch.num_rows, FEATURES), bool)
            for k, column in enumerate(both):
                bits[(k, *_present(column, shared.value))] = True
            packed = [pa.array([r.tobytes() for r in np.packbits(x, axis=1)], pa.binary()) for x in bits]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *packed], names=["key", "y", "own", "twin"])

    kind = docs.schema[key].dataType.simpleString()
    found = sorted(rows.mapInArrow(per_batch, f"key {kind}, y double, own binary, twin binary").collect(), key=lambda r: (r.key, r.y))
    x, twins = (np.unpackbits(np.frombuffer(b"".join(r[k] for r in found), np.uint8).reshape(-1, FEATURES // 8), axis=1).astype(np.float32) for k in ("own", "twin"))
    changed = np.flatnonzero((x != twins).any(axis=1))
    return ToxicityModel(slots, fit_weights(x, twins[changed], changed, np.array([r.y for r in found]), fairness))
