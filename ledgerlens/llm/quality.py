"""Document quality scores from word vectors and a small neural network.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and its context vector is the sum of its neighbours' random vectors
over the whole corpus.  A document is described by pooling its words' vectors;
a two-layer network scores that description, and a temperature fitted on rows
the network has not seen turns its output into a probability.

Words are hashed to ``BUCKETS`` vectors, so the model has the same size for any
corpus.  Runs of letters and digits are words, runs of other visible characters
too, and case counts: shouting and symbol junk have words of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sums import summed
from ledgerlens.llm.words import VISIBLE_BYTES, WORD_BYTES, SpanHash, find_words, text_slices

BUCKETS = 1 << 15
WIDTH = 32
#: Labelled documents that the network is fitted on at most.
TRAINING_ROWS = 12_000
#: 1: letters and digits, 2: other visible characters.
KINDS = VISIBLE_BYTES.astype(np.int8) * 2 - WORD_BYTES


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of rows: first row, number of rows, each word's bucket and row."""
    spans = SpanHash()
    for first, data, offsets in text_slices(column):
        starts, ends, rows = find_words(data, offsets, KINDS)
        spans.load(data)
        yield first, len(offsets) - 1, (spans(starts, ends) % np.uint64(BUCKETS)).astype(np.int64), rows


def word_vectors(docs: DataFrame, text: str = "text", seed: int = 7) -> np.ndarray:
    """Unit context vectors of all word buckets, from every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        random = np.random.default_rng(seed)
        at = random.integers(0, WIDTH, (BUCKETS, 2))
        sign = random.choice(np.array([-1, 1], np.float32), (BUCKETS, 2))
        sums = np.zeros(BUCKETS * WIDTH, np.float32)
        for batch in batches:
            for _, _, words, rows in _tokens(batch.column(0)):
                near = np.flatnonzero(rows[1:] == rows[:-1])
                left, right = words[near], words[near + 1]
                for word, other in ((left, right), (right, left)):
                    for k in range(2):
                        np.add.at(sums, word * WIDTH + at[other, k], sign[other, k])
        return sums

    sums = summed(docs.select(text), count)
    if not len(sums):
        return np.zeros((BUCKETS, WIDTH), np.float32)
    vectors = sums.reshape(BUCKETS, WIDTH)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    seen = vectors.any(axis=1)
    vectors[seen] -= vectors[seen].mean(axis=0)  # what all words share tells nothing
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per document: mean and spread of its words' vectors, likeness
    and sameness of neighbouring words, and the logarithm of its length.
    A document without words is all zeros."""
    out = np.zeros((len(column), 2 * WIDTH + 3), np.float32)
    for first, _, words, rows in _tokens(column):
        if not len(words):
            continue
        begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        n = np.diff(np.append(begins, len(rows)))[:, None]
        each = vectors[words]
        mean = np.add.reduceat(each, begins, axis=0) / n
        spread = np.sqrt(np.maximum(np.add.reduceat(each * each, begins, axis=0) / n - mean * mean, 0))
        together = np.append(rows[1:] == rows[:-1], False)
        alike, same = np.zeros((2, len(words)), np.float32)
        alike[:-1] = np.einsum("ij,ij->i", each[:-1], each[1:])
        same[:-1] = words[1:] == words[:-1]
        pairs = [np.add.reduceat(x * together, begins)[:, None] / n for x in (alike, same)]
        out[first + rows[begins]] = np.hstack([mean, spread, *pairs, np.log1p(n)])
    return out


@dataclass
class Network:
    """Two layers; ``score`` gives calibrated probabilities of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.maximum((x - self.centre) / self.scale @ w + b, 0) @ v + c

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 3000, batch: int = 512, decay: float = 1e-4, seed: int = 7) -> Network:
    """Adam on log loss over four fifths of the rows; the temperature comes
    from the rest.  With fewer than ten rows or one label only, every score is
    the smoothed share of label 1."""
    random = np.random.default_rng(seed)
    if len(y) < 10 or y.min() == y.max():
        width, share = x.shape[1], (y.sum() + 1) / (len(y) + 2)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))])
    order = random.permutation(len(y))
    kept, rest = order[len(y) // 5:], order[:len(y) // 5]
    centre, scale = x[kept].mean(axis=0), x[kept].std(axis=0) + 1e-3
    z, t = ((x[kept] - centre) / scale).astype(np.float64), y[kept].astype(np.float64)
    layers = [random.normal(0, (2 / z.shape[1]) ** 0.5, (z.shape[1], hidden)), np.zeros(hidden), random.normal(0, (2 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(t), batch)
        a = np.maximum(z[rows] @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(a @ layers[2] + layers[3], -30, 30))) - t[rows]) / batch
        back = np.outer(error, layers[2]) * (a > 0)
        for i, slope in enumerate([z[rows].T @ back + decay * layers[0], back.sum(axis=0), a.T @ error + decay * layers[2], error.sum(keepdims=True)]):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope * slope
            layers[i] = layers[i] - 0.003 * (1 - step / steps) * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    network = Network(centre, scale, layers)
    raw, sign = network.output(x[rest]), 2 * y[rest] - 1
    network.temperature = float(min(np.geomspace(0.25, 20, 200), key=lambda t: np.logaddexp(0, -sign * raw / t).mean()))
    return network


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """One row per document: its key and ``score``, the probability of
        label 1.  Null and empty texts are scored as documents without words."""
        model = docs.sparkSession.sparkContext.broadcast((self.vectors, self.network))

        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors, network = model.value
            for batch in batches:
                scores = network.score(pooled(batch.column(1), vectors))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[key, "score"])

        kind = docs.schema[key].dataType.simpleString()
        return docs.select(key, text).mapInArrow(per_batch, f"`{key}` {kind}, score double")


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fits word vectors on all ``docs`` and the network on at most
    ``training_rows`` documents that ``labels`` marks 0 or 1 (null: left out),
    picked by a hash of their key."""
    vectors = word_vectors(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("y")).orderBy(F.xxhash64(key), "y").limit(training_rows)
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(key, "y", text)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(2), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([r.tobytes() for r in x], pa.binary())], names=["key", "y", "x"])

    kind = docs.schema[key].dataType.simpleString()
    found = sorted(rows.mapInArrow(per_batch, f"key {kind}, y double, x binary").collect(), key=lambda r: (r.key, r.y))
    x = np.frombuffer(b"".join(r.x for r in found), np.float32).reshape(-1, 2 * WIDTH + 3)
    return QualityModel(vectors, fit_network(x, np.array([r.y for r in found])))
