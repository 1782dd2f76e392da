"""K-Means with many restarts: tried on a weighted sample, finished on every point.

Each restart needs many passes, so all of them run on a coreset first: a sample
that prefers points far from the mean and weighs each by how unlikely it was, so
that the cost of any centres on it is close to their cost on all points.  It has
about ``CORESET`` points however many there are, and holds all points, each with
weight one, where there are no more than that.  Every task fits some restarts on
it, with k-means++ starts and Lloyd steps in NumPy.

The best restart of each fit then takes Lloyd steps over all points until its
centres rest.  Fits with different k share these passes: each partition sends one
row of sums per fit and cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, ship_code_by_value

ship_code_by_value()

#: Expected number of points in the sample that restarts are tried on.
CORESET = 20_000


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def fit_weighted(x: np.ndarray, weights: np.ndarray, k: int, seed: int, max_iter: int, tol: float) -> tuple[float, np.ndarray]:
    """Cost and centres of one restart on weighted points."""
    pick = np.random.default_rng(seed)
    centres = x[[pick.choice(len(x), p=weights / weights.sum())]]
    while len(centres) < k:
        reach = weights * _squares(x, centres).min(axis=1)
        # Fewer distinct points than k: the last centre again.
        at = pick.choice(len(x), p=reach / reach.sum()) if reach.sum() > 0 else None
        centres = np.vstack([centres, centres[-1] if at is None else x[at]])
    for _ in range(max_iter):
        nearest = _squares(x, centres).argmin(axis=1)
        n = np.bincount(nearest, weights, k)
        sums = np.stack([np.bincount(nearest, weights * column, k) for column in x.T], axis=1)
        moved = np.where(n[:, None] > 0, sums / np.maximum(n, 1e-300)[:, None], centres)
        shift, centres = ((moved - centres) ** 2).sum(), moved
        if shift <= tol:
            break
    return float((weights * _squares(x, centres).min(axis=1)).sum()), centres


class MultiStartKMeans:
    """Fits with several restarts each over the same points."""

    def __init__(self, points: DataFrame, key: str, features: list[str], cut_lineage: bool = True, coreset: int = CORESET):
        self.spark = points.sparkSession
        ensure_checkpoint_dir(self.spark)
        self.features, self.key, self.size = list(features), key, coreset
        # Short lineage (unless the caller already checkpointed the input) and
        # one cached copy for the passes.
        found = points.select(key, *features)
        self.points = (found.checkpoint(eager=True) if cut_lineage else found).persist(StorageLevel.MEMORY_AND_DISK)

    def coreset(self, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Sampled points and their weights.

        Half of a point's chance is the same for all, half grows with its squared
        distance from the mean; a hash of its key draws it, so the sample does not
        depend on partitioning."""
        stats = self.points.agg(F.count("*").alias("n"), *[F.avg(f).alias(f"m{i}") for i, f in enumerate(self.features)],
                                *[F.var_pop(f).alias(f"v{i}") for i, f in enumerate(self.features)]).first()
        if not stats["n"]:
            return np.zeros((0, len(self.features))), np.zeros(0)
        places = range(len(self.features))
        spread = sum(stats[f"v{i}"] for i in places)
        away = sum((F.col(f) - stats[f"m{i}"]) ** 2 for i, f in enumerate(self.features)) / spread if spread else F.lit(1.0)
        chance = F.least(F.lit(1.0), (1 + away) * (self.size / 2 / stats["n"]))
        draw = F.shiftrightunsigned(F.xxhash64(self.key, F.lit(seed)), 11) / float(1 << 53)
        rows = self.points.select(self.key, *self.features, chance.alias("_chance")).where(draw < F.col("_chance")).toPandas().sort_values(self.key)
        return rows[self.features].to_numpy(float), 1 / rows["_chance"].to_numpy(float)

    def fit_best(self, fits: list[tuple[int, list[int]]], max_iter: int = 50, tol: float = 1e-4) -> list[tuple[float, np.ndarray]]:
        """Cost and centres for each fit (k and the seeds of its restarts).

        A fit has converged when the squared centre movement summed over its
        clusters is at most ``tol`` (features are standardised, so this is
        relative to unit variance).  An error is raised if one has not after
        ``max_iter`` steps over all points."""
        x, weights = self.coreset()
        if not len(x):
            return [(0.0, np.zeros((k, len(self.features)))) for k, _ in fits]
        shared = self.spark.sparkContext.broadcast((x, weights))

        def restart(batches):
            for runs in batches:
                found = [fit_weighted(*shared.value, int(k), int(seed), max_iter, tol) for k, seed in zip(runs["k"], runs["seed"], strict=True)]
                yield pd.DataFrame({"k": runs["k"], "seed": runs["seed"], "cost": [cost for cost, _ in found], "centres": [centres.ravel().tolist() for _, centres in found]})

        runs = sorted({(k, seed) for k, seeds in fits for seed in seeds})
        tasks = min(len(runs), self.spark.sparkContext.defaultParallelism)
        rows = self.spark.createDataFrame(runs, "k int, seed bigint").repartition(tasks).mapInPandas(restart, "k int, seed bigint, cost double, centres array<double>").collect()
        tried = {(r.k, r.seed): (r.cost, r.centres) for r in rows}
        best = [min((*tried[k, seed], seed) for seed in seeds)[1] for k, seeds in fits]
        return self._finish([np.array(c).reshape(k, -1) for c, (k, _) in zip(best, fits, strict=True)], max_iter, tol)

    def _finish(self, centres: list[np.ndarray], max_iter: int, tol: float) -> list[tuple[float, np.ndarray]]:
        """Lloyd steps over all points until the centres of every fit rest."""
        moving = set(range(len(centres)))
        for _ in range(max_iter):
            means, costs = self._step(centres)
            shifts = [((a - b) ** 2).sum() for a, b in zip(means, centres, strict=True)]
            moving = {i for i in moving if shifts[i] > tol}
            if not moving:
                return list(zip(costs, centres, strict=True))
            centres = [means[i] if i in moving else centres[i] for i in range(len(centres))]
        raise RuntimeError(f"centres still move after {max_iter} steps")

    def _step(self, centres: list[np.ndarray]) -> tuple[list[np.ndarray], list[float]]:
        """One pass: the mean of each cluster's points and the cost of each fit."""
        features, shared = self.features, self.spark.sparkContext.broadcast(centres)

        def sums(batches):
            total: dict[tuple[int, int], np.ndarray] = {}
            for frame in batches:
                x = frame[features].to_numpy(float)
                for start in range(0, len(x), 4096):
                    part = x[start:start + 4096]
                    for fit, found in enumerate(shared.value):
                        away = _squares(part, found)
                        nearest = away.argmin(axis=1)
                        columns = [np.ones(len(part)), away.min(axis=1), *part.T]
                        added = np.stack([np.bincount(nearest, column, len(found)) for column in columns], axis=1)
                        for cluster in np.flatnonzero(added[:, 0]):
                            total[fit, int(cluster)] = total.get((fit, int(cluster)), 0) + added[cluster]
            if total:
                yield pd.DataFrame([(*at, values.tolist()) for at, values in total.items()], columns=["fit", "cluster", "sums"])

        added = self.points.mapInPandas(sums, "fit int, cluster int, sums array<double>")
        rows = added.groupBy("fit", "cluster").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(len(features) + 2)]).collect()
        means, costs = [c.copy() for c in centres], [0.0] * len(centres)
        for fit, cluster, n, cost, *total in rows:
            means[fit][cluster] = np.array(total) / n
            costs[fit] += cost
        return means, costs

    def release(self) -> None:
        self.points.unpersist()


def nearest_label(centres: np.ndarray, features: list[str]) -> Column:
    """Index of the nearest centre, as a column expression over k literal centres."""
    dists = [sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, dist in enumerate(dists):
        expr = F.when(dist == best, F.lit(i)) if expr is None else expr.when(dist == best, F.lit(i))
    return expr.cast("int")
