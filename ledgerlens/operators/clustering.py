"""Customer segmentation: scaled RFM features, K-Means with restarts, k sweep,
canonical cluster numbering, profiles, silhouette and seed stability.

Restarts (consecutive seeds, lowest within-cluster sum of squares wins) are
tried on a weighted sample in :mod:`ledgerlens.operators.kmeans`; the winners
take their last steps over all customers.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import Params
from ledgerlens.operators.kmeans import MultiStartKMeans, nearest_label
from ledgerlens.operators.ranking import exact_quantiles
from ledgerlens.session import ship_code_by_value

ship_code_by_value()

FEATURES = ("f_recency", "f_frequency", "f_monetary")
RAW = {"f_recency": "recency", "f_frequency": "frequency_orders", "f_monetary": "monetary_value"}


def _log_measures(rfm: DataFrame) -> DataFrame:
    return rfm.select("customer_key", "monetary_value",
                      *[F.log1p(F.greatest(F.col(src).cast("double"), F.lit(0.0))).alias(f)
                        for f, src in RAW.items()])


def scaled_features(rfm: DataFrame, scale_of: DataFrame | None = None) -> DataFrame:
    """log1p(max(x, 0)) of each measure, standardised with the mean and population
    deviation (0 where the deviation is 0) of all customers in ``scale_of``, or
    else in ``rfm``."""
    logs = _log_measures(rfm)
    stats = (logs if scale_of is None else _log_measures(scale_of)).agg(*chain.from_iterable(
        (F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")) for f in FEATURES)).first()
    cols = []
    for f in FEATURES:
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        if mean is None or sd is None or sd == 0 or math.isnan(sd):
            cols.append(F.lit(0.0).alias(f))
        else:
            cols.append(((F.col(f) - F.lit(mean)) / F.lit(sd)).alias(f))
    return logs.select("customer_key", "monetary_value", *cols)


def fit_restarts(features: DataFrame, fits: list[tuple[int, list[int]]], params: Params):
    """Cost and centres of the best restart of each fit (k and seeds).
    ``features`` must already be checkpointed."""
    model = MultiStartKMeans(features, "customer_key", list(FEATURES), cut_lineage=False)
    try:
        return model.fit_best(fits, params.kmeans_max_iter, params.kmeans_tol)
    finally:
        model.release()


def _seeds(base: int, restarts: int) -> list[int]:
    """Seeds of one fit's restarts; two fits with different bases share none."""
    return [base * 10_000 + i for i in range(max(restarts, 1))]


def label_with_centres(features: DataFrame, centres) -> DataFrame:
    return features.select("customer_key", "monetary_value", *FEATURES,
                           nearest_label(centres, list(FEATURES)).alias("label"))


def inertia(labelled: DataFrame) -> float:
    """Within-cluster sum of squared distances to the cluster means."""
    sums = [F.sum(f).alias(f"s_{f}") for f in FEATURES]
    sqs = [F.sum(F.col(f) * F.col(f)).alias(f"q_{f}") for f in FEATURES]
    rows = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *sums, *sqs).collect()
    total = 0.0
    for r in rows:
        for f in FEATURES:
            total += r[f"q_{f}"] - r[f"s_{f}"] ** 2 / r["n"]
    return max(total, 0.0)


def adjusted_rand_index(labels: DataFrame, a: str, b: str) -> float:
    """ARI from the contingency table (k x k rows, aggregated in Spark)."""
    rows = labels.groupBy(a, b).agg(F.count(F.lit(1)).alias("n")).collect()

    def c2(x):
        return x * (x - 1) / 2.0

    n = sum(r["n"] for r in rows)
    ra, rb = {}, {}
    for r in rows:
        ra[r[a]] = ra.get(r[a], 0) + r["n"]
        rb[r[b]] = rb.get(r[b], 0) + r["n"]
    index = sum(c2(r["n"]) for r in rows)
    sa, sb = sum(c2(x) for x in ra.values()), sum(c2(x) for x in rb.values())
    total = c2(n)
    if total == 0:
        return 1.0
    expected = sa * sb / total
    maximum = (sa + sb) / 2.0
    if maximum == expected:
        return 1.0
    return (index - expected) / (maximum - expected)


def _sample_by_hash(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Seeded uniform sample of n rows: the n smallest hashes of the key
    (a bounded top-n, evaluated per partition then merged)."""
    return (df.withColumn("_h", F.xxhash64(F.col("customer_key"), F.lit(seed)))
            .orderBy("_h", "customer_key").limit(n).drop("_h"))


def _silhouette_block(x: np.ndarray, lab: np.ndarray, in_ref: np.ndarray, rx: np.ndarray,
                      rl: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
    """Silhouette of points ``x`` (labels ``lab``) against reference points
    ``rx`` (labels ``rl``); ``in_ref`` marks points that are themselves in the
    reference (their zero self-distance is left out); ``sizes`` are the true
    cluster sizes (a singleton cluster scores 0)."""
    labels = np.array(sorted(sizes))
    onehot = np.stack([(rl == c).astype(float) for c in labels], axis=1)
    counts = onehot.sum(axis=0)
    true_size = np.array([sizes[c] for c in labels])
    own = np.searchsorted(labels, lab)
    out = np.zeros(len(x))
    for start in range(0, len(x), 512):
        sl = slice(start, start + 512)
        xs, ow, ir = x[sl], own[sl], in_ref[sl]
        rows = np.arange(len(xs))
        d = np.sqrt(((xs[:, None, :] - rx[None, :, :]) ** 2).sum(axis=2))
        sums = d @ onehot
        cnt = np.tile(counts, (len(xs), 1))
        cnt[rows, ow] -= ir.astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            means = np.where(cnt > 0, sums / np.where(cnt > 0, cnt, 1.0), np.inf)
        a = means[rows, ow]
        others = means.copy()
        others[rows, ow] = np.inf
        b = others.min(axis=1)
        m = np.maximum(a, b)
        with np.errstate(divide="ignore", invalid="ignore"):
            sil = np.where((m > 0) & np.isfinite(m), (b - a) / m, 0.0)
        valid = (true_size[ow] > 1) & np.isfinite(a) & np.isfinite(b)
        out[sl] = np.where(valid, sil, 0.0)
    return out


_SIL_SCHEMA = T.StructType([T.StructField("customer_key", T.StringType()),
                            T.StructField("label", T.IntegerType()),
                            T.StructField("silhouette", T.DoubleType())])


def silhouette_points(points: DataFrame, reference: pd.DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Euclidean silhouette of each point against a bounded reference set.

    ``reference`` (customer_key, label, features) holds every member of a
    cluster or a uniform sample of it; ``sizes`` are the true cluster sizes.
    The mean distance from a point to a cluster is estimated by the mean over
    the cluster's reference members, excluding the point itself.  Work runs
    per Arrow batch with NumPy; the reference set is broadcast (its size is
    bounded by the caller).
    """
    spark = points.sparkSession
    ref_x = reference[list(FEATURES)].to_numpy(dtype=float)
    ref_l = reference["label"].to_numpy(dtype=int)
    ref_k = reference["customer_key"].to_numpy()
    bc = spark.sparkContext.broadcast((ref_x, ref_l, ref_k, dict(sizes)))

    def score(batches):
        rx, rl, rk, sz = bc.value
        ref_keys = set(rk.tolist())
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(FEATURES)].to_numpy(dtype=float)
            lab = pdf["label"].to_numpy(dtype=int)
            in_ref = pdf["customer_key"].isin(ref_keys).to_numpy()
            out = _silhouette_block(x, lab, in_ref, rx, rl, sz)
            yield pd.DataFrame({"customer_key": pdf["customer_key"], "label": lab.astype("int32"),
                                "silhouette": out})

    return points.select("customer_key", F.col("label").cast("int"), *FEATURES).mapInPandas(score, _SIL_SCHEMA)


_MULTI_SIL = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("total", T.DoubleType()),
                           T.StructField("n", T.LongType())])


def sampled_silhouettes(features: DataFrame, centres_by_k: dict, n: int, seed: int) -> dict[int, float]:
    """Mean silhouette, for each k, over one seeded sample of min(n, rows)
    customers, computed among the sample itself (as a sampled silhouette
    score).  The sample (bounded by n) is broadcast; one pass scores every k."""
    sample = _sample_by_hash(features.select("customer_key", *FEATURES), n, seed)
    ref = sample.toPandas()
    if ref.empty:
        return {k: float("nan") for k in centres_by_k}
    rx = ref[list(FEATURES)].to_numpy(dtype=float)
    ref_labels = {k: ((rx[:, None, :] - np.asarray(c)[None]) ** 2).sum(axis=2).argmin(axis=1)
                  for k, c in centres_by_k.items()}
    spark = features.sparkSession
    bc = spark.sparkContext.broadcast((rx, ref_labels, ref["customer_key"].to_numpy()))
    centres = {k: np.asarray(c) for k, c in centres_by_k.items()}

    def score(batches):
        x_ref, labs, keys = bc.value
        pos = {key: i for i, key in enumerate(keys)}
        totals = {k: [0.0, 0] for k in labs}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[list(FEATURES)].to_numpy(dtype=float)
            in_ref = pdf["customer_key"].map(pos).notna().to_numpy()
            for k, rl in labs.items():
                lab = ((x[:, None, :] - centres[k][None]) ** 2).sum(axis=2).argmin(axis=1)
                sizes = {int(c): int((rl == c).sum()) for c in np.unique(rl)}
                if len(sizes) < 2:
                    continue
                sil = _silhouette_block(x, lab, in_ref, x_ref, rl, sizes)
                totals[k][0] += float(sil.sum())
                totals[k][1] += len(sil)
        yield pd.DataFrame({"k": list(totals), "total": [v[0] for v in totals.values()],
                            "n": [v[1] for v in totals.values()]})

    pts = spark.createDataFrame(ref)
    rows = pts.mapInPandas(score, _MULTI_SIL).groupBy("k").agg(F.sum("total").alias("t"), F.sum("n").alias("n")).collect()
    out = {int(r["k"]): (r["t"] / r["n"] if r["n"] else 0.0) for r in rows}
    return {k: out.get(k, 0.0) for k in centres_by_k}


def reference_sample(labelled: DataFrame, per_cluster: int, seed: int) -> tuple[pd.DataFrame, dict[int, int]]:
    """Up to ``per_cluster`` uniformly chosen members of each cluster.

    A seeded hash threshold per cluster thins each cluster to about the target
    before the exact top-n per cluster, so no whole cluster is sorted.
    """
    sizes = {int(r["label"]): int(r["n"]) for r in
             labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    h = (F.abs(F.xxhash64(F.col("customer_key"), F.lit(seed))) % 1_000_000_007) / 1_000_000_007.0
    thresh = F.lit(1.0)
    for c, n in sizes.items():
        frac = min(1.0, 1.5 * per_cluster / n) if n else 1.0
        thresh = F.when(F.col("label") == c, F.lit(frac)).otherwise(thresh)
    thin = labelled.select("customer_key", "label", *FEATURES).withColumn("_u", h).filter(F.col("_u") < thresh)
    from pyspark.sql import Window
    w = Window.partitionBy("label").orderBy("_u", "customer_key")
    chosen = thin.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_cluster)
    return chosen.drop("_u", "_r").toPandas(), sizes


def canonical_labels(labelled: DataFrame) -> DataFrame:
    """Renumber clusters 0..k-1 by ascending mean monetary value of members."""
    means = (labelled.groupBy("label").agg(F.avg("monetary_value").alias("m")).collect())
    order = sorted(means, key=lambda r: (r["m"], r["label"]))
    mapping = {int(r["label"]): i for i, r in enumerate(order)}
    expr = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return labelled.withColumn("cluster_id", expr[F.col("label")].cast("int"))


def k_sweep(features: DataFrame, params: Params) -> DataFrame:
    """(k, silhouette_sampled, seed_stability_ari, inertia) for each candidate k.

    The best restarts of every k (both seeds) advance in the same passes.
    """
    feats = features.checkpoint(eager=True)
    fits = {(k, base): _seeds(base, params.restarts_evaluate) for k in params.k_candidates for base in (params.seed, params.stability_seed)}
    found = fit_restarts(feats, [(k, seeds) for (k, _), seeds in fits.items()], params)
    best = {fit: centres for fit, (_, centres) in zip(fits, found, strict=True)}
    sil = sampled_silhouettes(feats, {k: best[(k, params.seed)] for k in params.k_candidates},
                              params.silhouette_sample, params.seed)
    rows = []
    for k in params.k_candidates:
        l1 = label_with_centres(feats, best[(k, params.seed)])
        both = l1.withColumn("label2", nearest_label(best[(k, params.stability_seed)], list(FEATURES)))
        rows.append((k, sil[k], adjusted_rand_index(both, "label", "label2"), inertia(l1)))
    spark = features.sparkSession
    return spark.createDataFrame(rows, "k int, silhouette_sampled double, seed_stability_ari double, inertia double")


def settle(features: DataFrame, centres, max_steps: int = 1000):
    """Lloyd steps from ``centres`` until no customer changes cluster, so every
    customer ends in the cluster whose member mean is nearest.  Each step is
    one aggregation (k rows back) and one count of changed labels.  Raises an
    error if customers still move after ``max_steps``."""
    centres = [tuple(c) for c in centres]
    for _ in range(max_steps):
        rows = (features.withColumn("_l", nearest_label(centres, list(FEATURES))).groupBy("_l")
                .agg(*[F.avg(f).alias(f) for f in FEATURES]).collect())
        means = list(centres)
        for r in rows:
            means[r["_l"]] = tuple(r[f] for f in FEATURES)
        moved = features.filter(nearest_label(centres, list(FEATURES))
                                != nearest_label(means, list(FEATURES))).count()
        centres = means
        if moved == 0:
            return centres
    raise RuntimeError(f"customers still change their segment after {max_steps} steps")


def segment_assignments(features: DataFrame, labels: DataFrame, params: Params) -> DataFrame:
    """customer_key, cluster_id (0..k-1 by ascending mean value), segment,
    plus the features (for silhouette) and monetary value."""
    feats = features.checkpoint(eager=True)
    [(_, centres)] = fit_restarts(feats, [(params.k_selected, _seeds(params.seed, params.restarts_final))], params)
    centres = settle(feats, centres)
    lab = canonical_labels(label_with_centres(feats, centres))
    names = F.broadcast(labels.select(F.col("cluster_id").cast("int").alias("cluster_id"), "segment"))
    return lab.join(names, "cluster_id", "left")


def cluster_profiles(rfm: DataFrame, segments: DataFrame, params: Params) -> DataFrame:
    j = rfm.join(segments.select("customer_key", "cluster_id", "segment"), "customer_key")
    base = j.groupBy("cluster_id", "segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary_value").alias("revenue"),
        F.avg("monetary_value").alias("avg_monetary"),
        F.avg("frequency_orders").alias("avg_frequency"),
        F.avg("recency").alias("avg_recency_days"))
    med = None
    for src, name in (("monetary_value", "median_monetary"), ("frequency_orders", "median_frequency"),
                      ("recency", "median_recency_days")):
        q = exact_quantiles(j, src, {name: 0.5}, "cluster_id", params.rank_partitions)
        med = q if med is None else med.join(q, "cluster_id")
    total = base.select(F.sum("revenue")).scalar()
    out = base.join(med, "cluster_id", "left")
    return out.select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "segment", "customers", "revenue",
        "avg_monetary", "median_monetary", "avg_frequency", "median_frequency",
        "avg_recency_days", "median_recency_days",
        F.try_divide(F.col("revenue"), total).alias("revenue_share"))


def segment_silhouette(segments: DataFrame, per_cluster: int, seed: int) -> DataFrame:
    """Per-cluster and overall mean silhouette of the final assignment.

    Scores every customer against a reference sample of ``per_cluster`` members
    of each cluster, so the cost is linear in the number of customers.
    """
    labelled = segments.select("customer_key", F.col("cluster_id").alias("label"), *FEATURES)
    ref, sizes = reference_sample(labelled, per_cluster, seed)
    n = sum(sizes.values())
    s = silhouette_points(labelled, ref, sizes)
    per = s.groupBy("label").agg(F.avg("silhouette").alias("mean_silhouette"))
    counts = segments.sparkSession.createDataFrame(list(sizes.items()), "label int, customers long")
    # One row per cluster (k rows): bounded broadcast.
    per = per.join(F.broadcast(counts), "label")
    allrow = s.agg(F.avg("silhouette").alias("mean_silhouette"))
    return (per.select(F.col("label").cast("int").alias("cluster_id"), "customers", "mean_silhouette")
            .unionByName(allrow.select(F.lit(None).cast("int").alias("cluster_id"),
                                       F.lit(n).cast("bigint").alias("customers"), "mean_silhouette")))


def segment_movements(rfm: DataFrame, segments: DataFrame, past_rfm: DataFrame) -> DataFrame:
    """Customers by the segment they were in and the one they are in now.

    ``past_rfm`` has the customers' measures at an earlier date, under today's keys.
    They are put on today's scale and given the segment whose present members are
    nearest on average; customers who came later have none."""
    means = (segments.groupBy("cluster_id", "segment").agg(*[F.avg(f).alias(f) for f in FEATURES])
             .orderBy("cluster_id").collect())
    now = rfm.select("customer_key", "monetary_value").join(
        segments.select("customer_key", F.col("segment").alias("segment_now")), "customer_key")
    if means:
        nearest = nearest_label([[m[f] for f in FEATURES] for m in means], list(FEATURES))
        before = F.array(*[F.lit(m["segment"]) for m in means])[nearest]
    else:
        before = F.lit(None).cast("string")
    past = scaled_features(past_rfm, scale_of=rfm).select("customer_key", before.alias("segment_before"))
    return now.join(past, "customer_key", "left").groupBy("segment_before", "segment_now").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary_value").alias("customer_value"))
