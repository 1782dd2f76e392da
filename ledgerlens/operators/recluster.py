"""Re-fit customer segments as each batch arrives, warm-started from the
previous segments.

After batch t the customer profiles are rebuilt from every line delivered so
far and re-scaled.  The starting centres are the means, in the new scaling, of
the customers' previous segments (so segments carry forward and keep their
numbering); new customers join through the first assignment.  Lloyd steps
are DataFrame aggregations: assign each customer to the nearest of k centres
(an expression over k literal centres), then average per segment; only the
k centres (k x 3 numbers) return to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.operators import clustering, customers, sales
from ledgerlens.operators.kmeans import nearest_label
from ledgerlens.operators.lines import kept_lines

FEATURES = clustering.FEATURES


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    return nearest_label(centres, list(FEATURES))


def lloyd(features: DataFrame, centres: list[tuple[float, float, float]], max_iter: int, tol: float):
    """Run Lloyd steps from ``centres``; returns (labelled frame, centres, steps)."""
    feats = features.checkpoint(eager=True)
    steps = 0
    for steps in range(1, max_iter + 1):
        rows = (feats.withColumn("label", _nearest(centres)).groupBy("label")
                .agg(*[F.avg(f).alias(f) for f in FEATURES]).collect())
        new = list(centres)
        for r in rows:
            new[r["label"]] = tuple(r[f] for f in FEATURES)
        shift = max(sum((a - b) ** 2 for a, b in zip(x, y)) for x, y in zip(new, centres))
        centres = new
        if shift <= tol:
            break
    return feats.withColumn("label", _nearest(centres)), centres, steps


def recluster_iterations(raw: DataFrame, order: list[int], labels: DataFrame, params: Params) -> DataFrame:
    """One row per (iteration, cluster): customers, mean features, moved
    customers versus the previous iteration, inertia and Lloyd steps."""
    spark = raw.sparkSession
    prev = None
    out = []
    for it, b in enumerate(order, start=1):
        upto = raw.filter(F.col("sheet_id").isin(*order[:it]))
        kept = kept_lines(upto)
        orders = sales.order_facts(kept)
        by_id = customers.customer_rfm_by_id(kept, orders, params)
        # Keys are positions and shift as customers join; numbers stay.
        numbers = by_id.select("customer_key", "customer_id")
        feats = clustering.scaled_features(customers.customer_rfm(by_id))
        if prev is None:
            assigned = clustering.segment_assignments(feats, labels, params)
            lab = assigned.select("customer_key", "monetary_value", *FEATURES,
                                  F.col("cluster_id").alias("label"))
            steps = 0
        else:
            carried = (feats.join(numbers, "customer_key")
                       .join(prev.select("customer_id", F.col("label").alias("_prev")), "customer_id", "left"))
            starts = {r["_prev"]: tuple(r[f] for f in FEATURES) for r in
                      carried.filter(F.col("_prev").isNotNull()).groupBy("_prev")
                      .agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()}
            k = params.k_selected
            centres = [starts.get(i, (0.0, 0.0, 0.0)) for i in range(k)]
            lab, _, steps = lloyd(feats, centres, params.kmeans_max_iter, params.kmeans_tol)
        lab = lab.join(numbers, "customer_key").checkpoint(eager=True)
        moved = F.lit(None).cast("bigint")
        if prev is not None:
            moved_df = lab.join(prev.select("customer_id", F.col("label").alias("_p")), "customer_id")
            moved = moved_df.select(F.count_if(F.col("label") != F.col("_p"))).scalar()
        inertia = clustering.inertia(lab)
        per = lab.groupBy(F.col("label").alias("cluster_id")).agg(
            F.count(F.lit(1)).alias("customers"), F.avg("monetary_value").alias("avg_monetary"),
            *[F.avg(f).alias(f"mean_{f}") for f in FEATURES])
        names = F.broadcast(labels.select(F.col("cluster_id").cast("int").alias("cluster_id"), "segment"))
        out.append(per.join(names, "cluster_id", "left").select(
            F.lit(it).alias("iteration"), F.lit(b).cast("bigint").alias("through_batch"),
            F.col("cluster_id").cast("int").alias("cluster_id"), "segment", "customers", "avg_monetary",
            *[f"mean_{f}" for f in FEATURES],
            moved.alias("moved_customers"), F.lit(inertia).alias("inertia"), F.lit(steps).alias("lloyd_steps")))
        prev = lab.select("customer_id", "label")
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
