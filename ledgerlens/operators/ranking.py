"""Global order statistics without an unbounded single-task window.

A ``Window.orderBy`` with no partition moves every row to one task.  Here the
rows are range-partitioned on the order keys, the partition of each row is
pinned by a reliable checkpoint (the range boundaries are sampled, so a
recomputation could otherwise draw different ones), each partition computes
its local running sums, and a tiny table of per-partition totals (one row per
partition, so its window and broadcast are bounded) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def running_totals(df: DataFrame, order: list[Column], weights: dict[str, Column],
                   partitions: int = 0) -> DataFrame:
    """Add ``_pos`` (1-based position) and, for each weight, ``<name>`` = the
    inclusive running sum of that weight in the given total order.

    ``order`` must be a total order (end it with a unique key).  ``partitions``
    range partitions are used (0: the session's shuffle partitions).
    """
    spark = df.sparkSession
    staged = df.withColumns({f"_w_{k}": v for k, v in weights.items()})
    ensure_checkpoint_dir(spark)
    if not partitions:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (staged.repartitionByRange(partitions, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_part").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumns(
        {"_lpos": F.row_number().over(local),
         **{f"_l_{k}": F.sum(f"_w_{k}").over(upto) for k in weights}})
    totals = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_w_{k}").alias(f"_t_{k}") for k in weights])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_pos"),
        *[F.sum(f"_t_{k}").over(before).alias(f"_o_{k}") for k in weights])
    # One row per range partition: bounded by ``partitions``.
    out = with_local.join(F.broadcast(offsets), "_part")
    cols = {"_pos": F.col("_o_pos") + F.col("_lpos")}
    for k in weights:
        cols[k] = F.coalesce(F.col(f"_o_{k}"), F.lit(0).cast(out.schema[f"_l_{k}"].dataType)) + F.col(f"_l_{k}")
    out = out.withColumns(cols)
    drop = ["_part", "_lpos", "_o_pos"] + [f"_{p}_{k}" for k in weights for p in ("w", "l", "o")]
    return out.drop(*drop)


def average_rank_pct(df: DataFrame, value: str, out: str, partitions: int = 0) -> DataFrame:
    """Percentile rank with ties sharing their average 1-based rank.

    pct = (rows below v + (rows equal to v + 1) / 2) / n.  The running sums run
    over the distinct values only (one row each), and the result is joined back
    on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_eq"))
    ranked = running_totals(counts, [F.col(value).asc()], {"_upto": F.col("_eq")}, partitions)
    n = df.select(F.count(F.lit(1))).scalar()
    pct = ranked.select(
        value,
        ((F.col("_upto") - F.col("_eq") + (F.col("_eq") + 1) / 2.0) / n).alias(out))
    return df.join(pct, value, "left")


def exact_quantiles(df: DataFrame, value: str, qs: dict[str, float], group: str | None = None,
                    partitions: int = 0) -> DataFrame:
    """Exact quantiles with linear interpolation (as pandas / numpy default).

    For n values sorted ascending, quantile q sits at 0-based position
    h = (n-1)q, between ranks floor(h)+1 and ceil(h)+1.  Values are counted per
    (group, value), ordered globally with :func:`running_totals`, and each rank
    is looked up by an aggregate, so no group's values are ever held by one task
    (unlike ``percentile``/``median``, which buffer a whole group).
    Returns one row per group with one column per entry of ``qs``.
    """
    if group is None:
        df = df.withColumn("_all", F.lit(0))
    g = [group or "_all"]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(c).asc_nulls_first() for c in g] + [F.col(value).asc()]
    ranked = running_totals(counts, order, {"_cum": F.col("_c")}, partitions)
    sizes = ranked.groupBy(*g).agg(F.sum("_c").alias("_n"), F.min(F.col("_cum") - F.col("_c")).alias("_before"))
    r = ranked.join(sizes, g, "inner")
    r = r.withColumn("_rank", F.col("_cum") - F.col("_before"))
    aggs = []
    for name, q in qs.items():
        h = (F.col("_n") - 1) * F.lit(q)
        lo = F.floor(h) + 1
        hi = F.ceil(h) + 1
        aggs += [F.min(F.when(F.col("_rank") >= lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_rank") >= hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(h - F.floor(h)).alias(f"_{name}_f")]
    agg = r.groupBy(*g).agg(*aggs)
    out = [F.col(c) for c in g if c != "_all"]
    for name in qs:
        lo, hi, fr = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"), F.col(f"_{name}_f")
        out.append((lo + fr * (hi - lo)).alias(name))
    return agg.select(*out)
