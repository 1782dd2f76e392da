"""Approximate aggregates for cheap monitoring and portfolio thresholds.

HyperLogLog++ distinct counts (``approx_count_distinct``) and Greenwald-Khanna
quantiles (``percentile_approx``) keep a fixed-size sketch per group, merged
map-side, so they cost the same however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.lines import sale_lines

# Relative standard deviation of the HyperLogLog++ sketches (2^14 registers).
SKETCH_RSD = 0.01
# Below this sketch estimate a product's reach is counted exactly.
EXACT_BELOW = 200


def approx_daily_orders(kept: DataFrame) -> DataFrame:
    return sale_lines(kept).groupBy("day").agg(
        F.approx_count_distinct("invoice", SKETCH_RSD).alias("approx_orders"),
        F.sum("line_value").cast("double").alias("sales_revenue"))


def approx_product_customers(kept: DataFrame) -> DataFrame:
    """Sketch estimate per product, replaced by the exact count where the
    estimate is small (those products have few distinct customers, so the exact
    count over just their lines is cheap)."""
    s = sale_lines(kept)
    est = s.groupBy("stock_code").agg(F.approx_count_distinct("customer_id", SKETCH_RSD).alias("est"))
    small = est.filter(F.col("est") < EXACT_BELOW).select("stock_code")
    exact = (s.join(small, "stock_code", "left_semi").groupBy("stock_code")
             .agg(F.count_distinct("customer_id").alias("exact")))
    return (est.join(exact, "stock_code", "left")
            .select("stock_code", F.coalesce("exact", "est").cast("bigint").alias("approx_customers")))


QUANTILES = (0.25, 0.5, 0.75, 0.9)
MEASURES = ("monetary_value", "recency", "frequency_orders")


def approx_customer_quantiles(rfm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row per (measure, q): an observed value whose rank is within
    n/accuracy of q*n."""
    agg = rfm.agg(*[F.percentile_approx(F.col(m).cast("double"), list(QUANTILES), accuracy).alias(m)
                    for m in MEASURES])
    long = agg.unpivot([], list(MEASURES), "measure", "values")
    return long.select("measure", F.posexplode("values").alias("i", "value")).select(
        "measure", F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"), "value")


#: Size of the mergeable quantile sketches: ranks are off by less than 1 %.
SKETCH_SIZE = 400


def order_value_sketches(orders: DataFrame) -> DataFrame:
    """A quantile sketch of the order values of each month, small enough to store
    beside the marts.  Sketches of any months or batches merge into one."""
    return orders.groupBy("month").agg(F.kll_sketch_agg_double("order_value", SKETCH_SIZE).alias("sketch"))


def sketched_quantiles(sketches: DataFrame, *by: str) -> DataFrame:
    """Quantiles for each value of ``by``, from merged sketches alone."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    values = [F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias("value")) for q in QUANTILES]
    return merged.where(F.kll_sketch_get_n_double("sketch") > 0).select(*by, F.inline(F.array(*values)))


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Quantiles of order value by month, and for all months together (null)."""
    sketches = order_value_sketches(orders)
    whole = sketched_quantiles(sketches).select(F.lit(None).cast("string").alias("month"), "q", "value")
    return sketched_quantiles(sketches, "month").unionByName(whole)
