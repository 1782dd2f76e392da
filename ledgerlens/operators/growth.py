"""Comparable-window growth: base months against the same months a year later.

Each entity's two windows come from one conditional aggregation over the lines
(no join of two window tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.functions.text import in_months
from ledgerlens.operators.joins import join_null_safe
from ledgerlens.operators.lines import sale_lines


def growth_ratio(base: Column, current: Column) -> Column:
    return F.when(base > 0, current / base - 1.0)


def _window_sum(flag: Column) -> Column:
    return F.sum(F.when(flag, F.col("line_value")))


def comparable_growth(kept: DataFrame, params: Params) -> DataFrame:
    s = sale_lines(kept)
    m = F.col("month")
    agg = s.agg(
        F.coalesce(_window_sum(in_months(m, params.base_months)), F.lit(0)).cast("double").alias("base_revenue"),
        F.coalesce(_window_sum(in_months(m, params.current_months)), F.lit(0)).cast("double").alias("current_revenue"),
    )
    return agg.withColumn("growth", growth_ratio(F.col("base_revenue"), F.col("current_revenue")))


def product_growth(kept: DataFrame, params: Params) -> DataFrame:
    """Revenue and distinct orders per product in each window, by line month."""
    s = sale_lines(kept)
    in_b = in_months(F.col("month"), params.base_months)
    in_c = in_months(F.col("month"), params.current_months)
    g = s.groupBy("stock_code").agg(
        _window_sum(in_b).alias("rb"), _window_sum(in_c).alias("rc"),
        F.count_distinct(F.when(in_b, F.col("invoice"))).alias("ob"),
        F.count_distinct(F.when(in_c, F.col("invoice"))).alias("oc"),
        F.max(in_b | in_c).alias("active"))
    return _shape(g, "stock_code")


def country_growth(kept: DataFrame, orders: DataFrame, params: Params) -> DataFrame:
    """Revenue by line month; orders by the month of the invoice's last line."""
    s = sale_lines(kept)
    in_b = in_months(F.col("month"), params.base_months)
    in_c = in_months(F.col("month"), params.current_months)
    rev = s.groupBy("country").agg(
        _window_sum(in_b).alias("rb"), _window_sum(in_c).alias("rc"),
        F.max(in_b | in_c).alias("_rev_active"))
    o = orders.groupBy("country").agg(
        F.count_if(in_b).alias("ob"), F.count_if(in_c).alias("oc"))
    j = join_null_safe(rev, o, ["country"], "left")
    j = j.withColumn("active", F.col("_rev_active") | F.coalesce((F.col("ob") + F.col("oc")) > 0, F.lit(False)))
    return _shape(j, "country")


def _shape(g: DataFrame, key: str) -> DataFrame:
    act = F.col("active")

    def side(c: str, typ: str) -> Column:
        return F.when(act, F.coalesce(F.col(c), F.lit(0))).cast(typ)

    out = g.select(
        key,
        side("rb", "double").alias("revenue_base"),
        side("rc", "double").alias("revenue_current"),
        side("ob", "bigint").alias("orders_base"),
        side("oc", "bigint").alias("orders_current"),
    )
    return out.select(key, "revenue_base", "revenue_current",
                      growth_ratio(F.col("revenue_base"), F.col("revenue_current")).alias("revenue_growth"),
                      "orders_base", "orders_current")


DRIVERS = [("customers", "gained"), ("customers", "lost"), ("customers", "retained"), ("customers", "unidentified"),
           ("products", "added"), ("products", "dropped"), ("products", "volume"), ("products", "price")]


def growth_drivers(kept: DataFrame, params: Params) -> DataFrame:
    """Where revenue growth between the windows comes from: customers gained and
    lost, and products added and dropped, with the change of lasting products split
    into volume (at the base window's price) and price (the rest)."""
    in_b = in_months(F.col("month"), params.base_months)
    in_c = in_months(F.col("month"), params.current_months)
    sold = sale_lines(kept).filter(in_b | in_c)
    # A window without lines has a null sum.
    base, current = F.col("base"), F.col("current")
    change = (F.coalesce(current, F.lit(0)) - F.coalesce(base, F.lit(0))).cast("double")
    sums = [_window_sum(in_b).alias("base"), _window_sum(in_c).alias("current")]

    group = (F.when(F.col("customer_id").isNull(), "unidentified").when(base.isNull(), "gained")
             .when(current.isNull(), "lost").otherwise("retained"))
    by_customer = sold.groupBy("customer_id").agg(*sums).select(
        F.lit("customers").alias("view"), group.alias("driver"), change.alias("change"))

    def part(name: str, amount: Column) -> Column:
        return F.struct(F.lit(name).alias("driver"), amount.alias("change"))

    volume = (F.col("units_current") - F.col("units_base")) * base.cast("double") / F.col("units_base")
    parts = (F.when(base.isNull(), F.array(part("added", change))).when(current.isNull(), F.array(part("dropped", change)))
             .otherwise(F.array(part("volume", volume), part("price", change - volume))))
    by_product = sold.groupBy("stock_code").agg(
        *sums, F.sum(F.when(in_b, F.col("quantity"))).alias("units_base"),
        F.sum(F.when(in_c, F.col("quantity"))).alias("units_current")).select(F.lit("products").alias("view"), F.inline(parts))

    found = by_customer.unionByName(by_product).groupBy("view", "driver").agg(
        F.count(F.lit(1)).alias("members"), F.sum("change").alias("change"))
    drivers = kept.sparkSession.createDataFrame(DRIVERS, "view string, driver string")
    return drivers.join(found, ["view", "driver"], "left").select(
        "view", "driver", F.when(F.col("driver") != "unidentified", F.coalesce("members", F.lit(0))).alias("members"),
        F.coalesce("change", F.lit(0.0)).alias("revenue_change"))
