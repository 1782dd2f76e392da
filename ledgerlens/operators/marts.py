"""Product and market marts: sales joined with descriptions, returns, shares,
Pareto position and window growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.functions.classify import product_class
from ledgerlens.operators import growth, sales
from ledgerlens.operators.joins import join_null_safe
from ledgerlens.operators.ranking import running_totals
from ledgerlens.functions.text import in_months

UNAVAILABLE = "Description unavailable"


def product_pareto(products: DataFrame, params: Params) -> DataFrame:
    """Rank by revenue (desc, then code) with share and cumulative share."""
    total = products.select(F.sum("sales_revenue")).scalar()
    shares = products.withColumn("revenue_share", F.try_divide(F.col("sales_revenue"), total))
    ranked = running_totals(
        shares, [F.col("sales_revenue").desc(), F.col("stock_code").asc()],
        {"cumulative_revenue_share": F.col("revenue_share")}, params.rank_partitions)
    return ranked.withColumnRenamed("_pos", "rank")


def product_metrics(kept: DataFrame, params: Params) -> DataFrame:
    ps = sales.product_sales(kept)
    desc = sales.product_descriptions(kept).select(
        "stock_code", "product_description", F.col("support_rows").alias("description_support_rows"))
    rets = sales.returns_by(kept, "stock_code")
    grow = growth.product_growth(kept, params)
    j = (ps.join(desc, "stock_code", "left")
         .join(rets, "stock_code", "left")
         .join(grow, "stock_code", "left"))
    j = j.select(
        "stock_code", "sales_revenue", "sales_units", "sales_lines", "sales_orders", "sales_customers",
        F.coalesce("product_description", F.lit(UNAVAILABLE)).alias("product_description"),
        F.coalesce("description_support_rows", F.lit(0).cast("bigint")).alias("description_support_rows"),
        F.coalesce("returns_revenue", F.lit(0.0)).alias("returns_revenue"),
        F.coalesce("returns_units", F.lit(0).cast("bigint")).alias("returns_units"),
        F.coalesce("returns_lines", F.lit(0).cast("bigint")).alias("returns_lines"),
        "revenue_base", "revenue_current", "revenue_growth", "orders_base", "orders_current",
    )
    j = j.withColumn("product_classification",
                     product_class(F.col("stock_code"), F.col("product_description")))
    ranked = product_pareto(j, params)
    return ranked.select(
        "stock_code", "sales_revenue", "sales_units", "sales_lines", "sales_orders", "sales_customers",
        "product_description", "description_support_rows", "product_classification",
        "returns_revenue", "returns_units", "returns_lines",
        "revenue_share", "cumulative_revenue_share",
        F.try_divide(F.col("returns_lines"), F.nullif(F.col("sales_lines"), F.lit(0))).cast("double").alias("return_line_rate"),
        ((F.col("sales_units") >= params.unusual_units) & (F.col("sales_orders") <= params.unusual_orders)).alias("unusual_volume_flag"),
        (F.col("sales_units") + F.col("returns_units")).alias("net_units"),
        "revenue_base", "revenue_current", "revenue_growth", "orders_base", "orders_current",
    )


def country_metrics(kept: DataFrame, orders: DataFrame, params: Params) -> DataFrame:
    """The market mart from two aggregations: one over kept lines (sales,
    returns and window revenue by conditional sums) and one over order_facts
    (orders, customers, window orders), joined NULL-safely on country.  The
    revenue total is a window over the country rows (one row per market)."""
    from pyspark.sql import Window
    m = F.col("month")
    in_b = in_months(m, params.base_months)
    in_c = in_months(m, params.current_months)
    sale, ret = F.col("is_sale"), F.col("is_return")
    v, q = F.col("line_value"), F.col("quantity")
    lines = kept.filter(sale | ret).groupBy("country").agg(
        F.sum(F.when(sale, v)).cast("double").alias("sales_revenue"),
        F.sum(F.when(sale, q)).alias("sales_units"),
        F.count_if(sale).alias("sales_lines"),
        F.coalesce(F.sum(F.when(ret, v)), F.lit(0)).cast("double").alias("returns_revenue"),
        F.coalesce(F.sum(F.when(ret, q)), F.lit(0)).alias("returns_units"),
        F.count_if(ret).alias("returns_lines"),
        F.sum(F.when(sale & in_b, v)).alias("rb"),
        F.sum(F.when(sale & in_c, v)).alias("rc"),
        F.max(sale & (in_b | in_c)).alias("_rev_active"),
    ).filter(F.col("sales_lines") > 0)
    per_order = orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("sales_orders_global"),
        F.count_distinct("customer_id").alias("sales_customers"),
        F.count_if(in_b).alias("ob"), F.count_if(in_c).alias("oc"))
    j = join_null_safe(lines, per_order, ["country"], "left")
    act = F.col("_rev_active") | F.coalesce((F.col("ob") + F.col("oc")) > 0, F.lit(False))

    def side(c: str, typ: str):
        return F.when(act, F.coalesce(F.col(c), F.lit(0))).cast(typ)

    orders_n = F.coalesce(F.col("sales_orders_global"), F.lit(0).cast("bigint"))
    total = F.sum("sales_revenue").over(Window.partitionBy())
    out = j.select(
        "country", "sales_revenue", "sales_units", "sales_lines",
        "returns_revenue", "returns_units", "returns_lines",
        (F.col("returns_lines") / F.col("sales_lines")).cast("double").alias("return_line_rate"),
        F.when(total != 0, F.col("sales_revenue") / total).alias("revenue_share"),
        orders_n.alias("sales_orders_global"),
        F.coalesce(F.col("sales_customers"), F.lit(0).cast("bigint")).alias("sales_customers"),
        F.try_divide(F.col("sales_revenue"), F.nullif(orders_n, F.lit(0))).alias("aov"),
        side("rb", "double").alias("revenue_base"), side("rc", "double").alias("revenue_current"),
        side("ob", "bigint").alias("orders_base"), side("oc", "bigint").alias("orders_current"))
    return out.withColumn("revenue_growth", growth.growth_ratio(F.col("revenue_base"), F.col("revenue_current"))) \
        .select("country", "sales_revenue", "sales_units", "sales_lines", "returns_revenue", "returns_units",
                "returns_lines", "return_line_rate", "revenue_share", "sales_orders_global", "sales_customers",
                "aov", "revenue_base", "revenue_current", "revenue_growth", "orders_base", "orders_current")
