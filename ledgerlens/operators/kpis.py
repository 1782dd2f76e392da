"""Headline KPIs, rates, coverage and the cancellation summary.

Each KPI table is a single aggregate row; values from other one-row tables
enter as scalar subqueries, so no table is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.functions.classify import ADJUSTMENT, GIFT_VOUCHER, is_c_invoice
from ledgerlens.operators.growth import comparable_growth

# Definition of each headline KPI, published beside its value.
KPI_DEFINITIONS = {
    "gross": "Sum of quantity times unit price over kept ordinary merchandise sale lines.",
    "returns": "Signed sum of line values of kept C-invoice merchandise lines with negative quantity and positive price.",
    "net": "Gross merchandise sales plus signed returns.",
    "service_revenue": "Sum of line values of kept service sale lines (postage and carriage).",
    "service_reversals": "Signed sum of line values of kept cancelled service lines.",
    "gross_incl_service": "Gross merchandise sales plus service revenue.",
    "net_incl_all": "Net sales plus service revenue plus service reversals.",
    "orders": "Distinct invoices having at least one kept sale line.",
    "customers": "Distinct non-null customer numbers on kept sale lines.",
    "units": "Sum of quantity over kept sale lines.",
    "aov": "Gross merchandise sales divided by orders.",
    "revenue_per_customer": "Sale value of lines with a customer number divided by customers.",
    "return_line_rate": "Kept return lines divided by kept sale lines (at least one).",
    "repeat_customer_rate": "Share of customers with more than one order.",
    "comparable_growth": "Sale revenue of the current window divided by that of the base window, minus one.",
    "top10_customer_share": "Revenue of the ten highest-value customers divided by identified revenue.",
    "top10_product_share": "Revenue of the ten best-selling products divided by gross sales.",
}


def _vsum(cond):
    return F.coalesce(F.sum(F.when(cond, F.col("line_value"))), F.lit(0)).cast("double")


def kpi_sales_core(kept: DataFrame) -> DataFrame:
    sale, ret = F.col("is_sale"), F.col("is_return")
    agg = kept.agg(
        _vsum(sale).alias("gross"),
        _vsum(ret).alias("returns"),
        _vsum(F.col("is_service_sale")).alias("service_revenue"),
        _vsum(F.col("is_service_return")).alias("service_reversals"),
        F.count_distinct(F.when(sale, F.col("invoice"))).alias("orders"),
        F.count_distinct(F.when(sale, F.col("customer_id"))).alias("customers"),
        F.coalesce(F.sum(F.when(sale, F.col("quantity"))), F.lit(0)).alias("units"),
        _vsum(sale & F.col("customer_id").isNotNull()).alias("_identified"),
    )
    return agg.select(
        "gross", "returns", (F.col("gross") + F.col("returns")).alias("net"),
        "service_revenue", "service_reversals",
        (F.col("gross") + F.col("service_revenue")).alias("gross_incl_service"),
        (F.col("gross") + F.col("returns") + F.col("service_revenue") + F.col("service_reversals")).alias("net_incl_all"),
        "orders", "customers", "units",
        F.try_divide(F.col("gross"), F.nullif(F.col("orders"), F.lit(0))).alias("aov"),
        F.try_divide(F.col("_identified"), F.nullif(F.col("customers"), F.lit(0))).alias("revenue_per_customer"))


def top_products_share(products: DataFrame) -> DataFrame:
    """Σ revenue of the ten best products / Σ revenue (a bounded top-10)."""
    top = products.orderBy(F.col("sales_revenue").desc(), F.col("stock_code")).limit(10)
    t10 = top.select(F.coalesce(F.sum("sales_revenue"), F.lit(0.0))).scalar()
    return products.agg(F.coalesce(F.sum("sales_revenue"), F.lit(0.0)).alias("total_revenue")).select(
        t10.alias("top10_revenue"), "total_revenue",
        F.when(F.col("total_revenue") != 0, t10 / F.col("total_revenue")).alias("share"))


def top_customers_share(rfm: DataFrame) -> DataFrame:
    total = rfm.select(F.sum("monetary_value")).scalar()
    top = rfm.orderBy(F.col("monetary_value").desc(), F.col("customer_key")).limit(10)
    # At most ten rows: this window is bounded.
    w = Window.orderBy(F.col("monetary_value").desc(), F.col("customer_key"))
    ranked = top.select("customer_key", "monetary_value",
                        F.row_number().over(w).cast("int").alias("rank"),
                        F.when(total != 0, F.col("monetary_value") / total).alias("share"))
    cum = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select("rank", "customer_key", "monetary_value", "share",
                         F.sum("share").over(cum).alias("cumulative_share"))


def kpi_rates(kept: DataFrame, rfm: DataFrame, products: DataFrame, params: Params) -> DataFrame:
    """``rfm`` needs monetary_value and frequency_orders per customer."""
    sale_n = F.count_if(F.col("is_sale"))
    ret_n = F.count_if(F.col("is_return"))
    repeat = rfm.select(F.when(F.count(F.lit(1)) > 0, F.avg((F.col("frequency_orders") > 1).cast("double")))).scalar()
    growth = comparable_growth(kept, params).select("growth").scalar()
    total_c = rfm.select(F.sum("monetary_value")).scalar()
    # Ties at rank ten do not change the sum, so no tie-break is needed.
    top_c = rfm.orderBy(F.col("monetary_value").desc()).limit(10).select(F.sum("monetary_value")).scalar()
    p_share = top_products_share(products).select("share").scalar()
    return kept.agg((ret_n / F.greatest(sale_n, F.lit(1))).cast("double").alias("return_line_rate")).select(
        "return_line_rate",
        repeat.alias("repeat_customer_rate"),
        growth.alias("comparable_growth"),
        F.when(total_c != 0, top_c / total_c).alias("top10_customer_share"),
        p_share.alias("top10_product_share"))


def kpi_coverage(kept: DataFrame) -> DataFrame:
    sale = F.col("is_sale")
    ident = F.col("customer_id").isNotNull()
    agg = kept.agg(
        F.count_if(sale & ident).alias("identified_lines"),
        _vsum(sale & ident).alias("identified_revenue"),
        F.count_if(sale & ~ident).alias("unidentified_lines"),
        _vsum(sale & ~ident).alias("unidentified_revenue"),
        F.sum(F.when(ident, F.col("copies")).otherwise(0)).alias("raw_rows_with_customer"),
        F.sum(F.when(~ident, F.col("copies")).otherwise(0)).alias("raw_rows_without_customer"),
    )
    gross = F.col("identified_revenue") + F.col("unidentified_revenue")
    raw = F.col("raw_rows_with_customer") + F.col("raw_rows_without_customer")
    return agg.select(
        "identified_lines", "identified_revenue", "unidentified_lines", "unidentified_revenue",
        F.when(gross != 0, F.col("identified_revenue") / gross).alias("identified_revenue_share"),
        "raw_rows_with_customer", "raw_rows_without_customer",
        F.when(raw != 0, F.col("raw_rows_with_customer") / raw).alias("raw_customer_coverage"))


def cancellation_summary(kept: DataFrame) -> DataFrame:
    """Returns and excluded values: kept-line measures and raw-row signals."""
    n = F.col("copies")
    c = is_c_invoice(F.col("invoice"))
    q, p, v = F.col("quantity"), F.col("unit_price"), F.col("line_value")
    ret, srev = F.col("is_return"), F.col("is_service_return")
    pc = F.col("product_classification")

    def rows(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    def raw_value(cond):
        return F.coalesce(F.sum(F.when(cond, n * v)), F.lit(0)).cast("double")

    agg = kept.agg(
        F.count_if(ret).alias("return_lines"),
        F.coalesce(F.sum(F.when(ret, q)), F.lit(0)).alias("return_units"),
        _vsum(ret).alias("return_value"),
        F.count_if(srev).alias("service_cancellation_lines"),
        _vsum(srev).alias("service_cancellation_value"),
        rows(c).alias("c_rows"),
        rows(c & (q < 0)).alias("c_negative_qty"),
        rows(~c & (q < 0)).alias("uncoded_negative_rows"),
        (rows(p == 0) - rows((q < 0) & (p == 0))).alias("zero_price_rows_excl_negative"),
        F.sum(F.when(~c & (q > 0) & (p == 0), n * q).otherwise(0)).alias("zero_price_positive_units"),
        raw_value(p < 0).alias("negative_price_value"),
        raw_value(c & (q >= 0)).alias("c_nonnegative_value"),
        raw_value(pc == ADJUSTMENT).alias("adjustment_value"),
        raw_value(pc == GIFT_VOUCHER).alias("voucher_value"),
    )
    return agg


def kpi_formulas(core: DataFrame, rates: DataFrame) -> DataFrame:
    spark = core.sparkSession
    c_cols = [c for c in core.columns]
    r_cols = [c for c in rates.columns]
    long_c = core.select(*[F.col(c).cast("double").alias(c) for c in c_cols]).unpivot(
        [], c_cols, "metric", "value")
    long_r = rates.select(*[F.col(c).cast("double").alias(c) for c in r_cols]).unpivot(
        [], r_cols, "metric", "value")
    defs = spark.createDataFrame(list(KPI_DEFINITIONS.items()), "metric string, definition string")
    # Seventeen literal rows: a bounded broadcast.
    return long_c.unionByName(long_r).join(F.broadcast(defs), "metric", "left")


def headline_cards(core: DataFrame, rates: DataFrame) -> DataFrame:
    """Core KPIs plus three rates; the rate table is one row, read once."""
    r = rates.first()

    def lit(name: str):
        return F.lit(r[name]).cast("double").alias(name)

    return core.select("gross", "net", "orders", "customers", "aov", lit("comparable_growth"), "units",
                       lit("repeat_customer_rate"), lit("return_line_rate"))
