"""Dashboard and report views over the published marts.

Views read only the marts (small, aggregated tables).  Every top-k is a
``orderBy(...).limit(k)`` (per-partition top-k, then merge) with a unique
tie-break; the rank window runs over the k rows that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.functions import fmt
from ledgerlens.functions.classify import MERCHANDISE
from ledgerlens.functions.text import in_months
from ledgerlens.operators.joins import join_null_safe

PRIORITY_ORDER = {"High": 0, "Medium": 1, "Low": 2}


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """First n rows in ``order`` with a 1-based rank (window over n rows only)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _priority_rank(col: str = "priority") -> Column:
    expr = F.lit(3)
    for name, i in reversed(list(PRIORITY_ORDER.items())):
        expr = F.when(F.col(col) == name, F.lit(i)).otherwise(expr)
    return expr


def monthly_trend_in_range(daily: DataFrame, start: str, end: str) -> DataFrame:
    d = daily.filter(F.col("day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return d.groupBy(F.trunc("day", "MM").alias("month_start")).agg(
        F.sum("sales_revenue").alias("sales_revenue"), F.sum("sales_units").alias("sales_units"),
        F.sum("sales_lines").alias("sales_lines"),
        F.sum(F.coalesce("sales_orders", F.lit(0))).alias("sales_orders"))


def leading_products(products: DataFrame, stock_code: str | None = None) -> DataFrame:
    p = products if stock_code is None else products.filter(F.col("stock_code") == stock_code)
    t = top_n(p, [F.col("sales_revenue").desc(), F.col("stock_code")], 8)
    return t.select("rank", "stock_code", "product_description", "sales_revenue", "sales_units", "sales_orders")


def leading_markets(countries: DataFrame, chosen: tuple[str, ...] = ()) -> DataFrame:
    c = countries.filter(F.col("country").isin(*chosen)) if chosen else countries
    t = top_n(c, [F.col("sales_revenue").desc(), F.col("country").asc_nulls_last()], 8)
    return t.select("rank", "country", "sales_revenue", "revenue_share", "sales_orders_global")


def insight_facts(products: DataFrame, countries: DataFrame, profiles: DataFrame,
                  growth: DataFrame, params: Params) -> DataFrame:
    """One row of scalar subqueries (no join of one-row tables)."""
    lead = products.orderBy(F.col("sales_revenue").desc(), F.col("stock_code")).limit(1)
    uk = countries.filter(F.col("country") == params.home_market).select(F.sum("revenue_share")).scalar()
    hv = profiles.filter(F.col("segment") == "High-Value Active")
    return products.sparkSession.range(1).select(
        lead.select("stock_code").scalar().alias("top_stock_code"),
        lead.select("sales_revenue").scalar().alias("top_product_revenue"),
        F.coalesce(uk, F.lit(0.0)).alias("uk_share"),
        hv.select(F.max("customers")).scalar().alias("high_value_customers"),
        hv.select(F.max("revenue_share")).scalar().alias("high_value_revenue_share"),
        growth.select("growth").scalar().alias("comparable_growth"))


def priority_customers(risk: DataFrame, n: int = 100) -> DataFrame:
    r = risk.filter(F.col("is_high_value_at_risk"))
    t = top_n(r, [F.col("risk_priority").desc(), F.col("customer_value").desc(), F.col("customer_key")], n)
    return t.select("rank", "customer_key", "risk_priority", "customer_value", "risk_score", "recommended_action")


def product_ranking(products: DataFrame, measure: str = "revenue", n: int = 10) -> DataFrame:
    if not 5 <= n <= 20:
        raise ValueError("n must lie in 5..20")
    col = {"revenue": "sales_revenue", "units": "sales_units"}[measure]
    p = products.filter(F.col("product_classification") == MERCHANDISE)
    t = top_n(p, [F.col(col).desc(), F.col("stock_code")], n)
    return t.select("rank", "stock_code", "product_description", "sales_revenue", "sales_units")


def growth_products(products: DataFrame, params: Params) -> DataFrame:
    p = products.filter((F.col("revenue_growth") >= params.product_min_growth)
                        & (F.col("orders_base") >= params.product_min_orders)
                        & (F.col("orders_current") >= params.product_min_orders))
    t = top_n(p, [F.col("sales_revenue").desc(), F.col("stock_code")], params.product_top)
    return t.select("rank", "stock_code", "sales_revenue", "revenue_growth", "orders_base", "orders_current")


def busiest_product(products: DataFrame) -> Column:
    """Code of the product with the most sale lines (ties by code), as a scalar."""
    return (products.orderBy(F.col("sales_lines").desc(), F.col("stock_code")).limit(1)
            .select("stock_code").scalar())


def product_monthly_trend(product_monthly: DataFrame, code: Column | str,
                          months: tuple[str, str]) -> DataFrame:
    c = F.lit(code) if isinstance(code, str) else code
    p = product_monthly.filter((F.col("stock_code") == c) & in_months(F.col("month"), months))
    return p.select("month", "sales_revenue", "sales_units")


def unusual_volume_products(products: DataFrame, n: int = 20) -> DataFrame:
    p = products.filter(F.col("unusual_volume_flag"))
    t = top_n(p, [F.col("sales_units").desc(), F.col("stock_code")], n)
    return t.select("rank", "stock_code", "sales_units", "sales_orders", "sales_revenue")


def market_summary(countries: DataFrame, params: Params) -> DataFrame:
    home = F.sum(F.when(F.col("country") == params.home_market, F.col("sales_revenue")))
    return countries.agg(F.count(F.lit(1)).alias("markets"),
                         F.coalesce(F.sum("sales_revenue"), F.lit(0.0)).alias("total_revenue"),
                         F.coalesce(home, F.lit(0.0)).alias("_home")).select(
        "markets", "total_revenue",
        F.when(F.col("total_revenue") != 0, F.col("_home") / F.col("total_revenue")).otherwise(F.lit(0.0)).alias("uk_share"))


def _supported(params: Params) -> Column:
    return ((F.col("orders_base") >= params.market_min_orders)
            & (F.col("orders_current") >= params.market_min_orders))


def growth_markets(countries: DataFrame, params: Params) -> DataFrame:
    c = countries.filter(_supported(params) & (F.col("revenue_growth") >= params.market_min_growth))
    t = top_n(c, [F.col("revenue_growth").desc(), F.col("country")], 5)
    return t.select("rank", "country", "revenue_growth", "sales_revenue", "orders_base", "orders_current")


def market_detail(countries: DataFrame, params: Params) -> DataFrame:
    label = F.when(F.coalesce(_supported(params), F.lit(False)), F.lit("Meets minimum in both periods")) \
             .otherwise(F.lit("Below growth comparison threshold"))
    return countries.select("country", "sales_revenue", "revenue_share", "sales_orders_global", "sales_customers",
                            "aov", "revenue_growth", "orders_base", "orders_current", label.alias("sample_status"))


def market_trend_leaders(countries: DataFrame, country_monthly: DataFrame, chosen: tuple[str, ...] = ()) -> DataFrame:
    if chosen:
        leaders = countries.filter(F.col("country").isin(*chosen)).select("country")
    else:
        leaders = countries.orderBy(F.col("sales_revenue").desc(), F.col("country").asc_nulls_last()).limit(5).select("country")
    j = join_null_safe(country_monthly, leaders.withColumn("_hit", F.lit(True)), ["country"], "inner")
    return j.select("country", "month", "sales_revenue")


def largest_returns(returns_country: DataFrame, returns_product: DataFrame, products: DataFrame) -> DataFrame:
    c = top_n(returns_country, [F.col("returns_revenue").asc(), F.col("country").asc_nulls_last()], 8)
    c = c.select(F.lit("country").alias("kind"), "rank", F.col("country").alias("name"), "returns_revenue",
                 F.lit(None).cast("string").alias("product_description"))
    p = top_n(returns_product, [F.col("returns_revenue").asc(), F.col("stock_code")], 10)
    p = p.join(products.select("stock_code", "product_description"), "stock_code", "left")
    p = p.select(F.lit("product").alias("kind"), "rank", F.col("stock_code").alias("name"), "returns_revenue",
                 "product_description")
    return c.unionByName(p)


def ordered_opportunities(opps: DataFrame, params: Params) -> DataFrame:
    order = [F.when(F.col("category") == params.featured_category, 0).otherwise(1),
             _priority_rank(), F.col("category"), F.col("subject").asc_nulls_first()]
    # The opportunity list is a handful of rule rows: this window is bounded.
    return opps.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "category", "subject", "priority")


def ordered_recommendations(recs: DataFrame, segments: tuple[str, ...] = ()) -> DataFrame:
    r = recs.filter(F.col("segment").isin(*segments)) if segments else recs
    # One row per segment (k rows): bounded window.
    return r.select(F.row_number().over(Window.orderBy(_priority_rank(), F.col("segment"))).cast("int").alias("position"),
                    "segment", "priority")


def segment_profile_view(profiles: DataFrame, segments: tuple[str, ...] = ()) -> DataFrame:
    total = profiles.select(F.sum("customers")).scalar()
    p = profiles.filter(F.col("segment").isin(*segments)) if segments else profiles
    return p.select("segment", "customers",
                    F.when(total != 0, F.col("customers") / total).alias("share_of_customers"),
                    "revenue_share", "avg_monetary", "avg_frequency", "avg_recency_days")


def dashboard_filter_options(countries: DataFrame, products: DataFrame, labels: DataFrame) -> DataFrame:
    c = countries.filter(F.col("country").isNotNull()).select(
        F.lit("country").alias("kind"), F.col("country").alias("value"), F.col("country").alias("label"))
    p = products.select(F.lit("product").alias("kind"), F.col("stock_code").alias("value"),
                        F.concat(F.col("product_description"), F.lit(" · "), F.col("stock_code")).alias("label"))
    s = labels.select(F.lit("segment").alias("kind"), F.col("segment").alias("value"), F.col("segment").alias("label"))
    return c.unionByName(p).unionByName(s).distinct().orderBy("kind", "value")


def report_tables(sweep: DataFrame, profiles: DataFrame, products: DataFrame, countries: DataFrame,
                  core: DataFrame, rates: DataFrame) -> DataFrame:
    """The written report's small tables in one long table:
    (section, position, label, value, detail)."""
    k = sweep.select(F.lit("k_sweep").alias("section"), F.col("k").alias("position"),
                     F.concat(F.lit("k="), F.col("k").cast("string")).alias("label"),
                     F.col("silhouette_sampled").alias("value"),
                     F.concat(F.lit("ARI "), F.format_number("seed_stability_ari", 3), F.lit(", inertia "),
                              F.format_number("inertia", 1)).alias("detail"))
    seg = profiles.select(F.lit("segment").alias("section"), F.col("cluster_id").alias("position"),
                          F.col("segment").alias("label"), F.col("revenue_share").alias("value"),
                          F.concat(F.col("customers").cast("string"), F.lit(" customers, mean value "),
                                   F.format_number("avg_monetary", 2)).alias("detail"))
    tp = top_n(products, [F.col("sales_revenue").desc(), F.col("stock_code")], 5).select(
        F.lit("top_product").alias("section"), F.col("rank").alias("position"),
        F.col("stock_code").alias("label"), F.col("sales_revenue").alias("value"),
        F.concat(fmt.product_label(F.col("product_description"), F.col("stock_code")), F.lit(", "),
                 fmt.money(F.col("sales_revenue"))).alias("detail"))
    tc = top_n(countries, [F.col("sales_revenue").desc(), F.col("country").asc_nulls_last()], 5).select(
        F.lit("top_market").alias("section"), F.col("rank").alias("position"),
        F.col("country").alias("label"), F.col("sales_revenue").alias("value"),
        F.concat(fmt.money(F.col("sales_revenue")), F.lit(", "), fmt.percent(F.col("revenue_share")),
                 F.lit(" of revenue")).alias("detail"))
    keys = ["gross", "net", "orders", "customers", "aov", "units"]
    kr = core.select(*[F.col(c).cast("double").alias(c) for c in keys]).unpivot([], keys, "label", "value")
    rk = ["comparable_growth", "repeat_customer_rate", "return_line_rate"]
    kr2 = rates.select(*[F.col(c).cast("double").alias(c) for c in rk]).unpivot([], rk, "label", "value")
    key = kr.unionByName(kr2).select(F.lit("key_result").alias("section"), F.lit(0).alias("position"),
                                     "label", "value", F.lit(None).cast("string").alias("detail"))
    return (k.unionByName(seg).unionByName(tp).unionByName(tc).unionByName(key)
            .withColumn("position", F.col("position").cast("int")))
