"""Evidence-based opportunities and per-segment recommendations.

Each rule is a small DataFrame with typed evidence (``evidence_value``) and a
rendered text built from it; the rule outputs are unioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.functions.classify import MERCHANDISE
from ledgerlens.operators.ranking import exact_quantiles

OPP_COLUMNS = ("category", "subject", "evidence_value", "priority", "evidence")


def _money(c: Column) -> Column:
    return F.format_number(c, 2)


def _pct(c: Column) -> Column:
    return F.concat(F.format_number(c * 100.0, 1), F.lit("%"))


def opportunities(risk: DataFrame, countries: DataFrame, products: DataFrame,
                  rates: DataFrame, params: Params) -> DataFrame:
    hv = (risk.filter(F.col("is_high_value_at_risk"))
          .agg(F.count(F.lit(1)).alias("n"), F.sum("customer_value").alias("v"))
          .filter(F.col("n") > 0)
          .select(F.lit("High-value at-risk customers").alias("category"),
                  F.lit(None).cast("string").alias("subject"),
                  F.col("v").alias("evidence_value"), F.lit("High").alias("priority"),
                  F.concat(F.col("n").cast("string"), F.lit(" high-value customers at risk holding "),
                           _money(F.col("v")), F.lit(" of revenue")).alias("evidence")))
    gm = (countries.filter((F.col("orders_base") >= params.market_min_orders)
                           & (F.col("orders_current") >= params.market_min_orders)
                           & (F.col("revenue_growth") >= params.market_min_growth))
          .select(F.lit("Growing market").alias("category"), F.col("country").alias("subject"),
                  F.col("revenue_growth").alias("evidence_value"), F.lit("Medium").alias("priority"),
                  F.concat(F.coalesce(F.col("country"), F.lit("(unknown)")), F.lit(" revenue grew "),
                           _pct(F.col("revenue_growth")), F.lit(" with "),
                           F.col("orders_base").cast("string"), F.lit(" and "),
                           F.col("orders_current").cast("string"), F.lit(" orders")).alias("evidence")))
    sp = (products.filter((F.col("product_classification") == MERCHANDISE)
                          & (F.col("revenue_base") > 0) & (F.col("revenue_current") > 0)
                          & (F.col("revenue_growth") >= params.product_min_growth)
                          & (F.col("orders_base") >= params.product_min_orders)
                          & (F.col("orders_current") >= params.product_min_orders))
          .orderBy(F.col("sales_revenue").desc(), F.col("stock_code")).limit(params.product_top)
          .select(F.lit("Strong growing product").alias("category"), F.col("stock_code").alias("subject"),
                  F.col("revenue_growth").alias("evidence_value"), F.lit("Medium").alias("priority"),
                  F.concat(F.col("stock_code"), F.lit(" grew "), _pct(F.col("revenue_growth")),
                           F.lit(" on "), _money(F.col("sales_revenue")), F.lit(" revenue")).alias("evidence")))
    share = F.col("top10_customer_share")
    cc = (rates.filter(share >= params.customer_concentration)
          .select(F.lit("Customer revenue concentration").alias("category"),
                  F.lit(None).cast("string").alias("subject"), share.alias("evidence_value"),
                  F.when(share >= params.customer_concentration_high, F.lit("High")).otherwise(F.lit("Medium")).alias("priority"),
                  F.concat(F.lit("Top 10 customers hold "), _pct(share), F.lit(" of identified revenue")).alias("evidence")))
    lead = countries.orderBy(F.col("revenue_share").desc(), F.col("country")).limit(1)
    mc = (lead.filter(F.col("revenue_share") >= params.market_concentration)
          .select(F.lit("Market revenue concentration").alias("category"), F.col("country").alias("subject"),
                  F.col("revenue_share").alias("evidence_value"), F.lit("High").alias("priority"),
                  F.concat(F.coalesce(F.col("country"), F.lit("(unknown)")), F.lit(" holds "),
                           _pct(F.col("revenue_share")), F.lit(" of revenue")).alias("evidence")))
    out = hv
    for part in (gm, sp, cc, mc):
        out = out.unionByName(part)
    return out.select(*OPP_COLUMNS)


#: For each category of opportunity what it means and, around the subject, what to do.
ACTIONS = {
    "High-value at-risk customers": (
        "Valuable customers buy less than they did; losing them costs more revenue than new customers soon bring in.",
        "Have service staff contact each of these customers in person and settle what keeps them away.", ""),
    "Growing market": (
        "Demand in this market grows with enough orders behind it to be more than chance.",
        "Review capacity and customer acquisition in ", "; check margin and repeat purchases before spending more."),
    "Strong growing product": (
        "This product sells more than a year ago, across many orders.",
        "Check stock and presentation of ", "; watch its margin and returns before buying more."),
    "Customer revenue concentration": (
        "A few customers carry much of the revenue, so losing one of them would show in the results.",
        "Protect the key accounts and broaden the next tier of customers.", ""),
    "Market revenue concentration": (
        "One market carries most of the revenue, so a weak season there hits the whole business.",
        "Protect service in ", " and test expansion in secondary markets."),
}


def opportunity_actions(opps: DataFrame) -> DataFrame:
    """Every opportunity with its meaning for the business and an action."""
    meaning, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for category, (why, before, after) in ACTIONS.items():
        here = F.col("category") == category
        subject = F.coalesce("subject", F.lit("this market")) if after else F.lit("")
        meaning = F.when(here, F.lit(why)).otherwise(meaning)
        action = F.when(here, F.concat(F.lit(before), subject, F.lit(after))).otherwise(action)
    return opps.select("category", "subject", "priority", meaning.alias("business_meaning"), action.alias("recommended_action"))


WIN_BACK = ("win_back", "High", "Win-back offer to lapsed valuable customers; review why they stopped buying.")
PROTECT = ("protect_repeat", "Medium", "Protect repeat buying with service priority and relevant range updates.")
ONBOARD = ("onboarding", "Medium", "Onboard toward a second and third order with timely follow-up.")


def segment_recommendations(profiles: DataFrame, rfm: DataFrame, params: Params) -> DataFrame:
    """One rule per segment from its means against portfolio medians/quartile."""
    scal = {}
    for col, name, q in (("recency", "med_recency", 0.5), ("monetary_value", "med_monetary", 0.5),
                         ("frequency_orders", "p75_frequency", 0.75)):
        scal[name] = exact_quantiles(rfm, col, {name: q}, None, params.rank_partitions).select(name).scalar()
    win = (F.col("avg_recency_days") >= scal["med_recency"]) & (F.col("avg_monetary") >= scal["med_monetary"])
    protect = F.col("avg_frequency") >= scal["p75_frequency"]

    def pick(i):
        return (F.when(win, F.lit(WIN_BACK[i])).when(protect, F.lit(PROTECT[i])).otherwise(F.lit(ONBOARD[i])))

    obs = F.concat(
        F.format_number(F.col("customers"), 0), F.lit(" customers; mean recency "),
        F.format_number(F.col("avg_recency_days"), 0), F.lit(" days, mean value "),
        _money(F.col("avg_monetary")), F.lit(", mean orders "), F.format_number(F.col("avg_frequency"), 2))
    return profiles.select("segment", "customers", "revenue", pick(0).alias("rule"), pick(1).alias("priority"),
                           obs.alias("observation"), pick(2).alias("recommended_action"))
