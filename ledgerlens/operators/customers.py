"""Customer profiles: RFM, spend windows, percentile ranks and churn risk.

Customers are keyed by a surrogate ``customer_key`` (C00001...) in ascending
order of the customer number's text; raw numbers never leave this module's
outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.functions.text import in_months
from ledgerlens.operators.lines import return_lines, sale_lines
from ledgerlens.operators.ranking import average_rank_pct, running_totals

ACTION_HIGH_VALUE = "Personalized retention outreach; verify recent service or product issues."
ACTION_HIGH_RISK = "Low-cost reactivation message; monitor response before offering incentives."
ACTION_DECLINE = "Review recent purchase mix and test a relevant reminder."
ACTION_DEFAULT = "Maintain regular service and monitor purchase cadence."

RISK_LEVELS = ("High", "Moderate", "Low")


def customer_returns(kept: DataFrame) -> DataFrame:
    r = return_lines(kept).filter(F.col("customer_id").isNotNull())
    return r.groupBy("customer_id").agg(
        F.sum("line_value").cast("double").alias("return_value"),
        F.count(F.lit(1)).alias("return_lines"),
        F.sum("quantity").alias("return_units"))


def reference_date(kept: DataFrame) -> Column:
    """Day after the latest kept sale line (scalar subquery, stays in the plan)."""
    return sale_lines(kept).select(F.date_add(F.to_date(F.max("invoice_date")), 1)).scalar()


def customer_values(kept: DataFrame, orders: DataFrame) -> DataFrame:
    """Monetary value and order count per identified customer, without the
    surrogate key (enough for portfolio rates and shares)."""
    s = sale_lines(kept).filter(F.col("customer_id").isNotNull())
    base = s.groupBy("customer_id").agg(F.sum("line_value").cast("double").alias("monetary_value"))
    freq = (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency_orders")))
    return base.join(freq, "customer_id", "left").select(
        "customer_id", "monetary_value",
        F.coalesce("frequency_orders", F.lit(0).cast("bigint")).alias("frequency_orders"))


def customer_rfm_by_id(kept: DataFrame, orders: DataFrame, params: Params) -> DataFrame:
    """RFM per raw customer id, with its surrogate key (internal form)."""
    s = sale_lines(kept).filter(F.col("customer_id").isNotNull())
    base = s.groupBy("customer_id").agg(
        F.sum("line_value").cast("double").alias("monetary_value"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"))
    freq = (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency_orders")))
    rets = customer_returns(kept).select("customer_id", "return_value", "return_lines")
    ref = reference_date(kept)
    j = base.join(freq, "customer_id", "left").join(rets, "customer_id", "left")
    j = j.select(
        "customer_id",
        F.datediff(ref, F.to_date("last_purchase")).cast("bigint").alias("recency"),
        F.coalesce("frequency_orders", F.lit(0).cast("bigint")).alias("frequency_orders"),
        "monetary_value", "first_purchase", "last_purchase",
        F.coalesce("return_value", F.lit(0.0)).alias("return_value"),
        F.coalesce("return_lines", F.lit(0).cast("bigint")).alias("return_lines"))
    keyed = running_totals(j, [F.col("customer_id").asc()], {}, params.rank_partitions)
    return keyed.withColumn("customer_key", F.format_string("C%05d", F.col("_pos"))).drop("_pos")


RFM_COLUMNS = ("customer_key", "recency", "frequency_orders", "monetary_value",
               "first_purchase", "last_purchase", "return_value", "return_lines")


def customer_rfm(rfm_by_id: DataFrame) -> DataFrame:
    return rfm_by_id.select(*RFM_COLUMNS)


def spend_windows(rfm_by_id: DataFrame, orders: DataFrame, params: Params) -> DataFrame:
    """Order value in the recent and prior windows and the activity decline."""
    m = F.col("month")
    o = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(F.when(in_months(m, params.recent_months), F.col("order_value"))).alias("recent"),
        F.sum(F.when(in_months(m, params.prior_months), F.col("order_value"))).alias("prior"))
    j = rfm_by_id.select("customer_id", "customer_key").join(o, "customer_id", "left")
    recent = F.coalesce(F.col("recent"), F.lit(0.0))
    prior = F.coalesce(F.col("prior"), F.lit(0.0))
    decline = (F.when(prior > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - recent / prior)))
               .when(recent == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return j.select("customer_id", "customer_key", recent.alias("recent_spend"),
                    prior.alias("prior_spend"), decline.alias("activity_decline"))


def percentiles(rfm_by_id: DataFrame, params: Params) -> DataFrame:
    """Average-rank percentile of monetary value and of recency."""
    base = rfm_by_id.select("customer_id", "customer_key", "monetary_value", "recency")
    with_m = average_rank_pct(base, "monetary_value", "monetary_pct", params.rank_partitions)
    with_r = average_rank_pct(with_m, "recency", "recency_pct", params.rank_partitions)
    return with_r.select("customer_id", "customer_key", "monetary_pct", "recency_pct")


def risk_columns(params: Params) -> dict[str, Column]:
    """Risk score, level, priority, flag and action from the joined inputs."""
    mon = F.col("monetary_value")
    ratio = F.when(mon != 0, F.coalesce(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), -F.col("return_value") / mon)), F.lit(0.0))).otherwise(F.lit(0.0))
    score = 100.0 * (params.weight_recency * F.col("recency_pct")
                     + params.weight_decline * F.col("activity_decline")
                     + params.weight_returns * ratio)
    return {"return_ratio": ratio, "risk_score": score}


def customer_risk(rfm_by_id: DataFrame, windows: DataFrame, pcts: DataFrame,
                  segments_by_key: DataFrame | None, params: Params) -> DataFrame:
    j = (rfm_by_id.join(windows.select("customer_key", "activity_decline"), "customer_key", "left")
         .join(pcts.select("customer_key", "monetary_pct", "recency_pct"), "customer_key", "left"))
    if segments_by_key is not None:
        j = j.join(segments_by_key.select("customer_key", "segment"), "customer_key", "left")
    else:
        j = j.withColumn("segment", F.lit(None).cast("string"))
    j = j.withColumns(risk_columns(params))
    score = F.col("risk_score")
    flag = (F.col("monetary_pct") >= params.high_value_pct) & (score >= params.high_value_score)
    level = (F.when(score <= params.band_low, F.lit("Low"))
             .when(score <= params.band_moderate, F.lit("Moderate")).otherwise(F.lit("High")))
    j = j.withColumns({"risk_level": level, "is_high_value_at_risk": flag})
    action = (F.when(F.col("is_high_value_at_risk"), F.lit(ACTION_HIGH_VALUE))
              .when(F.col("risk_level") == "High", F.lit(ACTION_HIGH_RISK))
              .when(F.col("activity_decline") >= params.decline_action, F.lit(ACTION_DECLINE))
              .otherwise(F.lit(ACTION_DEFAULT)))
    return j.select(
        "customer_key", "segment", "risk_level", "risk_score",
        (score * (0.5 + 0.5 * F.col("monetary_pct"))).alias("risk_priority"),
        F.col("monetary_value").alias("customer_value"),
        "recency", "frequency_orders", "activity_decline",
        action.alias("recommended_action"),
        "is_high_value_at_risk")


def risk_level_counts(risk: DataFrame) -> DataFrame:
    """Always three rows (High, Moderate, Low), zero-filled."""
    spark = risk.sparkSession
    levels = spark.createDataFrame([(lv, i) for i, lv in enumerate(RISK_LEVELS)], "risk_level string, _o int")
    counts = risk.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("customer_value").alias("value"))
    # Three literal rows: a bounded broadcast.
    return (counts.join(F.broadcast(levels), "risk_level", "right")
            .select("risk_level",
                    F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
                    F.coalesce("value", F.lit(0.0)).alias("value"), "_o")
            .orderBy("_o").drop("_o"))


def segment_risk_profile(risk: DataFrame, high_score: float) -> DataFrame:
    """Per segment: customers, and those at high risk with their past revenue."""
    high, valuable = F.col("risk_score") >= high_score, F.col("is_high_value_at_risk")
    count = lambda flag: F.count(F.when(flag, F.lit(1)))
    value = lambda flag: F.coalesce(F.sum(F.when(flag, F.col("customer_value"))), F.lit(0.0))
    return risk.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), count(high).alias("high_risk_customers"),
        (count(high) / F.count(F.lit(1))).alias("high_risk_share"), value(high).alias("high_risk_value"),
        count(valuable).alias("high_value_at_risk"), value(valuable).alias("high_value_at_risk_value"))


def risk_backtest(risk: DataFrame, rfm_by_id: DataFrame, later_sales: DataFrame) -> DataFrame:
    """What customers rated at an earlier date bought afterwards, per level.

    ``risk`` and ``rfm_by_id`` come from lines before that date only;
    ``later_sales`` are the sale lines of the period that tests the rating."""
    later = later_sales.groupBy("customer_id").agg(F.sum("line_value").cast("double").alias("later_value"))
    rated = (risk.select("customer_key", "risk_level", "customer_value")
             .join(rfm_by_id.select("customer_key", "customer_id"), "customer_key").join(later, "customer_id", "left"))
    found = rated.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("customers"), F.count("later_value").alias("buyers"),
        F.sum("customer_value").alias("earlier_value"), F.sum("later_value").alias("later_value"))
    # Three literal rows: a bounded broadcast.
    levels = risk.sparkSession.createDataFrame([(level,) for level in RISK_LEVELS], "risk_level string")
    zero = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind)).alias(c)
    return found.join(F.broadcast(levels), "risk_level", "right").select(
        "risk_level", zero("customers", "bigint"), zero("buyers", "bigint"),
        (F.col("buyers") / F.col("customers")).alias("buyer_share"), zero("earlier_value", "double"), zero("later_value", "double"))
