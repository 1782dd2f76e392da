"""Independent cross-checks of the built marts.

Each check compares two numbers obtained along different paths (lines vs.
orders vs. daily series vs. customers).  The checks form one small DataFrame;
:func:`enforce` collects it (a few rows) and raises when a blocking check
fails, before anything is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.operators.lines import sale_lines


class ReconciliationError(AssertionError):
    """A blocking reconciliation check failed; nothing was published."""


def _close(lhs: Column, rhs: Column) -> Column:
    return F.coalesce(F.abs(lhs - rhs) <= 1e-8 + 1e-5 * F.abs(rhs), F.lit(False))


def _sum(df: DataFrame, col: str) -> Column:
    return df.select(F.coalesce(F.sum(col), F.lit(0)).cast("double")).scalar()


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1)).cast("double")).scalar()


def _ratio(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1.0))


def rfm_rebuild_mismatches(kept: DataFrame, orders: DataFrame, rfm_by_id: DataFrame) -> DataFrame:
    """Customers whose RFM differs from a rebuild out of order_facts.

    The line-level RFM credits a customer with the lines carrying its number;
    an order belongs whole to the invoice's customer.  The two differ on mixed
    invoices, whose sale lines do not all carry one and the same number.  Value
    and last purchase are therefore rebuilt from the orders of all other
    invoices plus the customer's own lines on mixed ones; the number of orders
    is rebuilt from all orders.
    """
    s = sale_lines(kept)
    mixed = (s.groupBy("invoice")
             .agg(F.count_distinct("customer_id").alias("n"), F.count("customer_id").alias("named"),
                  F.count(F.lit(1)).alias("lines"))
             .filter((F.col("n") > 1) | ((F.col("n") == 1) & (F.col("named") < F.col("lines"))))
             .select("invoice"))
    own_lines = (s.filter(F.col("customer_id").isNotNull()).join(mixed, "invoice", "left_semi")
                 .select("customer_id", F.col("line_value").cast("double").alias("value"),
                         F.col("invoice_date").alias("at"), F.lit(0).alias("orders")))
    named = orders.filter(F.col("customer_id").isNotNull()).join(
        mixed.withColumn("_mixed", F.lit(True)), "invoice", "left")
    whole = F.col("_mixed").isNull()
    rebuilt = (named.select("customer_id", F.when(whole, F.col("order_value")).alias("value"),
                            F.when(whole, F.col("order_date")).alias("at"), F.lit(1).alias("orders"))
               .unionByName(own_lines).groupBy("customer_id").agg(
        F.sum("value").alias("e_mon"), F.sum("orders").alias("e_freq"), F.max("at").alias("e_last")))
    j = (rfm_by_id.select("customer_id", "monetary_value", "frequency_orders", "last_purchase")
         .join(rebuilt, "customer_id", "full_outer"))
    same = (_close(F.col("monetary_value"), F.col("e_mon"))
            & F.col("frequency_orders").eqNullSafe(F.col("e_freq"))
            & F.col("last_purchase").eqNullSafe(F.col("e_last")))
    return j.filter(~same)


def expected_risk_score(params: Params) -> Column:
    """The risk score written out from its definition, apart from the code that
    scores customers: weighted recency, decline and returned share of value."""
    returned = -F.col("return_value")
    share = (F.when((F.col("monetary_value") == 0) | (returned <= 0), 0.0)
             .when(returned >= F.col("monetary_value"), 1.0)
             .otherwise(F.try_divide(returned, F.col("monetary_value"))))
    return (F.col("recency_pct") * (100 * params.weight_recency)
            + F.col("activity_decline") * (100 * params.weight_decline)
            + share * (100 * params.weight_returns))


def reconciliation_checks(kept: DataFrame, raw_rows: Column, orders: DataFrame, daily: DataFrame,
                          record_types: DataFrame, core: DataFrame, coverage: DataFrame,
                          rfm_by_id: DataFrame, profiles: DataFrame, risk_inputs: DataFrame,
                          dup_impact: DataFrame, rates: DataFrame, products: DataFrame, returns: DataFrame,
                          params: Params) -> DataFrame:
    """One row per check: check_name, lhs, rhs, ok, blocking.

    ``risk_inputs`` carries risk_score with the inputs it was computed from
    (recency_pct, activity_decline, monetary_value, return_value).  ``rates`` are
    the rate KPIs; ``products`` and ``returns`` the sales and returns by product.
    """
    spark = kept.sparkSession
    c = {k: core.select(F.col(k).cast("double")).scalar() for k in ("gross", "units", "orders", "customers", "aov")}
    rate = lambda name: rates.select(F.coalesce(F.col(name), F.lit(0.0)).cast("double")).scalar()
    repeat_buyers = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").count().filter("count > 1")
    ident = coverage.select(F.col("identified_revenue").cast("double")).scalar()
    unident = coverage.select(F.col("unidentified_revenue").cast("double")).scalar()
    recomputed = risk_inputs.withColumn("_expected", expected_risk_score(params))
    bad_risk = _count(recomputed.filter(~_close(F.col("risk_score"), F.col("_expected"))))
    checks = [
        ("gross_vs_orders", c["gross"], _sum(orders, "order_value"), True),
        ("gross_vs_daily", c["gross"], _sum(daily, "sales_revenue"), True),
        ("identified_vs_rfm", ident, _sum(rfm_by_id, "monetary_value"), True),
        ("coverage_sum", ident + unident, c["gross"], True),
        ("record_types_sum", _sum(record_types, "rows"), raw_rows.cast("double"), True),
        ("clusters_sum", _sum(profiles, "customers"), _count(rfm_by_id), True),
        ("units_vs_orders", c["units"], _sum(orders, "order_units"), True),
        ("units_vs_daily", c["units"], _sum(daily, "sales_units"), True),
        ("orders_kpi", c["orders"], _count(orders), True),
        ("customers_kpi", c["customers"], _count(rfm_by_id), True),
        ("lost_sale_invoices", dup_impact.select(F.col("lost_sale_invoices").cast("double")).scalar(), F.lit(0.0), True),
        ("risk_recomputed", bad_risk, F.lit(0.0), True),
        ("aov_kpi", F.coalesce(c["aov"], F.lit(0.0)), _ratio(_sum(orders, "order_value"), _count(orders)), True),
        ("repeat_rate_kpi", rate("repeat_customer_rate"), _ratio(_count(repeat_buyers), c["customers"]), True),
        ("return_rate_kpi", rate("return_line_rate"), _ratio(_sum(returns, "returns_lines"), _sum(products, "sales_lines")), True),
        ("rfm_rebuild", _count(rfm_rebuild_mismatches(kept, orders, rfm_by_id)), F.lit(0.0), True),
    ]
    rows = None
    for name, lhs, rhs, blocking in checks:
        r = spark.range(1).select(F.lit(name).alias("check_name"), lhs.cast("double").alias("lhs"),
                                  rhs.cast("double").alias("rhs"))
        r = r.withColumns({"ok": _close(F.col("lhs"), F.col("rhs")), "blocking": F.lit(blocking)})
        rows = r if rows is None else rows.unionByName(r)
    return rows


def enforce(checks: DataFrame) -> list:
    """Collect the (few) check rows; raise if any blocking check failed."""
    rows = checks.collect()
    failed = [r["check_name"] for r in rows if r["blocking"] and not r["ok"]]
    if failed:
        raise ReconciliationError(f"blocking reconciliation checks failed: {failed}")
    return rows
