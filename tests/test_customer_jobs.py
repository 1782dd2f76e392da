"""Jobs without a SQL statement of their result: invariants, brute-force
re-computation and accuracy bounds on the sf0.01 tables."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import clustering, customers_sql, prediction, rules
from ledgerlens.plans import jobs
from ledgerlens.plans.dashboard import Selection, dashboard
from ledgerlens.plans.marts import Marts
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def d(root):
    return f"{root}/sf0.01"


def test_k_sweep_shape(spark, d):
    s = jobs.kmeans_k_sweep(spark, d).orderBy("k").toPandas()
    assert list(s["k"]) == [2, 3, 4, 5, 6]
    assert (np.diff(s["inertia"]) < 0).all()
    assert s["silhouette_sampled"].between(-1, 1).all()
    assert (s["seed_stability_ari"] <= 1.0 + 1e-12).all()


def test_segments_numbered_by_mean_value(spark, d):
    seg = jobs.customer_segments(spark, d)
    rfm = jobs.customer_rfm(spark, d)
    j = rfm.join(seg, "customer_key").groupBy("cluster_id", "segment").agg(F.avg("monetary_value").alias("m"))
    p = j.orderBy("cluster_id").toPandas()
    assert list(p["cluster_id"]) == [0, 1, 2, 3]
    assert p["m"].is_monotonic_increasing
    labels = dict(duck(d, "SELECT cluster_id, segment FROM segment_labels")[1])
    assert all(labels[c] == s for c, s in zip(p["cluster_id"], p["segment"]))
    assert seg.count() == rfm.count() == seg.select("customer_key").distinct().count()


def test_profiles_follow_from_labels(spark, d):
    prof = jobs.cluster_profiles(spark, d).toPandas().set_index("cluster_id")
    rfm = jobs.customer_rfm(spark, d).join(jobs.customer_segments(spark, d), "customer_key").toPandas()
    for c, g in rfm.groupby("cluster_id"):
        r = prof.loc[c]
        assert r["customers"] == len(g)
        assert math.isclose(r["median_monetary"], g["monetary_value"].median())
        assert math.isclose(r["median_frequency"], g["frequency_orders"].median())
        assert math.isclose(r["median_recency_days"], g["recency"].median())
        assert math.isclose(r["revenue"], g["monetary_value"].sum())
    assert math.isclose(prof["revenue_share"].sum(), 1.0)


def test_segment_silhouette_matches_exact(spark, d):
    got = jobs.segment_silhouette(spark, d).toPandas()
    feats = jobs.rfm_scaled_features(spark, d).join(jobs.customer_segments(spark, d), "customer_key").toPandas()
    x = feats[["f_recency", "f_frequency", "f_monetary"]].to_numpy()
    lab = feats["cluster_id"].to_numpy()
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() > 1:
            a = dist[i, own].sum() / (own.sum() - 1)
            b = min(dist[i, lab == c].mean() for c in set(lab) if c != lab[i])
            s[i] = (b - a) / max(a, b)
    overall = got[got["cluster_id"].isna()]["mean_silhouette"].iloc[0]
    assert abs(overall - s.mean()) <= 0.02


def test_risk_matches_sql_apart_from_segment(spark, d):
    risk = jobs.customer_risk(spark, d).drop("segment")
    from ledgerlens.operators.lines_sql import with_lines
    q = with_lines(customers_sql.RFM_CTES + """
      SELECT customer_key, risk_level, risk_score, risk_priority, customer_value, recency, frequency_orders,
             activity_decline, recommended_action, is_high_value_at_risk FROM risk3""", orders=True)
    assert_same_rows(risk, d, q)


def test_recommendations_follow_rules(spark, d):
    rec = jobs.segment_recommendations(spark, d).toPandas().set_index("segment")
    prof = jobs.cluster_profiles(spark, d).toPandas().set_index("segment")
    rfm = jobs.customer_rfm(spark, d).toPandas()
    med_r, med_m = rfm["recency"].median(), rfm["monetary_value"].median()
    p75 = rfm["frequency_orders"].quantile(0.75)
    for seg, r in rec.iterrows():
        p = prof.loc[seg]
        if p["avg_recency_days"] >= med_r and p["avg_monetary"] >= med_m:
            assert (r["rule"], r["priority"]) == ("win_back", "High")
        elif p["avg_frequency"] >= p75:
            assert (r["rule"], r["priority"]) == ("protect_repeat", "Medium")
        else:
            assert (r["rule"], r["priority"]) == ("onboarding", "Medium")


def test_opportunities_follow_rules(spark, d):
    opp = jobs.opportunities(spark, d).toPandas()
    risk = jobs.customer_risk(spark, d).toPandas()
    flagged = risk[risk["is_high_value_at_risk"]]
    hv = opp[opp["category"] == "High-value at-risk customers"]
    assert len(hv) == (1 if len(flagged) else 0)
    if len(flagged):
        assert math.isclose(hv["evidence_value"].iloc[0], flagged["customer_value"].sum())
    prods = jobs.product_metrics(spark, d).toPandas()
    ok = prods[(prods["product_classification"] == "Merchandise") & (prods["revenue_base"] > 0)
               & (prods["revenue_current"] > 0) & (prods["revenue_growth"] >= 0.2)
               & (prods["orders_base"] >= 20) & (prods["orders_current"] >= 20)]
    top = ok.sort_values(["sales_revenue", "stock_code"], ascending=[False, True]).head(10)
    got = set(opp[opp["category"] == "Strong growing product"]["subject"])
    assert got == set(top["stock_code"])


def test_kpi_formulas_carry_kpi_values(spark, d):
    f = jobs.kpi_formulas(spark, d).toPandas().set_index("metric")
    core = jobs.kpi_sales_core(spark, d).toPandas().iloc[0]
    rates = jobs.kpi_rates(spark, d).toPandas().iloc[0]
    assert len(f) == 17 and f["definition"].notna().all()
    for k, v in list(core.items()) + list(rates.items()):
        assert (pd.isna(v) and pd.isna(f.loc[k, "value"])) or math.isclose(f.loc[k, "value"], float(v))


def test_approximations_within_bounds(spark, d):
    approx = jobs.approx_daily_orders(spark, d).toPandas().set_index("day")
    assert (approx["approx_orders"] >= 0).all()
    pc = jobs.approx_product_customers(spark, d).toPandas().set_index("stock_code")
    ps = jobs.product_sales(spark, d).toPandas().set_index("stock_code")
    j = pc.join(ps)
    rel = (j["approx_customers"] - j["sales_customers"]).abs() / j["sales_customers"].clip(lower=1)
    assert (rel <= 0.05).mean() >= 0.95
    assert (j[j["sales_customers"] < 100]["approx_customers"] == j[j["sales_customers"] < 100]["sales_customers"]).all()
    daily = jobs.daily_sales(spark, d).toPandas().set_index("day")
    assert np.allclose(approx.loc[daily.index, "sales_revenue"], daily["sales_revenue"])
    q = jobs.approx_customer_value_quantiles(spark, d).toPandas()
    rfm = jobs.customer_rfm(spark, d).toPandas()
    n = len(rfm)
    for _, r in q.iterrows():
        col = rfm[r["measure"]].to_numpy()
        below, upto = (col < r["value"]).sum(), (col <= r["value"]).sum()
        assert below - 0.01 * n <= r["q"] * n <= upto + 0.01 * n + 1


def test_full_run_publishes_every_output(spark, d):
    from ledgerlens.plans import publish
    from ledgerlens.session import scratch_path
    where = scratch_path(spark, "test-publish")
    out = publish.run(spark, d, where).toPandas().set_index("output_name")["rows"]
    risk = publish.load_published(spark, where, "customer_risk")
    assert risk.count() == out["customer_risk"]
    assert "customer_id" not in publish.load_published(spark, where, "order_metrics").columns
    kpi = publish.load_summary(spark, where, "kpi_summary").first().asDict()
    assert math.isclose(kpi["gross"], jobs.kpi_sales_core(spark, d).first()["gross"])
    assert len(kpi["formulas"].asDict()) == 17
    assert len(out) == 19
    # A run that stops before its record leaves readers with the one before.
    spark.range(1).write.parquet(f"{where}/runs/99991231T000000.000000/customer_risk")
    assert publish.load_published(spark, where, "customer_risk").count() == out["customer_risk"]
    assert out["time_series_daily"] == jobs.daily_sales(spark, d).count()
    assert out["customer_rfm"] == jobs.customer_rfm(spark, d).count()
    assert out["order_metrics"] == jobs.order_facts(spark, d).count()
    assert out["opportunities"] == jobs.opportunities(spark, d).count()
    assert (out[["kpi_summary", "cancellation_return_summary", "validation_report"]] == 1).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_all_pass(spark, root, scale):
    c = jobs.reconciliation_checks(spark, f"{root}/{scale}").toPandas()
    assert len(c) == 16 and c["ok"].all()


def test_silhouette_matches_brute_force(spark, root):
    from ledgerlens.operators import clustering
    from ledgerlens.plans.marts import Marts
    m = Marts(spark, f"{root}/sf0.1")
    seg = m.segments_full
    got = clustering.segment_silhouette(seg, 4000, 42).toPandas()
    p = seg.select("cluster_id", *clustering.FEATURES).toPandas()
    x = p[list(clustering.FEATURES)].to_numpy()
    lab = p["cluster_id"].to_numpy()
    s = np.zeros(len(x))
    for i in range(len(x)):
        dist = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        own = lab == lab[i]
        if own.sum() > 1:
            a = dist[own].sum() / (own.sum() - 1)
            b = min(dist[lab == c].mean() for c in set(lab) if c != lab[i])
            s[i] = (b - a) / max(a, b)
    overall = got[got["cluster_id"].isna()]
    assert overall["customers"].iloc[0] == len(x)
    assert abs(overall["mean_silhouette"].iloc[0] - s.mean()) <= 0.02


def test_recluster_iterations_carry_segments(spark, d):
    it = jobs.customer_recluster_iterations(spark, d).toPandas()
    batches = sorted(it["through_batch"].unique())
    assert sorted(it["iteration"].unique()) == list(range(1, len(batches) + 1))
    rfm_n = jobs.customer_rfm(spark, d).count()
    last = it[it["iteration"] == it["iteration"].max()]
    assert last["customers"].sum() == rfm_n
    assert set(last["cluster_id"]) <= {0, 1, 2, 3}
    first = it[it["iteration"] == 1]
    assert first["moved_customers"].isna().all()
    assert (it[it["iteration"] > 1]["moved_customers"] >= 0).all()
    assert (it[it["iteration"] > 1]["lloyd_steps"] >= 1).all()


def test_segment_members_are_nearest_their_mean(spark, d):
    feats = jobs.rfm_scaled_features(spark, d).join(jobs.customer_segments(spark, d), "customer_key").toPandas()
    cols = ["f_recency", "f_frequency", "f_monetary"]
    means = feats.groupby("cluster_id")[cols].mean()
    x = feats[cols].to_numpy()
    dist = ((x[:, None, :] - means.to_numpy()[None]) ** 2).sum(axis=2)
    nearest = means.index.to_numpy()[dist.argmin(axis=1)]
    assert (nearest == feats["cluster_id"].to_numpy()).all()


def test_tampered_orders_fail_their_checks(spark, d):
    from ledgerlens.operators import reconcile
    from ledgerlens.plans.marts import Marts
    m = Marts(spark, d)
    first = m.orders.orderBy("invoice").first()["invoice"]
    tampered = m.orders.filter(F.col("invoice") != first).withColumn("customer_id", F.lit("1"))
    returns = m.returns_product.withColumn("returns_lines", F.col("returns_lines") + 1)
    checks = reconcile.reconciliation_checks(
        m.kept, m.raw_rows, tampered, m.daily, m.record_types, m.kpi_core, m.kpi_coverage, m.rfm_by_id, m.profiles,
        m.risk_inputs, m.dup_impact, m.kpi_rates, m.product_sales, returns, m.params).toPandas().set_index("check_name")
    for name in ("gross_vs_orders", "units_vs_orders", "orders_kpi", "aov_kpi", "repeat_rate_kpi", "return_rate_kpi"):
        assert not checks.loc[name, "ok"]
    assert checks.loc["gross_vs_daily", "ok"]
    with pytest.raises(reconcile.ReconciliationError):
        reconcile.enforce(spark.createDataFrame(checks.reset_index()))


def test_restarts_of_two_fits_share_no_seed():
    from ledgerlens.config import Params
    from ledgerlens.operators.clustering import _seeds
    p = Params()
    assert not set(_seeds(p.seed, 1000)) & set(_seeds(p.stability_seed, 1000))


def test_segment_risk_adds_up_to_the_risk_table(spark, d):
    risk = jobs.customer_risk(spark, d).collect()
    rows = jobs.segment_risk_profile(spark, d).collect()
    assert sum(r.customers for r in rows) == len(risk)
    high = [r for r in risk if r.risk_score >= 75]
    assert sum(r.high_risk_customers for r in rows) == len(high)
    assert sum(r.high_risk_value for r in rows) == pytest.approx(sum(r.customer_value for r in high))
    valuable = [r for r in risk if r.is_high_value_at_risk]
    assert sum(r.high_value_at_risk for r in rows) == len(valuable)
    assert sum(r.high_value_at_risk_value for r in rows) == pytest.approx(sum(r.customer_value for r in valuable))
    assert all(r.high_risk_share == r.high_risk_customers / r.customers for r in rows)


def test_every_opportunity_has_an_action(spark):
    subjects = {"High-value at-risk customers": None, "Growing market": "Norway", "Strong growing product": "85123A",
                "Customer revenue concentration": None, "Market revenue concentration": "United Kingdom"}
    opps = spark.createDataFrame([(c, s, "High") for c, s in subjects.items()], "category string, subject string, priority string")
    rows = rules.opportunity_actions(opps).collect()
    assert {r.category: r.subject for r in rows} == subjects
    assert all(r.business_meaning and (r.subject or "") in r.recommended_action for r in rows)


def test_dashboard_follows_the_selection(spark, d):
    m = Marts(spark, d)
    everything = dashboard(m, Selection())
    assert everything["figures"].filter("view = 'market_revenue'").count() == m.country_sales.count()
    segment = everything["segment_profiles"].first().segment
    chosen = dashboard(m, Selection(segments=(segment,)))
    assert [r.segment for r in chosen["segment_profiles"].collect()] == [segment]
    assert [r.segment for r in chosen["recommendations"].collect()] == [segment]
    members = {r.customer_key for r in m.segments.filter(F.col("segment") == segment).collect()}
    assert {r.customer_key for r in chosen["priority_customers"].collect()} <= members


def test_unfitted_tables_have_the_columns_of_fitted_ones(spark, d):
    from ledgerlens.plans import publish
    from ledgerlens.plans.marts import Unfitted
    fitted, unfitted = publish.published_tables(Marts(spark, d)), publish.published_tables(Unfitted(spark, d))
    assert {name: table.columns for name, table in fitted.items()} == {name: table.columns for name, table in unfitted.items()}
    assert jobs.output_contract_check(spark, d).filter("NOT present").isEmpty()


def test_movements_hold_every_customer_once(spark, d):
    rfm = jobs.customer_rfm(spark, d).toPandas()
    moves = jobs.segment_movements(spark, d).toPandas()
    assert moves["customers"].sum() == len(rfm)
    assert math.isclose(moves["customer_value"].sum(), rfm["monetary_value"].sum())
    new = rfm["first_purchase"] >= "2024-06-01"
    assert moves.loc[moves["segment_before"].isna(), "customers"].sum() == new.sum() > 0
    assert not moves.duplicated(["segment_before", "segment_now"]).any() and moves["segment_now"].notna().all()


def test_measures_that_stay_keep_their_segment(spark, d):
    m = Marts(spark, d)
    moves = clustering.segment_movements(m.rfm, m.segments_full, m.rfm).collect()
    assert moves and all(r["segment_before"] == r["segment_now"] for r in moves)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_purchase_predictions_beat_the_share_of_buyers(spark, root, scale):
    rows = jobs.purchase_prediction(spark, f"{root}/{scale}").toPandas()
    _, [(customers, buyers)] = duck(f"{root}/{scale}", customers_sql.with_lines("""
        , c AS (SELECT min(day) AS first, bool_or(day BETWEEN DATE '2024-09-01' AND DATE '2024-11-30') AS bought
                FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
        SELECT count(*), count_if(bought) FROM c WHERE first < DATE '2024-09-01'"""))
    assert (len(rows), rows["bought"].sum()) == (customers, buyers) and rows["buy_probability"].between(0, 1).all()
    share = rows["bought"].mean()
    assert ((rows["buy_probability"] - rows["bought"]) ** 2).mean() <= 0.9 * share * (1 - share)


def test_later_lines_change_no_prediction(spark, d):
    m, date = Marts(spark, d), dt.date(2024, 9, 1)
    keys = m.rfm_by_id.select("customer_id", "customer_key")
    both = [prediction.purchase_prediction(kept, keys, date).toPandas().set_index("customer_key")["buy_probability"].sort_index()
            for kept in (m.kept, m.kept.filter(F.col("day") < F.lit(date)))]
    pd.testing.assert_series_equal(*both, atol=2e-6)


def test_predictions_without_any_example_are_even(spark):
    kept = spark.createDataFrame([("7", dt.date(2024, 8, 31), True)], "customer_id string, day date, is_sale boolean")
    keys = spark.createDataFrame([("7", "C00001")], "customer_id string, customer_key string")
    assert [tuple(r) for r in prediction.purchase_prediction(kept, keys, dt.date(2024, 9, 1)).collect()] == [("C00001", 0.5, False)]
