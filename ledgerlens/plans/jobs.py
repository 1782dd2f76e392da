"""One job per published query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(invoice_lines, line_batches, segment_labels).  Each job returns its result
lazily where it can; jobs that must cut lineage or fit models run those steps
when called.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.operators import approx, behaviour, clustering, customers, forecast, growth, kpis, prediction, quality, rules, sales, views
from ledgerlens.operators import lines as line_ops
from ledgerlens.operators.recluster import recluster_iterations
from ledgerlens.plans import publish
from ledgerlens.plans.dashboard import Selection, selected_figures
from ledgerlens.plans.marts import Marts, Unfitted
from ledgerlens.session import scratch_path, table_path
from ledgerlens.sources import lines as src
from ledgerlens.sources.lineage import file_lineage
from ledgerlens.streaming import incremental, landing, live, refresh, streams

PARAMS = Params()


def _m(spark: SparkSession, data_dir: str) -> Marts:
    return Marts(spark, data_dir, PARAMS)


def _one_pass(spark: SparkSession, data_dir: str) -> Marts:
    """For jobs that read the lines once: nothing is stored on the way."""
    return Marts(spark, data_dir, PARAMS, one_pass=True)


# ---- ingest and line fact -------------------------------------------------
def ingest_line_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line.  The first batch's schema is recorded beside the run's files."""
    lines, batches = src.lines_at(spark, data_dir), src.batches_at(spark, data_dir)
    src.record_schema(batches, lines, scratch_path(spark, "delivered-schema"))
    return src.ingest(lines, batches)


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = src.require_fields(src.lines_at(spark, data_dir))
    return line_ops.classify_lines(raw)


# ---- audit --------------------------------------------------------------
def record_type_counts(spark, data_dir):
    return _one_pass(spark, data_dir).record_types


def record_types_by_sheet(spark, data_dir):
    return quality.record_types_by_sheet(_m(spark, data_dir).raw)


def dup_metrics_by_sheet(spark, data_dir):
    return quality.dup_metrics_by_sheet(_m(spark, data_dir).raw)


def dup_multiplicity_histogram(spark, data_dir):
    return quality.dup_multiplicity_histogram(_one_pass(spark, data_dir).kept)


def dup_impact(spark, data_dir):
    return _m(spark, data_dir).dup_impact


def missing_by_column(spark, data_dir):
    return quality.missing_by_column(_m(spark, data_dir).raw)


def signal_counts(spark, data_dir):
    return quality.signal_counts(_one_pass(spark, data_dir).kept)


def sheet_diagnostics(spark, data_dir):
    m = _m(spark, data_dir)
    return quality.sheet_diagnostics(m.raw, m.kept, m.batches)


def conflicting_invoices(spark, data_dir):
    return sales.conflicting_invoices(_one_pass(spark, data_dir).kept)


# ---- orders, series, products, markets ------------------------------------
def order_facts(spark, data_dir):
    return _one_pass(spark, data_dir).orders


def daily_sales(spark, data_dir):
    return _one_pass(spark, data_dir).daily


def monthly_sales(spark, data_dir):
    return _one_pass(spark, data_dir).monthly


def invoice_product_month(spark, data_dir):
    return sales.invoice_product_month(_one_pass(spark, data_dir).kept)


def product_descriptions(spark, data_dir):
    return _one_pass(spark, data_dir).descriptions


def product_sales(spark, data_dir):
    return _one_pass(spark, data_dir).product_sales


def product_monthly(spark, data_dir):
    return _one_pass(spark, data_dir).product_monthly


def country_sales(spark, data_dir):
    return _m(spark, data_dir).country_sales


def country_monthly(spark, data_dir):
    return _one_pass(spark, data_dir).country_monthly


def returns_by_product(spark, data_dir):
    return _one_pass(spark, data_dir).returns_product


def returns_by_country(spark, data_dir):
    return _one_pass(spark, data_dir).returns_country


def product_growth(spark, data_dir):
    return _one_pass(spark, data_dir).product_growth


def country_growth(spark, data_dir):
    return _m(spark, data_dir).country_growth


def comparable_growth(spark, data_dir):
    return _one_pass(spark, data_dir).comparable_growth


def product_metrics(spark, data_dir):
    return _m(spark, data_dir).products


def country_metrics(spark, data_dir):
    return _m(spark, data_dir).countries


def product_pareto(spark, data_dir):
    return _m(spark, data_dir).pareto


def month_spanning_invoices(spark, data_dir):
    return sales.month_spanning_invoices(_one_pass(spark, data_dir).kept)


def top_products_share(spark, data_dir):
    return kpis.top_products_share(_m(spark, data_dir).product_sales)


# ---- customers ------------------------------------------------------------
def customer_returns(spark, data_dir):
    return _one_pass(spark, data_dir).customer_returns


def customer_rfm(spark, data_dir):
    return _m(spark, data_dir).rfm


def customer_spend_windows(spark, data_dir):
    return _m(spark, data_dir).spend_windows.drop("customer_id")


def customer_percentiles(spark, data_dir):
    return _m(spark, data_dir).percentiles.drop("customer_id")


def customer_risk(spark, data_dir):
    return _m(spark, data_dir).risk


def customer_risk_without_segments(spark, data_dir):
    """Churn risk per customer from its rules alone: no clusters are fitted."""
    return _m(spark, data_dir).risk_without_segments.drop("segment")


def risk_level_counts(spark, data_dir):
    return customers.risk_level_counts(_m(spark, data_dir).risk_without_segments)


def top_customers_share(spark, data_dir):
    return kpis.top_customers_share(_m(spark, data_dir).rfm)


def rfm_scaled_features(spark, data_dir):
    return _m(spark, data_dir).features.drop("monetary_value")


def kmeans_k_sweep(spark, data_dir):
    return _m(spark, data_dir).k_sweep


def customer_segments(spark, data_dir):
    return _m(spark, data_dir).segments


def cluster_profiles(spark, data_dir):
    return _m(spark, data_dir).profiles


def segment_silhouette(spark, data_dir):
    return _m(spark, data_dir).silhouette


# ---- KPIs and rules ---------------------------------------------------------
def kpi_sales_core(spark, data_dir):
    return _one_pass(spark, data_dir).kpi_core


def kpi_rates(spark, data_dir):
    return _m(spark, data_dir).kpi_rates


def kpi_coverage(spark, data_dir):
    return _one_pass(spark, data_dir).kpi_coverage


def cancellation_summary(spark, data_dir):
    return _one_pass(spark, data_dir).cancellations


def kpi_formulas(spark, data_dir):
    m = _m(spark, data_dir)
    return kpis.kpi_formulas(m.kpi_core, m.kpi_rates)


def opportunities(spark, data_dir):
    return _m(spark, data_dir).opportunities


def segment_recommendations(spark, data_dir):
    return _m(spark, data_dir).recommendations


def reconciliation_checks(spark, data_dir):
    return _m(spark, data_dir).checks


# ---- dashboard and report views ----------------------------------------------
TREND_RANGE = ("2023-03-01", "2024-08-31")
TREND_MONTHS = ("2023-01", "2024-11")


def monthly_trend_in_range(spark, data_dir):
    return views.monthly_trend_in_range(_one_pass(spark, data_dir).daily, *TREND_RANGE)


def leading_products(spark, data_dir):
    return views.leading_products(_m(spark, data_dir).products)


def leading_markets(spark, data_dir):
    return views.leading_markets(_m(spark, data_dir).countries)


def headline_cards(spark, data_dir):
    m = _m(spark, data_dir)
    return kpis.headline_cards(m.kpi_core, m.kpi_rates)


def insight_facts(spark, data_dir):
    m = _m(spark, data_dir)
    return views.insight_facts(m.products, m.countries, m.profiles, m.comparable_growth, m.params)


def priority_customers(spark, data_dir):
    return views.priority_customers(_m(spark, data_dir).risk)


def product_ranking(spark, data_dir):
    return views.product_ranking(_m(spark, data_dir).products, "revenue", 10)


def growth_products(spark, data_dir):
    return views.growth_products(_m(spark, data_dir).products, PARAMS)


def product_monthly_trend(spark, data_dir):
    m = _m(spark, data_dir)
    return views.product_monthly_trend(m.product_monthly, views.busiest_product(m.product_sales), TREND_MONTHS)


def unusual_volume_products(spark, data_dir):
    return views.unusual_volume_products(_m(spark, data_dir).products)


def market_summary(spark, data_dir):
    return views.market_summary(_m(spark, data_dir).countries, PARAMS)


def growth_markets(spark, data_dir):
    return views.growth_markets(_m(spark, data_dir).countries, PARAMS)


def market_detail(spark, data_dir):
    return views.market_detail(_m(spark, data_dir).countries, PARAMS)


def market_trend_leaders(spark, data_dir):
    m = _m(spark, data_dir)
    return views.market_trend_leaders(m.countries, m.country_monthly)


def largest_returns(spark, data_dir):
    m = _m(spark, data_dir)
    return views.largest_returns(m.returns_country, m.returns_product, m.products)


def ordered_opportunities(spark, data_dir):
    return views.ordered_opportunities(_m(spark, data_dir).opportunities, PARAMS)


def ordered_recommendations(spark, data_dir):
    return views.ordered_recommendations(_m(spark, data_dir).recommendations)


def segment_profile_view(spark, data_dir):
    return views.segment_profile_view(_m(spark, data_dir).profiles)


def dashboard_filter_options(spark, data_dir):
    m = _m(spark, data_dir)
    return views.dashboard_filter_options(m.countries, m.products, m.labels)


def report_tables(spark, data_dir):
    m = _m(spark, data_dir)
    return views.report_tables(m.k_sweep, m.profiles, m.products, m.countries, m.kpi_core, m.kpi_rates)


# ---- publishing, lineage, validation -------------------------------------
def full_batch_run(spark, data_dir):
    return publish.run(spark, data_dir, scratch_path(spark, "published"))


def output_contract_check(spark, data_dir):
    return publish.contract_check(spark, publish.published_tables(Unfitted(spark, data_dir, PARAMS)))


def validation_report(spark, data_dir):
    m = _m(spark, data_dir)
    lineage = file_lineage(spark, [table_path(data_dir, "invoice_lines"), table_path(data_dir, "line_batches")])
    return publish.validation_report(m, m.checks, lineage)


def source_file_lineage(spark, data_dir):
    return file_lineage(spark, [table_path(data_dir, "invoice_lines"), table_path(data_dir, "line_batches")])


# ---- arrival-order processing ---------------------------------------------
STATE_PARTITIONS = "spark.ledgerlens.statePartitions"


def _state_partitions(spark: SparkSession) -> int:
    """State partitions of the streams, from the session's settings; unset, one
    per core.  Spark fixes the number when a stream first starts."""
    return int(spark.conf.get(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism)))


def _deliver_and_run(spark, data_dir, purpose, run_after_landing):
    """Land each batch (in order of its number) in a fresh landing folder under the
    shared checkpoint location and run the job after each delivery."""
    base = scratch_path(spark, purpose)
    lines = src.require_fields(src.lines_at(spark, data_dir))
    for b in landing.sheet_ids(lines):
        landing.land_batch(lines, f"{base}/landing", b)
        run_after_landing(f"{base}/landing", f"{base}/state")
    return base


def stream_dedup_lines(spark, data_dir):
    holder = {}

    def step(landing_dir, state_dir):
        holder["out"] = f"{state_dir}/distinct_lines"
        incremental.run_first_arrivals(spark, landing_dir, state_dir, holder["out"])

    _deliver_and_run(spark, data_dir, "stream-dedup", step)
    return incremental.first_arrivals(spark, holder["out"]).select(*src.LINE_SCHEMA.fieldNames())


def _stream_series(spark, data_dir, grain, purpose):
    holder = {}

    def step(landing_dir, state_dir):
        holder["state"] = state_dir
        streams.run_partials(spark, landing_dir, state_dir, grain)

    _deliver_and_run(spark, data_dir, purpose, step)
    return streams.merged_series(spark, holder["state"], grain)


def stream_daily_sales(spark, data_dir):
    return _stream_series(spark, data_dir, "day", "stream-daily")


def stream_hourly_windows(spark, data_dir):
    return _stream_series(spark, data_dir, "hour", "stream-hourly")


def _fold(spark, data_dir, grain, purpose, first_run_batches=None):
    state = scratch_path(spark, purpose)
    lines = src.require_fields(src.lines_at(spark, data_dir))
    order = landing.sheet_ids(lines)
    if first_run_batches is not None:
        # A run that stops early; the next run resumes after its last batch.
        incremental.run(spark, lines, order, state, grain, max_batches=first_run_batches)
    incremental.run(spark, lines, order, state, grain)
    return incremental.published(spark, state, grain)


def incremental_batch_merge(spark, data_dir):
    return _fold(spark, data_dir, "day", "incremental-daily")


def restart_after_stop(spark, data_dir):
    return _fold(spark, data_dir, "month", "restart-monthly", first_run_batches=1)


def refresh_marts_by_batch(spark, data_dir):
    state = scratch_path(spark, "refresh")
    lines = src.require_fields(src.lines_at(spark, data_dir))
    refresh.run(spark, lines, landing.sheet_ids(lines), state)
    return refresh.change_log(spark, state)


def withdraw_batch(spark, data_dir, batch_id=None):
    """Takes a batch (unless given, the first) out of tables that hold all batches."""
    state = scratch_path(spark, "withdraw")
    lines = src.require_fields(src.lines_at(spark, data_dir))
    batches = landing.sheet_ids(lines)
    refresh.run(spark, lines, batches, state)
    if batches:
        refresh.withdraw_batch(spark, lines, batches[0] if batch_id is None else batch_id, state)
    return refresh.withdrawal_log(spark, state).drop("sheet_id")


# ---- approximate and iterative ----------------------------------------------
def approx_daily_orders(spark, data_dir):
    return approx.approx_daily_orders(_one_pass(spark, data_dir).kept)


def approx_product_customers(spark, data_dir):
    return approx.approx_product_customers(_one_pass(spark, data_dir).kept)


def order_value_quantiles(spark, data_dir):
    return approx.order_value_quantiles(_one_pass(spark, data_dir).orders)


def approx_customer_value_quantiles(spark, data_dir):
    return approx.approx_customer_quantiles(_m(spark, data_dir).rfm)


def customer_recluster_iterations(spark, data_dir):
    m = _m(spark, data_dir)
    return recluster_iterations(m.raw, landing.sheet_ids(m.raw), m.labels, PARAMS)


# How long after its end an hour may still get lines before they count as late.
LATENESS = "1 DAY"


def settled_hour_windows(spark, data_dir):
    holder = {}

    def step(landing_dir, state_dir):
        holder["state"] = state_dir
        streams.run_partials(spark, landing_dir, state_dir, "hour")

    _deliver_and_run(spark, data_dir, "stream-settled", step)
    return streams.settled_windows(spark, holder["state"], LATENESS)


def closed_hour_windows(spark, data_dir):
    """Hours as released once over, and the lines that came too late for them."""
    holder = {}

    def step(landing_dir, state_dir):
        holder["state"] = state_dir
        streams.run_partials(spark, landing_dir, state_dir, "hour")
        live.run_closed_hours(spark, landing_dir, state_dir, LATENESS, _state_partitions(spark))

    _deliver_and_run(spark, data_dir, "stream-closed", step)
    return live.closed_hours(spark, holder["state"], streams.merged_series(spark, holder["state"], "hour"))


def stream_daily_orders(spark, data_dir):
    """Orders by day, kept current by corrections from keyed state."""
    holder = {}

    def step(landing_dir, state_dir):
        holder["state"] = state_dir
        live.run_order_days(spark, landing_dir, state_dir, _state_partitions(spark))

    _deliver_and_run(spark, data_dir, "stream-orders", step)
    return live.orders_by_day(spark, holder["state"])


def sales_alerts(spark, data_dir):
    return streams.sales_alerts(stream_daily_sales(spark, data_dir))


# ---- buying behaviour, forecasts and follow-up ------------------------------
def cohort_retention(spark, data_dir):
    return behaviour.cohort_retention(_one_pass(spark, data_dir).kept)


def customer_purchase_profile(spark, data_dir):
    m = _m(spark, data_dir)
    return behaviour.customer_purchase_profile(m.kept, m.rfm_by_id)


def complementary_products(spark, data_dir):
    return behaviour.complementary_products(_m(spark, data_dir).kept)


def returns_to_sales(spark, data_dir):
    return behaviour.returns_to_sales(_m(spark, data_dir).kept)


def demand_forecast(spark, data_dir):
    return forecast.demand_forecast(_one_pass(spark, data_dir).kept, "2024-09")


def segment_risk_profile(spark, data_dir):
    return customers.segment_risk_profile(_m(spark, data_dir).risk, PARAMS.band_moderate)


def opportunity_actions(spark, data_dir):
    return rules.opportunity_actions(_m(spark, data_dir).opportunities)


def risk_backtest(spark, data_dir):
    """Rates customers as of September 2024 and follows them for three months."""
    lines, cut_off = src.lines_at(spark, data_dir), F.to_date(F.lit("2024-09-01"))
    params = replace(PARAMS, recent_months=("2024-03", "2024-08"), prior_months=("2023-09", "2024-02"))
    past = Marts(spark, data_dir, params, raw=lines.filter(F.to_date("invoice_date") < cut_off))
    after = F.to_date("invoice_date").between(cut_off, F.to_date(F.lit("2024-11-30")))
    later = Marts(spark, data_dir, PARAMS, raw=lines.filter(after), one_pass=True).kept
    return customers.risk_backtest(past.risk_without_segments, past.rfm_by_id, line_ops.sale_lines(later))


def dashboard_for_selection(spark, data_dir):
    """The dashboard for two markets and the busiest product over eight months."""
    m = _m(spark, data_dir)
    busiest = m.product_sales.orderBy(F.desc("sales_lines"), "stock_code").first()
    chosen = Selection("2024-01-15", "2024-09-15", ("Germany", "France"), busiest and busiest["stock_code"])
    return selected_figures(m, chosen)


def reorder_reminders(spark, data_dir):
    m = _m(spark, data_dir)
    return behaviour.reorder_reminders(m.kept, m.rfm_by_id, customers.reference_date(m.kept))


def product_offers(spark, data_dir):
    m = _m(spark, data_dir)
    return behaviour.product_offers(m.kept, m.rfm_by_id, behaviour.complementary_products(m.kept))


def purchase_prediction(spark, data_dir):
    """Predicts purchases of September to November 2024."""
    m = _m(spark, data_dir)
    return prediction.purchase_prediction(m.kept, m.rfm_by_id, dt.date(2024, 9, 1))


def segment_movements(spark, data_dir):
    """Customers by segment before June 2024 and now."""
    m = _m(spark, data_dir)
    past = Marts(spark, data_dir, PARAMS, raw=m.raw.filter(F.to_date("invoice_date") < F.to_date(F.lit("2024-06-01"))))
    past_rfm = past.rfm_by_id.drop("customer_key").join(m.rfm_by_id.select("customer_id", "customer_key"), "customer_id")
    return clustering.segment_movements(m.rfm, m.segments_full, past_rfm)


def growth_drivers(spark, data_dir):
    return growth.growth_drivers(_m(spark, data_dir).kept, PARAMS)


def sales_cube(spark, data_dir):
    needed = (*sales.CUBE_DIMENSIONS, "invoice", "customer_id", "line_value", "quantity", "is_sale")
    return sales.sales_cube(Marts(spark, data_dir, PARAMS, columns=needed).kept)


def double_counted_sales(spark, data_dir):
    return sales.double_counted_sales(_one_pass(spark, data_dir).raw)
