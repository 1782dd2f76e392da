"""Each job equals its reference SQL evaluated by DuckDB on the same tables."""

import pytest

from ledgerlens.operators import behaviour_sql, customers_sql, forecast_sql, kpis_sql, lines_sql, quality_sql, sales_sql, views_sql
from ledgerlens.plans import jobs
from tests.compare import assert_same_rows

CASES = {
    "classify_lines": lines_sql.CLASSIFY_LINES_SQL,
    "record_type_counts": quality_sql.RECORD_TYPE_COUNTS_SQL,
    "record_types_by_sheet": quality_sql.RECORD_TYPES_BY_SHEET_SQL,
    "dup_metrics_by_sheet": quality_sql.DUP_METRICS_BY_SHEET_SQL,
    "dup_multiplicity_histogram": quality_sql.DUP_MULTIPLICITY_HISTOGRAM_SQL,
    "dup_impact": quality_sql.DUP_IMPACT_SQL,
    "missing_by_column": quality_sql.MISSING_BY_COLUMN_SQL,
    "signal_counts": quality_sql.SIGNAL_COUNTS_SQL,
    "sheet_diagnostics": quality_sql.SHEET_DIAGNOSTICS_SQL,
    "order_facts": sales_sql.ORDER_FACTS_SQL,
    "daily_sales": sales_sql.DAILY_SALES_SQL,
    "monthly_sales": sales_sql.MONTHLY_SALES_SQL,
    "invoice_product_month": sales_sql.INVOICE_PRODUCT_MONTH_SQL,
    "product_descriptions": sales_sql.PRODUCT_DESCRIPTIONS_SQL,
    "product_sales": sales_sql.PRODUCT_SALES_SQL,
    "product_monthly": sales_sql.PRODUCT_MONTHLY_SQL,
    "country_sales": sales_sql.COUNTRY_SALES_SQL,
    "country_monthly": sales_sql.COUNTRY_MONTHLY_SQL,
    "returns_by_product": sales_sql.RETURNS_BY_PRODUCT_SQL,
    "returns_by_country": sales_sql.RETURNS_BY_COUNTRY_SQL,
    "product_growth": sales_sql.PRODUCT_GROWTH_SQL,
    "country_growth": sales_sql.COUNTRY_GROWTH_SQL,
    "comparable_growth": sales_sql.COMPARABLE_GROWTH_SQL,
    "month_spanning_invoices": sales_sql.MONTH_SPANNING_INVOICES_SQL,
    "conflicting_invoices": sales_sql.CONFLICTING_INVOICES_SQL,
    "product_pareto": sales_sql.PRODUCT_PARETO_SQL,
    "product_metrics": sales_sql.PRODUCT_METRICS_SQL,
    "country_metrics": sales_sql.COUNTRY_METRICS_SQL,
    "customer_returns": customers_sql.CUSTOMER_RETURNS_SQL,
    "customer_rfm": customers_sql.CUSTOMER_RFM_SQL,
    "customer_spend_windows": customers_sql.CUSTOMER_SPEND_WINDOWS_SQL,
    "customer_percentiles": customers_sql.CUSTOMER_PERCENTILES_SQL,
    "rfm_scaled_features": customers_sql.RFM_SCALED_FEATURES_SQL,
    "top_customers_share": customers_sql.TOP_CUSTOMERS_SHARE_SQL,
    "risk_level_counts": customers_sql.RISK_LEVEL_COUNTS_SQL,
    "priority_customers": customers_sql.PRIORITY_CUSTOMERS_SQL,
    "kpi_sales_core": kpis_sql.KPI_SALES_CORE_SQL,
    "kpi_rates": kpis_sql.KPI_RATES_SQL,
    "headline_cards": kpis_sql.HEADLINE_CARDS_SQL,
    "top_products_share": kpis_sql.TOP_PRODUCTS_SHARE_SQL,
    "kpi_coverage": kpis_sql.KPI_COVERAGE_SQL,
    "cancellation_summary": kpis_sql.CANCELLATION_SUMMARY_SQL,
    "leading_products": views_sql.LEADING_PRODUCTS_SQL,
    "leading_markets": views_sql.LEADING_MARKETS_SQL,
    "product_ranking": views_sql.PRODUCT_RANKING_SQL,
    "growth_products": views_sql.GROWTH_PRODUCTS_SQL,
    "unusual_volume_products": views_sql.UNUSUAL_VOLUME_PRODUCTS_SQL,
    "market_summary": views_sql.MARKET_SUMMARY_SQL,
    "growth_markets": views_sql.GROWTH_MARKETS_SQL,
    "market_detail": views_sql.MARKET_DETAIL_SQL,
    "market_trend_leaders": views_sql.MARKET_TREND_LEADERS_SQL,
    "largest_returns": views_sql.LARGEST_RETURNS_SQL,
    "product_monthly_trend": views_sql.PRODUCT_MONTHLY_TREND_SQL,
    "monthly_trend_in_range": views_sql.MONTHLY_TREND_IN_RANGE_SQL,
    "dashboard_for_selection": views_sql.DASHBOARD_FOR_SELECTION_SQL,
    "cohort_retention": behaviour_sql.COHORT_RETENTION_SQL,
    "customer_purchase_profile": behaviour_sql.CUSTOMER_PURCHASE_PROFILE_SQL,
    "complementary_products": behaviour_sql.COMPLEMENTARY_PRODUCTS_SQL,
    "returns_to_sales": behaviour_sql.RETURNS_TO_SALES_SQL,
    "demand_forecast": forecast_sql.DEMAND_FORECAST_SQL,
    "risk_backtest": customers_sql.RISK_BACKTEST_SQL,
    "sales_alerts": sales_sql.SALES_ALERTS_SQL,
    "reorder_reminders": behaviour_sql.REORDER_REMINDERS_SQL,
    "product_offers": behaviour_sql.PRODUCT_OFFERS_SQL,
    "growth_drivers": sales_sql.GROWTH_DRIVERS_SQL,
    "sales_cube": sales_sql.SALES_CUBE_SQL,
    "double_counted_sales": sales_sql.DOUBLE_COUNTED_SALES_SQL,
    "ingest_line_batches": views_sql.INGEST_LINE_BATCHES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, name, scale):
    data_dir = f"{root}/{scale}"
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, CASES[name])
