"""Reference SQL (DuckDB) for the KPI tables."""

from ledgerlens.operators.customers_sql import RFM_CTES
from ledgerlens.operators.lines_sql import with_lines

_CORE = """
, core AS (
  SELECT coalesce(sum(line_value) FILTER (WHERE is_sale), 0) AS gross,
         coalesce(sum(line_value) FILTER (WHERE is_return), 0) AS returns,
         coalesce(sum(line_value) FILTER (WHERE is_service_sale), 0) AS service_revenue,
         coalesce(sum(line_value) FILTER (WHERE is_service_return), 0) AS service_reversals,
         count(DISTINCT invoice) FILTER (WHERE is_sale) AS orders,
         count(DISTINCT customer_id) FILTER (WHERE is_sale) AS customers,
         coalesce(sum(quantity) FILTER (WHERE is_sale), 0) AS units,
         coalesce(sum(line_value) FILTER (WHERE is_sale AND customer_id IS NOT NULL), 0) AS identified
  FROM kept),
core2 AS (
  SELECT gross, returns, gross + returns AS net, service_revenue, service_reversals,
         gross + service_revenue AS gross_incl_service, gross + returns + service_revenue + service_reversals AS net_incl_all,
         orders, customers, units,
         CASE WHEN orders = 0 THEN NULL ELSE gross / orders END AS aov,
         CASE WHEN customers = 0 THEN NULL ELSE identified / customers END AS revenue_per_customer
  FROM core),
ps AS (SELECT stock_code, sum(line_value) AS r FROM sales GROUP BY stock_code),
rates AS (
  SELECT (SELECT CAST(count(*) FILTER (WHERE is_return) AS DOUBLE) / greatest(count(*) FILTER (WHERE is_sale), 1) FROM kept) AS return_line_rate,
         (SELECT avg(CASE WHEN frequency_orders > 1 THEN 1.0 ELSE 0.0 END) FROM rfm) AS repeat_customer_rate,
         (SELECT CASE WHEN b <> 0 THEN c / b - 1 END FROM
            (SELECT coalesce(sum(line_value) FILTER (WHERE month BETWEEN '2023-01' AND '2023-11'), 0) AS b,
                    coalesce(sum(line_value) FILTER (WHERE month BETWEEN '2024-01' AND '2024-11'), 0) AS c FROM sales)) AS comparable_growth,
         (SELECT CASE WHEN sum(monetary_value) <> 0 THEN
                 (SELECT sum(monetary_value) FROM (SELECT monetary_value FROM rfm ORDER BY monetary_value DESC LIMIT 10)) / sum(monetary_value) END
          FROM rfm) AS top10_customer_share,
         (SELECT CASE WHEN sum(r) <> 0 THEN (SELECT sum(r) FROM (SELECT r FROM ps ORDER BY r DESC LIMIT 10)) / sum(r) END
          FROM ps) AS top10_product_share)
"""


def _q(body: str) -> str:
    return with_lines(RFM_CTES + _CORE + body, orders=True)


KPI_SALES_CORE_SQL = _q("SELECT * FROM core2")
KPI_RATES_SQL = _q("SELECT * FROM rates")
HEADLINE_CARDS_SQL = _q("""
SELECT gross, net, orders, customers, aov, comparable_growth, units, repeat_customer_rate, return_line_rate
FROM core2, rates""")

TOP_PRODUCTS_SHARE_SQL = with_lines("""
, ps AS (SELECT stock_code, sum(line_value) AS r FROM sales GROUP BY stock_code)
SELECT (SELECT coalesce(sum(r), 0) FROM (SELECT r FROM ps ORDER BY r DESC LIMIT 10)) AS top10_revenue,
       coalesce(sum(r), 0) AS total_revenue,
       CASE WHEN coalesce(sum(r), 0) <> 0 THEN (SELECT sum(r) FROM (SELECT r FROM ps ORDER BY r DESC LIMIT 10)) / sum(r) END AS share
FROM ps""")

KPI_COVERAGE_SQL = with_lines("""
, c AS (SELECT count(*) FILTER (WHERE is_sale AND customer_id IS NOT NULL) AS identified_lines,
               coalesce(sum(line_value) FILTER (WHERE is_sale AND customer_id IS NOT NULL), 0) AS identified_revenue,
               count(*) FILTER (WHERE is_sale AND customer_id IS NULL) AS unidentified_lines,
               coalesce(sum(line_value) FILTER (WHERE is_sale AND customer_id IS NULL), 0) AS unidentified_revenue,
               coalesce(sum(copies) FILTER (WHERE customer_id IS NOT NULL), 0) AS raw_rows_with_customer,
               coalesce(sum(copies) FILTER (WHERE customer_id IS NULL), 0) AS raw_rows_without_customer
        FROM kept)
SELECT identified_lines, identified_revenue, unidentified_lines, unidentified_revenue,
       identified_revenue / nullif(identified_revenue + unidentified_revenue, 0) AS identified_revenue_share,
       raw_rows_with_customer, raw_rows_without_customer,
       CAST(raw_rows_with_customer AS DOUBLE) / nullif(raw_rows_with_customer + raw_rows_without_customer, 0) AS raw_customer_coverage
FROM c""")

CANCELLATION_SUMMARY_SQL = with_lines("""
SELECT count(*) FILTER (WHERE is_return) AS return_lines,
       coalesce(sum(quantity) FILTER (WHERE is_return), 0) AS return_units,
       coalesce(sum(line_value) FILTER (WHERE is_return), 0) AS return_value,
       count(*) FILTER (WHERE is_service_return) AS service_cancellation_lines,
       coalesce(sum(line_value) FILTER (WHERE is_service_return), 0) AS service_cancellation_value,
       coalesce(sum(copies) FILTER (WHERE c), 0) AS c_rows,
       coalesce(sum(copies) FILTER (WHERE c AND quantity < 0), 0) AS c_negative_qty,
       coalesce(sum(copies) FILTER (WHERE NOT c AND quantity < 0), 0) AS uncoded_negative_rows,
       coalesce(sum(copies) FILTER (WHERE unit_price = 0), 0)
         - coalesce(sum(copies) FILTER (WHERE quantity < 0 AND unit_price = 0), 0) AS zero_price_rows_excl_negative,
       coalesce(sum(copies * quantity) FILTER (WHERE NOT c AND quantity > 0 AND unit_price = 0), 0) AS zero_price_positive_units,
       coalesce(sum(copies * line_value) FILTER (WHERE unit_price < 0), 0) AS negative_price_value,
       coalesce(sum(copies * line_value) FILTER (WHERE c AND quantity >= 0), 0) AS c_nonnegative_value,
       coalesce(sum(copies * line_value) FILTER (WHERE product_classification = 'Adjustment'), 0) AS adjustment_value,
       coalesce(sum(copies * line_value) FILTER (WHERE product_classification = 'Gift Voucher'), 0) AS voucher_value
FROM kept""")
