"""Reference SQL (DuckDB) for the dashboard views over the marts."""

from ledgerlens.operators.lines_sql import with_lines
from ledgerlens.operators.sales_sql import COUNTRY_METRICS_CTES, PRODUCT_METRICS_CTES


def _q(body: str) -> str:
    return with_lines(PRODUCT_METRICS_CTES + COUNTRY_METRICS_CTES + body, orders=True)


def _top(inner: str, n: int) -> str:
    return f"SELECT * FROM ({inner}) WHERE rank <= {n}"


LEADING_PRODUCTS_SQL = _q(_top("""SELECT row_number() OVER (ORDER BY sales_revenue DESC, stock_code) AS rank,
  stock_code, product_description, sales_revenue, sales_units, sales_orders FROM pm""", 8))

LEADING_MARKETS_SQL = _q(_top("""SELECT row_number() OVER (ORDER BY sales_revenue DESC, country NULLS LAST) AS rank,
  country, sales_revenue, revenue_share, sales_orders_global FROM cm""", 8))

PRODUCT_RANKING_SQL = _q(_top("""SELECT row_number() OVER (ORDER BY sales_revenue DESC, stock_code) AS rank,
  stock_code, product_description, sales_revenue, sales_units FROM pm WHERE product_classification = 'Merchandise'""", 10))

GROWTH_PRODUCTS_SQL = _q(_top("""SELECT row_number() OVER (ORDER BY sales_revenue DESC, stock_code) AS rank,
  stock_code, sales_revenue, revenue_growth, orders_base, orders_current FROM pm
  WHERE revenue_growth >= 0.2 AND orders_base >= 20 AND orders_current >= 20""", 10))

UNUSUAL_VOLUME_PRODUCTS_SQL = _q(_top("""SELECT row_number() OVER (ORDER BY sales_units DESC, stock_code) AS rank,
  stock_code, sales_units, sales_orders, sales_revenue FROM pm WHERE unusual_volume_flag""", 20))

MARKET_SUMMARY_SQL = _q("""SELECT count(*) AS markets, coalesce(sum(sales_revenue), 0) AS total_revenue,
  coalesce(sum(sales_revenue) FILTER (WHERE country = 'United Kingdom') / nullif(sum(sales_revenue), 0), 0) AS uk_share FROM cm""")

GROWTH_MARKETS_SQL = _q(_top("""SELECT row_number() OVER (ORDER BY revenue_growth DESC, country) AS rank,
  country, revenue_growth, sales_revenue, orders_base, orders_current FROM cm
  WHERE orders_base >= 100 AND orders_current >= 100 AND revenue_growth >= 0.1""", 5))

MARKET_DETAIL_SQL = _q("""SELECT country, sales_revenue, revenue_share, sales_orders_global, sales_customers, aov,
  revenue_growth, orders_base, orders_current,
  CASE WHEN orders_base >= 100 AND orders_current >= 100 THEN 'Meets minimum in both periods'
       ELSE 'Below growth comparison threshold' END AS sample_status FROM cm""")

MARKET_TREND_LEADERS_SQL = _q("""
, lead AS (SELECT country FROM cm ORDER BY sales_revenue DESC, country NULLS LAST LIMIT 5)
SELECT country, month, sum(line_value) AS sales_revenue FROM sales
WHERE EXISTS (SELECT 1 FROM lead WHERE lead.country IS NOT DISTINCT FROM sales.country) GROUP BY country, month""")

LARGEST_RETURNS_SQL = _q("""
, rc AS (SELECT country, sum(line_value) AS r FROM returns GROUP BY country),
rp AS (SELECT stock_code, sum(line_value) AS r FROM returns GROUP BY stock_code)
SELECT 'country' AS kind, rank, name, returns_revenue, NULL AS product_description FROM
  (SELECT row_number() OVER (ORDER BY r, country NULLS LAST) AS rank, country AS name, r AS returns_revenue FROM rc)
  WHERE rank <= 8
UNION ALL
SELECT 'product', rank, name, x.returns_revenue, pm.product_description FROM
  (SELECT row_number() OVER (ORDER BY r, stock_code) AS rank, stock_code AS name, r AS returns_revenue FROM rp) x
  LEFT JOIN pm ON pm.stock_code = x.name WHERE rank <= 10""")

PRODUCT_MONTHLY_TREND_SQL = with_lines("""
, top AS (SELECT stock_code FROM sales GROUP BY stock_code ORDER BY count(*) DESC, stock_code LIMIT 1)
SELECT month, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units FROM sales
WHERE stock_code = (SELECT stock_code FROM top) AND month BETWEEN '2023-01' AND '2024-11' GROUP BY month""")

MONTHLY_TREND_IN_RANGE_SQL = with_lines("""
, l AS (SELECT day, sum(line_value) AS r, sum(quantity) AS u, count(*) AS n FROM sales GROUP BY day),
o AS (SELECT day, count(*) AS k FROM orders GROUP BY day),
d AS (SELECT l.*, o.k FROM l LEFT JOIN o USING (day) WHERE l.day BETWEEN DATE '2023-03-01' AND DATE '2024-08-31')
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, sum(r) AS sales_revenue, sum(u) AS sales_units, sum(n) AS sales_lines,
       sum(coalesce(k, 0)) AS sales_orders FROM d GROUP BY 1""", orders=True)

INGEST_LINE_BATCHES_SQL = """
SELECT l.sheet_id, b.sheet_name, b.received_at, l.invoice, l.stock_code, l.description, l.quantity, l.invoice_date,
       l.unit_price, CAST(CAST(l.customer_id AS BIGINT) AS VARCHAR) AS customer_id, l.country
FROM invoice_lines l JOIN line_batches b USING (sheet_id)
"""

DASHBOARD_FOR_SELECTION_SQL = with_lines("""
, top AS (SELECT stock_code FROM sales GROUP BY stock_code ORDER BY count(*) DESC, stock_code LIMIT 1),
chosen AS (SELECT DISTINCT month FROM sales WHERE day BETWEEN DATE '2024-01-15' AND DATE '2024-09-15'),
figures AS (
  SELECT 'monthly_revenue' AS view, NULL AS item, month, sum(line_value) AS value
  FROM sales WHERE day BETWEEN DATE '2024-01-15' AND DATE '2024-09-15' GROUP BY month
  UNION ALL
  SELECT 'monthly_orders', NULL, month, (SELECT count(*) FROM orders o WHERE o.month = chosen.month
                                         AND o.day BETWEEN DATE '2024-01-15' AND DATE '2024-09-15') FROM chosen
  UNION ALL
  SELECT 'product_revenue', stock_code, NULL, sum(line_value) FROM sales JOIN top USING (stock_code) GROUP BY stock_code
  UNION ALL
  SELECT 'product_trend', stock_code, month, sum(line_value) FROM sales JOIN top USING (stock_code)
  WHERE month BETWEEN '2024-01' AND '2024-09' GROUP BY stock_code, month
  UNION ALL
  SELECT 'market_revenue', country, NULL, sum(line_value) FROM sales WHERE country IN ('Germany', 'France') GROUP BY country
  UNION ALL
  SELECT 'market_returns', country, NULL, sum(line_value) FROM returns WHERE country IN ('Germany', 'France') GROUP BY country
  UNION ALL
  SELECT 'market_trend', country, month, sum(line_value) FROM sales
  WHERE country IN ('Germany', 'France') AND month BETWEEN '2024-01' AND '2024-09' GROUP BY country, month
)
SELECT * FROM figures""", orders=True)
