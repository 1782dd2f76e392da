"""Reference SQL (DuckDB) for customer profiles, percentiles and risk."""

from ledgerlens.operators.lines_sql import with_lines

# RFM per customer (ends with ``rfm``); needs the orders CTE.
RFM_CTES = """
, cb AS (SELECT customer_id, sum(line_value) AS monetary_value, min(invoice_date) AS first_purchase,
                max(invoice_date) AS last_purchase
         FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
cf AS (SELECT customer_id, count(*) AS f FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
cr AS (SELECT customer_id, sum(line_value) AS return_value, count(*) AS return_lines, sum(quantity) AS return_units
       FROM returns WHERE customer_id IS NOT NULL GROUP BY customer_id),
rd AS (SELECT CAST(max(invoice_date) AS DATE) + 1 AS ref FROM sales),
rfm AS (
  SELECT cb.customer_id, printf('C%05d', row_number() OVER (ORDER BY cb.customer_id)) AS customer_key,
         date_diff('day', CAST(last_purchase AS DATE), (SELECT ref FROM rd)) AS recency,
         coalesce(cf.f, 0) AS frequency_orders, monetary_value, first_purchase, last_purchase,
         coalesce(cr.return_value, 0) AS return_value, coalesce(cr.return_lines, 0) AS return_lines
  FROM cb LEFT JOIN cf USING (customer_id) LEFT JOIN cr USING (customer_id)
),
sw AS (
  SELECT rfm.customer_id, customer_key,
         coalesce(sum(o.order_value) FILTER (WHERE o.month BETWEEN '2024-06' AND '2024-11'), 0) AS recent_spend,
         coalesce(sum(o.order_value) FILTER (WHERE o.month BETWEEN '2023-12' AND '2024-05'), 0) AS prior_spend
  FROM rfm LEFT JOIN orders o ON o.customer_id = rfm.customer_id GROUP BY rfm.customer_id, customer_key
),
swd AS (
  SELECT *, CASE WHEN prior_spend > 0 THEN greatest(0, least(1, 1 - recent_spend / prior_spend))
                 WHEN recent_spend = 0 THEN 1.0 ELSE 0.0 END AS activity_decline FROM sw
),
pc AS (
  SELECT customer_key,
         (rank() OVER (ORDER BY monetary_value) - 1 + (count(*) OVER (PARTITION BY monetary_value) + 1) / 2.0)
           / count(*) OVER () AS monetary_pct,
         (rank() OVER (ORDER BY recency) - 1 + (count(*) OVER (PARTITION BY recency) + 1) / 2.0)
           / count(*) OVER () AS recency_pct
  FROM rfm
),
rk AS (
  SELECT rfm.*, swd.activity_decline, pc.monetary_pct, pc.recency_pct,
         CASE WHEN monetary_value <> 0 THEN coalesce(greatest(0, least(1, -return_value / monetary_value)), 0) ELSE 0 END AS return_ratio
  FROM rfm JOIN swd USING (customer_key) JOIN pc USING (customer_key)
),
risk AS (
  SELECT customer_key, recency, frequency_orders, activity_decline, monetary_value AS customer_value, monetary_pct,
         100 * (0.5 * recency_pct + 0.3 * activity_decline + 0.2 * return_ratio) AS risk_score
  FROM rk
),
risk2 AS (
  SELECT *, CASE WHEN risk_score <= 50 THEN 'Low' WHEN risk_score <= 75 THEN 'Moderate' ELSE 'High' END AS risk_level,
         risk_score * (0.5 + 0.5 * monetary_pct) AS risk_priority,
         monetary_pct >= 0.75 AND risk_score >= 60 AS is_high_value_at_risk
  FROM risk
),
risk3 AS (
  SELECT *, CASE WHEN is_high_value_at_risk THEN 'Personalized retention outreach; verify recent service or product issues.'
                 WHEN risk_level = 'High' THEN 'Low-cost reactivation message; monitor response before offering incentives.'
                 WHEN activity_decline >= 0.5 THEN 'Review recent purchase mix and test a relevant reminder.'
                 ELSE 'Maintain regular service and monitor purchase cadence.' END AS recommended_action
  FROM risk2
)
"""


def _q(body: str) -> str:
    return with_lines(RFM_CTES + body, orders=True)


CUSTOMER_RETURNS_SQL = with_lines("""
SELECT customer_id, sum(line_value) AS return_value, count(*) AS return_lines, sum(quantity) AS return_units
FROM returns WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

CUSTOMER_RFM_SQL = _q("""
SELECT customer_key, recency, frequency_orders, monetary_value, first_purchase, last_purchase, return_value, return_lines
FROM rfm""")

CUSTOMER_SPEND_WINDOWS_SQL = _q("SELECT customer_key, recent_spend, prior_spend, activity_decline FROM swd")

CUSTOMER_PERCENTILES_SQL = _q("SELECT customer_key, monetary_pct, recency_pct FROM pc")

RFM_SCALED_FEATURES_SQL = _q("""
, lg AS (SELECT customer_key, ln(1 + greatest(recency, 0)) AS r, ln(1 + greatest(frequency_orders, 0)) AS f,
                ln(1 + greatest(monetary_value, 0)) AS m FROM rfm)
SELECT customer_key,
       coalesce((r - avg(r) OVER ()) / nullif(stddev_pop(r) OVER (), 0), 0) AS f_recency,
       coalesce((f - avg(f) OVER ()) / nullif(stddev_pop(f) OVER (), 0), 0) AS f_frequency,
       coalesce((m - avg(m) OVER ()) / nullif(stddev_pop(m) OVER (), 0), 0) AS f_monetary
FROM lg""")

TOP_CUSTOMERS_SHARE_SQL = _q("""
, t AS (SELECT customer_key, monetary_value, row_number() OVER (ORDER BY monetary_value DESC, customer_key) AS rank,
               monetary_value / sum(monetary_value) OVER () AS share FROM rfm)
SELECT rank, customer_key, monetary_value, share,
       sum(share) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM t WHERE rank <= 10""")

RISK_LEVEL_COUNTS_SQL = _q("""
, lv AS (SELECT * FROM (VALUES ('High'), ('Moderate'), ('Low')) v(risk_level))
SELECT lv.risk_level, count(r.customer_key) AS customers, coalesce(sum(r.customer_value), 0) AS value
FROM lv LEFT JOIN risk3 r USING (risk_level) GROUP BY lv.risk_level""")

PRIORITY_CUSTOMERS_SQL = _q("""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY risk_priority DESC, customer_value DESC, customer_key) AS rank,
         customer_key, risk_priority, customer_value, risk_score, recommended_action
  FROM risk3 WHERE is_high_value_at_risk) WHERE rank <= 100""")

# The rating knows only lines before the cut-off, and its spend windows end there.
_RATED = (_q("SELECT customer_id, risk_level, risk2.customer_value FROM risk2 JOIN rfm USING (customer_key)")
          .replace("FROM invoice_lines", "FROM invoice_lines WHERE invoice_date < TIMESTAMP '2024-09-01'")
          .replace("'2024-06' AND '2024-11'", "'2024-03' AND '2024-08'").replace("'2023-12' AND '2024-05'", "'2023-09' AND '2024-02'"))
_LATER = with_lines("""
SELECT customer_id, sum(line_value) AS later_value FROM sales
WHERE day BETWEEN DATE '2024-09-01' AND DATE '2024-11-30' GROUP BY customer_id""")
RISK_BACKTEST_SQL = f"""
WITH rated AS ({_RATED}), later AS ({_LATER})
SELECT lv.risk_level, count(r.customer_id) AS customers, count(later_value) AS buyers,
       count(later_value) / nullif(count(r.customer_id), 0) AS buyer_share,
       coalesce(sum(r.customer_value), 0) AS earlier_value, coalesce(sum(later_value), 0) AS later_value
FROM (VALUES ('High'), ('Moderate'), ('Low')) lv(risk_level)
LEFT JOIN rated r USING (risk_level) LEFT JOIN later USING (customer_id) GROUP BY lv.risk_level
"""
