"""Reference SQL (DuckDB) for cohorts, purchase profiles, baskets and returns."""

from ledgerlens.operators.lines_sql import with_lines

COHORT_RETENTION_SQL = with_lines("""
, known AS (SELECT customer_id, month, line_value, min(month) OVER (PARTITION BY customer_id) AS cohort_month
            FROM sales WHERE customer_id IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM known GROUP BY cohort_month)
SELECT cohort_month,
       date_diff('month', CAST(cohort_month || '-01' AS DATE), CAST(month || '-01' AS DATE)) AS months_since,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_customers) AS retention, sum(line_value) AS revenue
FROM known JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
""")

CUSTOMER_PURCHASE_PROFILE_SQL = with_lines("""
, known AS (SELECT * FROM sales WHERE customer_id IS NOT NULL),
keys AS (SELECT customer_id, printf('C%05d', row_number() OVER (ORDER BY customer_id)) AS customer_key
         FROM (SELECT DISTINCT customer_id FROM known)),
ranked AS (SELECT customer_id, stock_code, count(*) AS n,
                  row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, sum(quantity) DESC, stock_code) AS place
           FROM known GROUP BY customer_id, stock_code),
base AS (SELECT customer_id, count(*) AS sale_lines, sum(quantity) AS sale_units, count(DISTINCT stock_code) AS products,
                count(DISTINCT day) AS purchase_days, date_diff('day', min(day), max(day)) AS span
         FROM known GROUP BY customer_id)
SELECT customer_key, sale_lines, sale_units, products, purchase_days,
       CASE WHEN purchase_days > 1 THEN span / (purchase_days - 1) END AS avg_days_between,
       stock_code AS main_stock_code, n / sale_lines AS main_product_share
FROM base JOIN keys USING (customer_id) JOIN ranked USING (customer_id) WHERE place = 1
""")

COMPLEMENTARY_PRODUCTS_SQL = with_lines("""
, baskets AS (SELECT DISTINCT invoice, stock_code FROM sales),
counts AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code),
pairs AS (SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code < b.stock_code
          GROUP BY a.stock_code, b.stock_code HAVING count(*) >= 20)
SELECT stock_code_a, stock_code_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together / a.n AS share_b_given_a, orders_together / b.n AS share_a_given_b,
       orders_together * (SELECT count(DISTINCT invoice) FROM sales)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN counts a ON a.stock_code = stock_code_a JOIN counts b ON b.stock_code = stock_code_b
""")

RETURNS_TO_SALES_SQL = with_lines("""
, numbered AS (SELECT row_number() OVER () AS n, * FROM returns),
matches AS (SELECT r.n, s.invoice, s.invoice_date,
                   row_number() OVER (PARTITION BY r.n ORDER BY s.invoice_date DESC, s.invoice) AS place
            FROM numbered r JOIN sales s ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code
                                        AND s.invoice_date <= r.invoice_date)
SELECT r.invoice AS return_invoice, r.stock_code, r.invoice_date AS return_date, r.quantity AS returned_units,
       r.line_value AS return_value, m.invoice AS sale_invoice, m.invoice_date AS sale_date,
       date_diff('day', CAST(m.invoice_date AS DATE), CAST(r.invoice_date AS DATE)) AS days_to_return
FROM numbered r LEFT JOIN matches m ON m.n = r.n AND m.place = 1
""")

_CUSTOMER_KEYS = """
, keys AS (SELECT customer_id, printf('C%05d', row_number() OVER (ORDER BY customer_id)) AS customer_key
           FROM (SELECT DISTINCT customer_id FROM sales WHERE customer_id IS NOT NULL))"""

REORDER_REMINDERS_SQL = with_lines(_CUSTOMER_KEYS + """,
days AS (SELECT customer_id, stock_code, day, sum(quantity) AS units,
                day - lag(day) OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS gap
         FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id, stock_code, day),
habits AS (SELECT customer_id, stock_code, count(*) AS purchase_days, median(gap)::DOUBLE AS usual_interval,
                  median(units)::DOUBLE AS usual_units, max(day) AS last_purchase,
                  (SELECT max(day) + 1 FROM sales) - max(day) AS days_since
           FROM days GROUP BY customer_id, stock_code HAVING count(*) >= 3)
SELECT customer_key, stock_code, purchase_days, usual_interval, usual_units, last_purchase, days_since
FROM habits JOIN keys USING (customer_id) WHERE days_since > usual_interval
""")

PRODUCT_OFFERS_SQL = with_lines(_CUSTOMER_KEYS + """,
baskets AS (SELECT DISTINCT invoice, stock_code FROM sales),
counts AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code),
pairs AS (SELECT a.stock_code AS because_of, b.stock_code AS stock_code, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
          GROUP BY a.stock_code, b.stock_code HAVING count(*) >= 20),
lifts AS (SELECT because_of, p.stock_code, orders_together,
                 orders_together * (SELECT count(DISTINCT invoice) FROM sales)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
          FROM pairs p JOIN counts a ON a.stock_code = because_of JOIN counts b ON b.stock_code = p.stock_code),
bought AS (SELECT DISTINCT customer_id, stock_code FROM sales WHERE customer_id IS NOT NULL),
reasons AS (SELECT b.customer_id, l.*, row_number() OVER (PARTITION BY b.customer_id, l.stock_code
                                                          ORDER BY lift DESC, orders_together DESC, because_of) AS reason
            FROM bought b JOIN lifts l ON l.because_of = b.stock_code AND lift > 1
            WHERE NOT EXISTS (FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = l.stock_code)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lift DESC, orders_together DESC, stock_code) AS offer_rank
           FROM reasons WHERE reason = 1)
SELECT customer_key, offer_rank, stock_code, because_of, lift, orders_together
FROM ranked JOIN keys USING (customer_id) WHERE offer_rank <= 5
""")
