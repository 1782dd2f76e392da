"""Reference SQL (DuckDB) for the sales marts, for tests of the Spark jobs."""

from ledgerlens.operators.lines_sql import with_lines

_BASE = ("'2023-01'", "'2023-11'")
_CURR = ("'2024-01'", "'2024-11'")

ORDER_FACTS_SQL = with_lines("SELECT * FROM orders", orders=True)

DAILY_SALES_SQL = with_lines("""
SELECT l.day, l.sales_revenue, l.sales_units, l.sales_lines, o.sales_orders
FROM (SELECT day, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines
      FROM sales GROUP BY day) l
LEFT JOIN (SELECT day, count(*) AS sales_orders FROM orders GROUP BY day) o USING (day)
""", orders=True)

MONTHLY_SALES_SQL = with_lines("""
SELECT l.month, l.sales_revenue, l.sales_units, l.sales_lines, o.sales_orders
FROM (SELECT month, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines
      FROM sales GROUP BY month) l
LEFT JOIN (SELECT month, count(*) AS sales_orders FROM orders GROUP BY month) o USING (month)
""", orders=True)

INVOICE_PRODUCT_MONTH_SQL = with_lines("""
SELECT invoice, stock_code, month, sum(line_value) AS revenue, sum(quantity) AS units, count(*) AS lines
FROM sales GROUP BY invoice, stock_code, month
""")

PRODUCT_DESCRIPTIONS_SQL = with_lines("""
, d AS (SELECT stock_code, description, count(*) AS n FROM sales
        WHERE description IS NOT NULL AND description <> '' GROUP BY stock_code, description),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn,
             count(*) OVER (PARTITION BY stock_code) AS variants FROM d)
SELECT stock_code, description AS product_description, n AS support_rows, variants FROM r WHERE rn = 1
""")

PRODUCT_SALES_SQL = with_lines("""
SELECT stock_code, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines,
       count(DISTINCT invoice) AS sales_orders, count(DISTINCT customer_id) AS sales_customers
FROM sales GROUP BY stock_code
""")

PRODUCT_MONTHLY_SQL = with_lines("""
SELECT stock_code, month, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines,
       count(DISTINCT invoice) AS sales_orders
FROM sales GROUP BY stock_code, month
""")

COUNTRY_MONTHLY_SQL = with_lines("""
SELECT country, month, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines,
       count(DISTINCT invoice) AS sales_orders
FROM sales GROUP BY country, month
""")

COUNTRY_SALES_SQL = with_lines("""
, l AS (SELECT country, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines
        FROM sales GROUP BY country),
o AS (SELECT country, count(*) AS n, count(DISTINCT customer_id) AS cu FROM orders GROUP BY country)
SELECT l.country, sales_revenue, sales_units, sales_lines, coalesce(o.n, 0) AS sales_orders_global,
       coalesce(o.cu, 0) AS sales_customers,
       CASE WHEN coalesce(o.n, 0) = 0 THEN NULL ELSE sales_revenue / o.n END AS aov
FROM l LEFT JOIN o ON l.country IS NOT DISTINCT FROM o.country
""", orders=True)

RETURNS_BY_PRODUCT_SQL = with_lines("""
SELECT stock_code, sum(line_value) AS returns_revenue, sum(quantity) AS returns_units, count(*) AS returns_lines
FROM returns GROUP BY stock_code
""")

RETURNS_BY_COUNTRY_SQL = with_lines("""
SELECT country, sum(line_value) AS returns_revenue, sum(quantity) AS returns_units, count(*) AS returns_lines
FROM returns GROUP BY country
""")

PRODUCT_GROWTH_SQL = with_lines(f"""
, w AS (SELECT stock_code,
           sum(CASE WHEN month BETWEEN {_BASE[0]} AND {_BASE[1]} THEN line_value END) AS rb,
           sum(CASE WHEN month BETWEEN {_CURR[0]} AND {_CURR[1]} THEN line_value END) AS rc,
           count(DISTINCT CASE WHEN month BETWEEN {_BASE[0]} AND {_BASE[1]} THEN invoice END) AS ob,
           count(DISTINCT CASE WHEN month BETWEEN {_CURR[0]} AND {_CURR[1]} THEN invoice END) AS oc,
           bool_or(month BETWEEN {_BASE[0]} AND {_BASE[1]} OR month BETWEEN {_CURR[0]} AND {_CURR[1]}) AS active
        FROM sales GROUP BY stock_code)
SELECT stock_code,
       CASE WHEN active THEN coalesce(rb, 0) END AS revenue_base,
       CASE WHEN active THEN coalesce(rc, 0) END AS revenue_current,
       CASE WHEN active AND coalesce(rb, 0) > 0 THEN coalesce(rc, 0) / rb - 1 END AS revenue_growth,
       CASE WHEN active THEN ob END AS orders_base,
       CASE WHEN active THEN oc END AS orders_current
FROM w
""")

COUNTRY_GROWTH_SQL = with_lines(f"""
, r AS (SELECT country,
           sum(CASE WHEN month BETWEEN {_BASE[0]} AND {_BASE[1]} THEN line_value END) AS rb,
           sum(CASE WHEN month BETWEEN {_CURR[0]} AND {_CURR[1]} THEN line_value END) AS rc,
           bool_or(month BETWEEN {_BASE[0]} AND {_BASE[1]} OR month BETWEEN {_CURR[0]} AND {_CURR[1]}) AS ra
        FROM sales GROUP BY country),
o AS (SELECT country,
           count(*) FILTER (WHERE month BETWEEN {_BASE[0]} AND {_BASE[1]}) AS ob,
           count(*) FILTER (WHERE month BETWEEN {_CURR[0]} AND {_CURR[1]}) AS oc
        FROM orders GROUP BY country),
j AS (SELECT r.country, rb, rc, ob, oc, ra OR coalesce(ob + oc > 0, false) AS active
      FROM r LEFT JOIN o ON r.country IS NOT DISTINCT FROM o.country)
SELECT country,
       CASE WHEN active THEN coalesce(rb, 0) END AS revenue_base,
       CASE WHEN active THEN coalesce(rc, 0) END AS revenue_current,
       CASE WHEN active AND coalesce(rb, 0) > 0 THEN coalesce(rc, 0) / rb - 1 END AS revenue_growth,
       CASE WHEN active THEN coalesce(ob, 0) END AS orders_base,
       CASE WHEN active THEN coalesce(oc, 0) END AS orders_current
FROM j
""", orders=True)

COMPARABLE_GROWTH_SQL = with_lines(f"""
, w AS (SELECT coalesce(sum(line_value) FILTER (WHERE month BETWEEN {_BASE[0]} AND {_BASE[1]}), 0) AS base_revenue,
              coalesce(sum(line_value) FILTER (WHERE month BETWEEN {_CURR[0]} AND {_CURR[1]}), 0) AS current_revenue
        FROM sales)
SELECT base_revenue, current_revenue,
       CASE WHEN base_revenue <> 0 THEN current_revenue / base_revenue - 1 END AS growth FROM w
""")

MONTH_SPANNING_INVOICES_SQL = with_lines("""
SELECT invoice, min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(DISTINCT month) AS months
FROM sales GROUP BY invoice HAVING count(DISTINCT month) > 1
""")

CONFLICTING_INVOICES_SQL = with_lines("""
SELECT invoice, count(DISTINCT customer_id) AS customers,
       count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries, count(*) AS lines
FROM sales GROUP BY invoice
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1
""")

PRODUCT_PARETO_SQL = with_lines("""
, p AS (SELECT stock_code, sum(line_value) AS sales_revenue FROM sales GROUP BY stock_code),
s AS (SELECT *, sales_revenue / sum(sales_revenue) OVER () AS revenue_share FROM p)
SELECT stock_code,
       row_number() OVER (ORDER BY sales_revenue DESC, stock_code) AS rank,
       sales_revenue, revenue_share,
       sum(revenue_share) OVER (ORDER BY sales_revenue DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cumulative_revenue_share
FROM s
""")

_PRODUCT_PARTS = """
, ps AS (SELECT stock_code, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines,
                count(DISTINCT invoice) AS sales_orders, count(DISTINCT customer_id) AS sales_customers
         FROM sales GROUP BY stock_code),
dd AS (SELECT stock_code, description, count(*) AS n FROM sales
       WHERE description IS NOT NULL AND description <> '' GROUP BY stock_code, description),
d AS (SELECT stock_code, description AS product_description, n AS description_support_rows FROM
        (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn FROM dd) WHERE rn = 1),
rt AS (SELECT stock_code, sum(line_value) AS returns_revenue, sum(quantity) AS returns_units, count(*) AS returns_lines
       FROM returns GROUP BY stock_code),
gw AS (SELECT stock_code,
           sum(CASE WHEN month BETWEEN '2023-01' AND '2023-11' THEN line_value END) AS rb,
           sum(CASE WHEN month BETWEEN '2024-01' AND '2024-11' THEN line_value END) AS rc,
           count(DISTINCT CASE WHEN month BETWEEN '2023-01' AND '2023-11' THEN invoice END) AS ob,
           count(DISTINCT CASE WHEN month BETWEEN '2024-01' AND '2024-11' THEN invoice END) AS oc,
           bool_or(month BETWEEN '2023-01' AND '2023-11' OR month BETWEEN '2024-01' AND '2024-11') AS active
        FROM sales GROUP BY stock_code),
j AS (SELECT ps.*, coalesce(d.product_description, 'Description unavailable') AS product_description,
             coalesce(d.description_support_rows, 0) AS description_support_rows,
             coalesce(returns_revenue, 0) AS returns_revenue, coalesce(returns_units, 0) AS returns_units,
             coalesce(returns_lines, 0) AS returns_lines,
             CASE WHEN active THEN coalesce(rb, 0) END AS revenue_base,
             CASE WHEN active THEN coalesce(rc, 0) END AS revenue_current,
             CASE WHEN active AND coalesce(rb, 0) > 0 THEN coalesce(rc, 0) / rb - 1 END AS revenue_growth,
             CASE WHEN active THEN ob END AS orders_base, CASE WHEN active THEN oc END AS orders_current
      FROM ps LEFT JOIN d USING (stock_code) LEFT JOIN rt USING (stock_code) LEFT JOIN gw USING (stock_code))
"""

# The product mart as CTEs (ends with ``pm``), reusable by the view SQL.
PRODUCT_METRICS_CTES = _PRODUCT_PARTS + """
, js AS (SELECT *, sales_revenue / sum(sales_revenue) OVER () AS revenue_share FROM j),
pm AS (
SELECT stock_code, sales_revenue, sales_units, sales_lines, sales_orders, sales_customers,
       product_description, description_support_rows,
       CASE WHEN upper(stock_code) IN ('POST', 'DOT', 'C2')
                 OR regexp_matches(upper(product_description), 'POSTAGE|CARRIAGE|SHIPPING|DELIVERY') THEN 'Service'
            WHEN upper(stock_code) IN ('M', 'B', 'D', 'S', 'ADJUST', 'ADJUST2', 'AMAZONFEE', 'BANK CHARGES', 'CRUK', 'TEST001', 'TEST002')
                 OR regexp_matches(upper(product_description), 'ADJUST BAD DEBT|BANK CHARGES|AMAZON FEE|COMMISSION|DISCOUNT|SAMPLES|THIS IS A TEST') THEN 'Adjustment'
            WHEN starts_with(upper(stock_code), 'GIFT_') THEN 'Gift Voucher' ELSE 'Merchandise' END AS product_classification,
       returns_revenue, returns_units, returns_lines, revenue_share,
       sum(revenue_share) OVER (ORDER BY sales_revenue DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cumulative_revenue_share,
       CAST(returns_lines AS DOUBLE) / sales_lines AS return_line_rate,
       sales_units >= 10000 AND sales_orders <= 5 AS unusual_volume_flag,
       sales_units + returns_units AS net_units,
       revenue_base, revenue_current, revenue_growth, orders_base, orders_current
FROM js)
"""

PRODUCT_METRICS_SQL = with_lines(PRODUCT_METRICS_CTES + "SELECT * FROM pm")

# The market mart as CTEs (ends with ``cm``); needs the orders CTE.
COUNTRY_METRICS_CTES = """
, cl AS (SELECT country, sum(line_value) AS sales_revenue, sum(quantity) AS sales_units, count(*) AS sales_lines
        FROM sales GROUP BY country),
co AS (SELECT country, count(*) AS n, count(DISTINCT customer_id) AS cu,
             count(*) FILTER (WHERE month BETWEEN '2023-01' AND '2023-11') AS ob,
             count(*) FILTER (WHERE month BETWEEN '2024-01' AND '2024-11') AS oc
      FROM orders GROUP BY country),
crt AS (SELECT country, sum(line_value) AS rr, sum(quantity) AS ru, count(*) AS rl FROM returns GROUP BY country),
cw AS (SELECT country,
           sum(CASE WHEN month BETWEEN '2023-01' AND '2023-11' THEN line_value END) AS rb,
           sum(CASE WHEN month BETWEEN '2024-01' AND '2024-11' THEN line_value END) AS rc,
           bool_or(month BETWEEN '2023-01' AND '2023-11' OR month BETWEEN '2024-01' AND '2024-11') AS ra
      FROM sales GROUP BY country),
cj AS (SELECT cl.*, coalesce(co.n, 0) AS sales_orders_global, coalesce(co.cu, 0) AS sales_customers,
             coalesce(crt.rr, 0) AS returns_revenue, coalesce(crt.ru, 0) AS returns_units, coalesce(crt.rl, 0) AS returns_lines,
             rb, rc, ob, oc, ra OR coalesce(ob + oc > 0, false) AS active
      FROM cl LEFT JOIN co ON cl.country IS NOT DISTINCT FROM co.country
             LEFT JOIN crt ON cl.country IS NOT DISTINCT FROM crt.country
             LEFT JOIN cw ON cl.country IS NOT DISTINCT FROM cw.country),
cm AS (
SELECT country, sales_revenue, sales_units, sales_lines, returns_revenue, returns_units, returns_lines,
       CAST(returns_lines AS DOUBLE) / sales_lines AS return_line_rate,
       sales_revenue / sum(sales_revenue) OVER () AS revenue_share,
       sales_orders_global, sales_customers,
       CASE WHEN sales_orders_global = 0 THEN NULL ELSE sales_revenue / sales_orders_global END AS aov,
       CASE WHEN active THEN coalesce(rb, 0) END AS revenue_base,
       CASE WHEN active THEN coalesce(rc, 0) END AS revenue_current,
       CASE WHEN active AND coalesce(rb, 0) > 0 THEN coalesce(rc, 0) / rb - 1 END AS revenue_growth,
       CASE WHEN active THEN coalesce(ob, 0) END AS orders_base,
       CASE WHEN active THEN coalesce(oc, 0) END AS orders_current
FROM cj)
"""

COUNTRY_METRICS_SQL = with_lines(COUNTRY_METRICS_CTES + "SELECT * FROM cm", orders=True)

SALES_ALERTS_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
based AS (SELECT day, sales_revenue, avg(sales_revenue) OVER base AS expected_revenue,
                 stddev_pop(sales_revenue) OVER base AS spread, count(*) OVER base AS n
          FROM daily WINDOW base AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT day, sales_revenue, expected_revenue, spread,
       CASE WHEN sales_revenue > expected_revenue THEN 'high' ELSE 'low' END AS direction
FROM based WHERE n >= 14 AND abs(sales_revenue - expected_revenue) > 3 * spread
"""

SALES_CUBE_SQL = with_lines("""
SELECT month, country, stock_code, grouping(country) = 1 AS all_countries, sum(line_value) AS sales_revenue,
       sum(quantity) AS sales_units, count(*) AS sales_lines, count(DISTINCT invoice) AS sales_orders,
       count(DISTINCT customer_id) AS sales_customers, sum(line_value) / count(DISTINCT invoice) AS aov
FROM sales GROUP BY CUBE (month, country, stock_code)
""")

DOUBLE_COUNTED_SALES_SQL = with_lines("""
, numbered AS (SELECT *, row_number() OVER (PARTITION BY upper(invoice), upper(stock_code), upper(description), quantity,
                                                         invoice_date, unit_price, customer_id, upper(country)) AS copy
               FROM sales)
SELECT invoice, count(*) AS extra_lines, sum(quantity) AS extra_units, sum(line_value) AS extra_revenue
FROM numbered WHERE copy > 1 GROUP BY invoice
""")

GROWTH_DRIVERS_SQL = with_lines(f"""
, dated AS (SELECT *, month BETWEEN {_BASE[0]} AND {_BASE[1]} AS base, month BETWEEN {_CURR[0]} AND {_CURR[1]} AS cur FROM sales),
customers AS (SELECT customer_id AS k, bool_or(base) AS base, bool_or(cur) AS cur,
                     coalesce(sum(line_value) FILTER (cur), 0) - coalesce(sum(line_value) FILTER (base), 0) AS change
              FROM dated WHERE base OR cur GROUP BY customer_id),
products AS (SELECT stock_code AS k, bool_or(base) AS base, bool_or(cur) AS cur,
                    coalesce(sum(line_value) FILTER (cur), 0) - coalesce(sum(line_value) FILTER (base), 0) AS change,
                    (sum(quantity) FILTER (cur) - sum(quantity) FILTER (base)) * sum(line_value) FILTER (base)
                    / sum(quantity) FILTER (base) AS volume
             FROM dated WHERE base OR cur GROUP BY stock_code)
SELECT 'customers' AS view, 'gained' AS driver, count(*) AS members, coalesce(sum(change), 0) AS revenue_change
FROM customers WHERE k IS NOT NULL AND NOT base
UNION ALL SELECT 'customers', 'lost', count(*), coalesce(sum(change), 0) FROM customers WHERE k IS NOT NULL AND NOT cur
UNION ALL SELECT 'customers', 'retained', count(*), coalesce(sum(change), 0) FROM customers WHERE k IS NOT NULL AND base AND cur
UNION ALL SELECT 'customers', 'unidentified', NULL, coalesce(sum(change), 0) FROM customers WHERE k IS NULL
UNION ALL SELECT 'products', 'added', count(*), coalesce(sum(change), 0) FROM products WHERE NOT base
UNION ALL SELECT 'products', 'dropped', count(*), coalesce(sum(change), 0) FROM products WHERE NOT cur
UNION ALL SELECT 'products', 'volume', count(*), coalesce(sum(volume), 0) FROM products WHERE base AND cur
UNION ALL SELECT 'products', 'price', count(*), coalesce(sum(change - volume), 0) FROM products WHERE base AND cur
""")
