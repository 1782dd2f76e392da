"""Reference SQL (DuckDB) for the demand forecast."""

from ledgerlens.operators.lines_sql import with_lines

DEMAND_FORECAST_SQL = with_lines("""
, known AS (SELECT DISTINCT stock_code FROM sales WHERE invoice_date < TIMESTAMP '2024-09-01'),
units AS (SELECT stock_code, month, sum(quantity) AS units FROM sales GROUP BY stock_code, month),
past AS (SELECT strftime(DATE '2024-09-01' - to_months(i::INT), '%Y-%m') AS month FROM range(1, 13) r(i)),
expected AS (SELECT k.stock_code, median(coalesce(u.units, 0)) AS forecast_units
             FROM known k CROSS JOIN past p LEFT JOIN units u ON u.stock_code = k.stock_code AND u.month = p.month
             GROUP BY k.stock_code)
SELECT e.stock_code, n.month, e.forecast_units, coalesce(u.units, 0) AS actual_units
FROM expected e CROSS JOIN (VALUES ('2024-09'), ('2024-10'), ('2024-11')) n(month)
LEFT JOIN units u ON u.stock_code = e.stock_code AND u.month = n.month
""")
