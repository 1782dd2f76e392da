"""Reference SQL (DuckDB) for the data-quality audit, for tests."""

from ledgerlens.operators.lines_sql import RAW_TYPED_CTE, with_lines

_COLS = "invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

RECORD_TYPE_COUNTS_SQL = with_lines("""
SELECT record_type, sum(copies) AS rows, sum(copies - 1) AS duplicates, sum(copies * line_value) AS signed_value
FROM kept GROUP BY record_type
""")

_PER_SHEET = f"""
WITH ps AS (SELECT {_COLS}, sheet_id, count(*) AS n FROM invoice_lines GROUP BY ALL),
f AS (SELECT *, min(sheet_id) OVER (PARTITION BY {_COLS}) AS first_sheet FROM ps),
d AS (SELECT *, n - 1 AS same, CASE WHEN sheet_id = first_sheet THEN 0 ELSE n END AS prior,
             CASE WHEN sheet_id = first_sheet THEN n - 1 ELSE n END AS dups FROM f)
"""

DUP_METRICS_BY_SHEET_SQL = _PER_SHEET + """
SELECT sheet_id, sum(n) AS rows, sum(same) AS same_sheet, sum(prior) AS prior_sheet, sum(dups) AS global_duplicates
FROM d GROUP BY sheet_id
"""

DUP_MULTIPLICITY_HISTOGRAM_SQL = f"""
SELECT copies, count(*) AS patterns FROM
  (SELECT {_COLS}, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) > 1)
GROUP BY copies
"""

DUP_IMPACT_SQL = with_lines("""
SELECT sum(copies - 1) AS removed_rows,
       coalesce(sum((copies - 1) * quantity * unit_price), 0) AS removed_value,
       coalesce(sum(copies - 1) FILTER (WHERE is_sale), 0) AS dup_sale_lines,
       coalesce(sum((copies - 1) * line_value) FILTER (WHERE is_sale), 0) AS dup_sale_value,
       coalesce(sum((copies - 1) * quantity) FILTER (WHERE is_sale), 0) AS dup_sale_units,
       count(DISTINCT invoice) FILTER (WHERE is_sale AND copies > 1) AS dup_sale_invoices,
       count(DISTINCT invoice) FILTER (WHERE is_sale) AS sale_invoices_before,
       count(DISTINCT invoice) FILTER (WHERE is_sale) AS sale_invoices_after,
       0 AS lost_sale_invoices
FROM kept
""")

MISSING_BY_COLUMN_SQL = """
WITH t AS (SELECT count(*) AS n, count(invoice) AS invoice, count(stock_code) AS stock_code,
                  count(description) AS description, count(quantity) AS quantity,
                  count(invoice_date) AS invoice_date, count(unit_price) AS unit_price,
                  count(customer_id) AS customer_id, count(country) AS country FROM invoice_lines),
u AS (UNPIVOT t ON invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
      INTO NAME column_name VALUE present)
SELECT column_name, n - present AS missing, present, CAST(present AS DOUBLE) / n AS coverage FROM u
"""

SIGNAL_COUNTS_SQL = with_lines("""
SELECT coalesce(sum(copies) FILTER (WHERE c), 0) AS c_rows,
       coalesce(sum(copies) FILTER (WHERE c AND quantity < 0), 0) AS c_negative_qty,
       coalesce(sum(copies) FILTER (WHERE c AND quantity >= 0), 0) AS c_nonnegative_qty,
       coalesce(sum(copies) FILTER (WHERE quantity < 0), 0) AS negative_qty,
       coalesce(sum(copies) FILTER (WHERE NOT c AND quantity < 0), 0) AS negative_qty_not_c,
       coalesce(sum(copies) FILTER (WHERE quantity < 0 AND unit_price = 0), 0) AS negative_qty_zero_price,
       coalesce(sum(copies) FILTER (WHERE unit_price < 0), 0) AS negative_price_rows,
       coalesce(sum(copies * line_value) FILTER (WHERE unit_price < 0), 0) AS negative_price_value,
       coalesce(sum(copies * line_value) FILTER (WHERE c AND quantity >= 0), 0) AS c_nonnegative_value,
       coalesce(sum(copies) FILTER (WHERE unit_price = 0), 0) AS zero_price_rows,
       coalesce(sum(copies * quantity) FILTER (WHERE NOT c AND quantity > 0 AND unit_price = 0), 0) AS zero_price_positive_units,
       coalesce(sum(copies) FILTER (WHERE quantity = 0), 0) AS zero_qty_rows,
       coalesce(sum(copies) FILTER (WHERE c AND quantity < 0 AND unit_price > 0), 0) AS c_return_value_rows,
       coalesce(sum(copies) FILTER (WHERE c AND quantity < 0 AND unit_price = 0), 0) AS c_return_zero_price_rows
FROM kept
""")

RECORD_TYPES_BY_SHEET_SQL = "WITH " + RAW_TYPED_CTE + """
SELECT sheet_id, record_type, count(*) AS rows, count(*) FILTER (WHERE is_duplicate) AS duplicates
FROM raw_typed GROUP BY sheet_id, record_type
"""

SHEET_DIAGNOSTICS_SQL = _PER_SHEET.replace("WITH ps", "WITH ps0 AS (SELECT 1), ps") + """
, dm AS (SELECT sheet_id, sum(same) AS same_sheet, sum(prior) AS prior_sheet, sum(dups) AS global_duplicates
         FROM d GROUP BY sheet_id),
b AS (SELECT sheet_id, count(*) AS rows, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
             count(*) - count(description) AS missing_description, count(*) - count(customer_id) AS missing_customer
      FROM invoice_lines GROUP BY sheet_id),
ls AS (""" + with_lines("SELECT sheet_id, max(invoice_date) AS last_sale FROM sales GROUP BY sheet_id") + """)
SELECT lb.sheet_id, lb.sheet_name, coalesce(b.rows, 0) AS rows, b.first_date, b.last_date,
       coalesce(b.missing_description, 0) AS missing_description, coalesce(b.missing_customer, 0) AS missing_customer,
       coalesce(dm.same_sheet, 0) AS same_sheet, coalesce(dm.prior_sheet, 0) AS prior_sheet,
       coalesce(dm.global_duplicates, 0) AS global_duplicates, ls.last_sale
FROM line_batches lb LEFT JOIN b USING (sheet_id) LEFT JOIN dm USING (sheet_id) LEFT JOIN ls USING (sheet_id)
"""
