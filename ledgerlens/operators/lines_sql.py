r"""Reference SQL (DuckDB dialect) for the kept, classified line fact.

Tests run the Spark jobs against SQL built on these common table expressions,
evaluated by DuckDB over the same tables registered as views under their names.
"""

# Edge white space: ASCII \s, vertical tab, Unicode separators, NEL and U+001C..U+001F.
_WS = r"[\s\x{0B}\p{Z}\x{85}\x{1C}-\x{1F}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


_COLS = "invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"


def _typed_ctes(source: str, extra: str, prefix: str, final: str) -> str:
    """CTEs that trim, value and classify the rows of ``source`` (keeping the
    ``extra`` columns) into a CTE named ``final``."""
    return rf"""
{prefix}trimmed AS (
  SELECT {extra},
         {_trim('invoice')} AS invoice, {_trim('stock_code')} AS stock_code,
         {_trim('description')} AS description, quantity, invoice_date, unit_price,
         CAST(CAST(customer_id AS BIGINT) AS VARCHAR) AS customer_id, {_trim('country')} AS country,
         quantity * unit_price AS line_value
  FROM {source}
),
{prefix}classed AS (
  SELECT *,
    CASE WHEN upper(stock_code) IN ('POST', 'DOT', 'C2')
              OR coalesce(regexp_matches(upper(description), 'POSTAGE|CARRIAGE|SHIPPING|DELIVERY'), false) THEN 'Service'
         WHEN upper(stock_code) IN ('M', 'B', 'D', 'S', 'ADJUST', 'ADJUST2', 'AMAZONFEE', 'BANK CHARGES', 'CRUK', 'TEST001', 'TEST002')
              OR coalesce(regexp_matches(upper(description), 'ADJUST BAD DEBT|BANK CHARGES|AMAZON FEE|COMMISSION|DISCOUNT|SAMPLES|THIS IS A TEST'), false) THEN 'Adjustment'
         WHEN starts_with(upper(stock_code), 'GIFT_') THEN 'Gift Voucher'
         ELSE 'Merchandise' END AS product_classification,
    coalesce(starts_with(upper(invoice), 'C'), false) AS c,
    coalesce(starts_with(upper(invoice), 'A'), false) AS a,
    coalesce(regexp_full_match(invoice, '[0-9]+'), false) AS numeric_invoice
  FROM {prefix}trimmed
),
{final} AS (
  SELECT *,
    (NOT c AND numeric_invoice AND product_classification = 'Merchandise' AND quantity > 0 AND unit_price > 0) AS is_sale,
    (c AND quantity < 0 AND unit_price > 0 AND product_classification = 'Merchandise') AS is_return,
    (NOT c AND numeric_invoice AND product_classification = 'Service' AND quantity > 0 AND unit_price > 0) AS is_service_sale,
    (c AND quantity < 0 AND unit_price > 0 AND product_classification = 'Service') AS is_service_return,
    CASE WHEN c AND quantity < 0 AND unit_price > 0 AND product_classification = 'Merchandise' THEN 'merchandise_c_return'
         WHEN c AND quantity < 0 AND unit_price > 0 AND product_classification = 'Service' THEN 'service_cancellation'
         WHEN c AND quantity >= 0 THEN 'c_invoice_quantity_anomaly'
         WHEN a THEN 'accounting_adjustment_invoice'
         WHEN product_classification = 'Adjustment' THEN 'non_sales_adjustment'
         WHEN product_classification = 'Gift Voucher' THEN 'gift_voucher'
         WHEN product_classification = 'Service' THEN 'service_charge'
         WHEN quantity < 0 AND unit_price > 0 THEN 'uncoded_return_with_value'
         WHEN quantity < 0 THEN 'uncoded_negative_quantity_zero_or_negative_price'
         WHEN unit_price < 0 THEN 'negative_price_adjustment'
         WHEN quantity > 0 AND unit_price = 0 THEN 'zero_price_positive_quantity'
         WHEN numeric_invoice AND product_classification = 'Merchandise' AND quantity > 0 AND unit_price > 0 THEN 'ordinary_merchandise_sale'
         ELSE 'other_zero_or_unclassified' END AS record_type,
    CAST(invoice_date AS DATE) AS day,
    strftime(invoice_date, '%Y-%m') AS month
  FROM {prefix}classed
)"""


KEPT_LINES_CTE = f"""
distinct_lines AS (
  SELECT {_COLS}, min(sheet_id) AS sheet_id, count(*) AS copies
  FROM invoice_lines GROUP BY {_COLS}
),""" + _typed_ctes("distinct_lines", "sheet_id, copies", "k_", "kept") + """,
sales AS (SELECT * FROM kept WHERE is_sale),
returns AS (SELECT * FROM kept WHERE is_return)
"""

# Every raw row (repeats included), classified, with its repeat flag: the kept
# copy of a line is its first copy in the smallest sheet.
RAW_TYPED_CTE = f"""
raw_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY {_COLS} ORDER BY sheet_id) > 1 AS is_duplicate FROM invoice_lines
),""" + _typed_ctes("raw_numbered", "sheet_id, is_duplicate", "r_", "raw_typed")


ORDERS_CTE = r"""
sale_firsts AS (
  SELECT *,
    min(CASE WHEN customer_id IS NOT NULL THEN sheet_id END) OVER (PARTITION BY invoice) AS c_sheet,
    min(CASE WHEN country IS NOT NULL THEN sheet_id END) OVER (PARTITION BY invoice) AS k_sheet
  FROM sales
),
orders AS (
  SELECT invoice, max(invoice_date) AS order_date, sum(line_value) AS order_value,
         sum(quantity) AS order_units, count(*) AS lines,
         min(CASE WHEN sheet_id = c_sheet THEN customer_id END) AS customer_id,
         min(CASE WHEN sheet_id = k_sheet THEN country END) AS country,
         CAST(max(invoice_date) AS DATE) AS day, strftime(max(invoice_date), '%Y-%m') AS month
  FROM sale_firsts GROUP BY invoice
)
"""


def with_lines(body: str, orders: bool = False) -> str:
    """A complete query: the line-fact CTEs (and orders) followed by ``body``,
    which starts with further CTEs (``, name AS (...)``) or a SELECT."""
    ctes = KEPT_LINES_CTE + ("," + ORDERS_CTE if orders else "")
    body = body.strip()
    if body.startswith(","):
        return "WITH " + ctes + body
    return "WITH " + ctes + "\n" + body


CLASSIFY_LINES_SQL = "WITH " + RAW_TYPED_CTE + """
SELECT sheet_id, invoice, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       line_value, product_classification, record_type, is_sale, is_return, is_service_sale, is_service_return,
       is_duplicate
FROM raw_typed
"""
