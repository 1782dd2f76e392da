"""Line classification rules.

The product class and the thirteen-way record type are plain CASE chains over
the trimmed, upper-cased code and description, so they run inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes of postage and carriage lines.
SERVICE_CODES = ("POST", "DOT", "C2")
# Description words that mark a postage or delivery line.
SERVICE_WORDS = ("POSTAGE", "CARRIAGE", "SHIPPING", "DELIVERY")
# Codes of manual, discount, sample, bad-debt, fee, charity and test lines.
ADJUSTMENT_CODES = ("M", "B", "D", "S", "ADJUST", "ADJUST2", "AMAZONFEE",
                    "BANK CHARGES", "CRUK", "TEST001", "TEST002")
# Description phrases that mark an adjustment line.
ADJUSTMENT_WORDS = ("ADJUST BAD DEBT", "BANK CHARGES", "AMAZON FEE", "COMMISSION", "DISCOUNT", "SAMPLES",
                    "THIS IS A TEST")
# Gift voucher codes start with this prefix.
VOUCHER_PREFIX = "GIFT_"

MERCHANDISE = "Merchandise"
SERVICE = "Service"
ADJUSTMENT = "Adjustment"
GIFT_VOUCHER = "Gift Voucher"

# The thirteen record types, in rule order (first match wins).
RECORD_TYPES = (
    "merchandise_c_return",
    "service_cancellation",
    "c_invoice_quantity_anomaly",
    "accounting_adjustment_invoice",
    "non_sales_adjustment",
    "gift_voucher",
    "service_charge",
    "uncoded_return_with_value",
    "uncoded_negative_quantity_zero_or_negative_price",
    "negative_price_adjustment",
    "zero_price_positive_quantity",
    "ordinary_merchandise_sale",
    "other_zero_or_unclassified",
)

# Digits only, whole string, Unicode digits included (as Python's \d).
_ALL_DIGITS = r"(?U)\A\d+\z"


def _mentions(text: Column, words: tuple[str, ...]) -> Column:
    """Text contains any of the words (plain substring tests, no regex)."""
    hit = None
    for w in words:
        c = text.contains(w)
        hit = c if hit is None else hit | c
    return F.coalesce(hit, F.lit(False))


def product_class(stock_code: Column, description: Column) -> Column:
    """Service, Adjustment, Gift Voucher or Merchandise; inputs already trimmed."""
    return class_of_upper(F.upper(stock_code), F.upper(description))


def class_of_upper(code: Column, desc: Column) -> Column:
    """The product class of a code and description in upper case."""
    is_service = code.isin(*SERVICE_CODES) | _mentions(desc, SERVICE_WORDS)
    is_adjust = code.isin(*ADJUSTMENT_CODES) | _mentions(desc, ADJUSTMENT_WORDS)
    is_voucher = F.coalesce(code.startswith(VOUCHER_PREFIX), F.lit(False))
    return (F.when(F.coalesce(is_service, F.lit(False)), F.lit(SERVICE))
            .when(F.coalesce(is_adjust, F.lit(False)), F.lit(ADJUSTMENT))
            .when(is_voucher, F.lit(GIFT_VOUCHER))
            .otherwise(F.lit(MERCHANDISE)))


def is_c_invoice(invoice: Column) -> Column:
    """Cancellation invoice: trimmed number starts with C, any case."""
    return F.coalesce(F.upper(invoice).startswith("C"), F.lit(False))


def is_a_invoice(invoice: Column) -> Column:
    """Accounting adjustment invoice: starts with A, any case."""
    return F.coalesce(F.upper(invoice).startswith("A"), F.lit(False))


def is_numeric_invoice(invoice: Column) -> Column:
    return F.coalesce(invoice.rlike(_ALL_DIGITS), F.lit(False))


def line_flags(invoice: Column, quantity: Column, unit_price: Column, pclass: Column) -> dict[str, Column]:
    """Boolean sale / return / service flags of one (trimmed) line."""
    c = is_c_invoice(invoice)
    negq = quantity < 0
    posq = quantity > 0
    posp = unit_price > 0
    numeric = is_numeric_invoice(invoice)
    return {
        "is_sale": ~c & numeric & (pclass == MERCHANDISE) & posq & posp,
        "is_return": c & negq & posp & (pclass == MERCHANDISE),
        "is_service_sale": ~c & numeric & (pclass == SERVICE) & posq & posp,
        "is_service_return": c & negq & posp & (pclass == SERVICE),
    }


def record_type(invoice: Column, quantity: Column, unit_price: Column, pclass: Column) -> Column:
    """Thirteen-way line type, first matching rule wins."""
    c = is_c_invoice(invoice)
    negq = quantity < 0
    posq = quantity > 0
    posp = unit_price > 0
    rules = [
        (c & negq & posp & (pclass == MERCHANDISE), RECORD_TYPES[0]),
        (c & negq & posp & (pclass == SERVICE), RECORD_TYPES[1]),
        (c & ~negq, RECORD_TYPES[2]),
        (is_a_invoice(invoice), RECORD_TYPES[3]),
        (pclass == ADJUSTMENT, RECORD_TYPES[4]),
        (pclass == GIFT_VOUCHER, RECORD_TYPES[5]),
        (pclass == SERVICE, RECORD_TYPES[6]),
        (negq & posp, RECORD_TYPES[7]),
        (negq, RECORD_TYPES[8]),
        (unit_price < 0, RECORD_TYPES[9]),
        (posq & (unit_price == 0), RECORD_TYPES[10]),
        (is_numeric_invoice(invoice) & (pclass == MERCHANDISE) & posq & posp, RECORD_TYPES[11]),
    ]
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(RECORD_TYPES[12]))
