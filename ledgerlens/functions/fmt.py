"""Display formatting of numbers as text columns (for views and reports).

Money uses ``format_number`` (round half-even like Python's format, unlike
``format_string('%.2f')``); large amounts are abbreviated with K / M; a NULL
becomes a dash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"
CURRENCY = "£"


def money(c: Column, decimals: int = 0) -> Column:
    """£1.23M, £45.6K, £980 (sign kept), dash for NULL."""
    a = F.abs(c)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    body = (F.when(a >= 1_000_000, F.concat(F.format_number(a / 1_000_000, 2), F.lit("M")))
            .when(a >= 10_000, F.concat(F.format_number(a / 1_000, 1), F.lit("K")))
            .otherwise(F.format_number(a, decimals)))
    return F.when(c.isNull(), F.lit(DASH)).otherwise(F.concat(sign, F.lit(CURRENCY), body))


def count(c: Column) -> Column:
    """Thousands-separated integer, dash for NULL."""
    return F.when(c.isNull(), F.lit(DASH)).otherwise(F.format_number(c, 0))


def percent(c: Column, decimals: int = 1, signed: bool = False) -> Column:
    """Share as a percentage (0.1234 -> 12.3%), optional explicit +, dash for NULL."""
    body = F.concat(F.format_number(c * 100.0, decimals), F.lit("%"))
    if signed:
        body = F.concat(F.when(c > 0, F.lit("+")).otherwise(F.lit("")), body)
    return F.when(c.isNull(), F.lit(DASH)).otherwise(body)


def product_label(description: Column, code: Column) -> Column:
    """'Title Cased Description · CODE' as the dashboard shows products."""
    return F.concat(F.initcap(F.lower(description)), F.lit(" · "), code)
