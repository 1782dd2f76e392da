"""String normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the four
# ASCII information separators (U+001C..U+001F).
WHITE_SPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces too).

    Trimming looks every character up, so texts that begin and end with a visible
    ASCII character, as most do, are passed on as they are."""
    c = F.col(col) if isinstance(col, str) else col
    clean = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def customer_text(col: Column | str) -> Column:
    """Customer number as the text of its integer value: 12345.0 -> '12345'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint").cast("string")


def month_of(col: Column | str) -> Column:
    """Calendar month as 'yyyy-MM' text (sorts and compares as dates do)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def in_months(month: Column, window: tuple[str, str]) -> Column:
    """Inclusive month-window test on 'yyyy-MM' strings."""
    return month.between(F.lit(window[0]), F.lit(window[1]))
