"""Monthly demand per product, forecast from its own past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import month_of
from ledgerlens.operators.lines import sale_lines

#: Months that a forecast looks back on.
HISTORY = 12


def _month(first: str, offset: int) -> Column:
    return month_of(F.add_months(F.to_date(F.lit(f"{first}-01")), offset))


def demand_forecast(kept: DataFrame, first: str, months: int = 3, history: int = HISTORY) -> DataFrame:
    """Units that every product sold before month ``first`` should sell in each
    of the next ``months`` months, beside what it then did sell.

    The forecast is the median of the last ``history`` months, those without
    sales included: single bulk orders, which dominate a mean, leave it alone.
    Only lines dated before ``first`` reach it."""
    month = F.col("month")
    monthly = sale_lines(kept).groupBy("stock_code", "month").agg(F.sum("quantity").alias("units"))
    recent = month.between(_month(first, -history), _month(first, -1))
    # At most one entry a month: both lists are short.
    products = monthly.groupBy("stock_code").agg(
        F.min("month").alias("since"), F.collect_list(F.when(recent, F.col("units"))).alias("past"),
        F.map_from_entries(F.collect_list(F.when(month >= first, F.struct("month", "units")))).alias("sold"),
    ).filter(F.col("since") < first)
    whole = F.array_sort(F.concat("past", F.array_repeat(F.lit(0).cast("bigint"), history - F.size("past"))))
    median = (F.get(whole, F.lit((history - 1) // 2)) + F.get(whole, F.lit(history // 2))) / 2.0
    ahead = F.explode(F.array(*[_month(first, i) for i in range(months)])).alias("month")
    return products.select("stock_code", median.alias("forecast_units"), "sold", ahead).select(
        "stock_code", "month", "forecast_units", F.coalesce(F.try_element_at("sold", "month"), F.lit(0)).cast("bigint").alias("actual_units"))
