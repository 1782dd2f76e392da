"""The dashboard's tables for a selection of dates, markets, product and segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import month_of
from ledgerlens.operators import views
from ledgerlens.plans.marts import Marts


@dataclass(frozen=True)
class Selection:
    """What a reader has picked; an empty choice selects everything."""

    start: str | None = None
    end: str | None = None
    countries: tuple[str, ...] = ()
    product: str | None = None
    segments: tuple[str, ...] = ()

    def days(self, day: Column) -> Column:
        picked = F.lit(True)
        if self.start:
            picked = picked & (day >= F.to_date(F.lit(self.start)))
        return picked & (day <= F.to_date(F.lit(self.end))) if self.end else picked

    def months(self, month: Column) -> Column:
        """Every month that the dates touch, whole."""
        picked = month >= self.start[:7] if self.start else F.lit(True)
        return picked & (month <= self.end[:7]) if self.end else picked

    def markets(self, country: Column) -> Column:
        return country.isin(*self.countries) if self.countries else F.lit(True)

    def products(self, code: Column) -> Column:
        return code == self.product if self.product else F.lit(True)


def _figures(rows: DataFrame, view: str, value: str, item: str | None = None, month: str | None = None) -> DataFrame:
    text = lambda name: (F.col(name) if name else F.lit(None)).cast("string")
    return rows.select(F.lit(view).alias("view"), text(item).alias("item"), text(month).alias("month"), F.col(value).cast("double").alias("value"))


def selected_figures(m: Marts, chosen: Selection) -> DataFrame:
    """One row per figure: ``view``, ``item`` (product or country), ``month``
    and ``value``.  Trends cover whole months, figures without a month all time."""
    monthly = m.daily.filter(chosen.days(F.col("day"))).groupBy(month_of("day").alias("month")).agg(
        F.sum("sales_revenue").alias("revenue"), F.sum(F.coalesce("sales_orders", F.lit(0))).alias("orders"))
    product, market, month = chosen.products(F.col("stock_code")), chosen.markets(F.col("country")), chosen.months(F.col("month"))
    parts = [
        _figures(monthly, "monthly_revenue", "revenue", month="month"),
        _figures(monthly, "monthly_orders", "orders", month="month"),
        _figures(m.product_sales.filter(product), "product_revenue", "sales_revenue", "stock_code"),
        _figures(m.product_monthly.filter(product & month), "product_trend", "sales_revenue", "stock_code", "month"),
        _figures(m.country_sales.filter(market), "market_revenue", "sales_revenue", "country"),
        _figures(m.returns_country.filter(market), "market_returns", "returns_revenue", "country"),
        _figures(m.country_monthly.filter(market & month), "market_trend", "sales_revenue", "country", "month"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard(m: Marts, chosen: Selection) -> dict[str, DataFrame]:
    """The figures, and the customer tables of the chosen segments."""
    risk = m.risk.filter(F.col("segment").isin(*chosen.segments)) if chosen.segments else m.risk
    return {
        "figures": selected_figures(m, chosen),
        "segment_profiles": views.segment_profile_view(m.profiles, chosen.segments),
        "priority_customers": views.priority_customers(risk),
        "recommendations": views.ordered_recommendations(m.recommendations, chosen.segments),
    }
