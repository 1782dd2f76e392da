"""Sales marts over kept lines: orders, time series, products, markets, returns.

All revenue sums run on the exact decimal line value and are cast to double
only in the output.  Distinct order and customer counts are exact
(``count_distinct``); they are never summed across finer groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import month_of
from ledgerlens.operators.joins import join_null_safe
from ledgerlens.operators.lines import distinct_lines, normalise, return_lines, sale_lines


def _sales_measures(prefix: str = "sales"):
    return [
        F.sum("line_value").cast("double").alias(f"{prefix}_revenue"),
        F.sum("quantity").alias(f"{prefix}_units"),
        F.count(F.lit(1)).alias(f"{prefix}_lines"),
    ]


def order_facts(kept: DataFrame) -> DataFrame:
    """One row per sale invoice.

    order_date is the invoice's latest line time.  customer_id and country are
    taken from the smallest sheet_id that has a non-NULL value (smallest value
    there).  Lines are first summed per invoice, sheet, customer and country, so
    that ``min(struct)``, which sorts its input, sees about one row an invoice.
    """
    s = sale_lines(kept).groupBy("invoice", "sheet_id", "customer_id", "country").agg(
        F.max("invoice_date").alias("last_date"), F.sum("line_value").alias("value"),
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))
    pick_c = F.when(F.col("customer_id").isNotNull(), F.struct("sheet_id", "customer_id"))
    pick_k = F.when(F.col("country").isNotNull(), F.struct("sheet_id", "country"))
    agg = s.groupBy("invoice").agg(
        F.max("last_date").alias("order_date"),
        F.sum("value").alias("_value"),
        F.sum("units").alias("order_units"),
        F.sum("n").alias("lines"),
        F.min(pick_c).alias("_c"),
        F.min(pick_k).alias("_k"),
    )
    return agg.select(
        "invoice", "order_date",
        F.col("_value").cast("double").alias("order_value"),
        "order_units", "lines",
        F.col("_c.customer_id").alias("customer_id"),
        F.col("_k.country").alias("country"),
        F.to_date("order_date").alias("day"),
        month_of("order_date").alias("month"),
    )


def _series(kept: DataFrame, grain: str) -> DataFrame:
    """Revenue by each line's own day/month; orders by the invoice's last date.

    One pass over the lines makes a row per invoice and day/month.  An invoice
    counts as an order in the row that holds its last line; the window that
    finds it sees one row per day/month of an invoice, however many lines it has.
    """
    per_invoice = sale_lines(kept).groupBy("invoice", grain).agg(
        F.sum("line_value").alias("value"), F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("n"), F.max("invoice_date").alias("last_date"))
    ends_here = F.col("last_date") == F.max("last_date").over(Window.partitionBy("invoice"))
    return per_invoice.withColumn("ends_here", ends_here).groupBy(grain).agg(
        F.sum("value").cast("double").alias("sales_revenue"),
        F.sum("units").alias("sales_units"),
        F.sum("n").alias("sales_lines"),
        F.sum(F.when(F.col("ends_here"), F.lit(1))).alias("sales_orders"))


def daily_sales(kept: DataFrame) -> DataFrame:
    return _series(kept, "day")


def monthly_sales(kept: DataFrame) -> DataFrame:
    return _series(kept, "month")


def product_sales(kept: DataFrame) -> DataFrame:
    return sale_lines(kept).groupBy("stock_code").agg(
        *_sales_measures(),
        F.count_distinct("invoice").alias("sales_orders"),
        F.count_distinct("customer_id").alias("sales_customers"),
    )


def product_monthly(kept: DataFrame) -> DataFrame:
    return sale_lines(kept).groupBy("stock_code", "month").agg(
        *_sales_measures(), F.count_distinct("invoice").alias("sales_orders"))


def country_monthly(kept: DataFrame) -> DataFrame:
    return sale_lines(kept).groupBy("country", "month").agg(
        *_sales_measures(), F.count_distinct("invoice").alias("sales_orders"))


def country_sales(kept: DataFrame, orders: DataFrame) -> DataFrame:
    """Line measures per country plus order and customer counts of order_facts."""
    lines = sale_lines(kept).groupBy("country").agg(*_sales_measures())
    per_order = orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("sales_orders_global"),
        F.count_distinct("customer_id").alias("sales_customers"))
    j = join_null_safe(lines, per_order, ["country"], "left")
    return j.select(
        "country", "sales_revenue", "sales_units", "sales_lines",
        F.coalesce("sales_orders_global", F.lit(0)).alias("sales_orders_global"),
        F.coalesce("sales_customers", F.lit(0)).alias("sales_customers"),
    ).withColumn("aov", F.try_divide(F.col("sales_revenue"),
                                     F.nullif(F.col("sales_orders_global"), F.lit(0))))


def returns_by(kept: DataFrame, key: str) -> DataFrame:
    return return_lines(kept).groupBy(key).agg(*_sales_measures("returns"))


def product_descriptions(kept: DataFrame) -> DataFrame:
    """Modal description per product; ties go to the smallest text.

    Two aggregations, no window: count per (product, description), then per
    product ``min(struct(-count, description))``.
    """
    s = sale_lines(kept).filter(F.col("description").isNotNull() & (F.col("description") != ""))
    per_desc = s.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    best = per_desc.groupBy("stock_code").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("description").alias("d"))).alias("b"),
        F.count(F.lit(1)).alias("variants"))
    return best.select("stock_code",
                       F.col("b.d").alias("product_description"),
                       (-F.col("b.neg")).alias("support_rows"),
                       "variants")


def invoice_product_month(kept: DataFrame) -> DataFrame:
    return sale_lines(kept).groupBy("invoice", "stock_code", "month").agg(
        F.sum("line_value").cast("double").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"))


def month_spanning_invoices(kept: DataFrame) -> DataFrame:
    g = sale_lines(kept).groupBy("invoice").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count_distinct("month").alias("months"))
    return g.filter(F.col("months") > 1)


def conflicting_invoices(kept: DataFrame) -> DataFrame:
    """Sale invoices with more than one customer or more than one country.

    NULL country counts as a value when another value exists: distinct countries
    = distinct non-NULL + (1 if any NULL).
    """
    g = sale_lines(kept).groupBy("invoice").agg(
        F.count_distinct("customer_id").alias("customers"),
        (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).alias("countries"),
        F.count(F.lit(1)).alias("lines"))
    return g.filter((F.col("customers") > 1) | (F.col("countries") > 1))


CUBE_DIMENSIONS = ("month", "country", "stock_code")


def _cube_sums(lines: DataFrame, *cell: str) -> DataFrame:
    return lines.groupBy(*cell).agg(F.sum("line_value").alias("value"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))


def _cube_by_product(sold: DataFrame) -> DataFrame:
    """Rows of the cube for single products.

    An order or customer counts once in a row, though it may have lines in several
    of the row's cells: it is counted in the first of these.  So a cell has one
    count for each choice of dimensions, and these add up like sums."""
    # Taken from the last: "by_month" needs the order that "alone" has sorted already.
    choices = {"both": ("month", "country"), "by_country": ("country",), "by_month": ("month",), "alone": ()}
    parts, sums = _cube_sums(sold, *CUBE_DIMENSIONS), ["value", "units", "n"]
    for key in ("invoice", "customer_id"):
        uses = sold.filter(F.col(key).isNotNull()).select(*CUBE_DIMENSIONS, key).distinct()
        for name, chosen in reversed(choices.items()):
            if name == "both":
                uses = uses.withColumn("both", F.lit(1))
            else:
                cells = Window.partitionBy("stock_code", key, *chosen).orderBy(*[c for c in ("month", "country") if c not in chosen])
                uses = uses.withColumn(name, (F.row_number().over(cells) == 1).cast("int"))
        counts = uses.groupBy(*CUBE_DIMENSIONS).agg(*[F.sum(name).alias(f"{key}_{name}") for name in choices])
        parts = parts.unionByName(counts, allowMissingColumns=True)
        sums += [f"{key}_{name}" for name in choices]
    cells = parts.groupBy(*CUBE_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums])
    rows = cells.groupingSets([[*chosen, "stock_code"] for chosen in choices.values()], *CUBE_DIMENSIONS).agg(
        F.grouping("month").alias("all_months"), F.grouping("country").alias("all_countries"), *[F.sum(c).alias(c) for c in sums])
    all_months, all_countries = F.col("all_months") == 1, F.col("all_countries") == 1

    def count(key: str) -> Column:
        return (F.when(all_months & all_countries, F.col(f"{key}_alone")).when(all_months, F.col(f"{key}_by_country"))
                .when(all_countries, F.col(f"{key}_by_month")).otherwise(F.col(f"{key}_both")))

    return rows.select(*CUBE_DIMENSIONS, all_countries.alias("all_countries"), "value", "units", "n",
                       count("invoice").alias("orders"), F.coalesce(count("customer_id"), F.lit(0)).alias("customers"))


def _cube_of_all_products(sold: DataFrame) -> DataFrame:
    """Rows of the cube for all products together: one for each month and market at most."""
    cell = ("month", "country")
    level = F.grouping_id().alias("level")
    parts = _cube_sums(sold, *cell).cube(*cell).agg(level, *[F.sum(c).alias(c) for c in ("value", "units", "n")])
    for key, name in (("invoice", "orders"), ("customer_id", "customers")):
        counts = sold.select(*cell, key).distinct().cube(*cell).agg(level, F.count_distinct(key).alias(name))
        parts = parts.unionByName(counts, allowMissingColumns=True)
    rows = parts.groupBy(*cell, "level").agg(*[F.sum(c).alias(c) for c in ("value", "units", "n", "orders", "customers")])
    return rows.filter("n IS NOT NULL").select(
        "month", "country", F.lit(None).cast("string").alias("stock_code"),
        (F.col("level").bitwiseAND(1) == 1).alias("all_countries"), "value", "units", "n", "orders", "customers")


def sales_cube(kept: DataFrame) -> DataFrame:
    """Sales, orders and customers for every choice of month, market and product."""
    sold = sale_lines(kept)
    rows = _cube_by_product(sold).unionByName(_cube_of_all_products(sold))
    revenue = F.col("value").cast("double")
    return rows.select(
        *CUBE_DIMENSIONS, "all_countries", revenue.alias("sales_revenue"), F.col("units").alias("sales_units"),
        F.col("n").alias("sales_lines"), F.col("orders").alias("sales_orders"), F.col("customers").alias("sales_customers"),
        (revenue / F.col("orders")).alias("aov"))


def double_counted_sales(raw: DataFrame) -> DataFrame:
    """Invoices with sale lines that differ only in edge white space or case, so
    that removing exact repeats left more than one of them."""
    text = [F.upper(c).alias(c) for c in ("invoice", "stock_code", "description", "country")]
    sold = sale_lines(normalise(distinct_lines(raw).withColumn("customer_number", F.col("customer_id"))))
    alike = sold.groupBy(*text, "customer_number", "invoice_date", "quantity", "unit_price").agg(
        F.max("line_value").alias("value"), (F.count(F.lit(1)) - 1).alias("extra"))
    return alike.filter(F.col("extra") > 0).groupBy("invoice").agg(
        F.sum("extra").alias("extra_lines"), F.sum(F.col("extra") * F.col("quantity")).alias("extra_units"),
        F.sum(F.col("extra") * F.col("value")).cast("double").alias("extra_revenue"))
