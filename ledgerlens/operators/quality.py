"""Data-quality audit of the delivered lines: repeats, missing values, sign
and price signals, record types and per-batch diagnostics.

Raw-row measures are computed on the distinct-line table weighted by the
number of copies: every copy of a line has the same values and class, so this
is exact and avoids re-scanning and re-classifying every raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.classify import is_c_invoice
from ledgerlens.operators.lines import meet, normalise, sale_lines
from ledgerlens.sources.lines import LINE_COLUMNS


def per_sheet_patterns(raw: DataFrame) -> DataFrame:
    """Copies of each distinct line per sheet, with the line's first sheet.

    The window runs over the aggregated table, where a line has at most one row
    per sheet, so its partitions are bounded by the number of batches.
    """
    ps = meet(raw).groupBy(*LINE_COLUMNS, "sheet_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*LINE_COLUMNS)
    return ps.withColumn("first_sheet", F.min("sheet_id").over(w))


def _dup_columns():
    first = F.col("sheet_id") == F.col("first_sheet")
    return {
        "same": F.col("n") - 1,
        "prior": F.when(first, F.lit(0)).otherwise(F.col("n")),
        "dups": F.when(first, F.col("n") - 1).otherwise(F.col("n")),
    }


def dup_metrics_by_sheet(raw: DataFrame, per_sheet: DataFrame | None = None) -> DataFrame:
    """``per_sheet`` (from :func:`per_sheet_patterns`) may be passed when the
    caller already built it for other audit tables."""
    p = (per_sheet if per_sheet is not None else per_sheet_patterns(raw)).withColumns(_dup_columns())
    return p.groupBy("sheet_id").agg(
        F.sum("n").alias("rows"), F.sum("same").alias("same_sheet"),
        F.sum("prior").alias("prior_sheet"), F.sum("dups").alias("global_duplicates"))


def dup_multiplicity_histogram(kept: DataFrame) -> DataFrame:
    """patterns per copies value, over lines delivered more than once."""
    return (kept.filter(F.col("copies") > 1).groupBy(F.col("copies"))
            .agg(F.count(F.lit(1)).alias("patterns")))


def dup_impact(kept: DataFrame, raw: DataFrame) -> DataFrame:
    """What removing repeats changes.  Invoices before the removal come from the
    delivered lines themselves, so an invoice lost on the way would show."""
    extra = F.col("copies") - 1
    sale = F.col("is_sale")
    raw_value = F.col("quantity") * F.col("unit_price")
    agg = kept.agg(
        F.sum(extra).alias("removed_rows"),
        F.sum(extra * raw_value).alias("removed_value"),
        F.sum(F.when(sale, extra).otherwise(0)).alias("dup_sale_lines"),
        F.sum(F.when(sale, extra * F.col("line_value"))).cast("double").alias("dup_sale_value"),
        F.sum(F.when(sale, extra * F.col("quantity")).otherwise(0)).alias("dup_sale_units"),
        F.count_distinct(F.when(sale & (extra > 0), F.col("invoice"))).alias("dup_sale_invoices"),
    )
    before = sale_lines(normalise(raw)).select("invoice").distinct()
    after = sale_lines(kept).select("invoice").distinct()
    lost = before.join(after, "invoice", "left_anti").select(F.count(F.lit(1))).scalar()
    return agg.select(
        "removed_rows", F.coalesce("removed_value", F.lit(0.0)).alias("removed_value"),
        "dup_sale_lines", F.coalesce("dup_sale_value", F.lit(0.0)).alias("dup_sale_value"),
        "dup_sale_units", "dup_sale_invoices",
        before.select(F.count(F.lit(1))).scalar().alias("sale_invoices_before"),
        after.select(F.count(F.lit(1))).scalar().alias("sale_invoices_after"),
        lost.alias("lost_sale_invoices"))


def missing_by_column(raw: DataFrame) -> DataFrame:
    """Missing (NULL) values per source column; blanks are values."""
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in LINE_COLUMNS])
    long = agg.unpivot("_rows", list(LINE_COLUMNS), "column_name", "present")
    return long.select(
        "column_name",
        (F.col("_rows") - F.col("present")).alias("missing"),
        "present",
        F.try_divide(F.col("present"), F.nullif(F.col("_rows"), F.lit(0))).cast("double").alias("coverage"))


def signal_counts(kept: DataFrame) -> DataFrame:
    """Sign and price signals over all raw rows (copies counted)."""
    n = F.col("copies")
    c = is_c_invoice(F.col("invoice"))
    q, p = F.col("quantity"), F.col("unit_price")
    v = F.col("line_value")

    def rows(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    return kept.agg(
        rows(c).alias("c_rows"),
        rows(c & (q < 0)).alias("c_negative_qty"),
        rows(c & (q >= 0)).alias("c_nonnegative_qty"),
        rows(q < 0).alias("negative_qty"),
        rows(~c & (q < 0)).alias("negative_qty_not_c"),
        rows((q < 0) & (p == 0)).alias("negative_qty_zero_price"),
        rows(p < 0).alias("negative_price_rows"),
        F.coalesce(F.sum(F.when(p < 0, n * v)), F.lit(0)).cast("double").alias("negative_price_value"),
        F.coalesce(F.sum(F.when(c & (q >= 0), n * v)), F.lit(0)).cast("double").alias("c_nonnegative_value"),
        rows(p == 0).alias("zero_price_rows"),
        F.sum(F.when(~c & (q > 0) & (p == 0), n * q).otherwise(0)).alias("zero_price_positive_units"),
        rows(q == 0).alias("zero_qty_rows"),
        rows(c & (q < 0) & (p > 0)).alias("c_return_value_rows"),
        rows(c & (q < 0) & (p == 0)).alias("c_return_zero_price_rows"),
    )


def record_type_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("record_type").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("duplicates"),
        F.sum(F.col("copies") * F.col("line_value")).cast("double").alias("signed_value"))


def record_types_by_sheet(raw: DataFrame, per_sheet: DataFrame | None = None) -> DataFrame:
    p = (per_sheet if per_sheet is not None else per_sheet_patterns(raw)).withColumns(_dup_columns())
    typed = normalise(p)
    return typed.groupBy("sheet_id", "record_type").agg(
        F.sum("n").alias("rows"), F.sum("dups").alias("duplicates"))


def sheet_diagnostics(raw: DataFrame, kept: DataFrame, batches: DataFrame,
                      per_sheet: DataFrame | None = None) -> DataFrame:
    basic = raw.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"),
        F.count_if(F.col("description").isNull()).alias("missing_description"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"))
    dups = dup_metrics_by_sheet(raw, per_sheet).drop("rows")
    last_sale = sale_lines(kept).groupBy("sheet_id").agg(F.max("invoice_date").alias("last_sale"))
    b = batches.select("sheet_id", "sheet_name")
    j = b.join(basic, "sheet_id", "left").join(dups, "sheet_id", "left").join(last_sale, "sheet_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "sheet_id", "sheet_name", F.coalesce("rows", zero).alias("rows"), "first_date", "last_date",
        F.coalesce("missing_description", zero).alias("missing_description"),
        F.coalesce("missing_customer", zero).alias("missing_customer"),
        F.coalesce("same_sheet", zero).alias("same_sheet"),
        F.coalesce("prior_sheet", zero).alias("prior_sheet"),
        F.coalesce("global_duplicates", zero).alias("global_duplicates"),
        "last_sale")
