"""The classified line fact and exact-repeat removal.

Identity of a line is its eight raw source columns (untrimmed, case kept, NULL
equal to NULL).  Of each set of identical lines one copy is kept, from the
smallest sheet_id.  Repeats are removed by aggregation on the full row rather
than by a window, so copies of a line need no memory however many there are.  Normalising
(trimming, classifying) happens after that, on the kept lines only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import classify as C
from ledgerlens.functions.text import customer_text, month_of, trim_ws
from ledgerlens.sources.lines import LINE_COLUMNS

# Exact line value: quantity x price, rounded to 4 places.  Decimal sums do not
# depend on partitioning or arrival order, unlike floating-point sums.
VALUE_TYPE = "decimal(18,4)"


def line_value(quantity: Column, unit_price: Column) -> Column:
    return F.round(quantity * unit_price, 4).cast(VALUE_TYPE)


def as_double(col: Column) -> Column:
    return col.cast("double")


def meet(raw: DataFrame) -> DataFrame:
    """The same rows, dealt by invoice, so that copies of a line are in one partition.

    Most lines have no copy, so combining them before the shuffle would hold a whole
    input split in memory and save little.  Lines of an invoice stay together, so
    later sums by invoice send about one row for each."""
    return raw.repartition("invoice")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw line: first sheet_id and number of copies."""
    return meet(raw).groupBy(*LINE_COLUMNS).agg(
        F.min("sheet_id").alias("sheet_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def normalise(df: DataFrame) -> DataFrame:
    """Trim strings, value and classify lines (any extra columns are kept)."""
    extra = [c for c in df.columns if c not in LINE_COLUMNS and c != "sheet_id"]
    trimmed = df.select(
        "sheet_id",
        trim_ws("invoice").alias("invoice"),
        trim_ws("stock_code").alias("stock_code"),
        trim_ws("description").alias("description"),
        "quantity", "invoice_date", "unit_price",
        customer_text("customer_id").alias("customer_id"),
        trim_ws("country").alias("country"),
        *extra,
    )
    # The class is a long expression that flags and filters use many times over.
    # As the output of a generator it is computed once a line; as a plain column
    # the optimizer would copy it into each use.  A generator does not share what
    # its expression repeats, so it is given the texts in upper case.
    upper = trimmed.withColumns({"_code": F.upper("stock_code"), "_text": F.upper("description")})
    pclass = C.class_of_upper(F.col("_code"), F.col("_text"))
    with_class = upper.select(*trimmed.columns, F.inline(F.array(F.struct(pclass.alias("product_classification")))))
    inv, q, p, pc = (F.col("invoice"), F.col("quantity"), F.col("unit_price"),
                     F.col("product_classification"))
    return with_class.withColumns({
        "line_value": line_value(q, p),
        "record_type": C.record_type(inv, q, p, pc),
        **C.line_flags(inv, q, p, pc),
        "day": F.to_date("invoice_date"),
        "month": month_of("invoice_date"),
    })


def kept_lines(raw: DataFrame) -> DataFrame:
    """The de-duplicated, classified lines every mart is built from."""
    return normalise(distinct_lines(raw))


def sale_lines(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("is_sale"))


def return_lines(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("is_return"))


FACT_COLUMNS = ("sheet_id", "invoice", "stock_code", "description", "quantity",
                "invoice_date", "unit_price", "customer_id", "country")


def classify_lines(raw: DataFrame) -> DataFrame:
    """Every raw line, normalised, classified and flagged; repeats included.

    The kept copy of a line is one from the smallest sheet_id; copies of a line within
    a sheet are equal in all columns.
    """
    copies = Window.partitionBy(*LINE_COLUMNS).orderBy("sheet_id")
    flagged = meet(raw.select("sheet_id", *LINE_COLUMNS)).withColumn("is_duplicate", F.row_number().over(copies) > 1)
    fact = normalise(flagged)
    return fact.select(
        *FACT_COLUMNS,
        as_double(F.col("line_value")).alias("line_value"),
        "product_classification", "record_type",
        "is_sale", "is_return", "is_service_sale", "is_service_return", "is_duplicate",
    )
