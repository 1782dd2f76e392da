"""Declared-schema readers for invoice lines, batches and segment names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import customer_text
from ledgerlens.session import table_path

# The eight columns that identify a delivered line, in delivery order.
LINE_COLUMNS = ("invoice", "stock_code", "description", "quantity",
                "invoice_date", "unit_price", "customer_id", "country")

# Source header of each canonical column, as the shop export names them.
SOURCE_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "customer_id",
    "Country": "country",
}

LINE_SCHEMA = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

BATCH_SCHEMA = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_sha256", T.StringType()),
    T.StructField("delivered_columns", T.ArrayType(T.StringType())),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("segment", T.StringType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines with the declared schema (no inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_delivered_csv(spark: SparkSession, path: str, sheet_id: int) -> DataFrame:
    """A batch as exported (source headers), mapped to canonical names.

    Values are read as text and converted with ``try_cast`` so unparseable
    numbers and dates become NULL and are caught by :func:`require_fields`.
    """
    raw = spark.read.option("header", "true").csv(path)
    missing = set(SOURCE_HEADERS) - set(raw.columns)
    if missing:
        raise ValueError(f"delivered batch lacks columns: {sorted(missing)}")
    d = raw.withColumnsRenamed(SOURCE_HEADERS)
    return d.select(
        F.lit(sheet_id).cast("bigint").alias("sheet_id"),
        F.col("invoice"), F.col("stock_code"), F.col("description"),
        F.col("quantity").try_cast("bigint").alias("quantity"),
        F.try_to_timestamp(F.col("invoice_date")).cast("timestamp_ntz").alias("invoice_date"),
        F.col("unit_price").try_cast("double").alias("unit_price"),
        F.col("customer_id").try_cast("double").alias("customer_id"),
        F.col("country"),
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABEL_SCHEMA).parquet(path)


def lines_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "invoice_lines"))


def batches_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batches(spark, table_path(data_dir, "line_batches"))


def labels_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labels(spark, table_path(data_dir, "segment_labels"))


def require_fields(lines: DataFrame) -> DataFrame:
    """Fail the job (at execution, inside the scan's stage) on unusable lines.

    Quantity, invoice date and unit price must be present; a NULL here means the
    source value was missing or could not be parsed.
    """
    bad = F.col("quantity").isNull() | F.col("invoice_date").isNull() | F.col("unit_price").isNull()
    guard = F.when(bad, F.raise_error(F.lit("invoice line with missing or unparseable quantity, date or price")))
    return lines.withColumn("quantity", F.coalesce(guard.cast("bigint"), F.col("quantity")))


def check_headers(batches: DataFrame) -> None:
    """Every batch must deliver exactly the eight source headers, which map
    onto the canonical columns.  One row per delivery: a small collect."""
    for r in batches.select("sheet_id", "delivered_columns").collect():
        cols = list(r["delivered_columns"] or [])
        unknown = [c for c in cols if c not in SOURCE_HEADERS]
        missing = [c for c in SOURCE_HEADERS if c not in cols]
        if unknown or missing:
            raise ValueError(f"batch {r['sheet_id']}: unknown headers {unknown}, missing {missing}")


def ingest(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Every delivered line with its batch's name and arrival time, repeats kept.

    The delivered headers of every batch are checked against the canonical
    mapping first.  Strings are passed through untouched; the customer number
    becomes the text of its integer value.  A line whose sheet_id names no
    batch fails the job.
    """
    check_headers(batches)
    meta = batches.select("sheet_id", "sheet_name", "received_at")
    joined = require_fields(lines).join(meta, "sheet_id", "left")
    orphan = F.when(F.col("sheet_name").isNull() & F.col("received_at").isNull(),
                    F.raise_error(F.lit("invoice line whose sheet_id has no delivered batch")))
    return joined.select(
        F.coalesce(orphan.cast("bigint"), F.col("sheet_id")).alias("sheet_id"),
        "sheet_name", "received_at",
        "invoice", "stock_code", "description", "quantity", "invoice_date", "unit_price",
        customer_text("customer_id").alias("customer_id"),
        "country",
    )


def record_schema(batches: DataFrame, lines: DataFrame, path: str) -> None:
    """Writes the names and types of the first batch's columns, so that a later
    change in deliveries can be told."""
    rows = first_batch_schema(batches, lines)
    found = lines.sparkSession.createDataFrame(rows, "delivered_column string, column_name string, column_type string")
    found.coalesce(1).write.mode("overwrite").parquet(path)


def first_batch_schema(batches: DataFrame, lines: DataFrame) -> list[tuple[str, str, str]]:
    """(delivered header, canonical name, Spark type) of the first batch's columns."""
    row = batches.orderBy("received_at", "sheet_id").select("delivered_columns").first()
    headers = list(row[0]) if row and row[0] else list(SOURCE_HEADERS)
    types = dict(lines.dtypes)
    return [(h, SOURCE_HEADERS.get(h, h), types.get(SOURCE_HEADERS.get(h, h), "missing")) for h in headers]
