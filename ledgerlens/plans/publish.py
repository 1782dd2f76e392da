"""The full batch job: build every mart, reconcile, check contracts, publish.

Nothing is written until every blocking reconciliation check and the output
contract check pass.  Tables are written as zstd Parquet and the three summaries
as one-line JSON documents, in a new folder under ``out_dir/runs``.  A record in
``out_dir/published`` comes last and replaces the former run for all readers at
once, so a failed write never leaves them old and new tables mixed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import kpis, quality, reconcile
from ledgerlens.plans.marts import Marts
from ledgerlens.sources import lines as src
from ledgerlens.sources.lineage import file_lineage, fingerprint
from ledgerlens.session import table_path

# Columns each consumer-facing table must carry for the dashboard and report.
REQUIRED_COLUMNS = {
    "time_series_daily": ("day", "sales_revenue", "sales_orders"),
    "customer_rfm": ("customer_key", "recency", "frequency_orders", "monetary_value", "cluster_id"),
    "customer_risk": ("customer_key", "segment", "risk_level", "risk_score", "risk_priority", "customer_value",
                      "recency", "frequency_orders", "recommended_action", "is_high_value_at_risk"),
    "cluster_profiles": ("segment", "customers", "revenue", "revenue_share", "avg_monetary", "avg_frequency",
                         "avg_recency_days"),
    "product_monthly_metrics": ("stock_code", "month", "sales_revenue"),
    "country_monthly_metrics": ("country", "month", "sales_revenue"),
    "return_country_metrics": ("country", "returns_revenue"),
    "return_product_metrics": ("stock_code", "returns_revenue", "returns_units", "returns_lines"),
    "opportunities": ("category", "subject", "evidence_value", "priority", "evidence"),
    "recommendations": ("segment", "customers", "revenue", "rule", "priority", "observation", "recommended_action"),
}


class ContractError(AssertionError):
    """A consumer-facing table lacks a required column; nothing was published."""


class InputError(AssertionError):
    """The input is empty or holds values the analytics cannot use."""


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise InputError(f"{what} has no rows")


def require_finite(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail when any listed column holds NaN, an infinity or NULL."""
    bad = None
    for c in columns:
        e = F.col(c).isNull() | F.isnan(F.col(c).cast("double")) | (F.abs(F.col(c).cast("double")) == float("inf"))
        bad = e if bad is None else bad | e
    if not df.filter(bad).isEmpty():
        raise InputError(f"{what} holds NaN, infinite or missing values in {columns}")


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the last run that was published whole."""
    runs = spark.read.schema("run string").parquet(f"{out_dir}/published")
    return f"{out_dir}/runs/{runs.agg(F.max('run')).first()[0]}"


def load_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published table for a consumer, checked for its required columns."""
    df = spark.read.parquet(f"{latest_run(spark, out_dir)}/{name}")
    missing = set(REQUIRED_COLUMNS.get(name, ())) - set(df.columns)
    if missing:
        raise ContractError(f"{name} lacks required columns: {sorted(missing)}")
    return df


def load_summary(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A published JSON summary (one row)."""
    return spark.read.json(f"{latest_run(spark, out_dir)}/{name}.json")


def published_tables(m: Marts) -> dict[str, DataFrame]:
    """The sixteen tables, keyed by published name (raw customer ids dropped)."""
    rfm_table = (m.rfm.join(m.segments.select("customer_key", "cluster_id"), "customer_key", "left")
                 .join(m.risk.select("customer_key", "risk_score", "risk_level", "activity_decline"),
                       "customer_key", "left")
                 .select("customer_key", "recency", "frequency_orders", "monetary_value", "first_purchase",
                         "last_purchase", "cluster_id", "risk_score", "risk_level", "activity_decline",
                         "return_value", "return_lines"))
    return {
        "time_series_daily": m.daily,
        "time_series_monthly": m.monthly,
        "customer_rfm": rfm_table,
        "customer_segments": m.segments,
        "clustering_evaluation": m.k_sweep,
        "cluster_profiles": m.profiles,
        "product_metrics": m.products,
        "product_monthly_metrics": m.product_monthly,
        "country_metrics": m.countries,
        "country_monthly_metrics": m.country_monthly,
        "return_product_metrics": m.returns_product,
        "return_country_metrics": m.returns_country,
        "customer_risk": m.risk,
        "opportunities": m.opportunities,
        "recommendations": m.recommendations,
        "order_metrics": m.orders.drop("customer_id"),
    }


def contract_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, present) for every required column.

    Only schemas are inspected: no table is computed for this check.
    """
    rows = []
    for name, cols in REQUIRED_COLUMNS.items():
        have = set(tables[name].columns) if name in tables else set()
        rows += [(name, c, c in have) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def enforce_contract(check: DataFrame) -> None:
    missing = [(r["table_name"], r["column_name"]) for r in check.filter(~F.col("present")).collect()]
    if missing:
        raise ContractError(f"published tables lack required columns: {missing}")


def _no_nan(df: DataFrame) -> DataFrame:
    """NaN and infinities become NULL so the JSON holds only valid numbers."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def kpi_summary(m: Marts) -> DataFrame:
    """One row: every KPI of the core, rate and coverage tables plus the
    definition of each headline KPI.  Each source is a one-row aggregate, so
    the three rows are collected once and combined."""
    core, rates, cov = m.kpi_core, m.kpi_rates, m.kpi_coverage
    values = {}
    for df in (core, rates, cov):
        values.update(df.first().asDict())
    values["formulas"] = dict(kpis.KPI_DEFINITIONS)
    schema = T.StructType(core.schema.fields + rates.schema.fields + cov.schema.fields
                          + [T.StructField("formulas", T.MapType(T.StringType(), T.StringType()))])
    return _no_nan(m.spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema))


def validation_report(m: Marts, checks: DataFrame, lineage: DataFrame) -> DataFrame:
    """One nested row: counts, date range, missing values, repeats, signals,
    per-batch diagnostics, checks, first batch schema, and number, size and
    fingerprint of the source files (``file_lineage`` lists them)."""
    spark = m.spark
    hist = quality.dup_multiplicity_histogram(m.kept)
    missing = quality.missing_by_column(m.raw)
    diag = quality.sheet_diagnostics(m.raw, m.kept, m.batches, m.per_sheet)
    signals = quality.signal_counts(m.kept)
    schema_rows = src.first_batch_schema(m.batches, m.raw)
    schema_df = spark.createDataFrame(schema_rows, "delivered string, canonical string, spark_type string")

    def arr(df: DataFrame, *cols: str):
        return df.select(F.collect_list(F.struct(*cols))).scalar()

    kept_n = m.kept.select(F.count(F.lit(1))).scalar()
    raw = m.raw.agg(F.count(F.lit(1)).alias("n"), F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    sale = m.kept.filter(F.col("is_sale"))
    one = spark.range(1).select(
        raw.select("n").scalar().alias("rows_raw"),
        kept_n.alias("rows_after_dedup"),
        (raw.select("n").scalar() - kept_n).alias("duplicate_rows_removed"),
        hist.select(F.coalesce(F.sum("patterns"), F.lit(0))).scalar().alias("repeated_patterns"),
        hist.select(F.coalesce(F.max("copies"), F.lit(1))).scalar().alias("max_copies"),
        arr(hist.orderBy("copies"), "copies", "patterns").alias("copies_histogram"),
        raw.select("lo").scalar().alias("date_min"),
        raw.select("hi").scalar().alias("date_max"),
        sale.select(F.date_add(F.to_date(F.max("invoice_date")), 1)).scalar().alias("rfm_reference_date"),
        arr(missing, "column_name", "missing", "present", "coverage").alias("missing_values"),
        signals.select(F.struct(*signals.columns)).scalar().alias("signals"),
        m.dup_impact.select(F.struct(*m.dup_impact.columns)).scalar().alias("duplicate_impact"),
        arr(m.record_types, "record_type", "rows", "duplicates", "signed_value").alias("record_types"),
        arr(quality.record_types_by_sheet(m.raw, m.per_sheet), "sheet_id", "record_type", "rows", "duplicates")
        .alias("record_types_by_batch"),
        arr(diag, *diag.columns).alias("batches"),
        m.orders.select(F.count(F.lit(1))).scalar().alias("distinct_sale_invoices"),
        sale.select(F.count_distinct("customer_id")).scalar().alias("distinct_customers_on_sales"),
        sale.select(F.count_distinct("stock_code")).scalar().alias("distinct_products_on_sales"),
        sale.select(F.count_distinct("country")).scalar().alias("distinct_countries_on_sales"),
        arr(m.products.filter(F.col("unusual_volume_flag")).orderBy(F.col("sales_units").desc(), "stock_code").limit(20),
            "stock_code", "product_description", "sales_units", "sales_orders", "sales_revenue").alias("unusual_volume_products"),
        arr(checks, "check_name", "lhs", "rhs", "ok", "blocking").alias("checks"),
        arr(schema_df, "delivered", "canonical", "spark_type").alias("first_batch_schema"),
        fingerprint(lineage).select(F.struct("files", "bytes", "fingerprint")).scalar().alias("source_files"),
    )
    return one


def run(spark: SparkSession, data_dir: str, out_dir: str, m: Marts | None = None, writers: int = 4) -> DataFrame:
    """Build, reconcile, check and publish; returns (output_name, rows).  The
    run's folder also holds ``source_files``, the list of files it has read."""
    m = m or Marts(spark, data_dir, materialise=True)
    require_rows(m.raw, "invoice_lines")
    require_rows(m.batches, "line_batches")
    # The check table is a handful of rows: collect once, gate, and keep the
    # collected rows for the report (no recomputation of the checks).
    rows = reconcile.enforce(m.checks)
    checks = spark.createDataFrame(rows, m.checks.schema)
    tables = published_tables(m)
    require_finite(tables["clustering_evaluation"], ["silhouette_sampled", "seed_stability_ari", "inertia"],
                   "clustering evaluation")
    require_finite(m.features, ["f_recency", "f_frequency", "f_monetary"], "clustering features")
    require_finite(tables["customer_rfm"], ["recency", "frequency_orders", "monetary_value", "risk_score"],
                   "customer profiles")
    enforce_contract(contract_check(spark, tables))
    lineage = file_lineage(spark, [table_path(data_dir, "invoice_lines"), table_path(data_dir, "line_batches")])
    run_id = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    run_dir = f"{out_dir}/runs/{run_id}"
    lineage.write.parquet(f"{run_dir}/source_files")
    lineage = spark.read.parquet(f"{run_dir}/source_files")
    summaries = {
        "kpi_summary": kpi_summary(m),
        "cancellation_return_summary": _no_nan(m.cancellations),
        "validation_report": _no_nan(validation_report(m, checks, lineage)),
    }

    def write_table(item):
        name, df = item
        path = f"{run_dir}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return name, spark.read.parquet(path).count()

    def write_summary(item):
        name, df = item
        path = f"{run_dir}/{name}.json"
        df.coalesce(1).write.json(path, ignoreNullFields=False)
        return name, spark.read.json(path).count()

    # The writes are independent jobs over small marts: submitting them
    # together keeps the executors busy instead of idling between jobs.
    with ThreadPoolExecutor(max_workers=writers) as pool:
        counts = list(pool.map(write_table, tables.items()))
        counts += list(pool.map(write_summary, summaries.items()))
    spark.createDataFrame([(run_id,)], "run string").coalesce(1).write.mode("append").parquet(f"{out_dir}/published")
    return spark.createDataFrame(counts, "output_name string, rows bigint")
