"""The dependency graph of the analytics, built lazily once per run.

``Marts`` holds one DataFrame per intermediate or published table.  Each is
defined on first use from the tables it depends on, so a job that needs only
the daily series never plans clustering.  The kept-line fact is written once, as
Parquet under the checkpoint location, and every table reads the columns it needs
from there instead of removing repeats anew.  With ``one_pass=True`` nothing is
stored: for jobs that read the lines once.  ``columns`` names those of the fact that
a job needs, and the others are neither computed nor stored.  ``materialise=True`` (the full batch
run) also stores the product mart.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.operators import (clustering, customers, growth, kpis, lines, marts, quality,
                                  reconcile, rules, sales)
from ledgerlens.session import scratch_path
from ledgerlens.sources import lines as src


SWEEP_SCHEMA = "k int, silhouette_sampled double, seed_stability_ari double, inertia double"
SEGMENT_SCHEMA = "cluster_id int, customer_key string, monetary_value double, f_recency double, f_frequency double, f_monetary double, label int, segment string"


class Marts:
    def __init__(self, spark: SparkSession, data_dir: str, params: Params | None = None,
                 materialise: bool = False, raw: DataFrame | None = None, one_pass: bool = False,
                 columns: tuple[str, ...] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params or Params()
        self.materialise = materialise
        self._raw = raw
        self.one_pass = one_pass
        self.columns = columns

    # ---- inputs -------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        df = self._raw if self._raw is not None else src.lines_at(self.spark, self.data_dir)
        return src.require_fields(df)

    @cached_property
    def batches(self) -> DataFrame:
        return src.batches_at(self.spark, self.data_dir)

    @cached_property
    def labels(self) -> DataFrame:
        return src.labels_at(self.spark, self.data_dir)

    # ---- line fact ----------------------------------------------------
    @cached_property
    def kept(self) -> DataFrame:
        k = lines.kept_lines(self.raw)
        if self.columns:
            k = k.select(*self.columns)
        if self.one_pass:
            return k
        # Several passes read the fact, each a few of its columns.
        path = scratch_path(self.spark, "line-fact")
        k.write.parquet(path)
        return self.spark.read.schema(k.schema).parquet(path)

    @cached_property
    def raw_rows(self):
        return self.raw.select(F.count(F.lit(1))).scalar()

    # ---- orders and series --------------------------------------------
    @cached_property
    def orders(self) -> DataFrame:
        o = sales.order_facts(self.kept)
        return o if self.one_pass else o.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def daily(self) -> DataFrame:
        return sales.daily_sales(self.kept)

    @cached_property
    def monthly(self) -> DataFrame:
        return sales.monthly_sales(self.kept)

    # ---- products and markets ------------------------------------------
    @cached_property
    def product_sales(self) -> DataFrame:
        return sales.product_sales(self.kept)

    @cached_property
    def product_monthly(self) -> DataFrame:
        return sales.product_monthly(self.kept)

    @cached_property
    def country_sales(self) -> DataFrame:
        return sales.country_sales(self.kept, self.orders)

    @cached_property
    def country_monthly(self) -> DataFrame:
        return sales.country_monthly(self.kept)

    @cached_property
    def returns_product(self) -> DataFrame:
        return sales.returns_by(self.kept, "stock_code")

    @cached_property
    def returns_country(self) -> DataFrame:
        return sales.returns_by(self.kept, "country")

    @cached_property
    def descriptions(self) -> DataFrame:
        return sales.product_descriptions(self.kept)

    @cached_property
    def product_growth(self) -> DataFrame:
        return growth.product_growth(self.kept, self.params)

    @cached_property
    def country_growth(self) -> DataFrame:
        return growth.country_growth(self.kept, self.orders, self.params)

    @cached_property
    def comparable_growth(self) -> DataFrame:
        return growth.comparable_growth(self.kept, self.params)

    @cached_property
    def products(self) -> DataFrame:
        p = marts.product_metrics(self.kept, self.params)
        return p.checkpoint(eager=True) if self.materialise else p

    @cached_property
    def countries(self) -> DataFrame:
        return marts.country_metrics(self.kept, self.orders, self.params)

    @cached_property
    def pareto(self) -> DataFrame:
        return marts.product_pareto(self.product_sales, self.params).select(
            "stock_code", "rank", "sales_revenue", "revenue_share", "cumulative_revenue_share")

    # ---- customers ------------------------------------------------------
    @cached_property
    def rfm_by_id(self) -> DataFrame:
        r = customers.customer_rfm_by_id(self.kept, self.orders, self.params)
        # Several customer tables read it.  The surrogate-key step checkpoints its
        # input, so a lost cached block is recomputed the same and cheaply.
        return r.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def customer_values(self) -> DataFrame:
        return customers.customer_values(self.kept, self.orders)

    @cached_property
    def rfm(self) -> DataFrame:
        return customers.customer_rfm(self.rfm_by_id)

    @cached_property
    def spend_windows(self) -> DataFrame:
        return customers.spend_windows(self.rfm_by_id, self.orders, self.params)

    @cached_property
    def percentiles(self) -> DataFrame:
        return customers.percentiles(self.rfm_by_id, self.params)

    @cached_property
    def features(self) -> DataFrame:
        return clustering.scaled_features(self.rfm)

    @cached_property
    def segments_full(self) -> DataFrame:
        # Built from checkpointed features and literal centres: a short lineage.
        return clustering.segment_assignments(self.features, self.labels, self.params).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def segments(self) -> DataFrame:
        return self.segments_full.select("customer_key", "cluster_id", "segment")

    @cached_property
    def k_sweep(self) -> DataFrame:
        return clustering.k_sweep(self.features, self.params)

    @cached_property
    def profiles(self) -> DataFrame:
        return clustering.cluster_profiles(self.rfm, self.segments, self.params)

    @cached_property
    def silhouette(self) -> DataFrame:
        return clustering.segment_silhouette(self.segments_full, max(self.params.silhouette_sample, 4000),
                                             self.params.seed)

    def _risk(self, with_segments: bool) -> DataFrame:
        segs = self.segments if with_segments else None
        return customers.customer_risk(self.rfm_by_id, self.spend_windows, self.percentiles, segs, self.params)

    @cached_property
    def risk(self) -> DataFrame:
        return self._risk(True)

    @cached_property
    def risk_without_segments(self) -> DataFrame:
        """The same scores without the clustered segment, so nothing is fitted."""
        return self._risk(False)

    @cached_property
    def risk_inputs(self) -> DataFrame:
        j = (self.rfm_by_id.join(self.spend_windows.select("customer_key", "activity_decline"), "customer_key")
             .join(self.percentiles.select("customer_key", "recency_pct", "monetary_pct"), "customer_key"))
        return j.join(self.risk.select("customer_key", "risk_score"), "customer_key")

    @cached_property
    def customer_returns(self) -> DataFrame:
        return customers.customer_returns(self.kept)

    # ---- KPIs -----------------------------------------------------------
    @cached_property
    def kpi_core(self) -> DataFrame:
        return kpis.kpi_sales_core(self.kept)

    @cached_property
    def kpi_rates(self) -> DataFrame:
        return kpis.kpi_rates(self.kept, self.customer_values, self.product_sales, self.params)

    @cached_property
    def kpi_coverage(self) -> DataFrame:
        return kpis.kpi_coverage(self.kept)

    @cached_property
    def cancellations(self) -> DataFrame:
        return kpis.cancellation_summary(self.kept)

    # ---- audit ----------------------------------------------------------
    @cached_property
    def record_types(self) -> DataFrame:
        return quality.record_type_counts(self.kept)

    @cached_property
    def dup_impact(self) -> DataFrame:
        return quality.dup_impact(self.kept, self.raw)

    @cached_property
    def per_sheet(self) -> DataFrame:
        """Copies of each distinct line per sheet; shared by the audit tables."""
        return quality.per_sheet_patterns(self.raw).persist(StorageLevel.MEMORY_AND_DISK)

    # ---- rules ----------------------------------------------------------
    @cached_property
    def opportunities(self) -> DataFrame:
        return rules.opportunities(self.risk_without_segments, self.countries, self.products, self.kpi_rates, self.params)

    @cached_property
    def recommendations(self) -> DataFrame:
        return rules.segment_recommendations(self.profiles, self.rfm, self.params)

    # ---- reconciliation -------------------------------------------------
    @cached_property
    def checks(self) -> DataFrame:
        return reconcile.reconciliation_checks(
            self.kept, self.raw_rows, self.orders, self.daily, self.record_types, self.kpi_core,
            self.kpi_coverage, self.rfm_by_id, self.profiles, self.risk_inputs, self.dup_impact,
            self.kpi_rates, self.product_sales, self.returns_product, self.params)


class Unfitted(Marts):
    """The same tables with empty clusterings: for checks that only need columns."""

    @cached_property
    def k_sweep(self) -> DataFrame:
        return self.spark.createDataFrame([], SWEEP_SCHEMA)

    @cached_property
    def segments_full(self) -> DataFrame:
        return self.spark.createDataFrame([], SEGMENT_SCHEMA)
