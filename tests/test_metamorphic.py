"""Metamorphic properties: re-delivery, reordering and repartitioning of the
input lines leave the marts unchanged."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.marts import Marts
from ledgerlens.sources import lines as src


@pytest.fixture(scope="module")
def base(spark, root):
    d = f"{root}/sf0.001"
    return d, src.lines_at(spark, d)


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_redelivered_batch_changes_no_mart(spark, base):
    d, raw = base
    again = raw.filter(F.col("sheet_id") == 1).withColumn("sheet_id", F.lit(3).cast("bigint"))
    m0 = Marts(spark, d, raw=raw)
    m1 = Marts(spark, d, raw=raw.unionByName(again))
    assert _rows(m0.daily, ["day"]) == _rows(m1.daily, ["day"])
    assert _rows(m0.product_sales, ["stock_code"]) == _rows(m1.product_sales, ["stock_code"])
    assert _rows(m0.orders, ["invoice"]) == _rows(m1.orders, ["invoice"])
    # Every re-delivered row is counted as a repeat.
    r0 = m0.record_types.agg(F.sum("duplicates")).first()[0]
    r1 = m1.record_types.agg(F.sum("duplicates")).first()[0]
    assert r1 - r0 == again.count()


def test_order_and_partitioning_do_not_matter(spark, base):
    d, raw = base
    shuffled = raw.orderBy(F.rand(7)).repartition(7)
    m0 = Marts(spark, d, raw=raw)
    m1 = Marts(spark, d, raw=shuffled)
    assert _rows(m0.monthly, ["month"]) == _rows(m1.monthly, ["month"])
    assert _rows(m0.kpi_core, ["gross"]) == _rows(m1.kpi_core, ["gross"])
    assert _rows(m0.countries, ["country"]) == _rows(m1.countries, ["country"])


def test_split_batch_keeps_totals(spark, base):
    """Moving part of a batch into a new, later batch changes no sale total
    (lines already delivered earlier stay repeats either way)."""
    d, raw = base
    moved = raw.withColumn("sheet_id", F.when((F.col("sheet_id") == 2) & (F.col("quantity") % 2 == 0), F.lit(3))
                           .otherwise(F.col("sheet_id")).cast("bigint"))
    m0 = Marts(spark, d, raw=raw)
    m1 = Marts(spark, d, raw=moved)
    assert _rows(m0.kpi_core, ["gross"]) == _rows(m1.kpi_core, ["gross"])
    assert _rows(m0.daily, ["day"]) == _rows(m1.daily, ["day"])
