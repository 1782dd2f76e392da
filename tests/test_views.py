"""Dashboard and report views over small tables made up for the tests."""

import pytest

from ledgerlens.config import Params
from ledgerlens.operators import approx, views


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(0, "Lapsed", 30, 0.1, 5.0, 1.0, 300.0), (3, "High-Value Active", 10, 0.9, 90.0, 8.0, 20.0)]
    return spark.createDataFrame(rows, "cluster_id int, segment string, customers long, revenue_share double, avg_monetary double, avg_frequency double, avg_recency_days double")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("b", "MUG", 70.0), ("a", None, 70.0), ("c", "CUP", 5.0)], "stock_code string, product_description string, sales_revenue double")


@pytest.fixture(scope="module")
def countries(spark):
    return spark.createDataFrame([("United Kingdom", 100.0, 0.8), (None, 25.0, 0.2)], "country string, sales_revenue double, revenue_share double")


def plain(rows):
    return [tuple(r) for r in rows.collect()]


def test_insight_facts(spark, products, countries, profiles):
    growth = spark.createDataFrame([(0.25,)], "growth double")
    assert plain(views.insight_facts(products, countries, profiles, growth, Params())) == [("a", 70.0, 0.8, 10, 0.9, 0.25)]


def test_opportunities_start_with_the_featured_category(spark):
    featured = Params().featured_category
    rows = [("Growing market", "Norway", "Medium"), ("Growing market", "France", "Medium"), (featured, None, "Low"), ("Concentration", None, "High")]
    found = plain(views.ordered_opportunities(spark.createDataFrame(rows, "category string, subject string, priority string"), Params()))
    assert [(at, category, subject) for at, category, subject, _ in found] == [(1, featured, None), (2, "Concentration", None), (3, "Growing market", "France"), (4, "Growing market", "Norway")]


def test_recommendations_by_priority_and_segment(spark):
    recs = spark.createDataFrame([("B", "Low"), ("C", "High"), ("A", "High")], "segment string, priority string")
    assert plain(views.ordered_recommendations(recs)) == [(1, "A", "High"), (2, "C", "High"), (3, "B", "Low")]
    assert plain(views.ordered_recommendations(recs, ("B", "C"))) == [(1, "C", "High"), (2, "B", "Low")]


def test_segment_cards_share_all_customers(profiles):
    assert plain(views.segment_profile_view(profiles, ("Lapsed",))) == [("Lapsed", 30, 0.75, 0.1, 5.0, 1.0, 300.0)]


def test_filter_options_are_sorted_and_distinct(spark, countries, products):
    labels = spark.createDataFrame([("Lapsed",), ("Lapsed",)], "segment string")
    found = plain(views.dashboard_filter_options(countries, products, labels))
    assert [row[:2] for row in found] == [("country", "United Kingdom"), ("product", "a"), ("product", "b"), ("product", "c"), ("segment", "Lapsed")]
    assert found[2][2] == "MUG · b"


def test_report_tables(spark, profiles, products, countries):
    sweep = spark.createDataFrame([(2, 0.5, 0.9, 1234.5)], "k int, silhouette_sampled double, seed_stability_ari double, inertia double")
    core = spark.createDataFrame([(125.0, 120.0, 5, 4, 25.0, 9)], "gross double, net double, orders long, customers long, aov double, units long")
    rates = spark.createDataFrame([(0.25, 0.5, 0.01)], "comparable_growth double, repeat_customer_rate double, return_line_rate double")
    found = {(r.section, r.position, r.label): (r.value, r.detail) for r in views.report_tables(sweep, profiles, products, countries, core, rates).collect()}
    assert len(found) == 1 + 2 + 3 + 2 + 9
    assert found["k_sweep", 2, "k=2"] == (0.5, "ARI 0.900, inertia 1,234.5")
    assert found["segment", 0, "Lapsed"] == (0.1, "30 customers, mean value 5.00")
    assert found["top_product", 1, "a"][0] == found["top_product", 2, "b"][0] == 70.0
    assert found["key_result", 0, "gross"] == (125.0, None)


def test_merged_sketches_keep_ranks(spark):
    orders = spark.range(30_000).selectExpr("concat('2024-0', 1 + id % 3) AS month", "CAST(hash(id) % 100000 AS double) AS order_value").cache()
    found = approx.order_value_quantiles(orders).collect()
    assert len(found) == 4 * len(approx.QUANTILES)
    for month in ("2024-01", "2024-02", "2024-03", None):
        values = sorted(r.order_value for r in orders.collect() if month in (None, r.month))
        for row in found:
            if row.month == month:
                rank = sum(v <= row.value for v in values) / len(values)
                assert abs(rank - row.q) < 0.01, row
