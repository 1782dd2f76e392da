"""Run parameters.

Every threshold and window of the analytics is a field here so that a run can
be re-aimed (other data spans, other business rules) without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # Comparable windows, inclusive 'yyyy-MM' months.
    base_months: tuple[str, str] = ("2023-01", "2023-11")
    current_months: tuple[str, str] = ("2024-01", "2024-11")
    # Customer spend windows used for the activity-decline score.
    recent_months: tuple[str, str] = ("2024-06", "2024-11")
    prior_months: tuple[str, str] = ("2023-12", "2024-05")

    # Clustering.
    seed: int = 42
    stability_seed: int = 49
    k_candidates: tuple[int, ...] = (2, 3, 4, 5, 6)
    k_selected: int = 4
    restarts_evaluate: int = 20
    restarts_final: int = 30
    silhouette_sample: int = 2500
    kmeans_max_iter: int = 300
    kmeans_tol: float = 1e-4

    # Risk score weights and bands.
    weight_recency: float = 0.5
    weight_decline: float = 0.3
    weight_returns: float = 0.2
    band_low: float = 50.0
    band_moderate: float = 75.0
    high_value_pct: float = 0.75
    high_value_score: float = 60.0
    decline_action: float = 0.5

    # Opportunity rules.
    market_min_orders: int = 100
    market_min_growth: float = 0.10
    product_min_orders: int = 20
    product_min_growth: float = 0.20
    product_top: int = 10
    customer_concentration: float = 0.25
    customer_concentration_high: float = 0.40
    market_concentration: float = 0.60

    # Unusual volume: many units from very few orders.
    unusual_units: int = 10000
    unusual_orders: int = 5

    # Home market used by the market share views.
    home_market: str = "United Kingdom"
    # Segment featured first in ordered opportunities.
    featured_category: str = "High-value at-risk customers"

    # Range partitions of the distributed running-total helper; 0 means the
    # session's spark.sql.shuffle.partitions (sized for the cluster).
    rank_partitions: int = 0
