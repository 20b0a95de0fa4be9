"""Approximate aggregations using mergeable, bounded-size sketches."""

from skytally.plans.estimates.sketches import (
    approx_busiest_routes,
    approx_delay_quantiles,
    approx_distinct_aircraft,
)

__all__ = [
    "approx_busiest_routes",
    "approx_delay_quantiles",
    "approx_distinct_aircraft",
]
