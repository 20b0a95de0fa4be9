"""Graph analysis of the flight network: airport centrality, reachability, earliest arrivals and aircraft pools."""

from skytally.plans.network.aircraft import aircraft_pools
from skytally.plans.network.airports import (
    airport_importance,
    earliest_arrivals,
    fewest_legs_from_scope,
)

__all__ = [
    "aircraft_pools",
    "airport_importance",
    "earliest_arrivals",
    "fewest_legs_from_scope",
]
