"""Delay models. Each is trained on historical data only and evaluated on the following period."""

from skytally.plans.predictions.services import service_delay_clusters

__all__ = [
    "service_delay_clusters",
]
