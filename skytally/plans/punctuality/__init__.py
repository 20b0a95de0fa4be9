"""On-time performance reports by carrier, route, airport and time period."""

from skytally.plans.punctuality.airports import (
    delay_cause_shares,
    delay_cube,
    delay_distribution_drift,
    holiday_proximity_delays,
)
from skytally.plans.punctuality.carriers import (
    carrier_monthly_ranking,
    chronically_late_flights,
)
from skytally.plans.punctuality.routes import (
    city_market_flows,
    route_delay_percentiles,
    route_rolling_delays,
    route_year_over_year,
    worst_delays_per_route,
)

__all__ = [
    "carrier_monthly_ranking",
    "chronically_late_flights",
    "city_market_flows",
    "delay_cause_shares",
    "delay_cube",
    "delay_distribution_drift",
    "holiday_proximity_delays",
    "route_delay_percentiles",
    "route_rolling_delays",
    "route_year_over_year",
    "worst_delays_per_route",
]
