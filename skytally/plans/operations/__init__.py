"""Daily flight operations: UTC schedules, aircraft rotations, airport load, connections and diversions."""

from skytally.plans.operations.airport_load import (
    airport_congestion,
    missed_connections,
    taxi_queue_peaks,
)
from skytally.plans.operations.rotations import (
    aircraft_turnarounds,
    knock_on_delay_chains,
)
from skytally.plans.operations.schedules import diversion_landings, utc_flight_times

__all__ = [
    "aircraft_turnarounds",
    "airport_congestion",
    "diversion_landings",
    "knock_on_delay_chains",
    "missed_connections",
    "taxi_queue_peaks",
    "utc_flight_times",
]
