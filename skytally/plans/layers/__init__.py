"""Tables built on top of bronze: validated flights, hourly weather and model-ready features."""

from skytally.plans.layers.gold import gold_build
from skytally.plans.layers.silver import silver_build
from skytally.plans.layers.weather import weather_bronze_build

__all__ = ["gold_build", "silver_build", "weather_bronze_build"]
