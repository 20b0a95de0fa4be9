"""Spark pipeline for airline on-time data: load monthly CSV files into a validated bronze table and build reports."""

from skytally.config import DEFAULT, Config
from skytally.months import Month, months_between

__version__ = "0.1.0"

__all__ = ["DEFAULT", "Config", "Month", "months_between"]
