"""Structured Streaming jobs.

Records can arrive months late and must still be processed, so no job uses a watermark. Each job either keeps state
bounded by the date range covered or looks up earlier rows in its own stored table.

Each ``start_...`` function takes streaming DataFrames and paths and returns the running query. The ``stream_...``
queries replay an input table through that job in several rounds, restarting it each time, and return the final result.
"""

from skytally.streaming.corrections import stream_corrections_merge, stream_label_flips
from skytally.streaming.drops import stream_drop_ingest
from skytally.streaming.monitors import (
    stream_disruption_spells,
    stream_file_monitor,
    stream_hourly_delays,
)
from skytally.streaming.records import stream_distinct_records

__all__ = [
    "stream_corrections_merge",
    "stream_disruption_spells",
    "stream_distinct_records",
    "stream_drop_ingest",
    "stream_file_monitor",
    "stream_hourly_delays",
    "stream_label_flips",
]
