"""Column expressions for the airport scope. Codes are compared exactly, without trimming or case folding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_origin_in_scope(airports: Sequence[str]) -> Column:
    """Return true if the origin airport is in scope."""
    return F.col("origin").isin(*airports)


def is_dest_in_scope(airports: Sequence[str]) -> Column:
    """Return true if the destination airport is in scope."""
    return F.col("dest").isin(*airports)


def is_in_scope(airports: Sequence[str]) -> Column:
    """Return true if the origin or destination is in scope, even if the other is null."""
    return is_origin_in_scope(airports) | is_dest_in_scope(airports)


def scope_airport(airports: Sequence[str]) -> Column:
    """Return the matching airport of an in-scope flight, preferring the origin if both airports are in scope."""
    return F.when(is_origin_in_scope(airports), F.col("origin")).otherwise(
        F.col("dest")
    )


def scope_scheduled_time(airports: Sequence[str]) -> Column:
    """Return the scheduled ``hhmm`` departure time if the origin is in scope, otherwise the scheduled arrival time."""
    return F.when(is_origin_in_scope(airports), F.col("crs_dep_time")).otherwise(
        F.col("crs_arr_time")
    )
