"""Registry of all named queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally import streaming
from skytally.plans import (
    bronze,
    deliveries,
    estimates,
    layers,
    network,
    operations,
    predictions,
    punctuality,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    bronze,
    layers,
    deliveries,
    quality,
    punctuality,
    operations,
    network,
    estimates,
    predictions,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: getattr(module, name) for module in QUERY_MODULES for name in module.__all__
}
