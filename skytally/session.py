"""Spark session configuration. In library use, jobs run in the caller's session and leave its settings unchanged."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HotSpot does not JIT-compile methods above this size, so Spark should skip whole-stage codegen for them.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    # Spark's default of 1 GB is tight for a local run. Under spark-submit, the launcher's value takes precedence.
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **CODEGEN_SETTINGS,
    # Recording a Python call site for every column expression costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Whole-stage codegen on wide rows produces one large method that the JVM compiles late or never. With this
# setting each wide operator gets its own small generated methods, making CSV loads about twice as fast.
WIDE_ROW_SETTINGS = {**CODEGEN_SETTINGS, "spark.sql.codegen.maxFields": "20"}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("skytally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_report_logging() -> None:
    """Enable INFO-level job reports. Log to stderr if no handler is configured."""
    logger = logging.getLogger("skytally")
    logger.setLevel(logging.INFO)
    if not logger.hasHandlers():
        handler = logging.StreamHandler()
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        logger.addHandler(handler)


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings in a ``with`` block. Streams started in the block keep the overrides.

    Settings are session-scoped, so the overrides are also visible to other threads sharing the session.
    """
    previous = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
