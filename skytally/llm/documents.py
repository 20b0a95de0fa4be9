"""Shared helpers for corpus operators: document join keys and row lookups.

Documents are rows with an integer ``doc_id`` and a ``text``. Either may be null or duplicated; null text is treated as
empty. Operators select the columns they need first, so extra columns may have any name. They work on narrow rows, and
shuffle the full texts only once at the end, in ``fetch_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.tables import broadcast_if_small
from skytally.sources.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key named ``document``, shared by rows with the same id, text and ``extra_cols``."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("content")
    ).alias("document")


def fetch_rows(
    selection: DataFrame, docs: DataFrame, key: Column, added: Sequence[str] = ()
) -> DataFrame:
    """For each row of ``selection``, return one full row of ``docs`` whose ``key`` matches its ``document`` column.

    The ``selection`` columns listed in ``added`` are included in the output, replacing any columns of the same name.
    """
    deduped = docs.select(key, F.struct("*").alias("row")).dropDuplicates(["document"])
    row = F.col("row")
    for name in added:
        row = row.withField(name, F.col(name))
    return (
        deduped.join(selection.select("document", *added), "document")
        .select(row.alias("row"))
        .select("row.*")
    )


def prepare_lookup_join(df: DataFrame) -> DataFrame:
    """Prepare a narrow lookup DataFrame for a join whose other side may have skewed keys.

    It is checkpointed, counted, and broadcast if small. Otherwise Spark shuffles it and splits the skewed partitions.
    """
    checkpointed = checkpoint(df)
    return broadcast_if_small(checkpointed, checkpointed.count())
