"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources.tables import create_small_df

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "document",
        "content",
        "count",
        "size",
        "rank",
        "lot",
        "stratum",
        "digest",
        "node",
        "path",
        "sketch",
    ),
    *(
        "serial",
        "pool",
        "position",
        "part",
        "length",
        "copies",
        "weight",
        "toxic",
        "words",
        "_slice",
        "a.b",
        "c `d`",
    ),
)

# Covers nulls in every column, blank texts, a duplicate row, and IDs shared by two different texts.
EDGE_CASE_ROWS = (
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, "twice the very same row", "b"),
    (4, "twice the very same row", "b"),
    (4, "another text under that id", "b"),
    (None, "a text without an id", None),
    (None, "twice the very same row", "a"),
    (-(2**63), "Ünïcode 😀 and\x00control", ""),
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence | str | None]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, source) tuples, or from plain texts with IDs assigned from 0."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row, "web")
        for doc_id, row in enumerate(rows)
    ]
    return create_small_df(spark, records, "doc_id bigint, text string, source string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, using a map type that cannot be sorted or grouped."""
    extra_cols = (
        F.create_map(F.lit("k"), F.lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load a sample corpus as a mapping from document ID to text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def random_words(rng: Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def shingles(text: str | None, width: int = 5) -> frozenset[tuple[str, ...]]:
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def jaccard(left: frozenset, right: frozenset) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)
