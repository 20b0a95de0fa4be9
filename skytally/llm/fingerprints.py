"""Document fingerprints as bottom-k sketches, using only built-in Spark expressions.

A sketch is the sorted array of the ``k`` smallest hashes of a text's word shingles. It is a uniform sample of the
shingle set, and the same shingles always yield the same sample. Sketches can therefore be merged losslessly and
compared to estimate text overlap (Broder, "On the resemblance and containment of documents", 1997). A sketch with
fewer than ``k`` hashes holds the entire set. Sketches that are compared or merged must have the same ``k``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.documents import WORD_PATTERN

SKETCH_SIZE = 128

_HASH_RANGE = 2.0**63
_SHINGLES_PER_PART = 2048


def fingerprint_documents(
    docs: DataFrame, compare_cols: Sequence[str] = (), k: int = SKETCH_SIZE
) -> DataFrame:
    """Add the ``sketch`` of ``text`` and its estimated ``n_shingles`` to each row.

    For each text column in ``compare_cols``, such as an earlier revision, also add ``<name>_sketch``,
    ``<name>_resemblance`` and ``<name>_containment`` (the fraction of ``text`` contained in that column). Rows are
    processed independently, regardless of id. Existing columns with the same names are overwritten.
    """
    text_sketch = F.col("sketch")
    sketches = {"sketch": compute_sketch(F.col("text"), k)}
    estimates = {"n_shingles": estimate_distinct_shingles(text_sketch, k)}
    for name in compare_cols:
        sketches[f"{name}_sketch"] = compute_sketch(F.col(name), k)
        estimates[f"{name}_resemblance"] = estimate_jaccard(
            text_sketch, F.col(f"{name}_sketch"), k
        )
        estimates[f"{name}_containment"] = estimate_containment(
            text_sketch, F.col(f"{name}_sketch"), k
        )
    return docs.withColumns(sketches).withColumns(estimates)


def compute_sketch(text: Column, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Compute the bottom-k sketch of a text, ignoring case and whitespace.

    A text with fewer than ``shingle_size`` words is a single shingle; a null text or one without words yields an empty
    sketch. Long texts are sketched in chunks and merged, so only one chunk is sorted at a time.
    """

    def build_sketch(word_hashes: Column) -> Column:
        last_start = F.greatest(F.size(word_hashes) - shingle_size, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(word_hashes, start + i) for i in range(shingle_size))
                ),
                1,
            )

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (_SHINGLES_PER_PART - 1), last_start)
            )
            return merge_sketches(acc, F.transform(starts, hash_shingle), k)

        empty = F.array().cast("array<bigint>")
        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_PART))
        return F.when(
            F.size(word_hashes) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return _let(F.transform(words, lambda word: F.xxhash64(word)), build_sketch)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sketch_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge the sketches of each group, such as the chapters of a book or all documents of a source.

    Returns ``group_cols`` and ``sketch_col``. Null sketches are treated as empty. Each task emits only its ``k``
    smallest hashes per group, so groups can be arbitrarily large.
    """
    hashes = df.select(
        *group_cols, F.explode_outer(sketch_col).alias(sketch_col)
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(sketch_col))
    )
    bottom_k = (
        hashes.select(F.struct("*").alias("row"), rank.alias("rank"))
        .where(F.col("rank") <= k)
        .select("row.*")
    )
    return bottom_k.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(sketch_col)).alias(sketch_col)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""

    def compute_overlap(union_sketch: Column) -> Column:
        shared = F.array_intersect(union_sketch, F.array_intersect(left, right))
        return F.when(F.size(union_sketch) == 0, 1.0).otherwise(
            F.size(shared) / F.size(union_sketch)
        )

    return _let(merge_sketches(left, right, k), compute_overlap)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``; 1 if ``query`` is empty.

    Only hashes within the range sampled by ``reference`` can be compared. If there are none, the result is null.
    """
    comparable = F.filter(
        query,
        lambda value: (F.size(reference) < k) | (value <= F.get(reference, k - 1)),
    )
    num_shared = F.size(F.array_intersect(query, reference))
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(num_shared, F.size(comparable))
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash. The count is exact below ``k``."""
    return F.when(F.size(sketch) < k, F.size(sketch)).otherwise(
        (k - 1) * _HASH_RANGE / F.get(sketch, k - 1)
    )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise inline it into every lambda."""
    return F.transform(F.array(value), body)[0]
