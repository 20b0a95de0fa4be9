"""Mixing sources to target weights by systematic sampling, with built-in expressions only.

Each document has an expected number of copies: its source's target over its source's size. The expectations of a
source are laid end to end and shifted by one random offset, and a document is emitted once for every whole number
that its stretch crosses. So it comes the floor or the ceiling of its expected number of times. Documents are laid out
by length, which makes the rounding of neighbours cancel: a source misses its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import (
    WORD_PATTERN,
    document_key,
    fetch_rows,
    prepare_lookup_join,
    text_or_empty,
)
from skytally.llm.prefix_sums import with_prefix_sum
from skytally.operators.ordering import with_global_row_number
from skytally.sources.workspace import checkpoint

# Expectations are summed in whole parts of a copy, so the sums do not depend on how the rows are partitioned.
_UNITS_PER_COPY = 10**12


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order and with null last, the weights of ``pattern`` over and over."""
    sources = docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    ranked = with_global_row_number(sources, ["unnamed", "source"], "rank")
    turn = ((F.col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in pattern]), turn).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each row of ``docs`` enters the mix.

    ``weights`` has ``source`` and ``weight``. The sources share ``budget`` times the words of the corpus by weight,
    but none gets more than ``max_repeats`` times its own words; what it cannot take goes to the others.

    Returns, for each row, ``doc_id``, ``size`` and ``source_size`` in words, the source's ``target``, the words
    ``taken``, ``copies``, ``source`` and the key ``document``. A null source is a source of its own. A source without
    a positive weight, and a text without words, get no copies. Repeated rows are sampled each by itself. The result
    depends on the rows and the ``seed`` alone.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "the budget must not be negative, and max_repeats must be at least 1"
        )
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sized = checkpoint(
        docs.select(
            document_key("source"),
            F.struct("source").alias("stratum"),
            size.alias("size"),
        )
    )
    targets = _compute_source_targets(sized, weights, budget, max_repeats)

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    expecting = sized.join(prepare_lookup_join(targets), "stratum").withColumns(
        {
            "expected": (rate * _UNITS_PER_COPY).cast("decimal(24, 0)"),
            "lot": F.xxhash64(F.lit(seed), "document"),
        }
    )
    laid_out = with_prefix_sum(
        expecting, "before", F.col("expected"), "stratum", ["size", "lot"]
    )
    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(seed), "stratum"), F.lit(_UNITS_PER_COPY)
    )
    crossed = F.expr(
        f"(start + expected) div {_UNITS_PER_COPY} - start div {_UNITS_PER_COPY}"
    )
    return laid_out.withColumn("start", start).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (crossed * F.col("size")).alias("taken"),
        crossed.alias("copies"),
        "stratum.source",
        "document",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, unchanged, each as often as ``plan_mix`` says. Copies keep their ``doc_id``."""
    plan = plan_mix(docs, weights, budget, max_repeats, seed)
    emitted = plan.select(
        F.explode(F.array_repeat("document", F.col("copies").cast("int"))).alias(
            "document"
        )
    )
    return fetch_rows(emitted, docs, document_key("source"))


def _compute_source_targets(
    sized: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its limit. Each pass returns one row."""
    positive = weights.where("weight > 0").select(
        F.struct("source").alias("stratum"), "weight"
    )
    wanted = positive.groupBy("stratum").agg(F.sum("weight").alias("weight"))
    sizes = sized.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(sizes.join(wanted, "stratum", "left").fillna(0, "weight"))
    limit = F.col("source_size") * max_repeats
    weight = F.col("weight").cast("double")

    level, full_before = 0.0, -1
    while True:
        is_full = weight * level >= limit
        full, given, open_weight, words = sources.agg(
            F.count_if(is_full),
            F.sum(F.when(is_full, limit)),
            F.sum(F.when(~is_full, weight)),
            F.sum("source_size"),
        ).first()
        if full <= full_before or not open_weight:
            return sources.select(
                "stratum", "source_size", F.least(limit, weight * level).alias("target")
            )
        level = (budget * words - (given or 0)) / open_weight
        full_before = full
