"""Toxicity scoring that is robust to leetspeak, spacing and repetition.

A character language model is built from the whole corpus and used to decode each text into its most probable plain
words. A classifier trained on deobfuscated text then scores the result. Scores depend only on the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.character_model import CharacterModel, count_ngrams
from skytally.llm.deobfuscation import Deobfuscator
from skytally.llm.documents import prepare_lookup_join, text_or_empty
from skytally.llm.fingerprints import compute_sketch
from skytally.llm.python_tasks import make_batched_text_udf
from skytally.llm.toxic_cues import CueModel, fit_cue_model
from skytally.sources.workspace import ScratchFolder, materialize

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """The character n-gram counts and learned cues required for scoring."""

    gram_counts: np.ndarray
    cues: CueModel


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Build the language model from all ``docs`` and fit the classifier on up to ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and IDs are ignored, and a document with conflicting
    labels is treated as toxic. Examples are sampled by ID hash. Exact duplicates and most near-duplicates are removed;
    otherwise every rare word in a heavily duplicated text would look like a cue. Unless both classes are present,
    nothing is classified as toxic.
    """
    spark = docs.sparkSession
    gram_counts = count_ngrams(docs)
    broadcast_counts = spark.sparkContext.broadcast(gram_counts)
    deobfuscate_udf = make_batched_text_udf(
        lambda: _get_deobfuscator(broadcast_counts).restore_all, "string"
    )

    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        prepare_lookup_join(_sample_labels(labels, max_examples)), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    repartitioned_df = deduplicated_df.repartition(
        spark.sparkContext.defaultParallelism
    )
    deobfuscated_df = repartitioned_df.select(
        "doc_id", "toxic", deobfuscate_udf("text").alias("words")
    )
    duplicate_groups = deobfuscated_df.groupBy(
        "toxic", compute_sketch(F.col("words"), k=1).alias("family")
    )
    examples = duplicate_groups.agg(
        F.min("doc_id").alias("example"), F.min_by("words", "doc_id").alias("words")
    ).drop("family")
    with ScratchFolder(spark, "toxicity") as scratch_dir:
        return ToxicityModel(
            gram_counts, fit_cue_model(materialize(examples, f"{scratch_dir}/examples"))
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` struct: a document-level ``score`` from 0 to 1 and the matched ``cues``.

    Null or empty text gets the same score as text with no cues. Rows are scored independently, without a shuffle.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_counts = sc.broadcast(model.gram_counts)
    cue_model = model.cues

    def make_scorer() -> Callable[[Iterator[str]], Iterator[tuple]]:
        deobfuscate = _get_deobfuscator(broadcast_counts).restore_all
        score_text = cue_model.scorer()
        return lambda texts: map(score_text, deobfuscate(texts))

    return docs.withColumn(
        "toxicity",
        make_batched_text_udf(
            make_scorer, "struct<score: double, cues: array<string>>"
        )("text"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    scored_df = with_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored_df.where(F.col("toxicity.score") < threshold).select("row.*")


def _get_deobfuscator(broadcast_counts: Broadcast) -> Deobfuscator:
    """Return the worker's deobfuscator, cached on the broadcast variable so later tasks reuse its cost lookups."""
    if not hasattr(broadcast_counts, "restorer"):
        broadcast_counts.restorer = Deobfuscator(CharacterModel(broadcast_counts.value))
    return broadcast_counts.restorer


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample the labelled IDs with the smallest hashes. A loose pre-filter keeps the final sort small."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    return (
        doc_labels.where(hash_fraction * doc_labels.count() < 2 * sample_size + 100)
        .orderBy(hash_fraction, "doc_id")
        .limit(sample_size)
    )
