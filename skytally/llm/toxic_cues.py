"""Learn which word stems indicate toxic text.

A single insult makes a text toxic regardless of its length, so the model is a noisy-OR: each cue in a text has an
independent probability of making it toxic. Spark counts all stems in the training examples; only the posting lists of
candidate stems are collected to the driver for feature selection and weight fitting.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import prepare_lookup_join
from skytally.sources.workspace import checkpoint

# A stem is either a word prefix or a whole word with a trailing space, which matches only that exact word.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MIN_SUPPORT = 3
_MAX_POSTINGS = 10_000_000
_EM_ITERATIONS = 30


@dataclass(frozen=True)
class CueModel:
    """Noisy-OR model with a toxicity probability per stem (``strengths``) and for text with no cues (``leak``)."""

    strengths: dict[str, float]
    leak: float

    def scorer(self) -> Callable[[str], tuple[float, list[str]]]:
        """Return a function that maps deobfuscated text to its score and cues, using each word's strongest stem."""
        automaton = ahocorasick.Automaton()
        for stem in self.strengths:
            automaton.add_word(" " + stem, stem)
        automaton.make_automaton()

        def score_text(text: str) -> tuple[float, list[str]]:
            hits = automaton.iter(f" {text} ") if self.strengths else ()
            stem_by_start = {
                end - len(stem): stem
                for end, stem in sorted(hits, key=lambda hit: self.strengths[hit[1]])
            }
            cues = sorted(set(stem_by_start.values()))
            return (
                1
                - (1 - self.leak) * math.prod(1 - self.strengths[cue] for cue in cues),
                cues,
            )

        return score_text


def fit_cue_model(examples: DataFrame) -> CueModel:
    """Fit the model on materialized rows with a unique ``example`` ID, boolean ``toxic`` and deobfuscated ``words``.

    The model has no cues unless both classes are present.
    """
    labels = examples.select("example", "toxic").toArrow().sort_by("example")
    example_ids = labels["example"].to_numpy()
    is_toxic = labels["toxic"].to_numpy()

    stems = _extract_stems(examples)
    stem_counts = stems.groupBy("stem").agg(
        F.count_if("toxic").alias("hits"), F.count("*").alias("examples")
    )
    frequent_stems = checkpoint(stem_counts.where(F.col("hits") >= _MIN_SUPPORT))
    candidates = frequent_stems.where(
        F.col("hits") / F.col("examples")
        > (1 + is_toxic.sum() / max(len(is_toxic), 1)) / 2
    )
    if (candidates.agg(F.sum("examples")).first()[0] or 0) > _MAX_POSTINGS:
        raise ValueError(
            "too many stems stand out in these examples; lower max_examples"
        )

    postings_table = (
        stems.join(prepare_lookup_join(candidates), "stem")
        .groupBy("stem")
        .agg(F.collect_list("example"))
        .toArrow()
    )
    postings = {
        stem.as_py(): np.searchsorted(example_ids, ids.values.to_numpy())
        for stem, ids in zip(*postings_table.columns)
    }
    # The best of n stems reaches a log-likelihood ratio of about log n by chance alone.
    cues = _select_cues(
        postings, is_toxic, least_evidence=math.log(frequent_stems.count() + 1)
    )
    return _fit_cue_strengths({stem: postings[stem] for stem in cues}, is_toxic)


def _extract_stems(examples: DataFrame) -> DataFrame:
    """Return one row per example and ``stem``, deduplicated by comparing with the previous word in sorted order."""
    sorted_df = examples.withColumn(
        "words", F.sort_array(F.array_distinct(F.split("words", " ")))
    )
    word_pairs = F.inline(F.arrays_zip("words", F.array_prepend("words", ""))).alias(
        "word", "previous"
    )
    words = sorted_df.select("example", "toxic", word_pairs).where("word != ''")
    prefixes = (
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in _STEM_LENGTHS
    )
    stems = words.withColumn(
        "stem", F.explode(F.array(F.concat("word", F.lit(" ")), *prefixes))
    )
    return stems.where(~F.startswith("previous", "stem")).select(
        "example", "toxic", "stem"
    )


def _select_cues(
    postings: dict[str, np.ndarray], is_toxic: np.ndarray, least_evidence: float
) -> list[str]:
    """Greedily select stems above the evidence threshold, remove the toxic examples they cover, and repeat.

    Rare cues, such as those of an underrepresented language, become significant only after frequent ones are removed.
    A stem is skipped as redundant if one cue with at least its precision occurs in nearly all of its toxic examples.
    """
    precision = {stem: is_toxic[indices].mean() for stem, indices in postings.items()}
    cues: list[str] = []
    cues_by_example: list[list[str]] = [[] for _ in is_toxic]
    uncovered = np.ones(len(is_toxic), bool)
    while (is_toxic & uncovered).any():
        base_rate = is_toxic[uncovered].mean()
        remaining = {
            stem: indices[uncovered[indices]] for stem, indices in postings.items()
        }
        evidence = {
            stem: _log_likelihood_ratio(is_toxic[indices], base_rate)
            for stem, indices in remaining.items()
        }
        candidates = [stem for stem in remaining if evidence[stem] > least_evidence]
        if not candidates:
            break
        for stem in sorted(
            candidates, key=lambda stem: (-evidence[stem], -len(stem), stem)
        ):
            hits = remaining[stem][is_toxic[remaining[stem]]]
            cooccurrences = Counter(
                cue
                for hit in hits
                for cue in cues_by_example[hit]
                if precision[cue] >= precision[stem]
            )
            if max(cooccurrences.values(), default=0) < 0.9 * len(hits):
                cues.append(stem)
                uncovered[hits] = False
                for hit in hits:
                    cues_by_example[hit].append(stem)
    return cues


def _log_likelihood_ratio(labels: np.ndarray, base_rate: float) -> float:
    """Return the log-likelihood ratio that majority-toxic ``labels`` have a toxicity rate above ``base_rate``."""
    positives, total = int(labels.sum()), len(labels)
    if positives < _MIN_SUPPORT or positives <= total * max(base_rate, 0.5):
        return 0.0
    return sum(
        n * math.log(n / total / p)
        for n, p in ((positives, base_rate), (total - positives, 1 - base_rate))
        if n
    )


def _fit_cue_strengths(
    postings: dict[str, np.ndarray], is_toxic: np.ndarray
) -> CueModel:
    """Fit cue strengths by expectation-maximization, discounting toxic examples that other cues explain."""
    strengths, leak = {
        stem: is_toxic[indices].mean() for stem, indices in postings.items()
    }, 0.01
    for _ in range(_EM_ITERATIONS):
        non_toxic_prob = np.full(len(is_toxic), 1 - leak)
        for stem, indices in postings.items():
            non_toxic_prob[indices] *= 1 - strengths[stem]
        weights = is_toxic / (1 - non_toxic_prob)
        strengths = {
            stem: strengths[stem] * weights[indices].mean()
            for stem, indices in postings.items()
        }
        leak = (leak * weights.sum() + 0.01) / (len(is_toxic) + 1)
    # Smooth with one non-toxic pseudocount per cue so that low-support cues cannot reach probability 1.
    smoothed = {
        stem: float(strengths[stem] * len(indices) / (len(indices) + 1))
        for stem, indices in postings.items()
    }
    return CueModel(
        {stem: strength for stem, strength in smoothed.items() if strength > leak},
        float(min(leak, 0.5)),
    )
