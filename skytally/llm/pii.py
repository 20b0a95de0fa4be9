"""PII detection with a semi-Markov conditional random field (CRF).

The model scores each candidate segment using span-level features such as format, checksums and surrounding context,
and predicts boundaries and labels jointly. Unlike individual patterns, it can separate a phone number from the address
that follows it and detect national formats and spelled-out email addresses. Matches of a strict pattern that pass its
checksum are always reported as well.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.pii_features import (
    ANCHOR_PATTERN,
    LABELS,
    WEIGHT_ROWS,
    TokenizedLine,
    find_candidate_regions,
)
from skytally.llm.pii_patterns import Span, find_pattern_spans
from skytally.llm.python_tasks import make_text_udf
from skytally.llm.semi_crf import (
    Candidates,
    Segment,
    viterbi_decode,
    compute_log_likelihood_gradient,
)
from skytally.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 1000
_LEARNING_RATE = 0.5
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
)


def train(
    examples: DataFrame, epochs: int = 3, anchor: re.Pattern = ANCHOR_PATTERN
) -> np.ndarray:
    """Fit CRF weights by maximum likelihood on single-line ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    In each epoch, tasks of about 1,000 examples run gradient ascent from the same weights, and Spark averages their
    updates. The weights have a fixed size of 9 MB.

    Only spans containing an ``anchor`` match are candidates; pass the same pattern to ``with_pii_spans``. Labeled spans
    that are not candidates or overlap another are skipped, with a warning that counts them by kind. Candidates within
    skipped spans are not used as negative examples.
    """
    spark = examples.sparkSession
    training_data = checkpoint(
        examples.select("text", "spans").where("text IS NOT NULL")
    )
    num_tasks = max(1, round(training_data.count() / _EXAMPLES_PER_TASK))
    sharded = training_data.withColumn("lot", F.xxhash64("text", "spans")).withColumn(
        "task", F.pmod("lot", F.lit(num_tasks))
    )
    grouped = sharded.repartitionByRange(num_tasks, "task").groupBy("task")
    _log_unusable_spans(training_data, anchor)

    weights = np.zeros((WEIGHT_ROWS, len(LABELS)), np.float32)
    for _ in range(epochs):
        broadcast_weights = spark.sparkContext.broadcast(weights)
        deltas = grouped.applyInArrow(
            lambda rows: _run_adagrad_epoch(rows, broadcast_weights, anchor),
            "cell bigint, change double",
        )
        # Decimal sums are exact, so the weights do not depend on the order in which tasks finish.
        delta_sum = (
            F.sum(F.col("change").cast("decimal(18, 6)")).cast("double").alias("change")
        )
        total_deltas = deltas.groupBy("cell").agg(delta_sum).toArrow()
        weights.ravel()[total_deltas["cell"].to_numpy()] += (
            total_deltas["change"].to_numpy() / num_tasks
        )
        broadcast_weights.destroy()
    return weights


def with_pii_spans(
    docs: DataFrame, weights: np.ndarray, anchor: re.Pattern = ANCHOR_PATTERN
) -> DataFrame:
    """Add or replace ``personal_data`` with all PII spans in the text, sorted by kind (``LABELS`` order), then start.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``certain`` flag for strict pattern
    matches. Spans never cross line breaks, and null text has none. Rows are scanned independently, without a shuffle.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    spans_udf = make_text_udf(
        lambda: partial(find_spans, weights=broadcast_weights.value, anchor=anchor),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("personal_data", spans_udf("text"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""
    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["until"] + 1, span["start"] - acc["until"])
        chunk = F.when(
            span["start"] >= acc["until"],
            F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
        )
        end_offset = F.greatest(acc["until"], span["end"].cast("int"))
        return F.struct(
            F.concat_ws("", acc["text"], chunk).alias("text"), end_offset.alias("until")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("until"))
    return F.aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["until"] + 1)),
    )


def find_spans(
    text: str, weights: np.ndarray, anchor: re.Pattern = ANCHOR_PATTERN
) -> list[tuple[str, int, int, bool]]:
    """Return the strict pattern matches in ``text``, plus any CRF predictions they do not fully cover."""
    results = []
    for match in re.finditer(".+", text):
        # Every strict pattern match contains a default anchor.
        if ANCHOR_PATTERN.search(line := match[0]) or (
            anchor != ANCHOR_PATTERN and anchor.search(line)
        ):
            pattern_spans, covered = find_pattern_spans(line), np.zeros(len(line), bool)
            for span in pattern_spans:
                covered[span.start : span.end] = True
            predicted_spans = predict_spans(line, weights, anchor)
            extra_spans = [
                span
                for span in predicted_spans
                if not covered[span.start : span.end].all()
            ]
            for spans, is_certain in ((pattern_spans, True), (extra_spans, False)):
                results += [
                    (kind, match.start() + start, match.start() + end, is_certain)
                    for kind, start, end in spans
                ]
    return sorted(results, key=lambda span: (LABELS.index(span[0]), span[1]))


def predict_spans(
    text: str, weights: np.ndarray, anchor: re.Pattern = ANCHOR_PATTERN
) -> Iterator[Span]:
    """Yield the spans predicted for a single line using only the CRF."""
    for offset, region_end in find_candidate_regions(text, anchor):
        line = TokenizedLine(text[offset:region_end], anchor)
        for start, end, label in viterbi_decode(line.lattice(), weights):
            yield Span(
                LABELS[label],
                offset + line.bounds[start][0],
                offset + line.bounds[end - 1][1],
            )


def _log_unusable_spans(examples: DataFrame, anchor: re.Pattern) -> None:
    def extract_unusable_kinds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [
                span["kind"]
                for example in batch.to_pylist()
                for span in _prepare_example(example, anchor)[2]
            ]
            yield pa.record_batch({"kind": pa.array(kinds, pa.string())})

    if counts := dict(
        examples.mapInArrow(extract_unusable_kinds, "kind string")
        .groupBy("kind")
        .count()
        .collect()
    ):
        log.warning(
            "labelled spans that are no candidate or overlap another are not learnt: %s",
            counts,
        )


def _run_adagrad_epoch(
    examples: pa.Table, initial_weights: Broadcast, anchor: re.Pattern
) -> pa.Table:
    """Run one AdaGrad epoch and return the flat index and delta of each updated weight."""
    weights = initial_weights.value.copy()
    squared_gradient_sums = np.full_like(initial_weights.value, 0.1)
    for example in examples.sort_by("lot").to_pylist():
        lattice, segments, _ = _prepare_example(example, anchor)
        rows, gradient = compute_log_likelihood_gradient(lattice, segments, weights)
        squared_gradient_sums[rows] += gradient**2
        weights[rows] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sums[rows])
        )
    deltas = (weights - initial_weights.value).ravel()
    updated_indices = np.flatnonzero(deltas)
    return pa.table(
        {"cell": updated_indices, "change": deltas[updated_indices].astype(np.float64)}
    )


def _prepare_example(
    example: dict, anchor: re.Pattern
) -> tuple[list[Candidates], list[Segment], list[dict]]:
    """Return an example's candidate lattice, gold segments and unusable spans.

    Candidates that overlap an unusable span are removed from the lattice unless they are gold segments.
    """
    line = TokenizedLine(example["text"], anchor)
    lattice = list(line.lattice())
    token_by_start = {start: token for token, (start, _) in enumerate(line.bounds)}
    token_by_end = {end: token for token, (_, end) in enumerate(line.bounds)}
    prev_end, segments, unusable_spans = 0, [], []
    for span in sorted(example["spans"] or (), key=lambda span: span["start"]):
        first, last = token_by_start.get(span["start"], -1), token_by_end.get(
            span["end"]
        )
        if (
            first >= prev_end
            and last is not None
            and any(start == first for start, _ in lattice[last])
        ):
            segments.append((first, last + 1, LABELS.index(span["kind"])))
            prev_end = last + 1
        else:
            unusable_spans.append(span)

    gold_bounds = {(first, end - 1) for first, end, _ in segments}
    for span in unusable_spans:
        for last, (_, end) in enumerate(line.bounds):
            lattice[last] = [
                (first, features)
                for first, features in lattice[last]
                if (first, last) in gold_bounds
                or end <= span["start"]
                or line.bounds[first][0] >= span["end"]
            ]
    return lattice, segments, unusable_spans
