"""Tests that semi-Markov CRF inference is exact and detects PII that regexes miss. All PII here is synthetic."""

from __future__ import annotations

import re
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.llm import pii
from skytally.llm.pii_examples import (
    generate_synthetic_examples,
    generate_synthetic_line,
)
from skytally.llm.pii_patterns import find_pattern_spans
from skytally.llm.semi_crf import viterbi_decode, compute_log_likelihood_gradient
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns

LABELS, TOKENS = 3, 5


@pytest.fixture(scope="module")
def weights(spark):
    return pii.train(generate_synthetic_examples(spark))


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    lattice = [
        [
            (first, rng.integers(LABELS, 12, 3).tolist())
            for first in range(max(last - 2, 0), last + 1)
            if last != 3
        ]
        for last in range(TOKENS)
    ]
    return lattice, rng.normal(size=(12, LABELS))


def enumerate_labellings(lattice, weights, start=0, prev_label=0):
    """Yield (score, entities) for every possible labelling."""
    if start == len(lattice):
        yield 0.0, []
        return
    yield from (
        (weights[prev_label, 0] + score, rest)
        for score, rest in enumerate_labellings(lattice, weights, start + 1)
    )
    for end, candidates in enumerate(lattice, start=1):
        for label in range(1, LABELS) if start in dict(candidates) else ():
            segment_score = (
                weights[prev_label, label]
                + weights[dict(candidates)[start], label].sum()
            )
            for score, rest in enumerate_labellings(lattice, weights, end, label):
                yield segment_score + score, [(start, end, label), *rest]


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_decoding_matches_brute_force(seed):
    assert (
        viterbi_decode(*make_random_crf(seed))
        == max(enumerate_labellings(*make_random_crf(seed)))[1]
    )


def test_log_likelihood_gradient_matches_finite_differences():
    (lattice, weights), gold_entities = make_random_crf(1), [(0, 2, 1), (2, 3, 2)]

    def log_likelihood(trial_weights):
        scores = {
            tuple(entities): score
            for score, entities in enumerate_labellings(lattice, trial_weights)
        }
        return scores[tuple(gold_entities)] - np.logaddexp.reduce(list(scores.values()))

    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    expected = np.reshape(
        [
            (log_likelihood(weights + step) - log_likelihood(weights)) / 1e-6
            for step in steps
        ],
        weights.shape,
    )
    row_indices, gradient = compute_log_likelihood_gradient(
        lattice, gold_entities, weights
    )
    assert gradient == pytest.approx(expected[row_indices], abs=1e-4)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from([*"a@.-_ ", "b.c", "1.", "0", "25", "255.", "256", "000"]),
        max_size=30,
    ).map("".join)
)
def test_linear_time_patterns_match_reference_regexes(text):
    emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip_addresses = (
        m
        for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
        if max(map(int, m[0].split("."))) <= 255
    )
    expected = [("email", *match.span()) for match in emails] + [
        ("ip", *match.span()) for match in ip_addresses
    ]
    assert [
        span for span in find_pattern_spans(text) if span.kind in ("email", "ip")
    ] == expected


def test_high_precision_and_recall_on_held_out_lines(weights):
    lines = [generate_synthetic_line(Random(f"unseen {i}")) for i in range(1500)]
    expected = {(text, span) for text, spans in lines for span in spans}
    predicted = {
        (text, span) for text, _ in lines for span in pii.predict_spans(text, weights)
    }
    assert len(predicted & expected) > 0.99 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Please call (202) 555-0143, or 202-555-0188 after six.",
            ["phone (202) 555-0143", "phone 202-555-0188"],
        ),
        (
            "Write to jo dot doe at example dot org today",
            ["email jo dot doe at example dot org"],
        ),
        ("or to jo [at] example [dot] com.", ["email jo [at] example [dot] com"]),
        ("or to john [AT] example [DOT] com.", ["email john [AT] example [DOT] com"]),
        ("Write to jo At example Dot org today", ["email jo At example Dot org"]),
        (
            "seen +1 (202) 555-0143 192.0.2.17 twice",
            ["ip 192.0.2.17", "phone +1 (202) 555-0143"],
        ),
        (
            "paid 4111111111111111 5555555555554444 late",
            ["card 4111111111111111", "card 5555555555554444"],
        ),
        (
            "Ask Dr. Ada Example of 221 Sample Street.",
            ["address 221 Sample Street", "name Dr. Ada Example"],
        ),
        (
            "SSN: 987-65-4320, IBAN DE89 3704 0044 0532 0130 00.",
            ["ssn 987-65-4320", "iban DE89 3704 0044 0532 0130 00"],
        ),
        (
            "On 2024-03-15 at 12:30, version 2.0 sold 1,250 units for $19.99, order 4111111111111112.",
            [],
        ),
    ],
)
def test_predicts_span_boundaries_and_types_jointly(weights, text, expected):
    assert [
        f"{kind} {text[start:end]}"
        for kind, start, end, _ in pii.find_spans(text, weights)
    ] == expected


def test_long_line_predictions_match_per_chunk_predictions(weights):
    chunks = [
        f"so much {generate_synthetic_line(Random(i))[0]} for that {'word ' * (5 + i)}"
        for i in range(80)
    ]
    offsets = accumulate(map(len, chunks), initial=0)
    expected = [
        (kind, offset + start, offset + end)
        for offset, chunk in zip(offsets, chunks)
        for kind, start, end in pii.predict_spans(chunk, weights)
    ]
    assert list(pii.predict_spans("".join(chunks), weights)) == expected


def test_keeps_pattern_spans_when_crf_rejects_all_candidates(weights):
    text = "é😀\nx+12025550143y a@b.c"
    assert pii.find_spans(text, np.full_like(weights, -1)) == [
        ("email", 18, 23, True),
        ("phone", 4, 16, True),
    ]


def test_training_is_independent_of_partitioning_and_skips_invalid_spans(spark):
    examples_df = generate_synthetic_examples(spark, 200)
    edge_cases = [
        (None, None),
        ("", None),
        ("a 12 b", [("ip", 0, 1), ("ip", 2, 3), ("ip", 2, 4), ("card", 2, 4)]),
    ]
    examples_df = examples_df.union(
        spark.createDataFrame(edge_cases, examples_df.schema)
    )
    assert np.array_equal(
        pii.train(examples_df, epochs=1),
        pii.train(examples_df.repartition(3), epochs=1),
    )


def test_logs_unanchored_spans_and_learns_them_with_custom_anchor(spark, caplog):
    rows = [
        ("we met Ada Example there", [("name", 7, 18)]),
        ("The room is empty", []),
    ] * 20
    examples_df = spark.createDataFrame(
        rows, generate_synthetic_examples(spark, 1).schema
    )
    pii.train(examples_df, epochs=1)
    assert "{'name': 20}" in caplog.text

    caplog.clear()
    uppercase_anchor = re.compile(r"\b[A-Z]")
    trained_weights = pii.train(examples_df, epochs=1, anchor=uppercase_anchor)
    scanned_df = pii.with_pii_spans(
        make_documents_df(spark, ["so ask Jo Sample now", "jo@example.org"]),
        trained_weights,
        uppercase_anchor,
    )
    assert [row.personal_data for row in scanned_df.collect()] == [
        [("name", 7, 16, False)],
        [("email", 0, 14, True)],
    ]
    assert "no candidate" not in caplog.text


def test_scans_and_redacts_edge_case_rows_and_long_texts(spark, weights):
    filler = "a" * 500_000 + " " + "7" * 500_000 + " word" * 50_000
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{filler} jo@example.org 😀", ""),
        (9, "😀 192.0.2.1@example.org\nor 192.0.2.1.", ""),
    ]
    scanned_df = pii.with_pii_spans(
        with_conflicting_columns(make_documents_df(spark, rows)), weights
    )
    *edge_case_texts, long_text, overlap_text = (
        text
        for (text,) in scanned_df.select(
            pii.redact(F.col("text"), F.col("personal_data"))
        ).collect()
    )
    assert edge_case_texts == [text for _, text, _ in EDGE_CASE_ROWS]
    assert (long_text, overlap_text) == (f"{filler} [EMAIL] 😀", "😀 [IP]\nor [IP].")
    assert pii.with_pii_spans(make_documents_df(spark, []), weights).isEmpty()
