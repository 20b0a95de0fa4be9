"""Tests that sketches are exact for short texts, give accurate estimates for long texts, and merge losslessly."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.fingerprints import (
    fingerprint_documents,
    merge_sketches_by_group,
    compute_sketch,
    to_hex,
)
from skytally.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    jaccard,
    random_words,
    shingles,
    with_conflicting_columns,
)


def collect_similarity_metrics(spark, pairs):
    fingerprints_df = fingerprint_documents(
        create_small_df(spark, pairs, "text string, other string"), ["other"]
    )
    return fingerprints_df.select(
        "other_resemblance", "other_containment", "n_shingles"
    ).collect()


def exact_similarity_metrics(text, other_text):
    left, right = shingles(text), shingles(other_text)
    return jaccard(left, right), len(left & right) / len(left), len(left)


def overlapping_pairs(words_per_text):
    rng = Random(1)
    for step in range(21):
        words = random_words(rng, 3 * words_per_text)
        yield " ".join(words[:words_per_text]), " ".join(
            words[step * words_per_text // 20 : 2 * words_per_text]
        )


def test_short_text_metrics_are_exact(spark):
    pairs = [
        *overlapping_pairs(60),
        ("a b c d e a b c d e", "A  b\tc\nd e"),
        ("a b", "a b c"),
        ("a b", "b a"),
    ]
    assert collect_similarity_metrics(spark, pairs) == [
        exact_similarity_metrics(*pair) for pair in pairs
    ]


def test_long_text_estimates_are_unbiased(spark):
    pairs = list(overlapping_pairs(5000))
    actual = np.array(collect_similarity_metrics(spark, pairs))
    expected = np.array([exact_similarity_metrics(*pair) for pair in pairs])
    errors = np.column_stack(
        [(actual - expected)[:, :2], actual[:, 2] / expected[:, 2] - 1]
    )
    assert (np.abs(errors.mean(axis=0)) < 0.05).all() and (
        np.abs(errors).max(axis=0) < (0.13, 0.2, 0.3)
    ).all()


def test_empty_texts_are_similar_only_to_each_other(spark):
    assert collect_similarity_metrics(spark, [(None, " "), ("", "a"), ("a", None)]) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_words(Random(2), 200_000)
    chunks = [
        (1, " ".join(words[start : start + 1004]), "book")
        for start in range(0, len(words), 1000)
    ]
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, [*chunks, (2, None, None)])
    )
    full_sketch = (
        make_documents_df(spark, [" ".join(words)])
        .select(compute_sketch(F.col("text")))
        .first()[0]
    )
    assert len(full_sketch) == 128 and dict(
        merge_sketches_by_group(fingerprints_df, ["source"]).collect()
    ) == {"book": full_sketch, None: []}


def test_fingerprints_match_iff_shingle_sets_match(spark):
    fingerprints_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    rows = fingerprints_df.select("text", to_hex(F.col("sketch"))).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and rows[0][1] == ""
    assert all(
        (a[1] == b[1]) == (shingles(a[0]) == shingles(b[0])) for a in rows for b in rows
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_query_plan_has_no_python_udf_or_shuffle(spark, capsys, texts):
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, texts).checkpoint()
    )
    fingerprints_df.explain()
    assert fingerprints_df.count() == len(texts)
    assert not re.search("Python|Exchange", capsys.readouterr().out)
