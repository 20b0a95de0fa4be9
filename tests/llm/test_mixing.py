"""Tests that source mixing meets per-source targets, respects repeat caps, and is reproducible."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from skytally.llm.mixing import assign_cyclic_weights, mix, plan_mix
from skytally.llm.queries import source_mix
from skytally.session import sql_settings
from skytally.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


def make_weights_df(spark, **weights_by_source):
    return create_small_df(
        spark, weights_by_source.items(), "source string, weight double"
    )


def make_sized_documents(spark, **sizes_by_source):
    rows = [
        ("x " * size, source)
        for source in sizes_by_source
        for size in sizes_by_source[source]
    ]
    return make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def collect_targets(plan_df):
    return dict(plan_df.select("source", "target").distinct().collect())


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = make_documents_df(
        spark, [(1, "x", source) for source in (None, "😀", "a", "Ｚ", "B", "a")]
    )
    assert dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "Ｚ": 1,
        "😀": 5,
        None: 2,
    }


def test_redistributes_excess_budget_from_capped_sources(spark):
    plan_df = plan_mix(
        make_sized_documents(spark, a=[10], b=[100], c=[890], unwanted=[0]),
        make_weights_df(spark, a=5, b=2, c=1),
    )
    assert collect_targets(plan_df) == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "unwanted": 0}
    )


def test_oversized_budget_is_capped_at_max_repeats(spark):
    plan_df = plan_mix(
        make_sized_documents(spark, a=[3, 4], b=[5], c=[6]),
        make_weights_df(spark, a=1, b=9, c=0),
        budget=10,
        max_repeats=2,
    )
    assert sorted(plan_df.select("doc_id", "copies").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
        (3, 0),
    ]


def test_per_source_target_error_is_below_max_document_size(spark, sample_dir):
    plan_pdf = source_mix(spark, sample_dir).toPandas()
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        plan_pdf["size"].sum()
    )
    for _, source_pdf in plan_pdf[plan_pdf["size"] > 0].groupby("source"):
        target = source_pdf.target.iloc[0]
        sampling_rate = target / source_pdf["size"].sum()
        assert set(source_pdf.copies) <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(source_pdf.copies.sum() - sampling_rate * len(source_pdf)) < 1
        assert abs(source_pdf.taken.sum() - target) < source_pdf["size"].max()


def test_skewed_source_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = Random(1)
    docs_df = make_sized_documents(
        spark, hot=[rng.randrange(1, 9) for _ in range(2000)], cold=[5] * 1000
    )

    def collect_copy_counts(df, seed):
        return sorted(
            plan_mix(df, make_weights_df(spark, hot=1, cold=2), seed=seed)
            .select("doc_id", "copies")
            .collect()
        )

    baseline = collect_copy_counts(docs_df, 1)
    with sql_settings(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_copy_counts(docs_df.repartition(5), 1) == baseline
    assert collect_copy_counts(docs_df, 2) != baseline


def test_edge_case_rows_keep_all_columns_and_match_planned_counts(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_rows = plan_mix(docs_df, weights_df, budget=2).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan_rows],
        [(i, len((text or "").split())) for i, text, _ in EDGE_CASE_ROWS],
    )
    assert all(row.copies == 0 for row in plan_rows if row.size == 0)

    mixed_df = mix(docs_df, weights_df, budget=2)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == expected_counts
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    docs_df = make_documents_df(spark, texts)
    assert mix(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()
