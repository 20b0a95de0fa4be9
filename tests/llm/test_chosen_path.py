"""Tests that the similarity join finds the same links and clusters as a brute-force pairwise comparison."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from skytally.llm import cluster_links
from skytally.llm.chosen_path import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from skytally.llm.queries import near_copy_classes
from skytally.llm.shingles import (
    generate_hash_permutations,
    compute_minhash_tokens,
    hash_shingles,
)
from skytally.sources import tables
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    jaccard,
    random_words,
    load_sample_texts,
    shingles,
    with_conflicting_columns,
)


def brute_force_classes(texts, threshold=0.8):
    """Yield (document ID, cluster ID, link count, cluster size) for each text, using its index as the ID."""
    shingle_sets = list(map(shingles, texts))
    adjacency = [
        {j for j, right in enumerate(shingle_sets) if jaccard(left, right) >= threshold}
        for left in shingle_sets
    ]
    for doc_id, neighbors in enumerate(adjacency):
        component = neighbors
        while (
            expanded := set().union(*(adjacency[node] for node in component))
        ) != component:
            component = expanded
        yield doc_id, min(component), len(neighbors) - 1, len(component)


def collect_similarity_classes(docs_df, settings=SimilarityJoinSettings()):
    return cluster_near_duplicates(docs_df, settings).drop("first").collect()


def make_near_duplicate_texts():
    """Generate a large cluster of near and exact duplicates, a long similarity chain, and texts sharing a passage."""
    rng = Random(1)
    original, chain, passage = (random_words(rng, count) for count in (150, 500, 80))
    duplicates = [
        " ".join(
            rng.choice("abc") if rng.random() < 0.012 else word for word in original
        )
        for _ in range(150)
    ]
    chained = [" ".join(chain[start : start + 100]) for start in range(0, 400, 8)]
    return (
        duplicates
        + chained
        + [" ".join(passage + random_words(rng, rng.randrange(60))) for _ in range(150)]
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityJoinSettings(),
        SimilarityJoinSettings(bucket_size=4, block_sets=20),
        SimilarityJoinSettings(threshold=0.6, block_shingles=3000),
    ],
    ids=["default", "deep paths and many tiles", "low threshold"],
)
def test_dense_clusters_match_brute_force(spark, monkeypatch, settings):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts()
    assert_same_rows(
        collect_similarity_classes(make_documents_df(spark, texts), settings),
        brute_force_classes(texts, settings.threshold),
    )


@pytest.fixture
def texts_in_tiles(monkeypatch):
    """Record the number of texts passed to each pairwise comparison call."""
    counts = []
    original_compare = cluster_links._compared

    def compare_spy(tiles_df, settings):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, settings)

    monkeypatch.setattr(cluster_links, "_compared", compare_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, texts_in_tiles
):
    words = random_words(Random(6), 104)
    texts = [" ".join([*words, str(doc_id)]) for doc_id in range(10_000)] + [
        " ".join(words[:90]),
        " ".join(words[:80]),
    ]
    expected = [(doc_id, 0, 10_000, 10_002) for doc_id in range(10_000)]
    expected += [(10_000, 0, 10_001, 10_002), (10_001, 0, 1, 10_002)]
    assert_same_rows(
        collect_similarity_classes(
            make_documents_df(spark, texts), SimilarityJoinSettings(block_sets=100)
        ),
        expected,
    )
    assert texts_in_tiles[0] < 1.1 * len(texts)


def test_templated_texts_avoid_all_pairs_comparison(spark, texts_in_tiles):
    rng = Random(8)
    template = random_words(rng, 89)
    # The template itself is a near duplicate of pages that add 15 words, but not of those that add 22.
    pages = [
        template + random_words(rng, n_extra)
        for n_extra in (15, 22)
        for _ in range(3000)
    ]
    texts = [" ".join(words) for words in (*pages, template)]
    expected = [(doc_id, 0, 1, 3001) for doc_id in range(3000)] + [
        (6000, 0, 3000, 3001)
    ]
    expected += [(doc_id, doc_id, 0, 1) for doc_id in range(3000, 6000)]
    assert_same_rows(
        collect_similarity_classes(
            make_documents_df(spark, texts), SimilarityJoinSettings(block_sets=100)
        ),
        expected,
    )
    assert texts_in_tiles[0] < 3100


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = [text for _, text in sorted(load_sample_texts(sample_dir).items())]
    assert_same_rows(
        near_copy_classes(spark, sample_dir).collect(), brute_force_classes(texts)
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rng = Random(2)
    originals = [random_words(rng, 104) for _ in range(2000)]
    truncated = [words[: 84 if i < 1500 else 83] for i, words in enumerate(originals)]
    linked_ids = {
        row.doc_id
        for row in collect_similarity_classes(
            make_documents_df(spark, map(" ".join, originals + truncated))
        )
        if row.n_links
    }
    assert len(linked_ids & set(range(1500))) >= 1498 and not linked_ids & set(
        range(1500, 2000)
    )


def test_minhash_match_rate_estimates_jaccard_similarity():
    rng = Random(3)
    permutations = generate_hash_permutations(128, 0)
    match_rates = []
    for _ in range(300):
        words = random_words(rng, 104)
        full_signature, prefix_signature = (
            compute_minhash_tokens(hash_shingles(" ".join(part), 5), permutations)
            for part in (words, words[:84])
        )
        match_rates.append((full_signature == prefix_signature).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(match_rates) == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.2)


def test_higher_recall_and_longer_paths_require_more_runs():
    settings = SimilarityJoinSettings()
    runs = settings.runs()
    assert (
        settings.recall_after(runs - 1) < settings.recall <= settings.recall_after(runs)
    )
    assert SimilarityJoinSettings(threshold=1).runs() == 1
    assert (
        replace(settings, recall=0.9).runs() < runs < replace(settings, levels=6).runs()
    )


def test_shared_boilerplate_produces_few_candidates(spark, texts_in_tiles):
    rng = Random(7)
    boilerplate = random_words(rng, 74)
    texts = [" ".join(boilerplate + random_words(rng, 30)) for _ in range(5000)]
    rows = collect_similarity_classes(
        make_documents_df(spark, [*texts, texts[0] + " more"]),
        SimilarityJoinSettings(levels=6),
    )
    assert {row.doc_id for row in rows if row.n_links} == {0, 5000} and texts_in_tiles[
        0
    ] < len(texts) / 10


def test_handles_edge_case_rows_and_long_texts(spark):
    words = random_words(Random(4), 300_000)
    long_texts = [
        (10, words),
        (11, words[:250_000]),
        (12, words[:100_000] + random_words(Random(5), 200_000)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, *((i, " ".join(text), "") for i, text in long_texts)],
        )
    )
    blanks = [(doc_id, 1, 2, 3) for doc_id in (1, 2, 3)]
    duplicates = [(doc_id, 4, 2, 3) for doc_id in (4, 4, None)]
    singletons = [(doc_id, doc_id, 0, 1) for doc_id in (4, None, -(2**63), 12)]
    assert_same_rows(
        collect_similarity_classes(docs_df),
        [*blanks, *duplicates, *singletons, (10, 10, 1, 2), (11, 10, 1, 2)],
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [(doc_id,) for doc_id in (1, 4, 4, None, -(2**63), 10, 12)],
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_handles_empty_and_single_document_corpora(spark, texts):
    assert collect_similarity_classes(make_documents_df(spark, texts)) == list(
        brute_force_classes(texts)
    )
