"""Tests for minimal perfect hashing and exact deduplication, with and without history and under digest collisions."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm.exact_dedup import (
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    lookup_digests,
    sha256,
)
from skytally.llm.perfect_hash import PerfectHash
from skytally.sources import tables
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns


def collect_dedup_results(result_df):
    return result_df.select("doc_id", "keep_id", "group_size", "kept").collect()


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 32


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


def test_persisted_index_matches_only_indexed_digests(spark, tmp_path):
    build_index(
        make_documents_df(spark, map(str, range(300))), shard_size=50
    ).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    digests_df = make_documents_df(spark, map(str, range(3000))).select(
        "doc_id", sha256(F.col("text")).alias("digest")
    )
    result_df = (
        lookup_digests(digests_df, index_df, shard_size=50)
        .join(digests_df, "digest")
        .select("doc_id", "in_history", "winner")
    )
    assert index_df.count() == 6
    assert sorted(result_df.collect()) == [
        (doc_id, doc_id < 300, doc_id if doc_id < 300 else None)
        for doc_id in range(3000)
    ]


def test_prefers_history_matches_and_deduplicates_within_batch(spark):
    history_df = make_documents_df(spark, ["old", "old", "forgotten"])
    incoming_df = make_documents_df(
        spark,
        [
            (7, "old", ""),
            (8, "new", ""),
            (9, "new", ""),
            (10, "Old", ""),
            (11, "forgotten", ""),
        ],
    )
    result_df = find_exact_duplicates(
        incoming_df, history_df.where("doc_id < 2"), build_index(history_df)
    )
    assert sorted(
        result_df.select("doc_id", "keep_id", "kept", "in_history").collect()
    ) == [
        (7, 1, False, True),
        (8, 9, False, False),
        (9, 9, True, False),
        (10, 10, True, False),
        (11, 11, True, False),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, tables.MAX_BROADCAST_ROWS])
def test_resolves_digest_collisions_by_comparing_bytes(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)
    rows = [
        (doc_id, rng.choice(("hot", str(rng.randrange(400)))), "")
        for doc_id in range(1000)
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = find_exact_duplicates(
        docs_df,
        docs_df.where("doc_id >= 990"),
        digest=lambda text: sha256(F.left(text, F.lit(1))),
    )
    assert_same_rows(collect_dedup_results(result_df), brute_force_dedup(rows))


def test_handles_edge_case_rows_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (5, "é" * 3_000_000, ""),
        (6, "é" * 3_000_000, ""),
        (7, "é" * 2_999_999 + "e", ""),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert_same_rows(
        collect_dedup_results(find_exact_duplicates(docs_df)), brute_force_dedup(rows)
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id").collect(),
        [(doc_id,) for doc_id, *_, is_kept in brute_force_dedup(rows) if is_kept],
    )


def test_handles_empty_input_or_history(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, ["a", "a"])
    assert (
        drop_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df, docs_df).isEmpty()
    )
    assert drop_exact_duplicates(docs_df, empty_df).collect() == [(1, "a", "web")]
