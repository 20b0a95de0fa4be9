"""Tests that shards have balanced row counts and preserve the overall source distribution."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from skytally.llm.queries import shard_layout
from skytally.llm.sharding import assign_shards, write_shards
from skytally.session import sql_settings
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.tables import list_partition_files

SOURCES = {"hot": 3000, "warm": 700, None: 300, "rare": 13}


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark,
        [
            (doc_id, "x", source)
            for doc_id, source in enumerate(Counter(SOURCES).elements())
        ],
    )


def assert_shards_contiguous_and_balanced(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]


def test_shards_and_shard_prefixes_preserve_source_distribution(docs):
    rows = assign_shards(docs, 7).collect()
    assert_shards_contiguous_and_balanced(rows, 7)
    for shard in range(7):
        for prefix_length in (50, 1000):
            counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            assert all(
                abs(counts[source] - counts.total() * size / len(rows)) < 3
                for source, size in SOURCES.items()
            )


def test_shuffle_order_depends_only_on_seed(spark, docs):
    baseline = sorted(assign_shards(docs, 7, seed=1).collect())
    assert len({row.shard for row in baseline[:50]}) == 7
    with sql_settings(
        spark,
        {"spark.sql.shuffle.partitions": "13", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            sorted(assign_shards(docs.repartition(3), 7, seed=1).collect()) == baseline
        )
    assert sorted(assign_shards(docs, 7, seed=2).collect()) != baseline


def test_single_document_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, "x", "hot" if doc_id >= 400 else str(doc_id)) for doc_id in range(2000)
    ]
    singleton_counts = Counter(
        row.shard
        for row in assign_shards(make_documents_df(spark, rows), 4).collect()
        if row.doc_id < 400
    )
    assert all(70 < singleton_counts[shard] < 130 for shard in range(4))


@pytest.mark.parametrize("shards", [2, 24])
def test_write_shards_preserves_edge_case_rows_and_sorts_by_slot(
    spark, tmp_path, shards
):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS)
    ).selectExpr("*", "'old' AS slot")
    write_shards(docs, str(tmp_path / "shards"), shards)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.columns == [*docs.columns, "shard"]
    assert_same_rows(
        written_df.select("doc_id", "text", "source").collect(), EDGE_CASE_ROWS
    )
    assert_shards_contiguous_and_balanced(written_df.collect(), shards)
    for files in list_partition_files(tmp_path / "shards").values():
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        ]
        assert slots == sorted(slots)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()


def test_shard_layout_lists_every_document_with_its_size(spark, sample_dir):
    rows = shard_layout(spark, sample_dir).collect()
    assert_shards_contiguous_and_balanced(rows, 24)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 8
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
