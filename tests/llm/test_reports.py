"""Tests that corpus reports match the reference SQL and that pipeline stages are applied in order."""

from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from skytally.llm import queries
from skytally.sources.tables import read_table, create_small_df
from skytally.sources.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns

# Synthetic license notices and PII.
TEXTS = (
    None,
    "",
    "CC-BY cc_by; écc by GENERAL\npublic…license general public LICENSE. \N{KELVIN SIGN} all rights reserved",
    "Lesser General Public License",
    "😀 +1 202 555 0143, 1.2.3.256, 1.2.3.4.5 a@b.c 4111-1111-1111-1111 4111111111111112 +12345678",
)


def write_corpus(spark, output_dir, docs):
    docs.write.parquet(str(output_dir / "documents.parquet"))
    create_small_df(
        spark, [(1, 0), (None, None)], "doc_id bigint, toxic int"
    ).write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def handmade_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("handmade"),
        with_conflicting_columns(make_documents_df(spark, TEXTS)),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "handmade_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, "exact_copies"),
        (queries.license_notices, "base_license_phrases"),
    ],
)
def test_report_matches_reference_sql(spark, request, tables, query, statement):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            read_table(spark, data_dir, "documents").select("doc_id", "text").toArrow(),
        )
        expected = connection.sql(
            Path(queries.__file__).with_name(f"{statement}.sql").read_text()
        )
        assert_same_rows(
            query(spark, data_dir).select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_license_notices_retain_suppressed_base_labels(spark, handmade_dir):
    rows = (
        queries.license_notices(spark, handmade_dir)
        .orderBy("doc_id")
        .select("labels", "score")
        .collect()
    )
    assert rows[1:4] == [("", 0), ("cc-by,gpl,reserved", 0.5), ("gpl,lgpl", 0.6)]


def test_high_confidence_pii_is_counted_and_hashed(spark, handmade_dir):
    rows = queries.personal_data(spark, handmade_dir).orderBy("doc_id").collect()
    high_confidence_spans = "email:40:45,ip:30:37,phone:2:17"
    assert rows[0][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert rows[4][1:6] == (
        1,
        1,
        0,
        1,
        hashlib.sha256(high_confidence_spans.encode()).hexdigest(),
    )
    assert {*high_confidence_spans.split(","), "card:46:65"} <= set(
        rows[4].spans.split(",")
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], sample_dir), str(tmp_path / name))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert (
        set(raw) > set(non_toxic) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    label_by_id = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    before, after = (
        Counter(label_by_id.get(row.doc_id) for row in rows)
        for rows in (raw, non_toxic)
    )
    assert after[1] < 0.3 * before[1] and after[0] > 0.98 * before[0]
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in non_toxic}
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )

    # The pipeline result must not depend on shuffle output stored on executors.
    result_df = corpus_pipeline.run(spark, sample_dir)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), packed)


@pytest.mark.parametrize("rows", [(), EDGE_CASE_ROWS])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, with_conflicting_columns(make_documents_df(spark, rows))
        ),
    )
    assert packed_df.select("sequence_id").distinct().count() == bool(rows)
