"""Report queries that each run one corpus operator over a full table with production settings.

Each query takes a SparkSession and a directory containing ``documents.parquet``, ``labels.parquet`` and
``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    chat,
    chosen_path,
    exact_dedup,
    licenses,
    mixing,
    packing,
    pii,
    sharding,
    toxicity,
)
from skytally.llm.documents import text_or_empty
from skytally.llm.license_rules import BASE_RULES, RULES
from skytally.llm.pii_examples import generate_synthetic_examples
from skytally.llm.pii_patterns import PATTERNS
from skytally.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
END_OF_DOCUMENT_ID = 2


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with assistant spans, dropping any that are a prefix of a longer conversation."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    docs_df = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    ).drop("document")


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 balanced, source-stratified shards, with its stored size and checksum."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        "source",
    )
    sharded_df = sharding.assign_shards(
        records_df, NUM_SHARDS, shuffle_by=["doc_id", "text_crc32"]
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8, 5-word shingles)."""
    return chosen_path.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("first")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest ``doc_id`` among documents with identical text."""
    docs_df = read_table(spark, data_dir, "documents")
    return exact_dedup.find_exact_duplicates(docs_df).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
        "in_history",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 1,024 tokens."""
    return packing.build_packing_layout(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` split (one third) are excluded from training."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = toxicity.with_toxicity(
        docs_df, toxicity.train(docs_df, training_labels(spark, data_dir))
    )
    prediction = (
        (F.col("toxicity.score") >= toxicity.TOXICITY_THRESHOLD)
        .cast("int")
        .alias("predicted")
    )
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        prediction,
        "toxicity.cues",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and match positions for the three base rules, even if suppressed.

    ``score`` is the highest priority among the reported detections divided by 100, or 0 if there are none.
    """
    scanned_df = licenses.with_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_detections = F.filter(
        "licenses.detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    reported_detections = F.concat(
        base_detections,
        F.filter("licenses.detections", lambda detection: ~detection["suppressed"]),
    )
    return scanned_df.select(
        "doc_id",
        "licenses.n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(base_detections["label"])), ","
        ).alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_distinct(reported_detections["label"])), ","
        ).alias("labels"),
        F.coalesce(
            F.array_max(reported_detections["priority"]) / 100, F.lit(0.0)
        ).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the high-confidence spans."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned_df = pii.with_pii_spans(
        docs_df, pii.train(generate_synthetic_examples(spark))
    )
    high_confidence_spans = F.filter("personal_data", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(high_confidence_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(format_spans(high_confidence_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_data")).alias("spans"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split; the rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
