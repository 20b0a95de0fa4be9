"""Exact deduplication against historical documents, using a minimal perfect hash over their distinct digests.

The index is a regular table with one row per shard, built once and persisted between runs. Each slot stores a full
SHA-256 digest and the id of its canonical document (``winner``). A perfect hash maps unknown digests to arbitrary
slots, so a lookup compares the full digest. Digests missing from the history are deduplicated within the input.
Finally, each duplicate is compared with the canonical text, so a hash collision never causes a document to be dropped.

Texts are compared byte for byte, with null treated as empty. Among duplicates, the document with the highest id is
canonical; null ids sort lowest.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import (
    document_key,
    fetch_rows,
    prepare_lookup_join,
    text_or_empty,
)
from skytally.llm.perfect_hash import PerfectHash
from skytally.operators.totals import aggregate_for_skew_join
from skytally.sources.workspace import checkpoint

# Number of digests a task indexes or looks up at a time: about 2.6 MB of digests and ids.
DIGESTS_PER_SHARD = 2**16

_DIGEST_WORDS = 4
_INDEX_SCHEMA = "shard bigint, level_sizes array<bigint>, bits binary, digests binary, winners array<bigint>"

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest. This is the default; custom digest functions must also return 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def build_index(
    history: DataFrame,
    shard_size: int = DIGESTS_PER_SHARD,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Build a Parquet-compatible index of the distinct texts in ``history``. An empty history yields no rows."""
    canonical_ids = checkpoint(
        _compute_digests(history, digest)
        .groupBy("digest")
        .agg(F.max("doc_id").alias("winner"))
    )
    num_shards = max(1, math.ceil(canonical_ids.count() / shard_size))
    sharded = canonical_ids.withColumn("shard", _shard_id(num_shards))
    return (
        sharded.groupBy("shard")
        .applyInArrow(_build_shard, _INDEX_SCHEMA)
        .withColumn("shards", F.lit(num_shards))
    )


def lookup_digests(
    digests: DataFrame, index: DataFrame, shard_size: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Look up distinct digests, returning ``digest``, ``in_history`` and, for matches, the canonical id ``winner``.

    If there are more digests than the history has, each shard is replicated across several tasks, so that each task
    handles about ``shard_size`` digests.
    """
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    num_salts = max(1, math.ceil(digests.count() / (num_shards * shard_size)))
    probes = digests.withColumns(
        {
            "shard": _shard_id(num_shards),
            "lane": F.pmod(F.hash("digest"), F.lit(num_salts)),
        }
    )
    replicas = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = (
        probes.select("digest", "shard", "lane")
        .groupBy("shard", "lane")
        .cogroup(replicas.groupBy("shard", "lane"))
    )
    return cogrouped.applyInArrow(
        _probe_shard, "digest binary, in_history boolean, winner bigint"
    )


def find_exact_duplicates(
    docs: DataFrame,
    history: DataFrame | None = None,
    index: DataFrame | None = None,
    digest: DigestFunction = sha256,
) -> DataFrame:
    """Flag each row of ``docs`` as kept or duplicate. A match in ``history`` is canonical regardless of ids.

    ``index`` is the persisted index of the history and is built if omitted. If ``history`` is omitted, the upper half
    of the id range of ``docs``, which would take precedence anyway, is used instead and all rows are looked up in it.

    Returns ``doc_id``, ``keep_id`` (the canonical id), ``group_size`` (rows of ``docs`` with this text), ``kept``,
    ``digest``, ``in_history`` and the key ``document``. The canonical row is kept, only once if it occurs several
    times. If the history no longer contains a canonical document's text, the rows that matched it are treated as new.
    """
    history = _filter_upper_id_range(docs) if history is None else history
    index = checkpoint(build_index(history, digest=digest)) if index is None else index
    doc_counts = checkpoint(
        _compute_digests(docs, digest).groupBy("document", "doc_id", "digest").count()
    )

    distinct_digests = checkpoint(
        doc_counts.groupBy("digest").agg(F.max("doc_id").alias("greatest"))
    )
    lookup_results = lookup_digests(distinct_digests, index).join(
        distinct_digests, "digest"
    )
    canonical_ids = lookup_results.selectExpr(
        "digest", "in_history", "if(in_history, winner, greatest) AS keep_id"
    )
    candidates = checkpoint(
        doc_counts.join(checkpoint(canonical_ids), "digest").withColumn(
            "content", F.col("document.content")
        )
    )

    join_keys = ["digest", "content"]
    group_sizes = aggregate_for_skew_join(
        candidates, join_keys, F.sum("count").alias("group_size")
    )
    collisions = prepare_lookup_join(
        _find_hash_collisions(
            candidates,
            _compute_digests(docs, digest),
            _compute_digests(history, digest),
        )
    )
    verified = candidates.join(group_sizes, join_keys).join(
        collisions, join_keys, "left"
    )
    keep_id = F.when(F.col("unconfirmed"), F.col("greatest")).otherwise(
        F.col("keep_id")
    )
    return verified.withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1), "count"))
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (keep_id.eqNullSafe(F.col("doc_id")) & (F.col("occurrence") == 1)).alias(
            "kept"
        ),
        "digest",
        (F.col("in_history") & F.isnull("unconfirmed")).alias("in_history"),
        "document",
    )


def drop_exact_duplicates(
    docs: DataFrame, history: DataFrame | None = None, index: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return fetch_rows(
        find_exact_duplicates(docs, history, index).where("kept"), docs, document_key()
    )


def _filter_upper_id_range(docs: DataFrame) -> DataFrame:
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return docs.where(F.col("doc_id") >= ((min_id or 0) + (max_id or 0)) // 2)


def _compute_digests(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        document_key(),
        F.col("doc_id").cast("long"),
        text.alias("text"),
        digest(text).alias("digest"),
    )


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards))


def _find_hash_collisions(
    candidates: DataFrame, docs: DataFrame, history: DataFrame
) -> DataFrame:
    """Find texts that match a canonical document's digest but not its bytes, each with its max id as ``greatest``.

    Only digests with duplicates are compared, and identical texts are aggregated map-side before the shuffle.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    groups = candidates.groupBy("digest", "keep_id").agg(
        F.max(is_canonical).alias("at_hand"), F.min(is_canonical).alias("alone")
    )
    duplicate_groups = prepare_lookup_join(groups.where("NOT alone"))
    history_matches = history.join(
        duplicate_groups.where("NOT at_hand"), "digest"
    ).where(is_canonical)
    texts = (
        docs.join(duplicate_groups, "digest")
        .unionByName(history_matches)
        .groupBy("digest", "text")
    )
    compared = texts.agg(
        (~F.max(is_canonical)).alias("unconfirmed"), F.max("doc_id").alias("greatest")
    )
    return compared.where("unconfirmed").selectExpr(
        "digest", "xxhash64(text) AS content", "unconfirmed", "greatest"
    )


def _digests_to_keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_WORDS)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _digests_to_keys(b"".join(rows["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays(
                [0, len(keys)], rows["winner"].take(slot_order).combine_chunks()
            ),
        }
    )


def _probe_shard(probes: pa.Table, index: pa.Table) -> pa.Table:
    found = np.zeros(len(probes), bool)
    canonical_ids = pa.nulls(len(probes), pa.int64())
    for shard in index.to_pylist():
        keys = _digests_to_keys(b"".join(probes["digest"].to_pylist()))
        slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
        found = (slots >= 0) & (_digests_to_keys(shard["digests"])[slots] == keys).all(
            axis=1
        )
        canonical_ids = pa.array(shard["winners"], pa.int64()).take(
            pa.array(slots, mask=~found)
        )
    return pa.table(
        {"digest": probes["digest"], "in_history": found, "winner": canonical_ids}
    )
