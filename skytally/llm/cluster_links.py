"""Count exact similarity links within clusters of candidate texts, without materializing the pairs.

Each cluster is split into blocks, and each tile compares two blocks in one task, so clusters can be of any size. For a
multi-block cluster, a consensus set is computed first: the shingles found in most of its texts. Exact similarity bounds
then assign the texts to zones, and prune the tiles whose result is already known:

- *Core* texts lie within half the maximum distance of the consensus. Jaccard distance satisfies the triangle
  inequality, so they are all linked to each other.
- *Fringe* texts have so many unique shingles that no two of them are linked.
- *Outside* texts have even more unique shingles, and are not linked to any text.
- *Middle* texts are the rest, and are compared with each other, the core and the fringe.

Runtime is therefore linear for a large group of near-duplicates, and for texts that only share long boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import prepare_lookup_join
from skytally.llm.python_tasks import iter_texts, iter_text_slices
from skytally.llm.shingles import (
    find_connected_components,
    build_adjacency_matrix,
    hash_shingles,
)
from skytally.operators.totals import aggregate_for_skew_join
from skytally.sources.workspace import materialize

# The consensus does not affect the resulting links; sampling about this many texts is enough to get a large core.
_CONSENSUS_SAMPLE_SIZE = 15


@dataclass(frozen=True)
class LinkSettings:
    """Settings for linking texts whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    Each block is limited to roughly ``block_sets`` texts and ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    block_sets: int = 1000
    block_shingles: int = 1_000_000


def compute_cluster_links(
    members: DataFrame, settings: LinkSettings, scratch_dir: str
) -> DataFrame:
    """Return rows of ``node``, ``links`` (a partial count of linked documents) and a node it is ``connected`` to.

    ``members`` has one row per ``node``, with its cluster ``root``, ``text``, shingle set ``size`` and number of
    ``copies``. Summing a node's output rows gives its link count, and all rows together span the connected components.
    """
    load = F.greatest(
        F.col("size") / settings.block_shingles, F.lit(1 / settings.block_sets)
    )
    texts = materialize(members.withColumn("load", load), f"{scratch_dir}/members")
    scored = materialize(
        _compare_to_consensus(texts, settings), f"{scratch_dir}/measured"
    )
    zones = materialize(
        _assign_zones(scored, settings.threshold), f"{scratch_dir}/zones"
    )

    core = zones.where("zone = 'core'")
    totals = aggregate_for_skew_join(
        core, ["root"], F.sum("copies").alias("total"), F.min("node").alias("connected")
    )
    core_links = core.join(totals, "root").selectExpr(
        "node", "total - copies AS links", "connected"
    )
    return materialize(
        _compared(_assign_tiles(texts, zones), settings).union(core_links),
        f"{scratch_dir}/links",
    )


def _compare_to_consensus(texts: DataFrame, settings: LinkSettings) -> DataFrame:
    """For texts in large clusters, compute consensus similarity (``closeness``) and extra shingles (``unusual``)."""
    width = settings.shingle_words

    def build_consensus(sample: pa.Table) -> pa.Table:
        sets = [hash_shingles(text, width) for text in iter_texts(sample["text"])]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        return pa.table(
            {
                "root": sample["root"][:1],
                "consensus": [shingles[2 * counts > len(sets)].tobytes()],
            }
        )

    def score_text(text: str, consensus: pa.BinaryScalar) -> tuple[float, np.ndarray]:
        shingles = hash_shingles(text, width)
        consensus_shingles = np.frombuffer(consensus.as_py(), np.uint64)
        extra = np.setdiff1d(shingles, consensus_shingles, assume_unique=True)
        return (len(shingles) - len(extra)) / (
            len(consensus_shingles) + len(extra)
        ), extra.view(np.int64)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            similarity, extra = zip(
                *map(score_text, iter_texts(chunk["text"]), chunk["consensus"])
            )
            scored = chunk.select(["root", "node", "copies", "size"]).append_column(
                "closeness", pa.array(similarity)
            )
            yield scored.append_column("unusual", pa.array(extra, pa.list_(pa.int64())))

    totals = texts.groupBy("root").agg(
        F.sum("load").alias("total"), F.count("*").alias("texts")
    )
    large_clusters = texts.join(prepare_lookup_join(totals.where("total > 1")), "root")
    sample = large_clusters.where(
        F.pmod(F.xxhash64("node"), "texts") < _CONSENSUS_SAMPLE_SIZE
    ).select("root", "text")
    consensus = sample.groupBy("root").applyInArrow(
        build_consensus, "root bigint, consensus binary"
    )
    return texts.join(consensus, "root").mapInArrow(
        score_batches,
        "root bigint, node bigint, copies bigint, size int, closeness double, unusual array<bigint>",
    )


def _assign_zones(scored: DataFrame, threshold: float) -> DataFrame:
    """Return ``root``, ``node``, ``copies`` and ``zone``. Consensus shingles count as shared and are not shuffled."""
    by_shingle = scored.select("node", F.explode("unusual").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    ).where("holders = 1")
    unique_counts = singletons.groupBy("node").agg(F.count("*").alias("private"))

    size = F.col("size")
    num_unique = F.coalesce("private", F.lit(0))
    zone = (
        F.when(F.col("closeness") > (1 + threshold) / 2, "core")
        .when((size - num_unique) / size < threshold, "outside")
        .when((size - num_unique) / (size + num_unique) < threshold, "fringe")
        .otherwise("middle")
    )
    return scored.join(unique_counts, "node", "left").select(
        "root", "node", "copies", zone.alias("zone")
    )


def _assign_tiles(texts: DataFrame, zones: DataFrame) -> DataFrame:
    """Replicate each text to every tile (``root``, ``low``, ``high``) that includes its block.

    Core blocks have negative ids; middle blocks are numbered from 0, followed by fringe blocks. All texts in small
    clusters default to the middle zone.
    """
    with_zones = texts.select("root", "node", "load").join(
        zones.select("node", "zone"), "node", "left"
    )
    candidates = (
        with_zones.fillna("middle", "zone")
        .where("zone != 'outside'")
        .withColumn("lot", F.xxhash64("node"))
    )
    n_blocks = (
        F.expr(f"ceil(sum(if(zone = '{zone}', load, 0))) AS {zone}")
        for zone in ("core", "middle", "fringe")
    )
    assignments = candidates.join(
        aggregate_for_skew_join(candidates, ["root"], *n_blocks), "root"
    ).selectExpr(
        "node",
        """CASE zone WHEN 'core' THEN -1 - pmod(lot, core) WHEN 'middle' THEN pmod(lot, middle)
           ELSE middle + pmod(lot, fringe) END AS block""",
        "if(zone = 'core', 0, -core) AS first_other",
        "if(zone = 'fringe', middle, middle + fringe) - 1 AS last_other",
    )
    to_compare = texts.join(assignments.where("first_other <= last_other"), "node")
    replicated = to_compare.withColumn(
        "other", F.explode(F.sequence("first_other", "last_other"))
    )
    return replicated.selectExpr(
        "root",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "node",
        "copies",
        "text",
    )


def _compared(tiles: DataFrame, settings: LinkSettings) -> DataFrame:
    threshold = settings.threshold
    width = settings.shingle_words

    def count_links(tile: pa.Table) -> pa.Table:
        nodes, blocks, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        adjacency = build_adjacency_matrix(
            [hash_shingles(text, width) for text in iter_texts(tile["text"])], threshold
        )
        # Pairs within the same block are counted only in that block's diagonal tile.
        group_ids = nodes if tile["low"][0] == tile["high"][0] else blocks
        adjacency &= group_ids[:, None] != group_ids
        links = adjacency @ copies
        connected = nodes[find_connected_components(adjacency)]
        return pa.table(
            {
                "node": nodes[links > 0],
                "links": links[links > 0],
                "connected": connected[links > 0],
            }
        )

    return tiles.groupBy("root", "low", "high").applyInArrow(
        count_links, "node bigint, links bigint, connected bigint"
    )
