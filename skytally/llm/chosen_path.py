"""A Jaccard self-join of word shingle sets by chosen paths.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018).

1. Documents with equal shingle sets are merged, and tokens are sampled from each distinct set.
2. The sets are split into buckets on sampled tokens, and large buckets are split again. Every bucket draws its own
   tokens, one over the threshold of them on average, so a similar pair can expect to stay together in one child.
   Independent runs are repeated until the target recall holds for the longest path, side by side in the same jobs.
3. Small buckets are compared by brute force on their samples. A large one whose members are similar on average
   would never get small, and is left whole, as is one at the greatest depth. Either kind yields just enough edges to
   connect its candidates into clusters.
4. The links within each cluster are counted exactly; see ``cluster_links``. A pair is judged once, however many paths
   found it.

So there are no false links, nothing is capped, and the pairs of a group are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.cluster_links import LinkSettings, compute_cluster_links
from skytally.llm.documents import document_key, fetch_rows, prepare_lookup_join
from skytally.llm.python_tasks import make_text_udf
from skytally.llm.shingles import (
    find_connected_components,
    generate_hash_permutations,
    compute_minhash_tokens,
    hash_shingles,
)
from skytally.operators.components import component_roots
from skytally.operators.totals import aggregate_for_skew_join
from skytally.sources.tables import broadcast_if_small
from skytally.sources.workspace import ScratchFolder, checkpoint, materialize

# Brute force compares one byte of every sample. Splitting needs whole tokens, but fewer to choose from.
_NUM_MINHASHES = 384
_TOKENS, _TOKEN_BYTES = 128, 4
_SPLITS_PER_LEVEL = 3


@dataclass(frozen=True)
class SimilarityJoinSettings(LinkSettings):
    """``recall`` is the least probability of finding a pair at the threshold, on the longest possible path.

    A bucket of up to ``bucket_size`` sets is compared by brute force. Larger ones are split on up to ``levels`` times
    three tokens. More levels cost more runs, but keep apart more texts that share most, but not enough, of their words.
    """

    recall: float = 0.999
    bucket_size: int = 250
    levels: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall <= 1 - 1e-9
            and self.levels >= 1
        ):
            raise ValueError(
                "the threshold must be from 0.2 to 1, the recall between 0 and 1, and levels positive"
            )

    def least_agreement(self) -> int:
        """On how many samples a candidate pair must agree. This filter may use a quarter of the allowed misses."""
        return sum(
            missed <= (1 - self.recall) / 4
            for missed in accumulate(self._agreement_odds(_NUM_MINHASHES))
        )

    def recall_after(self, runs: int) -> float:
        """The probability, at least, that so many runs find a pair at the threshold."""
        lost_on_paths = sum(
            odds * (1 - self._survival(agreeing / _TOKENS)) ** runs
            for agreeing, odds in enumerate(self._agreement_odds(_TOKENS))
        )
        return 1 - lost_on_paths - (1 - self.recall) / 4

    def runs(self) -> int:
        """The fewest runs that reach the target recall."""
        return next(runs for runs in count(1) if self.recall_after(runs) >= self.recall)

    def _agreement_odds(self, samples: int) -> list[float]:
        hit, miss = self.threshold, 1 - self.threshold
        return [
            math.comb(samples, n) * hit**n * miss ** (samples - n)
            for n in range(samples + 1)
        ]

    def _survival(self, agreement: float) -> float:
        """The probability that the branching process of a pair's common buckets lives through all splits."""
        children, one_more = divmod(1 / self.threshold, 1)
        alive = 1.0
        for _ in range(self.levels * _SPLITS_PER_LEVEL):
            lost = 1 - agreement * alive
            alive = 1 - lost**children * (1 - one_more + one_more * lost)
        return alive


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """One row for each row of ``docs``, with the class of documents that chains of links connect it to.

    Returns ``doc_id``, ``class_id`` (the least id of the class), ``n_links`` (other rows that reach the threshold with
    this one, copies included), ``class_size``, and ``first``, the key of the document that names the class.

    A text shorter than a shingle matches only texts of the same words; null, empty and blank texts form one class.
    Repeated rows are copies of each other. A null id names a class only if the class has no other id.
    """
    with ScratchFolder(docs.sparkSession, "chosen-path") as scratch:
        rows = materialize(_compute_signatures(docs, settings), f"{scratch}/rows")
        sets = materialize(_deduplicate_shingle_sets(rows), f"{scratch}/sets")
        buckets = reduce(
            DataFrame.union,
            _iter_leaf_buckets(sets.select("node", "tokens"), settings, scratch),
        )
        clusters = component_roots(_build_candidate_edges(sets, buckets, settings))
        verified = compute_cluster_links(
            _get_cluster_members(docs, sets, clusters), settings, scratch
        )

        links = verified.groupBy("node").agg(F.sum("links").alias("links"))
        roots = component_roots(verified.select("node", "connected"))
        classed = sets.join(links, "node", "left").join(roots, "node", "left")
        classed = classed.selectExpr(
            "set_id",
            "document",
            "copies",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        classed = materialize(classed, f"{scratch}/classed")
        classes = aggregate_for_skew_join(
            classed,
            ["root"],
            _first_document("first"),
            F.sum("copies").alias("class_size"),
        )
        members = rows.select("document.doc_id", "set_id").join(
            classed.join(classes, "root"), "set_id"
        )
        return checkpoint(
            members.selectExpr(
                "doc_id", "first.doc_id AS class_id", "n_links", "class_size", "first"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """One row of each class of ``similarity_classes``, that with the least id, with all its columns."""
    kept = (
        cluster_near_duplicates(docs, settings)
        .select(F.col("first").alias("document"))
        .distinct()
    )
    return fetch_rows(kept, docs, document_key())


def _first_document(name: str) -> Column:
    return F.min_by(
        "document", F.struct(F.isnull("document.doc_id"), "document")
    ).alias(name)


def _compute_signatures(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Each document's shingle set: its digest, ``size``, ``tokens`` to split on and ``sketch`` to compare."""
    orders = generate_hash_permutations(_NUM_MINHASHES, settings.seed)
    width = settings.shingle_words

    def sample(text: str) -> tuple:
        shingles = hash_shingles(text, width)
        samples = compute_minhash_tokens(shingles, orders)
        tokens = samples[:_TOKENS].tobytes()
        sketch = samples.astype(np.uint8).tobytes()
        return xxhash.xxh3_128_digest(shingles), len(shingles), tokens, sketch

    sampled = make_text_udf(
        lambda: sample,
        "struct<set_id: binary, size: int, tokens: binary, sketch: binary>",
    )
    return docs.select(document_key(), sampled("text").alias("sampled")).select(
        "document", "sampled.*"
    )


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """One row per shingle set. Its number ``node`` is stable only once the result has been stored."""
    shared = (F.any_value(name).alias(name) for name in ("size", "tokens", "sketch"))
    merged = rows.groupBy("set_id").agg(
        _first_document("document"), F.count("*").alias("copies"), *shared
    )
    return merged.withColumn("node", F.monotonically_increasing_id())


def _iter_leaf_buckets(
    sets: DataFrame, settings: SimilarityJoinSettings, scratch: str
) -> Iterator[DataFrame]:
    """Level by level, the buckets that are split no further: ``path``, ``node``, count of ``members``, ``head``."""
    runs = settings.runs()
    active = sets.withColumn(
        "paths",
        F.array(*(F.xxhash64(F.lit(settings.seed), F.lit(run)) for run in range(runs))),
    )
    for level in range(1, settings.levels + 1):
        frontier = active.select("node", "tokens", F.explode("paths").alias("path"))
        for _ in range(_SPLITS_PER_LEVEL):
            frontier = _split_buckets(frontier, settings.threshold)
        sizes = aggregate_for_skew_join(
            frontier,
            ["path"],
            F.count("*").alias("members"),
            F.min("node").alias("head"),
        )
        shared = frontier.drop("tokens").join(sizes.where("members > 1"), "path")
        buckets = materialize(shared, f"{scratch}/level-{level}")

        crowded = buckets.where(F.col("members") > settings.bucket_size)
        if level == settings.levels or not (crowded_rows := crowded.count()):
            yield buckets
            return
        # A set expects to share one bucket per run with a set at the threshold, on every level. So if the members of a
        # bucket are in more crowded buckets than that, splitting would only multiply them.
        presence = crowded.select(
            "path", F.count("*").over(Window.partitionBy("node")).alias("buckets")
        )
        density = presence.groupBy("path").agg(F.avg("buckets").alias("density"))
        loose = prepare_lookup_join(
            density.where(F.col("density") < runs).select("path")
        )
        yield buckets.join(loose, "path", "left_anti")
        going_on = (
            crowded.join(loose, "path")
            .groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
        )
        active = sets.join(broadcast_if_small(going_on, crowded_rows), "node")


def _split_buckets(buckets: DataFrame, threshold: float) -> DataFrame:
    """Send each set to one child bucket for every token that its bucket draws."""
    children = F.floor(1 / threshold + F.pmod("path", F.lit(2**20)) / 2**20)
    draw = F.xxhash64("path", "child")
    token = F.substr(
        "tokens",
        (F.pmod(draw, F.lit(_TOKENS)) * _TOKEN_BYTES + 1).cast("int"),
        F.lit(_TOKEN_BYTES),
    )
    drawing = buckets.withColumn("child", F.explode(F.sequence(F.lit(1), children)))
    return drawing.withColumn("path", F.xxhash64(draw, token)).drop("child")


def _build_candidate_edges(
    sets: DataFrame, buckets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Edges that connect every candidate pair, fewer for each bucket than it has members."""
    is_small = F.col("members") <= settings.bucket_size
    least_agreement = settings.least_agreement()
    listed = (
        buckets.where(is_small)
        .groupBy("path")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    # Most runs arrive at the same small buckets.
    different = (
        listed.groupBy("nodes")
        .agg(F.min("path").alias("path"))
        .selectExpr("path", "explode(nodes) AS node")
    )
    sketched = (
        different.join(sets, "node")
        .groupBy("path")
        .agg(F.expr("collect_list(struct(node, sketch)) AS sets"))
    )

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["sets"].flatten()
            bounds = batch["sets"].offsets.to_numpy()
            nodes = members.field("node").to_numpy()
            sketches = np.frombuffer(
                b"".join(members.field("sketch").to_pylist()), np.uint8
            ).reshape(-1, _NUM_MINHASHES)
            connected = nodes.copy()
            for start, end in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0]):
                bucket = start + np.argsort(nodes[start:end])
                agreement = (sketches[bucket, None] == sketches[bucket]).sum(
                    axis=2, dtype=np.uint16
                )
                connected[bucket] = nodes[
                    bucket[find_connected_components(agreement >= least_agreement)]
                ]
            yield pa.record_batch({"node": nodes, "connected": connected}).filter(
                nodes != connected
            )

    compared = sketched.select("sets").mapInArrow(
        brute_force, "node bigint, connected bigint"
    )
    return compared.union(buckets.where(~is_small).select("node", "head"))


def _get_cluster_members(
    docs: DataFrame, sets: DataFrame, clusters: DataFrame
) -> DataFrame:
    """One text for each set that is in a cluster."""
    nodes = clusters.union(clusters.select("root", "root").distinct())
    wanted = prepare_lookup_join(
        nodes.join(sets.select("node", "document", "copies", "size"), "node")
    )
    return (
        docs.select(document_key(), "text")
        .join(wanted, "document")
        .drop("document")
        .dropDuplicates(["node"])
    )
