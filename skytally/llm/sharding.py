"""Sharding by proportional stratified interleaving.

Rows are shuffled within each source by a seeded hash and ranked. Dividing the rank by the source's row count spreads
every source evenly between 0 and 1, so sorting all rows by that fraction interleaves the sources proportionally. Any
contiguous range of this ordering, including a shard or part of one, has the source distribution of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.documents import document_key, fetch_rows, prepare_lookup_join
from skytally.llm.prefix_sums import with_prefix_sum
from skytally.operators.ordering import with_global_row_number
from skytally.sources.workspace import checkpoint

_PHASES = 2**32


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    shuffle_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` index within it. Shard sizes differ by at most one row.

    A null ``source`` is treated as a separate source. Rows that tie on ``source`` and ``shuffle_by``, including nulls,
    get distinct positions in arbitrary order. If there are fewer rows than shards, some shards are empty. Existing
    ``shard`` and ``slot`` columns are overwritten. All columns are shuffled, so pass a narrow DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    shuffle_hash = F.xxhash64(F.lit(seed), *shuffle_by).alias("lot")
    hashed_df = checkpoint(
        df.select(
            F.struct("source").alias("stratum"),
            shuffle_hash,
            F.struct("*").alias("row"),
        )
    )
    num_rows = max(hashed_df.count(), 1)

    ranked_df = with_prefix_sum(hashed_df, "rank", F.lit(1), "stratum", ["lot"])
    # Give each source its own phase offset; otherwise all small sources would land in the middle shard.
    phase_offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(_PHASES)) / _PHASES
    fractional_ranks_df = ranked_df.join(
        prepare_lookup_join(hashed_df.groupBy("stratum").count()), "stratum"
    ).select(
        ((F.col("rank") + phase_offset) / F.col("count")).alias("fraction"),
        "stratum",
        "row",
    )
    interleaved_df = with_global_row_number(
        fractional_ranks_df, ["fraction", "stratum"], "position"
    )

    sharded_df = interleaved_df.withColumn(
        "shard", F.expr(f"(position - 1) * {num_shards} div {num_rows}")
    )
    slot = F.expr(
        f"position - 1 - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return sharded_df.select(output_row.alias("row")).select("row.*")


def write_shards(docs_df: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write the documents to a new Parquet table, partitioned by ``shard`` and sorted by ``slot``."""
    join_key = document_key("source")
    assignments_df = assign_shards(
        docs_df.select(join_key, "source"), num_shards, seed, shuffle_by=["document"]
    )
    sharded_df = fetch_rows(assignments_df, docs_df, join_key, added=["shard", "slot"])
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
