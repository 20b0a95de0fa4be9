"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.bins import best_fit_decreasing, improve_packing
from skytally.llm.python_tasks import make_batched_text_udf
from skytally.llm.tokens import TOKEN_ID_DTYPE, Encoder, default_vocabulary
from skytally.operators.ordering import with_global_row_number
from skytally.sources.workspace import checkpoint

MAX_SEQUENCE_LENGTH = 1024
PIECES_PER_POOL = 20_000


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    vocabulary_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` (token offset in the document), ``length`` and binary
    ``ids``. Only a document's first piece can be shorter than ``capacity``. Null or empty text yields one single-token
    piece. Rows are not deduplicated, so duplicate documents yield duplicate pieces.
    ``vocabulary_path`` points to a ``tokenizers`` file on the driver; its contents are broadcast.
    """
    tokenizer_json = Path(vocabulary_path or default_vocabulary()).read_text(
        encoding="utf-8"
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def split_tokens(text_ids: np.ndarray) -> list[tuple]:
        ids = np.append(text_ids, end_id).astype(TOKEN_ID_DTYPE)
        ends = reversed(range(len(ids), 0, -capacity))
        return [
            (start, end - start, ids[start:end].tobytes())
            for start, end in pairwise([0, *ends])
        ]

    def make_splitter() -> Callable[[Iterator[str]], Iterator[list[tuple]]]:
        encoder = Encoder(broadcast_tokenizer.value)
        return lambda texts: map(split_tokens, encoder.encode_all(texts))

    pieces = make_batched_text_udf(
        make_splitter, "array<struct<start: bigint, length: bigint, ids: binary>>"
    )("text")
    return docs.select("doc_id", F.posexplode(pieces).alias("piece", "cut")).select(
        "doc_id", "piece", "cut.*"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pool_size: int = PIECES_PER_POOL,
    ties_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack pieces into sequences with no gaps, adding or replacing ``sequence_id`` and ``offset``.

    Each ``length`` must be between 1 and ``capacity``. Pieces are sorted by length and assigned round-robin to pools
    of at most ``pool_size``. Each pool therefore has the dataset's length distribution and, apart from its last
    sequence, packs as efficiently as the full dataset would. Rows tied on ``length`` and ``ties_by`` get distinct
    positions in arbitrary order.
    """
    indexed = checkpoint(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
    )
    has_valid_length = F.col("row.length").between(1, capacity)
    num_pieces, num_valid = indexed.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        lengths = pool["length"].to_pylist()
        ranks = pool["rank"].to_pylist()
        sequence_ids = [0] * len(pool)
        offsets = [0] * len(pool)
        for piece_indices in improve_packing(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        ):
            for index, offset in zip(
                piece_indices,
                accumulate((lengths[index] for index in piece_indices), initial=0),
            ):
                sequence_ids[index], offsets[index] = ranks[piece_indices[0]], offset
        return pa.table(
            {"serial": pool["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    tiebreak = F.xxhash64(*(F.col("row")[name] for name in ties_by)).alias("lot")
    ranked = with_global_row_number(
        indexed.select("row.length", tiebreak, "serial"),
        ["length", "lot", "serial"],
        "rank",
    )
    num_pools = max(1, math.ceil(num_pieces / pool_size))
    pooled = ranked.withColumn("pool", F.col("rank") % num_pools).repartitionByRange(
        num_pools, "pool"
    )
    assignments = pooled.groupBy("pool").applyInArrow(
        pack_pool, "serial bigint, sequence_id bigint, offset bigint"
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "serial")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``length``, ``ids``, ``doc_ids`` and their ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def build_packing_layout(
    docs: DataFrame,
    end_id: int,
    vocabulary_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the sequence and offset of each document piece, with an ``ids_crc32`` checksum instead of token IDs."""
    pieces = (
        tokenize_and_split(docs, end_id, vocabulary_path, capacity)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, capacity, ties_by=["doc_id", "piece", "ids_crc32"])
