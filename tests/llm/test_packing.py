"""Tests that packing preserves all tokens, respects capacity, and uses fewer sequences than best-fit decreasing."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skytally.llm.bins import best_fit_decreasing, improve_packing
from skytally.llm.packing import tokenize_and_split, pack_pieces, build_sequences
from skytally.llm.queries import packed_pieces
from skytally.llm.tokens import Encoder, default_vocabulary
from skytally.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\xa0\x1c\x85　 \0.,!'sa1é中。😀", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_pieces(texts, capacity):
    """Tokenize each full text and yield (doc_id, piece index, start, length, token bytes) for each piece."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        starts = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids), capacity),
        ]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validate_fill_sizes(rows, capacity):
    fill_sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fill_sizes[row.sequence_id]
        fill_sizes[row.sequence_id] += row.length
    assert max(fill_sizes.values()) <= capacity
    return list(fill_sizes.values())


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in encoder.encode_all(texts)] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_pieces_and_never_lowers_sum_of_squared_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    improved_bins = improve_packing(initial_bins, lengths, 30)
    old_loads, new_loads = (
        np.array([sum(lengths[piece] for piece in pieces) for pieces in bins])
        for bins in (initial_bins, improved_bins)
    )
    assert sorted(piece for pieces in improved_bins for piece in pieces) == list(
        range(len(lengths))
    )
    assert (
        (new_loads <= 30).all()
        and len(new_loads) <= len(old_loads)
        and (new_loads**2).sum() >= (old_loads**2).sum()
    )


@pytest.mark.parametrize(
    "bins",
    [[[6], [4]], [[5, 4], [5, 3], [3]], [[5, 2, 2], [5, 3], [3]]],
    ids=["move", "one for one", "two for one"],
)
def test_each_local_search_move_eliminates_a_bin(bins):
    lengths = [length for pieces in bins for length in pieces]
    indices = iter(range(len(lengths)))
    assert (
        len(
            improve_packing(
                [[next(indices) for _ in pieces] for pieces in bins], lengths, 10
            )
        )
        == len(bins) - 1
    )


def test_local_search_eliminates_most_excess_best_fit_bins():
    lengths = Random(1).choices(range(257, 430), k=3000)
    initial_bins = best_fit_decreasing(lengths, 1024)
    lower_bound = math.ceil(sum(lengths) / 1024)
    assert (
        len(improve_packing(initial_bins, lengths, 1024)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(
            load_sample_texts(sample_dir).items(), 1024
        )
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    fill_sizes = validate_fill_sizes(rows, 1024)
    assert len(fill_sizes) <= 1.005 * sum(fill_sizes) / 1024


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, " a" * 15, ""),
        (8, " a" * 16, ""),
        (9, "long, " * 20_000, ""),
    ]
    expected = list(expected_pieces([row[:2] for row in rows], 16))
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, rows)), end_id=2, capacity=16
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=16, pool_size=1000
    )
    assert_same_rows(packed_df.select(*pieces_df.columns).collect(), expected)
    validate_fill_sizes(packed_df.collect(), 16)
    unpacked = [
        (doc_id, piece.tobytes())
        for row in build_sequences(packed_df).collect()
        for doc_id, piece in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    assert_same_rows(unpacked, [(piece[0], piece[-1]) for piece in expected])


def test_pooling_adds_at_most_one_sequence_per_pool_with_skewed_doc_id(spark):
    rng = Random(2)
    rows = [(doc_id, 0, rng.randint(1, 1024)) for doc_id in range(8000)] + [
        (None, 0, 100)
    ] * 4000
    pieces_df = create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")
    single_pool_count, multi_pool_count = (
        len(validate_fill_sizes(pack_pieces(pieces_df, pool_size=size).collect(), 1024))
        for size in (12_000, 1000)
    )
    assert multi_pool_count <= single_pool_count + 12


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert build_sequences(
        pack_pieces(tokenize_and_split(make_documents_df(spark, []), end_id=2))
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(
            create_small_df(
                spark,
                [(1, 0, 1025), (2, 0, None)],
                "doc_id bigint, piece int, length bigint",
            )
        )
