"""A character n-gram language model of the words in a corpus, with counts computed in Spark over all documents."""

from __future__ import annotations

import logging
import math
import zlib
from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.python_tasks import iter_text_slices
from skytally.sources.workspace import checkpoint

log = logging.getLogger(__name__)

NGRAM_ORDER = 5
# Words are space-padded: a space marks the word start in a history and the word end as the predicted character.
WORD_START_PADDING = " " * (NGRAM_ORDER - 1)
# In arrays, each history is bit-packed into one integer, and costs are fixed-point integers so that sums are exact.
BITS_PER_CHAR = 16
MAX_CODE_POINT = 2**BITS_PER_CHAR - 1
COST_UNITS_PER_NAT = 2**36

_NGRAM_COUNT_DTYPE = np.dtype([("checksum", np.uint32), ("count", np.float32)])
_WILDCARD_CHAR = "\n"
_INTERPOLATION_WEIGHT = 0.98
_UNSEEN_PROBABILITY = 1e-3
_SLOT_BITS = 21
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
_ZERO_CHECKSUMS = np.array(
    [zlib.crc32(bytes(size)) for size in range(3 * NGRAM_ORDER + 1)], np.uint32
)

# Letters with optional surrounding punctuation. Symbols that can substitute for letters, such as $ and @, are excluded.
_PLAIN_WORD_PATTERN = regex.compile(
    r"""["'(\[«“‘¿¡*_]*([\p{L}\p{M}]+)["')\]»”’.,;:!?…*_%&]*"""
)


def extract_char_ngrams(word: str, order: int = NGRAM_ORDER) -> list[str]:
    """Return the padded n-grams ending at each character of ``word`` and at its end-of-word marker."""
    padded = f"{' ' * (order - 1)}{word} "
    return [padded[start : start + order] for start in range(len(word) + 1)]


def pack_chars(chars: str) -> int:
    """Pack up to four characters, none above ``MAX_CODE_POINT``, into a signed 64-bit integer."""
    return int.from_bytes(chars.encode("utf-16-be").rjust(8, b"\0"), signed=True)


def hash_histories(histories: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash histories encoded by ``pack_chars`` to evenly distributed integers of ``num_bits`` bits."""
    hashes = histories.view(np.uint64) * _HASH_MULTIPLIER
    hashes >>= 64 - num_bits
    return hashes.view(np.int64)


def factorize_rows(
    sort_key: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of representative rows and an inverse index mapping each row to an equal representative.

    Rows are sorted by ``sort_key`` only, so the representatives may still contain duplicates.
    """
    sort_order = sort_key.argsort()
    is_group_start = np.arange(len(sort_key)) == 0
    inverse = np.empty(len(sort_key), int)
    for column in (sort_key, *other_columns):
        column = column.take(sort_order)
        is_group_start[1:] |= column[1:] != column[:-1]
    inverse[sort_order] = is_group_start.cumsum() - 1
    return sort_order.compress(is_group_start), inverse


def count_ngrams(docs_df: DataFrame, max_grams: int | None = None) -> np.ndarray:
    """Return character n-gram and history counts for all plain words in ``docs_df``, sorted by ascending checksum.

    Tokens are aggregated first, so a frequent word is split only once. Words with a letter repeated three times in a
    row are skipped as obfuscated. Each n-gram takes 8 bytes in every task. If ``max_grams`` is set and exceeded, the
    rarest n-grams are pruned with a warning and back off to lower orders.
    """
    partial_counts_df = docs_df.select(F.col("text").cast("string")).mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    token_counts_df = partial_counts_df.groupBy("token").agg(
        F.sum("count").alias("count")
    )
    # The fast split above handles only ASCII whitespace. Split on Unicode whitespace here, over distinct tokens only.
    split_tokens_df = token_counts_df.withColumn(
        "token", F.explode(F.regexp_extract_all(F.lower("token"), F.lit(r"(?U)\S+"), 0))
    )
    word_col = F.explode(
        F.regexp_extract_all(
            "token", F.lit(rf"^(?!.*(\p{{L}})\1\1){_PLAIN_WORD_PATTERN.pattern}$"), 2
        )
    )
    words_df = split_tokens_df.select(word_col.alias("word"), "count")
    padded_df = words_df.withColumn(
        "word", F.concat(F.lit(WORD_START_PADDING), "word", F.lit(" "))
    )
    offsets_df = padded_df.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("word") - (NGRAM_ORDER - 1)))
    )
    ngram_counts_df = offsets_df.groupBy(
        F.substr("word", "start", F.lit(NGRAM_ORDER)).alias("gram")
    ).agg(F.sum("count").alias("count"))
    keys = [
        key
        for order in range(1, NGRAM_ORDER + 1)
        for key in (
            F.right("gram", F.lit(order)),
            F.concat(
                F.substring("gram", NGRAM_ORDER - order + 1, order - 1),
                F.lit(_WILDCARD_CHAR),
            ),
        )
    ]
    keyed_df = ngram_counts_df.select(F.explode(F.array(*keys)).alias("key"), "count")
    totals_df = checkpoint(
        keyed_df.groupBy(F.crc32("key").alias("checksum")).agg(
            F.sum("count").alias("count")
        )
    )
    if max_grams is not None:
        totals_df = totals_df.where(
            F.col("count") >= _find_min_count(totals_df, max_grams)
        )
    arrow_table = totals_df.toArrow().sort_by("checksum")
    counts = np.zeros(len(arrow_table), _NGRAM_COUNT_DTYPE)
    counts["checksum"], counts["count"] = (
        arrow_table["checksum"].to_numpy(),
        arrow_table["count"].to_numpy(),
    )
    return counts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split texts on ASCII whitespace and yield the token counts for each batch."""
    for batch in batches:
        tokens = [
            pc.ascii_split_whitespace(batch[0][row_slice]).flatten()
            for row_slice in iter_text_slices(batch[0])
        ]
        yield pa.record_batch(
            pa.chunked_array(tokens, batch[0].type).value_counts().flatten(),
            ["token", "count"],
        )
        del tokens
        pa.default_memory_pool().release_unused()


def _find_min_count(totals_df: DataFrame, max_grams: int) -> int:
    """Return the smallest power-of-two count threshold that retains at most ``max_grams`` entries."""
    num_entries = 0
    for bit_length, bucket_size in sorted(
        totals_df.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True
    ):
        if (num_entries := num_entries + bucket_size) > max_grams:
            log.warning(
                "the corpus has over %d n-grams; those seen under %d times back off",
                max_grams,
                2**bit_length,
            )
            return 2**bit_length
    return 1


def memoize(
    func: Callable[[Hashable], object],
    max_weight: int,
    weight_fn: Callable = lambda result: 1,
) -> Callable:
    """Memoize ``func``, clearing the cache once its total weight reaches ``max_weight``. Hits are cheaper than LRU."""

    class Cache(dict):
        load = 0

        def __missing__(self, key: Hashable) -> object:
            if self.load >= max_weight:
                self.clear()
                self.load = 0
            result = self[key] = func(key)
            self.load += weight_fn(result)
            return result

    return Cache().__getitem__


class CharacterModel:
    """Interpolated n-gram model. ``cost(ngram)`` is the negative log probability of the n-gram's last character."""

    def __init__(self, counts: np.ndarray) -> None:
        self._checksums = memoryview(counts["checksum"].copy())
        self._counts = memoryview(counts["count"])
        # Start offset of each 16-bit checksum prefix, which narrows a binary search to a few steps.
        self._starts = np.searchsorted(
            counts["checksum"] >> 16, np.arange(2**16 + 1, dtype=np.uint32)
        ).tolist()
        self.cost = memoize(self._cost, 2**18)
        self._recent = np.full(
            2**_SLOT_BITS, -1, [("history", np.int64), ("cost", np.int64)]
        )
        self._sizes, self._shares = _build_crc_tables()

    def costs(self, histories: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the fixed-point ``cost`` of each code point, given its history encoded by ``pack_chars``."""
        # Characters with the same history never collide, so the history alone identifies the entry in a cache slot.
        slots = hash_histories(histories, _SLOT_BITS)
        slots ^= code_points
        cache_entries = self._recent.take(slots)
        if len(misses := np.flatnonzero(cache_entries["history"] != histories)):
            representatives, inverse = factorize_rows(slots[misses], histories[misses])
            representatives = misses[representatives]
            cache_entries["cost"][misses] = self._costs(
                histories[representatives], code_points[representatives]
            )[inverse]
            cache_entries["history"][representatives] = histories[representatives]
            self._recent.put(
                slots[representatives], cache_entries.take(representatives)
            )
        return cache_entries["cost"]

    def _costs(self, histories: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        # Build the n-gram and history keys, last character first. Each additional character gives the next order.
        keys = np.empty((NGRAM_ORDER, 2, len(code_points)), np.int32)
        keys[0, 0], keys[0, 1] = code_points, ord(_WILDCARD_CHAR)
        keys[1:] = (
            histories >> BITS_PER_CHAR * np.arange(NGRAM_ORDER - 1).reshape(-1, 1, 1)
        ) & MAX_CODE_POINT
        checksums = np.empty(keys.shape, np.uint32)
        partial_crcs = 0
        num_bytes = 0
        for order, key in enumerate(keys):
            partial_crcs = partial_crcs ^ self._shares.take(
                num_bytes << BITS_PER_CHAR | key
            )
            num_bytes = num_bytes + self._sizes.take(key)
            checksums[order] = partial_crcs ^ _ZERO_CHECKSUMS.take(num_bytes)
        ngram_counts, history_counts = self._all_counts(checksums).swapaxes(0, 1)
        weights = _INTERPOLATION_WEIGHT * (history_counts > 0)
        probs = _UNSEEN_PROBABILITY
        for weighted_probs, backoff_weights in zip(
            weights * np.minimum(ngram_counts / np.maximum(history_counts, 1), 1.0),
            1 - weights,
        ):
            probs = weighted_probs + backoff_weights * probs
        return np.rint(-np.log(probs) * COST_UNITS_PER_NAT)

    def _all_counts(self, checksums: np.ndarray) -> np.ndarray:
        if not len(known_checksums := np.asarray(self._checksums)):
            return np.zeros(checksums.shape)
        # Searching for the checksums in ascending order is several times faster.
        sort_order = checksums.argsort(axis=None)
        indices = np.empty(checksums.shape, int)
        indices.put(
            sort_order, known_checksums[:-1].searchsorted(checksums.take(sort_order))
        )
        return np.asarray(self._counts)[indices].astype(float) * (
            known_checksums.take(indices) == checksums
        )

    def _cost(self, ngram: str) -> float:
        if not ngram:
            return -math.log(_UNSEEN_PROBABILITY)
        lower_order_cost = self.cost(ngram[1:])
        if not (history_count := self._count(ngram[:-1] + _WILDCARD_CHAR)):
            return lower_order_cost
        prob = min(self._count(ngram) / history_count, 1.0)
        return -math.log(
            _INTERPOLATION_WEIGHT * prob
            + (1 - _INTERPOLATION_WEIGHT) * math.exp(-lower_order_cost)
        )

    def _count(self, key: str) -> float:
        checksum = zlib.crc32(key.encode())
        start = self._starts[checksum >> 16]
        end = self._starts[(checksum >> 16) + 1]
        idx = bisect_left(self._checksums, checksum, start, end)
        return (
            self._counts[idx] if idx < end and self._checksums[idx] == checksum else 0.0
        )


def _build_crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each character's UTF-8 length and its CRC-32 contribution by number of trailing bytes.

    A string's CRC-32 is the XOR of its characters' contributions and the CRC-32 of an equal number of zero bytes.
    Code point 0 represents no character.
    """

    def compute_contributions(byte_strings: list[bytes]) -> np.ndarray:
        return ~np.array(
            [zlib.crc32(data, 2**32 - 1) for data in byte_strings], np.uint32
        )

    encoded_chars = [
        b"",
        *(
            chr(code_point).encode(errors="ignore")
            for code_point in range(1, MAX_CODE_POINT + 1)
        ),
    ]
    byte_table = compute_contributions([bytes([byte]) for byte in range(256)])
    contributions = [compute_contributions(encoded_chars)]
    while len(contributions) < len(_ZERO_CHECKSUMS):
        contributions.append(
            byte_table[contributions[-1] & 0xFF] ^ contributions[-1] >> 8
        )
    return np.array(list(map(len, encoded_chars))), np.concatenate(contributions)
