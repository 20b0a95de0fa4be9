"""Token ids from a vocabulary file of the ``tokenizers`` library, as little-endian unsigned 32-bit numbers."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 250

# The bytes with which a character starts in UTF-8 only if it is not white space.
_VISIBLE_LEAD_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Gives the ids of whole texts, without added special tokens, padding or truncation."""

    def __init__(self, vocabulary_json: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text in turn. The texts are encoded together, in about fifteen times their size of memory."""
        if self._token_bytes is None:
            return map(self._encode, texts)
        return self._encode_by_word([text.encode() for text in texts])

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _encode_by_word(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Encode each distinct word once. A word reaches from one sure token start to the next."""
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_cut = _find_safe_token_boundaries(data)
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        occurrences = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        words = occurrences.dictionary_encode()

        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        id_starts = encoded.offsets.to_numpy()[np.searchsorted(cuts, text_starts)]
        return (ids[start:end] for start, end in pairwise(id_starts))

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Words that cannot run into each other share a call, and the lengths of their tokens tell them apart again."""
        _, offsets, buffer = words.buffers()
        data = buffer.to_pybytes()
        bounds = np.frombuffer(offsets, np.int64, len(words) + 1)
        calls = np.union1d(
            bounds[~_find_safe_token_boundaries(data)[bounds]],
            bounds[::_WORDS_PER_CALL],
        ).tolist()
        ids = np.concatenate(
            [
                self._encode(data[start:end].decode())
                for start, end in pairwise([0, *calls])
            ]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right"), ids
        )


def _find_safe_token_boundaries(data: bytes) -> np.ndarray:
    """For each position up to the length, whether the byte-level split pattern is sure to start a token there.

    It does at a space before a visible character, and at punctuation or a line break after a letter. As the pattern
    never looks back, the text between two such positions has the same ids wherever it stands.
    """

    def among(values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in values for byte in range(256))), bool
        )

    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = among(b" ")[:-1] & among(_VISIBLE_LEAD_BYTES)[1:]
    starts[1:-1] |= among(string.ascii_letters.encode())[:-1] & among(b".,;:!?\n")[1:]
    return starts


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """For a plain byte-level tokenizer, how many bytes of text each id stands for; for any other, ``None``."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    is_plain = (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(character in vocabulary for character in splitter.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and all(
            token.content.isascii()
            and not _find_safe_token_boundaries(token.content.encode()).any()
            for token in added
        )
    )
    if not is_plain:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
