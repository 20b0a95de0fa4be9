"""Restore obfuscated words, such as ``1d10t``, ``f o o l`` or ``duuumb``, with a noisy-channel model.

The model assumes that ordinary words were obfuscated by substituting look-alike characters, repeating letters, and
inserting fillers. Each observed character thus has several candidate decodings, which form a lattice. Viterbi decoding
finds the path that minimizes the sum of the channel cost and the character language model cost.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.character_model import (
    MAX_CODE_POINT,
    WORD_START_PADDING,
    CharacterModel,
    memoize,
)
from skytally.llm.lattice import (
    BEAM_COST,
    BEAM_STATES,
    Arc,
    Lattice,
    encode_prefix_rows,
)

# Substitutes for each letter: digits, symbols, multi-character symbols, respellings, and Cyrillic and Greek homoglyphs.
CHAR_SUBSTITUTIONS = {
    "a": "4 @ ^ /\\ а α",
    "b": "8 6 |3 в β",
    "c": "( < ¢ © с",
    "d": "|) ԁ",
    "e": "3 € е ε",
    "f": "ph",
    "g": "9 6",
    "h": "# |-| н һ",
    "i": "1 ! | l і ι",
    "j": "ј",
    "k": "|< к κ",
    "l": "1 | £ |_",
    "m": "|\\/| /\\/\\ м",
    "n": "|\\| п η",
    "o": "0 () ° о ο",
    "p": "р ρ",
    "r": "® |2 я",
    "s": "5 $ § z ѕ",
    "t": "7 + † т τ",
    "u": "v |_| μ υ",
    "v": "\\/ ν",
    "w": "vv \\/\\/ ш ω",
    "x": ">< х χ",
    "y": "¥ у γ",
    "z": "2",
}
MASK, MASKED_LETTERS = "*", "aeiou"

# Channel costs, in nats.
_SUBSTITUTION_COST = 3.0
_RESPELLING_COST = 6.0
_REPEAT_COST = 3.0
_FILLER_COST = 4.0
_PUNCTUATION_COST = 3.0
_RUN_EXTENSION_COST = 0.1
# Cost of a space as (word boundary, filler), indexed by how many of the adjacent tokens are single characters.
_SPACE_COSTS = ((0.0, 7.0), (0.0, 4.0), (2.0, 0.5))
_TOKEN_JOIN_COSTS = tuple(
    filler_cost - boundary_cost for boundary_cost, filler_cost in _SPACE_COSTS
)
# Unlike punctuation, digits and currency symbols next to a word usually stand for a letter.
_STRAY_CHAR_COSTS = {"Nd": 3.0, "Sc": 1.0}

_MAX_BATCH_TOKEN_LENGTH = 256
_PREFIX_CACHE_BYTES = 2**23
# Number of leading letters whose cost depends on the preceding context.
_CONTEXT_LENGTH = len(WORD_START_PADDING)

_LETTERS_BY_SYMBOL = {
    symbol: [
        letter
        for letter in CHAR_SUBSTITUTIONS
        if symbol in CHAR_SUBSTITUTIONS[letter].split()
    ]
    for symbols in CHAR_SUBSTITUTIONS.values()
    for symbol in symbols.split()
} | {MASK: list(MASKED_LETTERS)}
# Unambiguous letters: not a substitute for another letter, not the start of a multi-character symbol, and not doubled.
_PLAIN_LETTERS = "".join(
    sorted(set(string.ascii_lowercase) - {symbol[0] for symbol in _LETTERS_BY_SYMBOL})
)
_PLAIN_LETTER_MASK = np.array([chr(code) in _PLAIN_LETTERS for code in range(128)])
_UNAMBIGUOUS_RUN_PATTERN = re.compile(rf"(?:([{_PLAIN_LETTERS}])(?!\1))+")
# Numbers and hashes are excluded, since some part of a long one can always be decoded as any short word.
_NUMBER_OR_HASH_PATTERN = re.compile(
    r"""\A["'(\[]*[0-9][0-9.,:/-]{3,}+["')\].,;:!?%]*\Z|(?=[a-f]{0,23}[0-9])[0-9a-f]{24,}"""
)
_MULTI_CHAR_SYMBOL_PATTERN = re.compile(
    "|".join(
        re.escape(symbol)
        for symbol in sorted(_LETTERS_BY_SYMBOL, key=len, reverse=True)
        if len(symbol) > 1
    )
)
# Matches positions whose arcs depend on more than the current character and its run length.
_CONTEXT_DEPENDENT_PATTERN = re.compile(f" |{_MULTI_CHAR_SYMBOL_PATTERN.pattern}")
# Tokens without any of these characters contain no numbers and are already normalized.
_UNUSUAL_CHAR_PATTERN = r"[0-9]|[^\x00-\x7f\xc0-\xff]"

# The lowest-cost path to a state: (cost, state, decoded letters as nested pairs).
BeamPath = tuple[float, str, tuple]

_ARC_CACHE: dict[tuple[str, int], list[Arc]] = {}


class Deobfuscator:
    """Decodes texts into their most probable plain words. Tokens are not cached across batches."""

    def __init__(self, model: CharacterModel) -> None:
        self._model, self._cost = model, model.cost
        self._openings = memoize(self._list_openings, _PREFIX_CACHE_BYTES, len)

    def restore(self, text: str) -> str:
        """Return the deobfuscated words of a text in lowercase, separated by one or more spaces."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: Iterable[str]) -> list[str]:
        """Apply ``restore`` to a batch of a few megabytes of texts. Any space may be treated as a filler.

        Texts that cannot be vectorized are decoded individually, with the same arcs, costs and beam.
        """
        vocab, token_ids, offsets = _tokenize(texts)
        if not len(token_ids):
            return []
        unbatchable = _flag_unbatchable_tokens(vocab)
        batch_vocab = pc.if_else(unbatchable, pa.scalar("", vocab.type), vocab)
        decoded = self._lattice(batch_vocab).decode(
            token_ids, _compute_join_costs(batch_vocab, token_ids, offsets)
        )
        needs_fallback = np.logical_or.reduceat(
            unbatchable.take(token_ids), offsets[:-1]
        )
        decoded_by_text = pa.ListArray.from_arrays(
            offsets, decoded, mask=pa.array(needs_fallback)
        )
        restored = pc.binary_join(
            decoded_by_text, pa.scalar("", decoded.type)
        ).to_pylist()
        for row, words in enumerate(restored):
            if words is None:
                segments = groupby(
                    vocab.take(token_ids[offsets[row] : offsets[row + 1]]).to_pylist(),
                    bool,
                )
                words = " ".join(
                    self.decode(" ".join(segment))
                    for has_text, segment in segments
                    if has_text
                )
            restored[row] = words.rstrip()
        return restored

    def decode(self, observed: str) -> str:
        """Return the lowest-cost decoding of a text segment. Each state holds the last letters of the current word."""
        paths = self._search(
            observed, {WORD_START_PADDING: (0.0, WORD_START_PADDING, ())}
        )
        best = min(
            paths,
            key=lambda path: path[0]
            + (self._cost(path[1] + " ") if path[1] != WORD_START_PADDING else 0.0),
        )
        return _backtrack(best[2]).rstrip()

    def _lattice(self, vocab: pa.Array) -> Lattice:
        vocab_list = pa.ListArray.from_arrays([0, len(vocab)], vocab)
        observed = (
            pc.binary_join(vocab_list, pa.scalar("\n", vocab.type))[0].as_py() + "\n"
        )
        code_points = np.frombuffer(observed.encode("utf-32-le"), "<i4")
        lengths = pc.utf8_length(vocab).to_numpy()
        is_plain = _PLAIN_LETTER_MASK.take(code_points, mode="clip") & (
            code_points != np.roll(code_points, -1)
        )
        short, long = (
            pc.utf8_slice_codeunits(vocab, 0, length)
            for length in (_CONTEXT_LENGTH, 2 * _CONTEXT_LENGTH)
        )
        prefixes = pc.if_else(
            pc.match_substring_regex(long, _MULTI_CHAR_SYMBOL_PATTERN.pattern),
            long,
            short,
        ).dictionary_encode()
        prefix_rows = list(map(self._openings, _to_string_list(prefixes.dictionary)))
        return Lattice(
            self._model,
            lengths,
            *_build_arc_table(observed, code_points),
            is_plain,
            prefixes.indices.to_numpy(),
            prefix_rows,
        )

    def _list_openings(self, prefix: str) -> bytes:
        """Enumerate all decodings of a token prefix, truncating each at the first word boundary."""
        best_costs = {}
        columns = [{("", ""): 0.0}, *({} for _ in prefix[1:_CONTEXT_LENGTH])]
        for position, column in enumerate(columns if prefix else ()):
            for width, letter, channel_cost, is_repeat in get_outgoing_arcs(
                prefix, position
            ):
                target = (
                    columns[position + width]
                    if position + width < len(columns) and letter != " "
                    else best_costs
                )
                for (repeated, letters), cost in column.items():
                    if not is_repeat:
                        candidate = repeated, letters + letter
                    elif letter == (letters[-1:] or repeated or letter):
                        candidate = repeated if letters else letter, letters
                    else:
                        continue
                    if cost + channel_cost < target.get(candidate, math.inf):
                        target[candidate] = cost + channel_cost
        return encode_prefix_rows(best_costs or columns[0])

    def _search(
        self, observed: str, initial_paths: dict[str, BeamPath]
    ) -> list[BeamPath]:
        """Run beam search and return the paths remaining after the last character, in ascending order of cost."""
        ngram_cost = self._cost
        columns = {0: initial_paths}
        while True:
            paths = list(columns.pop(position := min(columns)).values())
            if len(paths) > 1:
                paths.sort(key=itemgetter(0))
                del paths[BEAM_STATES:]
                while paths[-1][0] > paths[0][0] + BEAM_COST:
                    paths.pop()
            if position == len(observed):
                return paths

            run = (
                None if columns else _UNAMBIGUOUS_RUN_PATTERN.match(observed, position)
            )
            if run and observed[position] not in [path[1][-1] for path in paths]:
                column = columns[run.end()] = {}
                for cost, state, backpointer in paths:
                    for letter in run[0]:
                        cost += ngram_cost(ngram := state + letter)
                        state = ngram[1:]
                    if state not in column or cost < column[state][0]:
                        column[state] = cost, state, (backpointer, run[0])
                continue
            for width, letter, channel_cost, is_repeat in get_outgoing_arcs(
                observed, position
            ):
                column = columns.setdefault(position + width, {})
                for cost, state, backpointer in paths:
                    cost += channel_cost
                    if is_repeat:
                        if state[-1] != letter:
                            continue
                    elif letter and (letter != " " or state != WORD_START_PADDING):
                        cost += ngram_cost(ngram := state + letter)
                        state = WORD_START_PADDING if letter == " " else ngram[1:]
                        backpointer = (backpointer, letter)
                    if state not in column or cost < column[state][0]:
                        column[state] = cost, state, backpointer


def _tokenize(texts: Iterable[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized vocabulary, each token's vocabulary index, and the token offsets of each text."""
    token_lists = pc.utf8_split_whitespace(
        pa.array((text.lower().strip() for text in texts), pa.large_string())
    )
    encoded = token_lists.flatten().dictionary_encode()
    is_unusual = pc.match_substring_regex(encoded.dictionary, _UNUSUAL_CHAR_PATTERN)
    cleaned = pa.array(
        map(_normalize_token, _to_string_list(encoded.dictionary.filter(is_unusual))),
        pa.large_string(),
    )
    vocab = pc.replace_with_mask(encoded.dictionary, is_unusual, cleaned)
    return vocab, encoded.indices.to_numpy(), token_lists.offsets.to_numpy()


def _normalize_token(token: str) -> str:
    """Normalize a token to NFKC and strip numbers and hashes."""
    if not unicodedata.is_normalized("NFKC", token):
        token = unicodedata.normalize("NFKC", token).lower()
    return _NUMBER_OR_HASH_PATTERN.sub(" ", token).strip()


def _flag_unbatchable_tokens(tokens: pa.Array) -> np.ndarray:
    """Flag tokens long enough to stall a batch, or containing a letter whose code point does not fit a batch state."""
    unbatchable = pc.utf8_length(tokens).to_numpy() > _MAX_BATCH_TOKEN_LENGTH
    for row in np.flatnonzero(
        pc.match_substring_regex(tokens, f"[^\\x00-{chr(MAX_CODE_POINT)}]")
    ):
        unbatchable[row] |= any(
            ord(char) > MAX_CODE_POINT and any(_iter_candidate_letters(char))
            for char in tokens[row].as_py()
        )
    return unbatchable


def _compute_join_costs(
    vocab: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the extra cost of joining each token to the next. Words cannot span empty tokens or text boundaries."""
    lengths = pc.utf8_length(vocab).to_numpy()
    starts_single = lengths == 1
    ends_single = lengths == 1
    is_empty = (lengths == 0).take(token_ids)
    for row in np.flatnonzero(pc.match_substring(vocab, " ")):
        token = vocab[row].as_py()
        starts_single[row], ends_single[row] = token[1] == " ", token[-2] == " "
    single_char_counts = ends_single.astype(np.int8).take(token_ids) + np.roll(
        starts_single.take(token_ids), -1
    )
    join_costs = np.array(_TOKEN_JOIN_COSTS, np.float32).take(single_char_counts)
    join_costs[is_empty | np.roll(is_empty, -1)] = join_costs[offsets[1:] - 1] = (
        math.inf
    )
    return join_costs


def _to_string_list(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _backtrack(backpointer: tuple) -> str:
    """Reconstruct the decoded text by following a path's backpointers."""
    letters = []
    while backpointer:
        backpointer, letter = backpointer
        letters.append(letter)
    return "".join(reversed(letters))


def _build_arc_table(
    observed: str, code_points: np.ndarray
) -> tuple[np.ndarray, list[list[Arc]]]:
    """Return an arc set id for each position in the text, and the outgoing arcs for each id."""
    is_repeat = np.append(False, code_points[1:] == code_points[:-1])
    encoded = pa.array(
        3 * code_points + is_repeat + (is_repeat & np.roll(is_repeat, 1))
    ).dictionary_encode()
    arc_set_ids = encoded.indices.to_numpy().copy()
    sample_positions = np.zeros(len(encoded.dictionary), np.int32)
    sample_positions[arc_set_ids] = np.arange(len(arc_set_ids), dtype=np.int32)
    arcs = [
        [arc for arc in get_outgoing_arcs(observed, index) if arc[0] == 1]
        for index in sample_positions.tolist()
    ]
    context_ids, position = {}, -1
    while match := _CONTEXT_DEPENDENT_PATTERN.search(observed, position + 1):
        position = match.start()
        arc_set_ids[position] = context_ids.setdefault(
            tuple(get_outgoing_arcs(observed, position)), len(arcs) + len(context_ids)
        )
    return arc_set_ids, arcs + list(map(list, context_ids))


def get_outgoing_arcs(observed: str, position: int) -> list[Arc]:
    """Return the lattice arcs that start at ``position``."""
    char = observed[position]
    if char == " ":
        neighbors = (
            observed[max(position - 2, 0) : position],
            observed[position + 1 : position + 3],
        )
        boundary_cost, filler_cost = _SPACE_COSTS[
            sum(len(neighbor.strip()) == 1 for neighbor in neighbors)
        ]
        return [(1, " ", boundary_cost, False), (1, "", filler_cost, False)]
    run_length = observed.endswith(char, 0, position) + observed.endswith(
        2 * char, 0, position
    )
    symbol_match = _MULTI_CHAR_SYMBOL_PATTERN.match(observed, position)
    return (
        _arcs(char, run_length) + _arcs(symbol_match[0], 0)
        if symbol_match
        else _arcs(char, run_length)
    )


def _arcs(symbol: str, run_length: int) -> list[Arc]:
    """Return the arcs for a single- or multi-character symbol preceded by ``run_length`` repeats (capped at two)."""
    if (symbol, run_length) not in _ARC_CACHE:
        arcs = []
        for letter, cost in _iter_candidate_letters(symbol):
            # A repeated letter is likely to be obfuscated the same way, so discount the substitution.
            cost = min(cost, _RUN_EXTENSION_COST) if run_length else cost
            repeat_cost = _RUN_EXTENSION_COST if run_length == 2 else _REPEAT_COST
            arcs += [
                (len(symbol), letter, cost, False),
                (len(symbol), letter, cost + repeat_cost, True),
            ]
        if len(symbol) == 1 and not symbol.isalpha():
            penalty = _STRAY_CHAR_COSTS.get(unicodedata.category(symbol), 0.0)
            for letter, cost in ((" ", _PUNCTUATION_COST), ("", _FILLER_COST)):
                arcs.append(
                    (
                        1,
                        letter,
                        penalty + (_RUN_EXTENSION_COST if run_length else cost),
                        False,
                    )
                )
        _ARC_CACHE[symbol, run_length] = arcs
    return _ARC_CACHE[symbol, run_length]


def _iter_candidate_letters(symbol: str) -> Iterator[tuple[str, float]]:
    is_letter = len(symbol) == 1 and unicodedata.category(symbol)[0] in "LM"
    if is_letter:
        yield symbol, 0.0
    if (
        is_letter
        and (unaccented := unicodedata.normalize("NFD", symbol)[0]) != symbol
        and unaccented.isascii()
    ):
        yield unaccented, _RESPELLING_COST
    is_ambiguous = symbol == MASK or (is_letter and symbol.isascii())
    yield from (
        (letter, _RESPELLING_COST if is_ambiguous else _SUBSTITUTION_COST)
        for letter in _LETTERS_BY_SYMBOL.get(symbol, ())
    )
