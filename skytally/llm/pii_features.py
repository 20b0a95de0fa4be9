"""Candidate segment generation and segment-level feature extraction for PII detection."""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator

from skytally.llm.pii_patterns import extract_digits, iban_remainder, is_card, is_ip
from skytally.llm.semi_crf import Candidates

LABELS = ("outside", "email", "ip", "card", "phone", "ssn", "iban", "address", "name")
WEIGHT_ROWS = 2**18
MAX_ENTITY_TOKENS = 20

# Default anchors. Every candidate must contain an anchor, so a line without one has only one possible labeling.
ANCHOR_PATTERN = re.compile(r"[0-9@]|[\[(](?i:at)[])]|\b(?:(?i:dot)|Mrs?|Ms|Dr|Prof)\b")

# Features represent these keywords by their class, and all other words only by their word shape.
KEYWORDS = {
    "<at>": "at",
    "<dot>": "dot",
    "<domain>": "com org net edu gov info io uk fr",
    "<title>": "mr mrs ms dr prof",
    "<street>": "street st avenue ave road rd boulevard blvd lane drive court way place square",
    "<call>": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "<pay>": "card visa mastercard amex iban account",
    "<ssn>": "ssn security",
    "<code>": "version release build section isbn order invoice serial sku token commit",
}

_CLASS_BY_KEYWORD = {
    word: keyword_class
    for keyword_class, words in KEYWORDS.items()
    for word in words.split()
}
_HINT_CLASSES = ("<call>", "<pay>", "<ssn>", "<code>")
_HINT_WINDOW = 4
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_IBAN_PATTERN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def find_candidate_regions(
    line: str, anchor: re.Pattern = ANCHOR_PATTERN
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` offsets of independently decodable regions containing candidates and their context."""
    context_size = MAX_ENTITY_TOKENS + _HINT_WINDOW
    anchor_offsets = (match.start() for match in anchor.finditer(line))
    next_anchor = next(anchor_offsets, None)
    recent_starts = deque(maxlen=context_size)
    start = 0
    tokens_left = 0
    for token in _TOKEN_PATTERN.finditer(line):
        recent_starts.append(token.start())
        while next_anchor is not None and next_anchor < token.end():
            next_anchor = next(anchor_offsets, None)
            start = start if tokens_left else recent_starts[0]
            tokens_left = 2 * context_size
        if tokens_left == 1:
            yield start, token.end()
        tokens_left = max(tokens_left - 1, 0)
    if tokens_left:
        yield start, len(line)


class TokenizedLine:
    """A line tokenized into alphanumeric runs and individual non-whitespace symbols."""

    def __init__(self, text: str, anchor: re.Pattern = ANCHOR_PATTERN) -> None:
        self.text, self._anchor = text, anchor
        self.bounds = [match.span() for match in _TOKEN_PATTERN.finditer(text)]
        self._shapes = [_token_shape(text[start:end]) for start, end in self.bounds]
        # ``_shapes`` with a leading space after whitespace or at the start of the line, plus an end-of-line sentinel.
        self._spaced = [
            " " + shape if start == 0 or text[start - 1].isspace() else shape
            for (start, _), shape in zip(self.bounds, self._shapes)
        ] + [" word"]
        self._pairs = [
            _hash_feature(f"pair {left}{right}")
            for left, right in zip(self._shapes, self._spaced[1:])
        ]

    def lattice(self) -> Iterator[Candidates]:
        """Yield the candidate segments ending at each token.

        A candidate contains an anchor and has at most ``MAX_ENTITY_TOKENS`` tokens. It starts with an alphanumeric
        token, ``+`` or ``(``, ends with an alphanumeric token, and never spans two consecutive tokens of shape ``word``.
        """
        anchor_offsets = (match.start() for match in self._anchor.finditer(self.text))
        next_anchor = next(anchor_offsets, None)
        last_anchor_index = -1
        min_start_index = 0
        for last, (start, end) in enumerate(self.bounds):
            while next_anchor is not None and next_anchor < end:
                next_anchor = next(anchor_offsets, None)
                last_anchor_index = last
            if self._spaced[last] == " word" and self._shapes[last - 1] == "word":
                min_start_index = last
            start_indices = range(
                max(min_start_index, last + 1 - MAX_ENTITY_TOKENS),
                last_anchor_index + 1,
            )
            yield [
                (first, self._features(first, last))
                for first in (start_indices if self.text[start].isalnum() else ())
                if (first_char := self.text[self.bounds[first][0]]).isalnum()
                or first_char in "+("
            ]

    def _features(self, first: int, last: int) -> list[int]:
        text = self.text[self.bounds[first][0] : self.bounds[last][1]]
        segment_shape = self._shapes[first] + "".join(
            self._spaced[first + 1 : last + 1]
        )
        coarse_shape = re.sub("[0-9]+", "9", segment_shape)
        num_digits = min(len(extract_digits(text)), 25)
        dialing_prefix = text[0] if text[0] in "+0" else ""
        left_context = (
            self._shapes[first - 1] if first else "word"
        ) + " " * self._spaced[first].startswith(" ")
        right_context = self._spaced[last + 1]
        preceding_shapes = self._shapes[max(first - _HINT_WINDOW, 0) : first]
        hint = next(
            (shape for shape in reversed(preceding_shapes) if shape in _HINT_CLASSES),
            "",
        )
        feature_names = (
            "bias",
            f"layout {segment_shape}",
            f"outline {coarse_shape}",
            f"checksums {_checksums(text)}",
            f"digits {num_digits} {dialing_prefix} {any(map(str.isalpha, text))}",
            f"first {self._shapes[first]}",
            f"last {self._shapes[last]}",
            f"before {left_context}",
            f"wider before {self._shapes[first - 2] if first > 1 else ''}{self._spaced[first - 1]}{left_context[-1] == ' '}",
            f"after {right_context}",
            f"wider after {''.join(self._spaced[last + 1 : last + 3])}",
            f"hint {hint}",
        )
        return [*map(_hash_feature, feature_names), *self._pairs[first:last]]


def _token_shape(token: str) -> str:
    if token.isdigit():
        return str(min(len(token), 20))
    if token.isalpha():
        return _CLASS_BY_KEYWORD.get(token.lower()) or (
            "Word" if token.istitle() else "WORD" if token.isupper() else "word"
        )
    if token.isalnum():
        return (
            "hex"
            if re.fullmatch("[0-9a-f]{2,4}", token)
            else "CODE" if token.isupper() else "code"
        )
    return token


def _checksums(text: str) -> str:
    compact = text.replace(" ", "")
    if _IBAN_PATTERN.fullmatch(compact):
        return f"iban {iban_remainder(compact) == 1}"
    if re.fullmatch("[0-9-]{13,}", compact):
        return f"luhn {is_card(text)}"
    if re.fullmatch("[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,7}", text):
        return f"colons {text.count(':') == 7 or text.count('::') == 1}"
    return f"dotted {is_ip(text)}" if re.fullmatch("[0-9]+[.][0-9.]+", text) else "none"


def _hash_feature(feature: str) -> int:
    return len(LABELS) + zlib.crc32(feature.encode()) % (WEIGHT_ROWS - len(LABELS))
