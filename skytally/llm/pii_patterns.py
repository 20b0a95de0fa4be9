"""High-confidence PII detection using regular expressions and checksums."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labeled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << (index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def is_ip(text: str) -> bool:
    return (
        re.fullmatch(
            r"(?:\.(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})){4}", "." + text
        )
        is not None
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN given without separators. A valid IBAN has remainder 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


# Maps each PII kind to a regex and a validator. The email and IP regexes also match a bare prefix, which the validator
# then rejects: consuming it keeps the search linear on very long runs of letters or digits.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return, for each PII kind, the leftmost non-overlapping matches that pass its validator."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
