"""License detection using prioritized pattern rules.

Each text is normalized and split into words. Only rules whose keyword appears are evaluated, so most texts skip regex
matching. Overlaps are then resolved: a detection is suppressed if it is contained in one of equal or higher priority,
or overlaps one of higher priority. For example, "Lesser General Public License, version 3" is LGPL 3.0, not GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from skytally.llm.license_rules import RULES, LicenseRule
from skytally.llm.python_tasks import make_text_udf

# Translation table for UTF-8 bytes: lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_SCAN_RESULT_SCHEMA = """struct<n_words: bigint, detections: array<struct<
    start: bigint, end: bigint, label: string, priority: int, rule: int, suppressed: boolean>>>"""


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, from word offset ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    label: str
    priority: int
    rule: int
    suppressed: bool = False


def with_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add or replace the ``licenses`` struct column, containing ``n_words`` and all ``detections`` in text order.

    Words are runs of digits, letters and non-ASCII characters; null text has none. Each row is scanned in full and
    independently, without a shuffle. If two detections have the same span and priority, the earlier rule wins.
    """
    return docs.withColumn(
        "licenses",
        make_text_udf(lambda: LicenseScanner(rules).scan, _SCAN_RESULT_SCHEMA)("text"),
    )


class LicenseScanner:
    """Scans text for license notices using compiled rules indexed by keyword."""

    def __init__(self, rules: Sequence[LicenseRule] = RULES) -> None:
        self._gated: defaultdict[bytes, list[tuple[int, LicenseRule, re.Pattern]]] = (
            defaultdict(list)
        )
        for index, rule in enumerate(rules):
            self._gated[rule.keyword.encode()].append(
                (index, rule, re.compile(f" (?:{rule.pattern})(?= )".encode()))
            )
        self._keywords = frozenset(self._gated)

    def scan(self, text: str) -> tuple[int, list[Detection]]:
        """Return the word count and license detections for ``text``."""
        words = text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()
        if not (keywords := self._keywords.intersection(words)):
            return len(words), []
        normalized_text = b" " + b" ".join(words) + b" "
        space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        detections = [
            Detection(
                *(bisect_left(space_offsets, pos) for pos in match.span()),
                rule.label,
                rule.priority,
                index,
            )
            for keyword in keywords
            for index, rule, pattern in self._gated[keyword]
            for match in pattern.finditer(normalized_text)
        ]
        return len(words), resolve_overlaps(detections)


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Set the ``suppressed`` flag on each detection. A suppressed detection cannot suppress another."""
    accepted_by_position: defaultdict[int, list[Detection]] = defaultdict(list)
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.start - d.end, d.rule)
    ):
        positions = range(detection.start, detection.end)
        suppressed = any(
            other.priority > detection.priority
            or (other.start <= detection.start and detection.end <= other.end)
            for position in positions
            for other in accepted_by_position[position]
        )
        if not suppressed:
            for position in positions:
                accepted_by_position[position].append(detection)
        resolved.append(detection._replace(suppressed=suppressed))
    return sorted(resolved)
