"""Tests that the prefilter has no false negatives and overlapping detections resolve to the most specific license."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.license_rules import RULES
from skytally.llm.licenses import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    with_licenses,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns

SCANNER = LicenseScanner()

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["apache-2.0-llvm"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General\n * Public License, version 3": ["lgpl-3.0"],
    "the GNU Affero General Public License": ["agpl"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": ["gpl-2.0-or-later"],
    "Photo: CC BY-NC-SA 4.0. Text: CC BY.": ["cc-by-nc-sa", "cc-by"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "dual: the MIT License or the 3-Clause BSD License": ["mit", "bsd-3-clause"],
    "Copyright (c) 2020 Example. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "Tous droits réservés": ["reserved"],
    "Sie kam mit dem Zug. The general public licensed it. An Apache 2 helicopter.": [],
    "Accc by night. Small rights reserved.": [],
}


def get_unsuppressed_labels(text):
    return [
        detection.label
        for detection in SCANNER.scan(text)[1]
        if not detection.suppressed
    ]


@pytest.mark.parametrize("text", NOTICES)
def test_returns_most_specific_labels(text):
    assert get_unsuppressed_labels(text) == NOTICES[text]


def test_every_rule_match_passes_keyword_prefilter_and_is_detected():
    assert len(RULES) > 200
    for rule_index, rule in enumerate(RULES):

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True))
        def assert_rule_detected(text):
            assert rule_index in [
                detection.rule for detection in SCANNER.scan(f"({text})")[1]
            ], rule

        assert_rule_detected()


def test_suppresses_by_containment_and_priority_without_cascading():
    spans = {
        "best": (0, 4, 90),
        "inside": (1, 3, 90),
        "twin": (0, 4, 90),
        "crossing": (3, 6, 90),
    }
    spans |= {"weaker": (5, 9, 60), "within the weaker": (7, 8, 50)}
    detections = [
        Detection(*span[:2], label, span[2], rule_index)
        for rule_index, (label, span) in enumerate(spans.items())
    ]
    assert [
        detection.label
        for detection in resolve_overlaps(detections)
        if not detection.suppressed
    ] == ["best", "crossing", "within the weaker"]


def test_scans_edge_case_rows_and_long_text_without_truncation(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (9, "cc-by, " * 50_000 + "MIT license", "")]
        )
    )
    scanned_df = with_licenses(docs_df)
    *edge_case_results, long_result = (row.licenses for row in scanned_df.collect())
    assert scanned_df.columns == [*docs_df.columns, "licenses"]
    assert edge_case_results == [
        (n_words, []) for n_words in (0, 0, 0, 5, 5, 5, 5, 5, 4)
    ]
    assert (
        long_result.n_words,
        len(long_result.detections),
        long_result.detections[-1][:3],
    ) == (100_002, 50_001, (100_000, 100_002, "mit"))
    assert with_licenses(make_documents_df(spark, [])).isEmpty()
