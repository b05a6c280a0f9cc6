"""Test the license scan against a brute-force reference. The license notices are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_documents
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.licenses import (
    BASE_PHRASES,
    parse_rules,
    scan_licenses,
    load_default_rules,
)

NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2-or-later",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
    "under the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
    "the GNU General Public License as published by the Free Software Foundation, either\n"
    " * version 3 of the License, or (at your option) any later version.": "gpl-3-or-later",
    "GNU Affero General Public License v3.0": "agpl-3",
    "Photo: CC BY-NC-SA 4.0": "cc-by-nc-sa-4",
    "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa-3",
    "see https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Copyright (c) 2019 Someone. All rights reserved.": "copyright-notice all-rights-reserved",
    "Tous droits réservés": "all-rights-reserved",
    "It uses the 3-clause BSD license.": "bsd-3-clause",
    "This code is NOT licensed under the GPL v3.": "",
    "Er kam mit dem Zug, and an Apache helicopter flew over the general public.": "",
}


def reference_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_matches(words):
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def plain_detections(text):
    """Detect licenses by running every rule without a prefilter and comparing matches pairwise."""
    padded_text = f" {' '.join(reference_words(text))} "
    matches = []
    for rank, rule in enumerate(load_default_rules()):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text):
            start = padded_text.count(" ", 0, match.start())
            matches.append(
                (set(range(start, start + match[0].count(" "))), rank, rule.label)
            )

    def is_subsumed(a, b):
        return a[0] < b[0] or (a[0] == b[0] and b[1] < a[1])

    outermost = [a for a in matches if not any(is_subsumed(a, b) for b in matches)]
    selected = [
        a for a in outermost if not any(a[0] & b[0] and b[1] < a[1] for b in outermost)
    ]
    return sorted(
        (min(span), max(span) + 1, label) for span, _, label in selected if label
    )


def detections(spark, texts, *rules_and_phrases, is_base=False):
    result_df = scan_licenses(documents(spark, *enumerate(texts)), *rules_and_phrases)
    return [
        [
            (match.start, match.end, match.label)
            for match in row.detections
            if match.is_base == is_base
        ]
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_license_scan_finds_all_base_phrase_matches(spark, large):
    results_by_id = {
        row.doc_id: row for row in runs.license_scan(spark, large).collect()
    }
    for doc in records(
        runs.read_table(spark, large, "documents").filter("text RLIKE '(?i)licen'")
    ):
        words, row = reference_words(doc["text"]), results_by_id[doc["doc_id"]]
        starts = [start for start, _ in reference_matches(words)]
        labels = sorted({label for _, label in reference_matches(words)})
        bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(starts), *bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0.5 <= row.score <= 1
    assert {row.score for row in results_by_id.values() if not row.labels} == {0}


def test_assigns_most_specific_label_to_notices(spark):
    actual = [
        " ".join(label for *_, label in matches)
        for matches in detections(spark, NOTICES)
    ]
    assert actual == list(NOTICES.values())


def test_random_notice_fragments_match_brute_force_reference(spark):
    rng = random.Random(0)
    fragments = [
        " ".join(text.split()[start:][:9]) for text in NOTICES for start in range(4)
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(60)]
    assert detections(spark, texts) == list(map(plain_detections, texts))


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = parse_rules(
        "priority 90\n inner b b\n strong d d e\n first x x\n second x x\n"
        "priority 10\n outer a a b c\n weak c c d"
    )
    actual = detections(spark, ["a b c", "b", "c d e", "c d", "x"], rules, {})
    assert [label for [(*_, label)] in actual] == [
        "outer",
        "inner",
        "strong",
        "weak",
        "first",
    ]


def test_base_phrases_match_whole_words_ignore_ascii_case_and_may_overlap(spark):
    texts = [
        "CC_by\n--NC-sa acc by nc cc by ncé cc by nc",
        "under the MİT license",
        "o o o",
    ]
    actual = detections(
        spark, texts, None, BASE_PHRASES | {"o o": "echo"}, is_base=True
    )
    assert actual == [[(0, 3, "cc-by-nc")], [], [(0, 2, "echo"), (1, 3, "echo")]]


def test_returns_all_matches_in_very_long_text(spark):
    [matches] = detections(spark, ["x cc by nc, " * 30_000], is_base=True)
    assert [start for start, *_ in matches] == [*range(1, 120_000, 4)]


def test_returns_one_result_per_edge_case_row(spark):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, *[(None, "CC0")] * 2), True
    )
    expected = Counter(
        (row["doc_id"], len(reference_words(row["text"])), row["text"] == "CC0")
        for row in records(docs)
    )
    assert (
        count_values(scan_licenses(docs), "doc_id", "n_words", "size(detections)")
        == expected
    )


@settings(
    deadline=None,
    database=None,
    derandomize=True,
    max_examples=20,
    suppress_health_check=list(HealthCheck),
)
@given(data=st.data())
@pytest.mark.parametrize("part", range(8))
def test_keyword_prefilter_has_no_false_negatives(part, data):
    for rule in load_default_rules()[part::8]:
        match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
        assert set(rule.keywords) & set(match.split(" ")), rule
