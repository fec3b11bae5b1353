"""Tests for license detection, using sample notices assembled from public license texts."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lapforge.llm.license_rules import KEY_PHRASES, RULES, Rule
from lapforge.llm.licenses import Match, find_licenses, resolve_overlaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    with_conflicting_columns,
)

BSD_NOTICE = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met: keep this notice."""
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-or-later": [
        "apache-2",
        "gpl-2-or-later",
    ],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': [
        "apache-2"
    ],
    "the GNU General Public License as published by the Free Software Foundation; either version 3 of the\n"
    "// License, or (at your option) any later version.": ["gpl-3-or-later"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "It is under the GNU General Public License.": ["gpl"],
    f"(c) Somebody. All rights reserved.\n{BSD_NOTICE}": [
        "all-rights-reserved",
        "bsd-2-clause",
    ],
    f"{BSD_NOTICE} No name may be used to endorse or promote products.": [
        "bsd-3-clause"
    ],
    "CC BY-NC-SA 4.0, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa",
        "cc-by-nc-sa",
    ],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen": [
        "cc-by-sa"
    ],
    "Er kam mit dem Apache zur Schule, a public domain name, general license plates, cc by mail": [],
}


def licenses_by_search(text: str | None) -> list[tuple]:
    """Run every rule without the keyword prefilter and resolve overlapping matches by pairwise comparison."""
    word_spans = [
        match.span()
        for match in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")
    ]
    normalized = f" {' '.join(plain_words(text))} "
    matches = [
        (
            set(
                range(
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()),
                )
            ),
            rule,
        )
        for rule in RULES
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    outermost = [
        (positions, rule)
        for positions, rule in matches
        if not any(positions < other for other, _ in matches)
    ]
    selected = []
    for positions, rule in sorted(
        outermost, key=lambda match: (-match[1].priority, -len(match[0]))
    ):
        if not any(positions & other for other, _ in selected):
            selected.append((positions, rule))
    detections = [
        (
            rule.label,
            word_spans[min(positions)][0],
            word_spans[max(positions)][1],
            rule.priority / 100,
        )
        for positions, rule in selected
    ]
    return sorted(detections, key=lambda detection: detection[1])


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark):
    rng = random.Random(2)
    notices = [notice.split(" ") for notice in NOTICES]
    fragments = [
        words[rng.randrange(3) : rng.randint(3, len(words) + 3)]
        for words in notices * 20
    ]
    texts = [
        " ".join(word for words in rng.choices(fragments, k=6) for word in words)
        for _ in range(150)
    ] + EDGE_CASE_TEXTS
    rows = collect_by_id(find_licenses(documents(spark, texts)))
    expected = list(map(licenses_by_search, texts))
    assert [
        list(map(tuple, rows[doc_id].licenses)) for doc_id in range(len(texts))
    ] == expected
    assert sum(map(len, expected)) > 300


def test_notices_get_their_most_specific_label(spark):
    rows = collect_by_id(find_licenses(documents(spark, NOTICES)))
    assert {
        text: [match.label for match in rows[doc_id].licenses]
        for doc_id, text in enumerate(NOTICES)
    } == NOTICES
    assert all(
        row.score == max((match.confidence for match in row.licenses), default=0)
        for row in rows.values()
    )


def test_spans_use_code_point_offsets_and_key_phrases_are_not_suppressed(spark):
    [row] = find_licenses(documents(spark, ["😀 é: CC  BY-NC-SA!"])).collect()
    assert list(map(tuple, row.licenses)) == [("cc-by-nc-sa", 5, 17, 0.7)]
    assert list(map(tuple, row.phrases)) == [("cc-by-nc", 2)]


def test_key_phrases_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *KEY_PHRASES,
        "CC",
        "by",
        "nc",
        "Under the",
        "MIT",
        "license",
        "licenseé",
        "2",
        "K",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "_", "-\n", ""]) for _ in range(12)
        )
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "filler " * 100_000 + "cc by nc"]
    rows = collect_by_id(
        find_licenses(
            with_conflicting_columns(documents(spark, texts), "score licenses")
        )
    )
    for doc_id, words in enumerate(map(plain_words, texts)):
        expected_phrases = [
            (label, start)
            for start in range(len(words))
            for phrase, label in KEY_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert (rows[doc_id].n_words, list(map(tuple, rows[doc_id].phrases))) == (
            len(words),
            expected_phrases,
        )


def test_overlaps_are_resolved_by_containment_then_priority_then_length_and_order():
    outer = Match(0, 6, 40, 5)
    inner = Match(1, 3, 98, 0)
    low_priority = Match(10, 16, 40, 0)
    high_priority = Match(15, 17, 85, 9)
    earlier = Match(20, 22, 70, 1)
    later = Match(20, 22, 70, 2)
    adjacent = Match(22, 23, 40, 3)
    assert resolve_overlaps(
        [later, inner, low_priority, adjacent, outer, high_priority, earlier]
    ) == [outer, high_priority, earlier, adjacent]


def test_rule_runs_only_on_texts_containing_its_keyword(spark):
    rules = [Rule("own", "gate", "house rules", 50)]
    rows = collect_by_id(
        find_licenses(
            documents(spark, ["house rules", "house rules gates", "Gate: house rules"]),
            rules,
            {},
        )
    )
    assert [len(rows[doc_id].licenses) for doc_id in range(3)] == [0, 0, 1]


def test_keyword_prefilter_has_no_false_negatives():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250

    for rule in RULES:
        pattern_without_gaps = re.sub(r"\(\?: \[\^ \]\+\)\{0,\d+\}\?", "", rule.pattern)

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.from_regex(
                re.sub(r"\(\?[=!][^)]*\)", "", pattern_without_gaps), fullmatch=True
            )
        )
        def assert_contains_keyword(match):
            assert set(match.split()) & set(rule.keywords.split()), rule
            assert " ".join(plain_words(match)) == match, rule

        assert_contains_keyword()
