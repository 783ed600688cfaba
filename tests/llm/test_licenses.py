"""Tests for license signature detection. All notices are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import queries
from barmill.llm.licenses import (
    BASE_PHRASES,
    WORD_PATTERN,
    load_default_rules,
    parse_rules,
    scan_licenses,
)
from tests.llm.corpora import (
    to_multiset,
    write_data_dir,
    make_document_table,
    documents,
    read_documents,
    make_edge_case_documents,
)

RULES = load_default_rules()
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Photo: CC BY": ["cc-by"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Released under the MIT License, or the Apache License, Version 2.0.": [
        "mit",
        "apache-2.0",
    ],
    "Copyright (c) 2019 Example. ALL RIGHTS\nRESERVED": ["copyright", "reserved"],
    "No part of this book may be reproduced. Tous droits réservés.": [
        "proprietary",
        "reserved",
    ],
    "Ich komme mit. The apache helicopter has no license plate, and acc by is no code.": [],
}


def tokenize_words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def test_detects_most_specific_label_for_each_notice(spark):
    docs_df = documents(spark, list(enumerate(NOTICES)))
    results = scan_licenses(docs_df).collect()
    assert {
        row.text: [detection.label for detection in row.detections] for row in results
    } == NOTICES
    assert (results[2].labels, results[2].score, results[2].key) == (
        "cc-by,cc-by-nc-sa",
        0.9,
        "extra",
    )


@pytest.mark.parametrize("empty", [False, True])
def test_base_phrase_detection_matches_brute_force(spark, folder, medium_dir, empty):
    edge_cases = [
        "cc by cc by cc",
        "cc\xa0by écc by cc byé",
        "General_Public...LİCENSE",
        "all rights reserved " * 20_000,
    ]
    rows = (
        []
        if empty
        else read_documents(medium_dir)
        + make_edge_case_documents()
        + list(enumerate([*NOTICES, *edge_cases]))
    )
    expected = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        labels_by_position = {
            position: label
            for phrase, label in BASE_PHRASES.items()
            for position, word in enumerate(words)
            if phrase.startswith(word)
            and words[position : position + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_position),
                *position_bounds,
                ",".join(sorted(set(labels_by_position.values()))),
            )
        )
    results = queries.license_findings(
        spark, write_data_dir(folder, documents=make_document_table(rows))
    ).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(expected)
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


def test_overlap_suppression_matches_brute_force(spark):
    rules = parse_rules("""
        short   5  a+b  a b
        long    5  c    a b c
        strong  7  b    b c c
        first   5  d    c d
        second  5  c,d  c d
        wide    2  d    d ~ ~ a
        single  5  b    b
    """)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(60))) for _ in range(200)]
    for row in scan_licenses(
        documents(spark, list(enumerate(texts))), rules, phrases={}
    ).collect():
        candidates = [
            (
                set(range(match.start() // 2, match.end() // 2 + 1)),
                rule.priority,
                rank,
                rule.label,
            )
            for rank, rule in enumerate(rules)
            for match in re.finditer(rule.pattern.replace("~", r"\w"), row.text)
        ]
        expected = [
            (min(span), max(span), priority, label)
            for span, priority, rank, label in candidates
            if not any(
                (other_span & span and other_priority > priority)
                or (
                    other_priority == priority
                    and (
                        other_span > span or (other_span == span and other_rank < rank)
                    )
                )
                for other_span, other_priority, other_rank, _ in candidates
            )
        ]
        assert to_multiset(row.detections) == to_multiset(expected)


@settings(deadline=None, database=None, max_examples=1500, derandomize=True)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    match = data.draw(st.from_regex(rule.pattern.replace("~", "word"), fullmatch=True))
    assert " ".join(tokenize_words(match)) == match
    assert all(set(group) & set(match.lower().split()) for group in rule.keywords)


def test_default_rules_run_without_python_udfs_or_shuffle(spark, small_dir, capsys):
    assert len({rule.pattern for rule in RULES}) == len(RULES) >= 200
    queries.license_findings(spark, small_dir).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
