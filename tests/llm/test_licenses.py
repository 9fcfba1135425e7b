"""Tests for license detection, overlap suppression and keyword prefilter soundness."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsieve.llm import plans
from tabsieve.llm.license_rules import RULES, Rule
from tabsieve.llm.licenses import extract_keyword, scan_licenses
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_sentinel_columns_unchanged,
    column,
    numbered,
    prose,
    add_sentinel_columns,
    write_corpus,
)

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public Licence": ["agpl"],
    "GPLv3 or later, or the Apache License,\n   Version 2.0": [
        "gpl-3.0-or-later",
        "apache-2.0",
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "cc-by-nc-sa-4.0"
    ],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": [
        "mit"
    ],
    "(c) Somebody. Tous droits réservés.": ["all-rights-reserved"],
    "Ich komme mit. They submit licenses; an Apache helicopter; the mit licenseé; a general public house": [],
}
LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def compute_expected_base_columns(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        i: LICENSE_PHRASES[ngram]
        for i in range(len(words))
        for n in (2, 3)
        if (ngram := (*words[i : i + n],)) in LICENSE_PHRASES
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def standing(detections):
    return [detection.label for detection in detections if not detection.suppressed]


def test_assigns_most_specific_license_label(spark):
    detections = column(
        scan_licenses(numbered(spark, list(LICENSE_STATEMENTS))), "detections"
    )
    assert (
        dict(zip(LICENSE_STATEMENTS, map(standing, detections))) == LICENSE_STATEMENTS
    )


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        Rule(label, label.removeprefix("also "), 0.5)
        for label in ("b", "c d", "a b c", "x y", "also x y")
    ]
    detections = column(
        scan_licenses(numbered(spark, ["a b c", "a b c d", "b x y"]), rules),
        "detections",
    )
    assert list(map(standing, detections)) == [["a b c"], ["c d"], ["b", "x y"]]
    assert [detection[1:4] for detection in detections[1]] == [
        ("a b c", 0, 2),
        ("b", 1, 1),
        ("c d", 2, 3),
    ]


@settings(deadline=None, max_examples=1000)
@given(st.sampled_from(RULES), st.data())
def test_every_rule_match_contains_prefilter_keyword(rule, data):
    text = data.draw(
        st.from_regex(
            rule.pattern, fullmatch=True, alphabet=st.characters(max_codepoint=255)
        )
    )
    assert (
        len(extract_keyword(rule.pattern)) >= 3
        and extract_keyword(rule.pattern) in f" {text} "
    )


def test_rejects_pattern_without_required_keyword():
    with pytest.raises(ValueError, match="group"):
        extract_keyword("this|that")


def test_overwrites_output_columns_and_preserves_others(spark):
    scanned_df = scan_licenses(
        add_sentinel_columns(numbered(spark, ["gpl"]), "n_words label rule")
    )
    assert column(scanned_df, "n_words") == [1]
    assert_sentinel_columns_unchanged(scanned_df, "label rule")


def test_plan_reports_every_base_phrase(spark, medium_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_STATEMENTS,
        "MIT_LICENSE " * 20_000,
        prose(200_000) + " mit\n\nlicense",
        "mit",
        "license",
    ]
    texts += [doc["text"] for doc in read_table_rows(medium_dir, "documents")]
    data_dir = write_corpus(
        tmp_path, documents=[(n, text, None, None) for n, text in enumerate(texts * 2)]
    )
    rows = sorted(plans.license_labels(spark, data_dir).collect())
    assert [row[:6] for row in rows] == [
        compute_expected_base_columns(*doc) for doc in enumerate(texts * 2)
    ]
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
