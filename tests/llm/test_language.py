"""Tests for language identification: Viterbi decoding, mixed-language spans and held-out accuracy."""

import zlib
from itertools import pairwise

import numpy as np
import pytest

from tabsieve.llm import plans
from tabsieve.llm.language import LanguageModel, viterbi_decode
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    SYLLABLES_BY_LANG,
    assert_sentinel_columns_unchanged,
    column,
    make_documents_df,
    numbered,
    prose,
    add_sentinel_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, prose(3000, lang=lang), lang, None) for lang in SYLLABLES_BY_LANG]
    return LanguageModel.fit(
        make_documents_df(
            spark, [*rows, (2, None, "aa", None), (3, "nobody knows", None, None)]
        )
    )


@pytest.mark.parametrize("penalty", [0, 3, 40, 5000])
def test_chunked_viterbi_matches_reference_path_score(penalty):
    scores = np.random.default_rng(penalty).integers(-9, 1, (3, 1280)).astype(np.int32)
    offsets = np.array([0, 0, 1, 128, 129, 129, 900, 1280, 1280])
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        best, path = np.zeros(3), labels[start:end]
        for word_scores in scores[:, start:end].T:
            best = np.maximum(best, best.max() - penalty) + word_scores
        assert (
            scores[path, np.arange(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            == best.max()
        )


def test_splits_mixed_text_into_spans_at_language_boundaries(spark, model):
    parts = [
        ("bb", prose(20, 1, "bb")),
        ("aa", prose(300, 2, "aa").upper()),
        ("cc", "правони"),
        ("bb", "schungein"),
    ]
    text = "😀 1. " + " 42 ".join(part for _, part in parts)
    result = model.identify(numbered(spark, [text])).first()
    assert [(span.lang, text[span.start : span.end]) for span in result.spans] == [
        (lang, part.rstrip(".,")) for lang, part in parts
    ]
    assert result.lang_pred == "aa"
    assert result.score == pytest.approx(
        sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    )


def test_switch_penalty_smooths_foreign_word_but_not_known_script_change(spark, model):
    texts = [
        f"{prose(30)} {word} {prose(30)}" for word in ("berung", "щщщ", "ελληνικά")
    ]
    spans = column(model.identify(numbered(spark, texts), switch_penalty=60), "spans")
    assert [[span.lang for span in doc_spans] for doc_spans in spans] == [
        ["aa"],
        ["aa", "cc", "aa"],
        ["aa"],
    ]


def test_handles_edge_case_documents(spark, model):
    without_letters = [None, "", " \n", "12 + 3 😀", "\u0301"]
    long_text = prose(300_000, lang="bb")
    docs_df = add_sentinel_columns(
        numbered(spark, [*without_letters, "访客", long_text, long_text]),
        "score spans row",
    )
    actual = sorted(
        model.identify(docs_df).select("doc_id", "lang_pred", "score").collect()
    )
    assert [row[1:] for row in actual] == [("und", 0)] * 5 + [
        ("aa", 0),
        ("bb", 1),
        ("bb", 1),
    ]
    identified_df = model.keep_identified(docs_df)
    assert (identified_df.columns, column(identified_df, "text")) == (
        docs_df.columns,
        [long_text] * 2,
    )
    assert_sentinel_columns_unchanged(identified_df, "score spans row")


def test_model_without_languages_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "some words", None, None)])
    assert LanguageModel.fit(docs_df).identify(docs_df).first()[-3:] == ("und", 0, [])


def test_model_without_languages_keeps_all_texts_with_letters(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, text, None, None)
            for n, text in enumerate(["some words", None, "", "12 + 3", "访客"])
        ],
    )
    assert column(LanguageModel.fit(docs_df).keep_identified(docs_df), "text") == [
        "some words",
        "访客",
    ]


def test_plan_is_accurate_on_held_out_documents(spark, medium_dir):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    rows = plans.language_predictions(spark, medium_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(str(n).encode()) % 3 == 1) for n in sorted(true_langs)
    ]
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert all(0 < row.score <= 1 for row in rows)
