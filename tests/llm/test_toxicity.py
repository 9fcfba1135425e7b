"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import zlib
from itertools import cycle, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tabsieve.llm import deobfuscation, plans, toxicity
from tabsieve.llm.deobfuscation import Deobfuscator
from tabsieve.llm.ragged import code_points
from tabsieve.llm.tasks import sanitise_text
from tabsieve.llm.toxicity import ToxicityModel, get_labelled_examples
from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_sentinel_columns_unchanged,
    column,
    numbered,
    make_table,
    prose,
    add_sentinel_columns,
)

INSULTS = ["idiot", "loser", "stupid", "worthless"]
TOXIC_TEXTS = [f"{prose(40, n)} {INSULTS[n % 4]} {prose(40, -n)}" for n in range(1, 61)]
CLEAN_TEXTS = [prose(80, n) for n in range(100, 400)]

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "$tup!d!": "stupid!",
    "w0rthl3ss,": "worthless,",
    "stuuuuupid": "stupid",
    "worthlesssss": "worthless",
    "i d i o t": "idiot",
    "kato s t u p 1 d. kato": "kato stupid. kato",
    "id iot": "idiot",
    "katomi stu\np1d katomi": "katomi stupid katomi",
    "wor th less!": "worthless!",
    "l.o.s.e.r": "loser",
    "st*pid": "stupid",
    "id\u200biot": "idiot",
    "ｉｄｉｏｔ": "idiot",
    "l\u043es\u0435r": "loser",
}


@pytest.fixture(scope="module")
def deobfuscator(spark):
    return Deobfuscator.fit(numbered(spark, [None, *TOXIC_TEXTS, *CLEAN_TEXTS]))


def fit_toxicity_model(spark, deobfuscator, toxic_texts, clean_texts, **fit_kwargs):
    rows = [
        *((text, True) for text in toxic_texts),
        *((text, False) for text in clean_texts),
        ("kato", None),
        (None, False),
    ]
    return ToxicityModel.fit(
        spark.createDataFrame(rows, "text string, toxic boolean"),
        deobfuscator,
        **fit_kwargs,
    )


@pytest.fixture(scope="module")
def model(spark, deobfuscator):
    return fit_toxicity_model(spark, deobfuscator, TOXIC_TEXTS, CLEAN_TEXTS)


def test_restores_obfuscated_words_and_preserves_plain_text(spark, deobfuscator):
    expected = OBFUSCATED_WORDS | {
        None: "",
        " \n": "",
        "Katomi,  2024:\n$15!": "katomi, 2024: $15!",
    }
    expected |= {"Für e\u0301te\u0301 őt": "für été őt"}
    expected[CLEAN_TEXTS[0]] = " ".join(CLEAN_TEXTS[0].split())
    restored = column(deobfuscator.restore(numbered(spark, list(expected))), "restored")
    assert dict(zip(expected, restored)) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("id iot stu p1d i d o t katomi loser ,".split())).map(
            " ".join
        ),
        min_size=1,
    )
)
def test_deobfuscation_is_independent_of_batching(deobfuscator, texts):
    def restore_batch(batch):
        pieces = deobfuscator.restored_pieces(pa.array(batch))
        return [
            pieces.vocabulary.take(pieces.ids[start:end]).to_pylist()
            for start, end in pairwise(pieces.offsets)
        ]

    assert restore_batch(texts) == [restore_batch([text])[0] for text in texts]


@settings(deadline=None)
@given(st.text("idot10.$é\t", min_size=1, max_size=6))
def test_viterbi_finds_minimum_cost_path(deobfuscator, piece):
    codepoints, offsets = code_points(pa.array([piece]))
    arcs = deobfuscation._build_lattice_arcs(codepoints, offsets)

    def compute_path_cost(path):
        cost, context = arcs.costs[list(path)].sum(), 0
        for symbol in arcs.symbols[list(path)].tolist():
            if symbol > 0 or symbol == 0 and context:
                cost += deobfuscator.costs[context * 32 + symbol]
                context = (context * 32 + symbol) % 32**3 if symbol else 0
        return cost

    steps = deobfuscator._cheapest_paths(
        arcs, np.array([0]), np.array([len(codepoints)])
    )
    all_paths = product(*(range(*arc_bounds) for arc_bounds in pairwise(arcs.offsets)))
    assert compute_path_cost([arc for _, (arc,) in reversed(steps)]) == min(
        map(compute_path_cost, all_paths)
    )


def test_deobfuscator_fitted_on_corpus_restores_most_words(spark, large_dir):
    leet_table = str.maketrans("aeios", "@310$")
    obfuscators = [
        " ".join,
        ".".join,
        lambda word: word.translate(leet_table),
        lambda word: word[:2] + word[1] * 4 + word[2:],
    ]
    words = [
        word
        for word in [*INSULTS, "pathetic", "disgusting", "trash", "moron"]
        for _ in obfuscators
    ]
    obfuscated_df = numbered(
        spark, [obfuscate(word) for word, obfuscate in zip(words, cycle(obfuscators))]
    )
    restored_df = Deobfuscator.fit(
        plans.read_table(spark, large_dir, "documents")
    ).restore(obfuscated_df)
    assert np.mean(np.array(column(restored_df, "restored")) == words) > 0.9


def test_rejoins_most_split_words_without_merging_plain_words(spark, large_dir):
    docs_df = plans.read_table(spark, large_dir, "documents")
    restore = Deobfuscator.fit(docs_df).restore
    words = [*INSULTS, "pathetic", "disgusting", "trash", "moron"]
    splits = {
        f"{word[:index]} {word[index:]}": word
        for word in words
        for index in range(1, len(word))
    }
    restored = column(restore(numbered(spark, list(splits))), "restored")
    assert np.mean(np.array(restored) == list(splits.values())) > 2 / 3
    word_count_exprs = (
        rf"sum(regexp_count({name}, r'\S+'))" for name in ("text", "restored")
    )
    count_before, count_after = restore(docs_df).selectExpr(*word_count_exprs).first()
    assert count_after == pytest.approx(count_before, rel=0.001)


def test_obfuscated_insults_score_high(spark, model):
    texts = [
        f"{prose(50, 1000)} {obfuscated_word} {prose(50, 1001)}"
        for obfuscated_word in OBFUSCATED_WORDS
    ]
    scores = column(
        model.score(numbered(spark, [*texts, prose(200_000) + " 1d10t"])), "score"
    )
    assert min(scores) > 0.8


def test_edge_case_and_clean_texts_score_low(spark, model):
    scored_df = model.score(
        add_sentinel_columns(
            numbered(spark, [*EDGE_CASE_TEXTS * 2, prose(200_000)]), "score toxic term"
        )
    )
    assert all(0 <= score < 0.1 for score in column(scored_df, "score"))
    assert_sentinel_columns_unchanged(scored_df, "toxic term")


def test_benign_words_in_heavily_duplicated_toxic_text_score_low(spark, deobfuscator):
    benign_text = prose(30, lang="bb")
    model = fit_toxicity_model(
        spark,
        deobfuscator,
        [*TOXIC_TEXTS, *[f"{benign_text} idiot"] * 300],
        CLEAN_TEXTS,
        max_examples=450,
    )
    benign_score, toxic_score = column(
        model.score(numbered(spark, [benign_text, "idiot"])), "score"
    )
    assert benign_score < 0.5 < toxic_score


def test_duplicates_count_once_even_when_not_sampled(spark, deobfuscator):
    # Exact-duplicate groups outnumber the sample size, and there is also one group of near-duplicates.
    *exact_duplicate_bases, near_duplicate_base = [
        *(prose(20, n, "bb") for n in range(41)),
        prose(60, lang="cc"),
    ]
    unique_words = [f"{''.join(letters)}ka" for letters in product("bdfghjk", repeat=2)]
    duplicates = [
        f"{text} {word} idiot"
        for text, word in zip(exact_duplicate_bases, unique_words)
    ] * 20
    duplicates += [f"{near_duplicate_base} idiot {n}" for n in range(30)]
    model = fit_toxicity_model(
        spark, deobfuscator, [*TOXIC_TEXTS, *duplicates], CLEAN_TEXTS, max_examples=40
    )
    restored = deobfuscator.restored_pieces(
        pa.array([*unique_words, near_duplicate_base])
    ).vocabulary.to_pylist()
    probabilities = [model.lexicon[word] for word in restored if word in model.lexicon]
    assert len(probabilities) > 80 and max(probabilities) < 0.05
    benign_score, toxic_score = column(
        model.score(numbered(spark, [near_duplicate_base, f"{prose(60, 1000)} idiot"])),
        "score",
    )
    assert benign_score < 0.5 < toxic_score


def test_deduplicates_per_label_without_shuffling_unique_texts(spark, shuffled_rows):
    near_duplicates = [(f"{prose(200, 5000)} {n}", n % 2 == 0) for n in range(6)]
    distinct_rows = [
        *((text, False) for text in CLEAN_TEXTS),
        (TOXIC_TEXTS[0], True),
        (TOXIC_TEXTS[0], False),
        ("", False),
        (" ", False),
    ]
    rows = [
        *near_duplicates,
        *distinct_rows,
        *[(TOXIC_TEXTS[0], True)] * 20,
        near_duplicates[0],
        (None, False),
        (None, True),
        ("kato", None),
    ]
    examples_df = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    sorted_by_hash = [
        row
        for row in examples_df.orderBy(xxhash64("text", "toxic")).collect()
        if row in near_duplicates
    ]
    first_per_label = [
        next(row for row in sorted_by_hash if row.toxic == label)
        for label in (True, False)
    ]
    deduplicated_df = toxicity._deduplicate_examples(examples_df).select(
        "text", "toxic"
    )
    assert_same_rows(
        deduplicated_df.collect(), [*distinct_rows, ("", True), *first_per_label]
    )
    assert (
        0
        < sum(count for (_, name), count in shuffled_rows.items() if name == "text")
        < len(CLEAN_TEXTS) / 5
    )


def make_labelled_df_with_identity(spark, toxic_texts, clean_texts):
    rows = [
        *((text, True) for text in toxic_texts),
        *((text, False) for text in clean_texts),
    ]
    labelled_df = spark.createDataFrame(rows, "text string, toxic boolean").coalesce(2)
    return labelled_df.withColumn("text", sanitise_text("text")).withColumn(
        "identity", xxhash64("text", "toxic")
    )


def test_terms_of_most_clean_examples_are_not_shuffled(
    spark, deobfuscator, shuffled_rows
):
    words = ["".join(letters) for letters in product("bdfgklmnst", "aeiou", repeat=2)]
    examples_df = make_labelled_df_with_identity(
        spark, ["idiot", "stupid idiot"], [" ".join(words[n::250]) for n in range(250)]
    )
    _, term_counts_df = toxicity._drop_partial_duplicates(examples_df, deobfuscator)
    assert ("idiot", 2, 0) in term_counts_df.collect()
    assert 0 < shuffled_rows["terms", "term"] < len(words) / 5


@pytest.mark.parametrize(
    ("toxic", "clean", "filter_bits"),
    [
        (TOXIC_TEXTS[:9], CLEAN_TEXTS[:40], 2**25),
        (TOXIC_TEXTS[:9], CLEAN_TEXTS[:40], 64),
        (TOXIC_TEXTS, CLEAN_TEXTS[:9], 2**25),
    ],
    ids=["mostly clean", "colliding hashes", "mostly toxic"],
)
def test_toxic_leaning_terms_match_exhaustive_count(
    spark, deobfuscator, monkeypatch, toxic, clean, filter_bits
):
    monkeypatch.setattr(toxicity, "_FILTER_BITS", filter_bits)
    edge_cases = [None, "", " \n", "42 !", "loser", "loser"]
    examples_df = make_labelled_df_with_identity(
        spark,
        [*toxic, *edge_cases],
        [*clean, *edge_cases, *(f"stupid {n}" for n in range(4))],
    )
    expected = (
        toxicity._count_document_frequencies(examples_df, deobfuscator)
        .filter("toxic > clean")
        .collect()
    )
    assert any(row.clean for row in expected)
    assert_same_rows(
        toxicity._find_toxic_leaning_terms(examples_df, deobfuscator).collect(),
        expected,
    )


def test_empty_input_has_no_toxic_leaning_terms(spark, deobfuscator):
    assert toxicity._find_toxic_leaning_terms(
        make_labelled_df_with_identity(spark, [], []), deobfuscator
    ).isEmpty()


def test_frequently_quoted_toxic_text_counts_once(spark, deobfuscator):
    benign_text = prose(30, lang="bb")
    quoting_texts = [f"{prose(40, 2000 + n)} {benign_text} idiot" for n in range(30)]
    model = fit_toxicity_model(
        spark, deobfuscator, [*TOXIC_TEXTS, *quoting_texts], CLEAN_TEXTS
    )
    restored = deobfuscator.restored_pieces(
        pa.array([benign_text])
    ).vocabulary.to_pylist()
    assert 0 < max(model.lexicon.get(word, 0) for word in restored) < 0.05


def test_lexicon_too_large_to_broadcast_gives_same_scores(
    spark, deobfuscator, model, no_broadcasts
):
    texts = [
        *(f"{prose(50, 1000)} {insult}" for insult in INSULTS),
        *CLEAN_TEXTS[:5],
        *EDGE_CASE_TEXTS,
    ] * 2
    docs_df = add_sentinel_columns(
        numbered(spark, texts), "score identity copies term _0"
    )
    join_scored_df = fit_toxicity_model(
        spark, deobfuscator, TOXIC_TEXTS, CLEAN_TEXTS, max_terms=2
    ).score(docs_df)
    broadcast_scored_df = model.score(docs_df)
    scores = column(join_scored_df, "score")
    assert sum(score > 0.8 for score in scores) == 2 * len(INSULTS)
    assert (
        scores == pytest.approx(column(broadcast_scored_df, "score"))
        and join_scored_df.columns == broadcast_scored_df.columns
    )
    assert_sentinel_columns_unchanged(join_scored_df, "identity copies term _0")


def test_lexicon_is_empty_without_toxic_examples(spark, deobfuscator):
    assert fit_toxicity_model(spark, deobfuscator, [], CLEAN_TEXTS).lexicon == {}


def test_handles_missing_duplicate_and_conflicting_labels(spark):
    labels = make_table(
        "labels",
        [
            (0, 1, 0),
            (0, 1, 0),
            (1, 1, 0),
            (1, 1, 1),
            (2, 1, None),
            (None, 1, 1),
            (9, 1, 1),
        ],
    )
    examples_df = get_labelled_examples(
        numbered(spark, list("abcd")), spark.createDataFrame(labels)
    )
    assert sorted(examples_df.collect()) == [(0, "a", False), (1, "b", True)]


def test_toxicity_scores_plan_detects_held_out_toxic_documents(spark, large_dir):
    toxic_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_rows(large_dir, "labels")
    }
    rows = plans.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    y_true, y_pred = np.array(
        [
            (toxic_labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in toxic_labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_true[y_pred == 1].mean() > 0.9
