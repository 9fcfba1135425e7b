"""Tests for audits, region reports and profiles, using small inputs with hand-computed expected results."""

import pytest

from tabsieve.plans import enrichment, inputs
from tests.helpers import (
    make_action_line,
    with_arrival_times,
    assert_same_rows,
    numbered,
    make_posting_line,
    make_tsv_line,
    write_tables,
)

ACTIONS = [
    make_action_line("1", "10", "100"),
    make_action_line("1", "10", "100"),
    make_action_line("2", "10", "200", bg=" +00 ", what="View"),
    make_action_line("3", "010", "300"),
    make_action_line("03", "30", "300"),
    make_action_line("4", "20", "400"),
    make_action_line("5", "20", "500", bg="0.7"),
    make_action_line("u6", "10", "100", bg="1"),
    "0\tview\t7",
]
POSTINGS = [
    make_posting_line("100", "north"),
    make_posting_line("100", "north"),
    make_posting_line("100", "south", width=51),
    make_posting_line("200", ""),
    make_posting_line("300", "west", width=50),
    make_posting_line("400", "east"),
    make_posting_line("500", "east"),
    make_posting_line("\\N", "east"),
    make_posting_line("\\N", "east"),
]
SCHOOLS = [
    ("10", "1", "a", "north"),
    ("10", "9", None, "north"),
    ("20", "5", "b", None),
    (None, "9", "c", "north"),
    (None, None, "c", "\\N"),
]

# Scores 0.5 when the first feature is 0, nearly 1 when it is 9 and nearly 0 when it is -9.
MODEL = (1, [1.0, *[0.0] * 8], 0.0, None)


def features(uid, label, feature1=0, feature2=0):
    return make_tsv_line(uid, label, feature1, feature2, *[0] * 7)


TRAIN = [
    features("a", 0, 1),
    features("a", 0, 1),
    features("b", 1.7, 3, "x"),
    features("c", -0.5, 4, "-0"),
]
TEST = [
    features("1", 1, 9),
    features("1", 1, 9),
    features("1", 0, 0, "1e999"),
    features("2", 0, -9),
    features("4", 2, 3),
    features("4", 0.5, 2),
    "short\t1",
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("examples"),
        action_log=with_arrival_times(ACTIONS),
        job_postings=numbered(POSTINGS),
        schools=SCHOOLS,
        train_lines=numbered(TRAIN),
        test_lines=numbered(TEST),
        saved_models=[MODEL],
    )
    return (
        lambda plan, condition="true": plan(spark, data_dir).filter(condition).collect()
    )


def test_row_accounting_counts_each_line_once_and_includes_join_fanout(rows_of):
    output_rows = 2 * 3 * 2 + 1 * 2 + 1 + 1 + 1
    assert rows_of(enrichment.enrich_row_accounting) == [
        (9, 1, 1, 1, 6, 2, 2, output_rows)
    ]


def test_unmatched_keys_include_format_mismatches_and_truncated_postings(rows_of):
    expected = [("job", "300", 2, 2), ("school", "010", 1, 1), ("school", "30", 1, 1)]
    assert_same_rows(rows_of(enrichment.unmatched_join_keys), expected)


def test_repairs_are_suggested_only_for_repairable_keys(rows_of):
    expected = [
        ("job", "300", 2, "broken_posting", "300"),
        ("school", "010", 1, "other_spelling", "10"),
    ]
    assert_same_rows(rows_of(enrichment.repairable_join_keys), expected)


def test_fanout_counts_duplicates_and_placeholders_but_not_null_keys(rows_of):
    expected = [
        ("job", "100", 3, 2, 2, 4),
        ("job", "\\N", 2, 1, 0, 0),
        ("school", "10", 2, 2, 3, 3),
    ]
    assert_same_rows(rows_of(enrichment.join_fanout_keys), expected)


def test_region_flows_are_case_sensitive_and_distinguish_null_from_empty(rows_of):
    expected = [
        ("north", "north", "view", 8, 1, 2 / 3),
        ("north", "south", "view", 4, 1, 1 / 3),
        ("north", "", "View", 2, 1, 1.0),
        (None, None, "view", 2, 2, 2 / 3),
        (None, "east", "view", 1, 1, 1 / 3),
    ]
    assert_same_rows(rows_of(enrichment.region_flows), expected)


def test_sweep_omits_regions_with_only_non_binary_labels(rows_of):
    two_positives = [
        (region, k / 10, 2, 0, 0, 0, 1.0, 1.0)
        for region in ("north", "south")
        for k in range(10)
    ]
    one_negative = [
        ("", 0.0, 0, 0, 1, 0, 0.0, None),
        *(("", k / 10, 0, 0, 0, 1, None, None) for k in range(1, 10)),
    ]
    assert_same_rows(rows_of(enrichment.sweep_by_region), two_positives + one_negative)


def test_overview_includes_all_groups_and_counts_each_action_once_per_region(rows_of):
    expected = [
        ("north", 2, 0, 3, 2, 1, 3),
        ("south", 1, 0, 0, 0, 0, 0),
        ("east", 4, 2, 0, 0, 0, 0),
        ("", 1, 0, 0, 0, 0, 0),
        ("\\N", 0, 0, 1, 0, 0, 0),
        (None, 0, 0, 1, 1, 1, 2),
    ]
    assert_same_rows(rows_of(enrichment.sql_region_overview), expected)


def test_field_count_profile_reports_first_line_per_field_count(rows_of):
    expected = [
        ("job_postings", *row)
        for row in [(55, 7, 7 / 9, 10), (51, 1, 1 / 9, 30), (50, 1, 1 / 9, 50)]
    ]
    assert_same_rows(
        rows_of(inputs.field_count_profile, "source = 'job_postings'"), expected
    )


def test_group_code_profile_flags_codes_that_match_after_truncation(rows_of):
    expected = [
        ("0", 5, 10, True, False),
        (" +00 ", 1, 30, True, False),
        ("0.7", 1, 70, False, True),
    ]
    assert_same_rows(rows_of(inputs.group_code_profile), expected)


def test_zero_fill_profile_distinguishes_parse_errors_overflows_and_true_zeros(rows_of):
    expected = [
        ("train_lines", "feature2", 1, 0, 3, 0),
        ("test_lines", "feature2", 0, 1, 5, 0),
    ]
    assert_same_rows(
        rows_of(inputs.zero_filled_values, "field_name = 'feature2'"), expected
    )


def test_truncation_maps_fractional_labels_to_classes(rows_of):
    expected = [
        ("train_lines", "exact", 0, 2, 2),
        ("train_lines", "truncated", 1, 3, 0),
        ("test_lines", "exact", 2, 1, 2),
        ("test_lines", "truncated", 2, 2, 1),
    ]
    assert_same_rows(rows_of(inputs.label_counts), expected)


def test_drift_uses_lower_median_and_normalizes_negative_zero(rows_of):
    expected = [
        ("feature1", 4, 5, 1.0, 3.0, 2 / 5, 3),
        ("feature2", 4, 5, 0.0, 0.0, 0.0, 0),
    ]
    assert_same_rows(
        rows_of(inputs.feature_drift, "field_name IN ('feature1', 'feature2')"),
        expected,
    )
