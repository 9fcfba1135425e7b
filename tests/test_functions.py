import math
import time
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit

from tabsieve.functions import fields, scores, times
from tabsieve.functions.chance import stable_random
from tabsieve.session import settings

property_test_settings = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_lists(alphabet):
    return st.lists(st.text(alphabet, max_size=6), min_size=150, max_size=150)


def apply(spark, column_fn, values, data_type="string"):
    df = spark.range(1).select(
        explode(lit(list(values)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def number_in(text, **options):
    """Parse `text` as a double by placing it in the second field of a TSV line."""
    line = concat_ws("\t", lit("uid"), coalesce(text, lit("")))
    return fields.parse_doubles(fields.split_numeric_fields(line, **options), 1)[0]


def try_convert(convert, text):
    try:
        return convert(text)
    except ValueError:
        return None


@property_test_settings
@given(texts=text_lists("019+-. xL"))
def test_integer_parsing_matches_python_int(spark, texts):
    expected = [try_convert(int, text) for text in texts]
    assert apply(spark, fields.integer_value, texts) == expected
    assert apply(spark, fields.is_zero_text, texts) == [
        value == 0 for value in expected
    ]


@property_test_settings
@given(texts=text_lists("019+-.eE dfx"))
def test_double_parsing_matches_python_float(spark, texts):
    values = apply(spark, lambda text: number_in(text, unreadable="NaN"), texts)
    assert [None if math.isnan(value) else value for value in values] == [
        try_convert(float, text) for text in texts
    ]


@property_test_settings
@given(lines=text_lists('\ta"\\é '))
def test_field_splitting_matches_python_split(spark, lines):
    expected_fields = [line.split("\t") for line in lines]
    assert apply(spark, fields.split_fields, lines) == expected_fields
    assert apply(spark, fields.field_count, lines) == list(map(len, expected_fields))
    wide_lines = [line for line in lines if line.count("\t") >= 2]
    assert apply(spark, lambda line: fields.field_at(line, 2), wide_lines) == [
        line.split("\t")[2] for line in wide_lines
    ]


def test_integer_text_beyond_int64_is_valid_but_parses_to_null(spark):
    texts = [
        "9223372036854775807",
        "-9223372036854775808",
        "9223372036854775808",
        "0" * 30 + "7",
    ]
    assert all(apply(spark, fields.is_integer_text, texts))
    assert apply(spark, fields.integer_value, texts) == [2**63 - 1, -(2**63), None, 7]


def test_malformed_numbers_parse_to_zero_and_overflows_to_infinity(spark):
    texts = [
        "nan",
        "inf",
        "Infinity",
        "1_0",
        "0x1p3",
        "１",
        "1\u2028",
        None,
        "1e999",
        "-1e99999999999",
    ]
    assert apply(spark, number_in, texts) == [0.0] * 8 + [math.inf, -math.inf]


def test_long_malformed_number_does_not_stall_parsing(spark):
    start_time = time.monotonic()
    assert apply(spark, number_in, ["1" * 1_000_000 + "x"]) == [0]
    assert apply(spark, fields.is_integer_text, ["1" * 1_000_000 + "x"]) == [False]
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_days_and_hours_ignore_the_session_time_zone(spark, zone):
    datetime_args = [
        (2024, 3, 10, 2, 30),
        (2024, 3, 10, 23, 59, 59, 999_999),
        (2024, 3, 11),
        (1969, 12, 31, 23, 59),
    ]
    timestamps = [datetime(*args, tzinfo=UTC) for args in datetime_args]

    def is_on_march_10(timestamp):
        return times.within_utc_days(timestamp, date(2024, 3, 10), date(2024, 3, 10))

    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(spark, times.utc_day, timestamps, "timestamp") == [
            timestamp.date() for timestamp in timestamps
        ]
        assert apply(spark, times.utc_hour, timestamps, "timestamp") == [2, 23, 0, 23]
        assert apply(spark, is_on_march_10, timestamps, "timestamp") == [
            True,
            True,
            False,
            False,
        ]


@pytest.mark.parametrize("steps", [10, 1000])
def test_count_thresholds_exceeded_is_exact_at_boundaries(spark, steps):
    thresholds = [k / steps for k in range(steps)]
    boundary_values = [
        math.nextafter(threshold, toward)
        for threshold in thresholds
        for toward in (-1, threshold, 2)
    ]
    values = [*boundary_values, 1.0, -0.3, 1.4, 1e308, -1e308]
    expected = [sum(value > threshold for threshold in thresholds) for value in values]
    assert (
        apply(
            spark,
            lambda score: scores.count_thresholds_exceeded(score, steps),
            values,
            "double",
        )
        == expected
    )


def test_labels_are_truncated_toward_zero(spark):
    labels = [
        0.0,
        1.0,
        1.7,
        0.5,
        -0.5,
        -1.0,
        2.0,
        math.nextafter(2, 0),
        math.nextafter(1, 0),
        1e300,
    ]
    assert apply(spark, scores.truncated_label, labels, "double") == [
        math.trunc(label) for label in labels
    ]


def test_sigmoid_saturates_on_extreme_inputs(spark):
    assert apply(spark, scores.sigmoid, [-1e6, 0.0, 1e6], "double") == [0.0, 0.5, 1.0]


def test_stable_random_is_uniform_and_independent_of_partitioning(spark):
    def sample_ids(num_partitions, seed):
        df = spark.range(0, 2_000_000, 100).repartition(num_partitions)
        return {
            row.id for row in df.filter(stable_random(col("id"), seed) < 0.1).collect()
        }

    baseline_sample = sample_ids(1, seed=1)
    assert len(baseline_sample) == pytest.approx(2000, rel=0.1)
    assert sample_ids(7, seed=1) == baseline_sample
    assert len(sample_ids(1, seed=2) & baseline_sample) == pytest.approx(200, rel=0.3)
