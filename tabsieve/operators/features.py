"""Parse feature lines consisting of a uid, a label and feature values.

Labels and features that are not decimal strings are parsed as 0. A value that overflows a double makes the line
malformed, because no model can train on it.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, isnull, size, when

from tabsieve.functions.fields import (
    field_at,
    field_count,
    has_overflow,
    may_overflow,
    parse_doubles,
    evaluate_once,
    split_numeric_fields,
)
from tabsieve.operators.frames import explode_rows
from tabsieve.sources.lines import origin

FEATURE_COUNT = 9


@dataclass(frozen=True)
class FeatureLayout:
    """The feature line format that a model accepts.

    ``classes`` lists the valid training labels; ``None`` allows any label.
    """

    feature_count: int = FEATURE_COUNT
    allow_extra_fields: bool = True
    classes: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if self.feature_count < 1:
            raise ValueError("A layout needs at least one feature.")

    @property
    def features(self) -> list[str]:
        return [f"feature{index}" for index in range(1, self.feature_count + 1)]

    @property
    def numbers(self) -> list[str]:
        """The names of the numeric fields after the uid, in order."""
        return ["label", *self.features]

    @property
    def width(self) -> int:
        return self.feature_count + 2

    def for_scoring(self) -> Self:
        """Return a copy without label validation, since scoring accepts any label."""
        return replace(self, classes=None)


DEFAULT_LAYOUT = FeatureLayout()


def _with_numeric_values(lines: DataFrame, max_values: Column | int) -> DataFrame:
    """Split each line into ``fields`` and parse up to ``max_values`` fields after the uid into ``numbers``."""
    split_lines = lines.withColumn(
        "fields", evaluate_once(split_numeric_fields(col("line")))
    )
    return split_lines.withColumn(
        "numbers", evaluate_once(parse_doubles(col("fields"), max_values))
    )


def _reject_reason(layout: FeatureLayout, values: Column) -> Column:
    """Return a line's first reject reason, or null if valid. ``values`` holds the numeric fields the layout uses."""
    num_fields = size("fields")
    reason = when(num_fields < layout.width, "too_few_fields")
    if not layout.allow_extra_fields:
        reason = reason.when(num_fields > layout.width, "too_many_fields")
    reason = reason.when(has_overflow(values), "overflow")
    if layout.classes is not None:
        reason = reason.when(~get(values, 0).isin(*layout.classes), "bad_label")
    return reason


def _with_reject_reason(lines: DataFrame, layout: FeatureLayout) -> DataFrame:
    return _with_numeric_values(lines, len(layout.numbers)).withColumn(
        "reason", _reject_reason(layout, col("numbers"))
    )


def _filter_reject_candidates(
    lines: DataFrame, layouts: Iterable[FeatureLayout]
) -> DataFrame:
    """Prefilter to lines that any layout might reject, which is much cheaper than parsing every line."""
    line = col("line")
    is_candidate = may_overflow(line)
    for layout in layouts:
        is_candidate |= field_count(line) != layout.width
        if layout.classes is not None:
            is_candidate |= ~field_at(line, 1).isin(*map(str, layout.classes))
    return lines.filter(is_candidate)


def feature_records(
    lines: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse valid lines into ``line_id``, the raw ``uid``, ``label`` and one column per feature."""
    value_exprs = [
        f"get(numbers, {position}) AS {name}"
        for position, name in enumerate(layout.numbers)
    ]
    return (
        _with_reject_reason(lines, layout)
        .filter(isnull("reason"))
        .selectExpr("line_id", "fields[0] AS uid", *value_exprs)
    )


def rejected_features(
    lines: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the rejected lines unchanged, with the first applicable ``reason``."""
    candidates = _with_reject_reason(_filter_reject_candidates(lines, [layout]), layout)
    return candidates.filter(isnotnull("reason")).select(
        "line_id", "reason", "line", *origin(lines)
    )


def get_rejected_features_by_job(
    lines: DataFrame, layouts: Mapping[str, FeatureLayout]
) -> DataFrame:
    """Return ``rejected_features`` for the layout of each ``job``, parsing the lines only once."""
    reasons_by_job = explode_rows(
        {
            "job": job,
            "reason": _reject_reason(
                layout, F.slice("numbers", 1, len(layout.numbers))
            ),
        }
        for job, layout in layouts.items()
    )
    max_values = max(len(layout.numbers) for layout in layouts.values())
    parsed = _with_numeric_values(
        _filter_reject_candidates(lines, layouts.values()), max_values
    )
    return parsed.select(reasons_by_job, "line_id", "line", *origin(lines)).filter(
        isnotnull("reason")
    )


def labeled_vectors(lines: DataFrame) -> DataFrame:
    """Parse variable-length lines, collecting all values after the label into a ``features`` array."""
    num_fields = size("fields")
    values = col("numbers")
    return (
        _with_numeric_values(lines, num_fields)
        .filter((num_fields >= 2) & ~has_overflow(values))
        .select(
            "line_id",
            get("fields", 0).alias("uid"),
            get(values, 0).alias("label"),
            F.slice(values, 2, num_fields).alias("features"),
        )
    )
