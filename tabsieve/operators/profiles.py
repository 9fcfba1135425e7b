"""Profile the field counts, unparseable values and labels of raw lines before running a job."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnan,
    lit,
    posexplode_outer,
    size,
)

from tabsieve.functions.fields import (
    field_count,
    is_zero_text,
    parse_doubles,
    evaluate_once,
    split_numeric_fields,
)
from tabsieve.functions.scores import LABEL_RULES
from tabsieve.operators.features import DEFAULT_LAYOUT, FeatureLayout
from tabsieve.operators.frames import explode_rows, pad_groups, transform_per_source

# Matches a number with a decimal point whose integer part is zero or omitted.
_FRACTION_PATTERN = r"\A *[+-]?(?:0+\.\d*|\.\d+) *\z"


def _count_lines_by(lines: DataFrame, key: Column) -> DataFrame:
    return lines.groupBy(key).agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )


def profile_field_counts(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distribution of field counts per input, with the first line ID for each count."""
    counts = transform_per_source(
        inputs,
        lambda lines: _count_lines_by(
            lines, field_count(col("line")).alias("field_count")
        ),
    )
    # The window runs after aggregation, over one row per distinct field count.
    share = col("line_count") / F.sum("line_count").over(Window.partitionBy("source"))
    return counts.select(
        "source", "field_count", "line_count", share.alias("share"), "first_line_id"
    )


def profile_group_codes(actions: DataFrame) -> DataFrame:
    """Count valid actions per raw ``bg`` value, with the first line ID and whether enrichment keeps them.

    ``near_zero`` flags codes such as '0.0' or '0.7', which are dropped even though they would
    truncate to 0.
    """
    code = col("bg")
    return _count_lines_by(actions, code).withColumns(
        {"kept": is_zero_text(code), "near_zero": code.rlike(_FRACTION_PATTERN)}
    )


def value_kinds(lines: DataFrame, layout: FeatureLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Count unparseable, overflowing, zero and nonzero values for the label and each feature."""
    split_lines = lines.select(
        evaluate_once(split_numeric_fields(col("line"), unreadable="NaN")).alias(
            "fields"
        )
    )
    values = split_lines.filter(size("fields") >= layout.width).select(
        posexplode_outer(parse_doubles(col("fields"), len(layout.numbers))).alias(
            "position", "value"
        )
    )
    positions = lines.sparkSession.range(len(layout.numbers), numPartitions=1).toDF(
        "position"
    )
    abs_value = F.abs("value")
    return (
        pad_groups(values, positions)
        .groupBy("position")
        .agg(
            get(lit(layout.numbers), col("position").cast("int")).alias("field_name"),
            count_if(isnan(abs_value)).alias("zero_filled"),
            count_if(abs_value == math.inf).alias("overflowing"),
            count_if(abs_value == 0).alias("true_zeros"),
            count_if((abs_value > 0) & (abs_value < math.inf)).alias("nonzeros"),
        )
        .drop("position")
    )


def profile_class_counts(records: DataFrame) -> DataFrame:
    """Count positive, negative and other labels under each label rule."""
    labels = {name: rule(col("label")) for name, rule in LABEL_RULES.items()}
    counts = explode_rows(
        {
            "label_rule": name,
            "positives": count_if(label == 1),
            "negatives": count_if(label == 0),
            "others": count_if(~label.isin(0, 1)),
        }
        for name, label in labels.items()
    )
    return records.agg(counts)
