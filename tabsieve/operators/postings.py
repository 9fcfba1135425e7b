"""Parse the two required fields from the wide job postings export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tabsieve.functions.fields import field_at, field_count
from tabsieve.sources.lines import origin

# Zero-based positions of the fields to extract.
POSTING_FIELDS = {"JobId": 0, "regionId": 2}

# Lines with fewer fields are partial records caused by a line break inside a description.
MIN_POSTING_FIELDS = 51


def _has_required_fields() -> Column:
    return field_count(col("line")) >= MIN_POSTING_FIELDS


def get_valid_postings(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and the raw ``JobId`` and ``regionId`` of each complete line."""
    fields = [
        field_at(col("line"), position).alias(name)
        for name, position in POSTING_FIELDS.items()
    ]
    return lines.filter(_has_required_fields()).select("line_id", *fields)


def get_rejected_postings(lines: DataFrame) -> DataFrame:
    """Return lines with too few fields unchanged, with their reject reason."""
    return lines.filter(~_has_required_fields()).select(
        "line_id", lit("too_few_fields").alias("reason"), "line", *origin(lines)
    )
