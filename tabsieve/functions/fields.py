"""Column expressions for splitting tab-separated lines and parsing numeric fields.

The format has no quoting or escaping. Empty fields are preserved, including trailing ones.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    concat_ws,
    explode,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

TAB = "\t"

# Valid numeric formats. Spark's casts alone are too lenient: they accept '1.0d', 'NaN' and hex floats.
# The patterns are unambiguous, so a long run of digits followed by invalid characters fails in linear time.
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *"
ZERO_PATTERN = r"\A *[+-]?0+ *\z"

_NON_NUMERIC_FIELD_PATTERN = rf"\t(?!{_DECIMAL_PATTERN}(?:\t|\z))[^\t]*"
_PLAIN_NUMERIC_LINE_PATTERN = r"\A[^\t]*+(?:\t-?+\d++\.?+\d*+)*+\z"

# Without an exponent, it takes more digits than this to overflow a double.
_SAFE_DIGITS = sys.float_info.max_10_exp


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, regardless of how many downstream filters use it.

    Catalyst's predicate pushdown inlines a projected expression into every predicate, which would
    re-split a line for each field checked. Wrapping the expression in a generator blocks the pushdown.
    """
    return explode(array(expr))


def split_fields(line: Column) -> Column:
    """Split a tab-separated line into an array of fields."""
    return split(line, TAB)


def split_numeric_fields(line: Column, unreadable: str = "0") -> Column:
    """Split a line, replacing non-numeric fields with ``unreadable``. The first field is left unchanged.

    A numeric field is an ASCII number with an optional sign, decimal point, exponent and surrounding spaces.
    Most lines contain only plain numbers, so a single whole-line match serves as a fast path.
    """
    cleaned_line = regexp_replace(line, _NON_NUMERIC_FIELD_PATTERN, TAB + unreadable)
    return split_fields(
        when(line.rlike(_PLAIN_NUMERIC_LINE_PATTERN), line).otherwise(cleaned_line)
    )


def parse_doubles(fields: Column, count: Column | int) -> Column:
    """Cast up to ``count`` fields from ``split_numeric_fields`` to doubles, skipping the first field.

    Values that overflow become infinite.
    """
    return F.slice(fields, 2, count).cast("array<double>")


def has_overflow(values: Column) -> Column:
    """Check whether any parsed value overflowed a double."""
    return array_contains(values, math.inf) | array_contains(values, -math.inf)


def may_overflow(line: Column) -> Column:
    """Check for possible double overflow without parsing. False guarantees that no value in the line overflows."""
    return line.contains("e") | line.contains("E") | (octet_length(line) > _SAFE_DIGITS)


def field_at(line: Column, index: int) -> Column:
    """Return the field at zero-based ``index``, which must exist. Cheaper than splitting a wide line."""
    return substring_index(substring_index(line, TAB, index + 1), TAB, -1)


def field_count(line: Column) -> Column:
    """Count the fields in a line as the number of tabs plus one."""
    return octet_length(line) - octet_length(replace(line, lit(TAB))) + 1


def is_integer_text(*texts: Column) -> Column:
    """Check that all fields are non-null ASCII integers of any length, allowing a sign and surrounding spaces."""
    return concat_ws(TAB, *texts).rlike(
        r"\A" + r"\t".join([_INTEGER_PATTERN] * len(texts)) + r"\z"
    )


def is_zero_text(text: Column) -> Column:
    """Check for an integer string equal to zero, such as '0', '00', ' 0 ' or '-0'. Plain '0' skips the regex."""
    return (text == "0") | text.rlike(ZERO_PATTERN)


def integer_value(text: Column) -> Column:
    """Parse an integer string, returning null if it is invalid or outside the signed 64-bit range."""
    return when(is_integer_text(text), text.try_cast("bigint"))
