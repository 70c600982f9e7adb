"""Expressions that read whitespace-separated numeric fields from text lines.

All of them are built-in Spark expressions, so parsing runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: in Java, $ also matches before a final line break.
# Characters trimmed at both ends of a line: ASCII space, tab and carriage return.
EDGE_TRIM = " \t\r"
# Fields are separated by runs of spaces and tabs.
FIELD_SEPARATOR = r"[ \t]+"
# A signed integer in ASCII digits; leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

POSITIVE_INFINITY = float("inf")


def once(value: Column) -> Column:
    """``value``, worked out once for each row, however many later columns and filters use it.

    Spark copies the expression of a selected column into every filter on it; it can't do so with exploded rows.
    """
    return F.explode(F.array(value))


def trimmed(line: Column) -> Column:
    """The line without leading and trailing spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(EDGE_TRIM))


def fields(line: Column) -> Column:
    """Array of the line's fields; empty for a blank line."""
    t = trimmed(line)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, FIELD_SEPARATOR))


def field(parts: Column, index: int) -> Column:
    """The field at 0-based ``index``, or null when the line is shorter."""
    return F.get(parts, index)


def as_int64(text: Column) -> Column:
    """Parse an ASCII integer that fits in a signed 64-bit long, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_decimal(text: Column) -> Column:
    """Parse a plain decimal number (no 'nan', 'inf' or type suffixes), else null.

    Values too large for a double parse to infinity and are left to the caller's
    finiteness check.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_positive_finite(x: Column) -> Column:
    """True for a finite value above zero; false for null, NaN, infinities and x <= 0.

    Spark orders NaN above every number, so ``x < inf`` excludes it.
    """
    return F.coalesce((x > 0) & (x < F.lit(POSITIVE_INFINITY)), F.lit(False))
