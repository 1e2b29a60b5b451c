"""Strict conversion of raw text fields to typed values.

Spark's own casts are lenient in places (they accept ``NaN``, ``Infinity`` or
surrounding tabs) and strict in others (ANSI mode raises on bad input).  Export
files need one clear rule instead: a field either is a well-formed number,
ignoring surrounding spaces, or it becomes NULL.  Each function checks the shape
with a regular expression and then uses ``try_cast`` so out-of-range values
become NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal (with optional fraction) or exponent notation.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: str | Column) -> Column:
    return F.trim(_col(c))


def strict_int(c: str | Column) -> Column:
    """Text to INT: sign and digits within 32 bits, surrounding spaces ignored, else NULL."""
    t = _trim_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double(c: str | Column) -> Column:
    """Text to DOUBLE: plain decimal or exponent notation, surrounding spaces ignored, else NULL.

    Numbers too large for a double are NULL as well.
    """
    t = _trim_spaces(c)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def empty_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL, as a CSV reader treats an empty field."""
    return F.nullif(_col(c), F.lit(""))
