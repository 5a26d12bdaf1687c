"""Strict number parsing for measures that land as text.

Landed figures arrive as text with junk such as '', 'NA', '--', '(s)', 'W',
'NaN' or '1,234.5'.  A number is an optional sign, digits, an optional
fraction and an optional exponent; nothing else is.  Spark's own cast would
also accept 'NaN', 'Infinity', '1d' or surrounding blanks, so the text is
checked against the pattern first and only then cast, which keeps the whole
expression inside whole-stage codegen and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent; anchored at both ends.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the text is a plain decimal or exponent number; null for null."""
    return _col(text).rlike(NUMBER_PATTERN)


def to_number(text: Column | str, default: float | None = None) -> Column:
    """Text to double: the number if the text is one, else ``default`` (null by default)."""
    c = _col(text)
    parsed = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(float(default)))


def accounting_number(text: Column | str, default: float = 0.0) -> Column:
    """Cells such as '"1,234"', '-' or blank: commas removed, then a number, else ``default``."""
    c = F.replace(_col(text), F.lit(","), F.lit(""))
    return to_number(c, default)


def convert_unit(value: Column | str, divide_by: float | None = None,
                 multiply_by: float | None = None) -> Column:
    """Scale a measure; dividing by the factor (not multiplying by its inverse) keeps the last bit."""
    c = _col(value)
    if divide_by is not None:
        c = c / F.lit(float(divide_by))
    if multiply_by is not None:
        c = c * F.lit(float(multiply_by))
    return c
