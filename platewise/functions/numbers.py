"""Number parsing rules for raw listing text.

Three rules exist because the app parses numbers three ways:

* ``parse_number``: a trimmed, finite decimal with optional sign, fraction and
  exponent; anything else is null.  Used by the dashboard, graph and
  training profiles.
* ``whole``: a parsed number that must also be a whole number.
* ``digits_only_text``: delete every character but digits and '.', then read the
  rest as a decimal (the SQL report's rule: '4.1/5' becomes 4.15).

All are plain Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent; surrounding white space is allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Fraction digits kept when values are summed exactly, and the size up to which they are.
EXACT_SCALE = 10
EXACT_BELOW = 1e15
# Digits-only text may carry more fraction digits.
DIGITS_SCALE = 12

_INF = float("inf")


def finite(value: Column) -> Column:
    """The value when finite; NaN and infinities give null."""
    return F.when(F.abs(value) < F.lit(_INF), value)


def decimal_value(text: Column) -> Column:
    """The decimal text as a double, possibly infinite on overflow; anything else null (one regex)."""
    return F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")


def whole(value: Column) -> Column:
    """A whole double within the range of a long, as a long ('12.0' is 12, '12.5' null)."""
    return F.when(value == F.rint(value), value.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Trimmed finite decimal text to double; commas, units, NaN, inf and empty give null."""
    return finite(decimal_value(text))


def digits_only_text(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9.]", "")


def digits_text_to(kept: Column, type_name: str) -> Column:
    """Digits-only text read as ``type_name``: empty text or more than one '.' gives null."""
    dots = F.length(kept) - F.length(F.replace(kept, F.lit("."), F.lit("")))
    return F.when((kept != "") & (dots <= 1), kept.try_cast(type_name))


def digits_only_value(kept: Column) -> Column:
    """Digits-only text as a finite double."""
    return finite(digits_text_to(kept, "double"))


def exact_mean_expression(column: str, scale: int = EXACT_SCALE) -> str:
    """Spark SQL for the mean of a double column, the same whatever order its rows arrive in.

    Sums of doubles depend on that order, which can reorder groups whose means
    tie, so values are averaged as decimals.  Decimals have a range, so a
    group with values beyond it adds those as doubles.
    """
    small = f"CASE WHEN abs({column}) < {EXACT_BELOW:.0f} THEN try_cast({column} AS decimal({15 + scale}, {scale})) END"
    large = f"CASE WHEN abs({column}) >= {EXACT_BELOW:.0f} THEN {column} END"
    mixed = f"(coalesce(CAST(sum({small}) AS double), 0D) + sum({large})) / count({column})"
    return f"CASE WHEN count({large}) = 0 THEN CAST(avg({small}) AS double) ELSE {mixed} END"


def exact_mean(column: str, scale: int = EXACT_SCALE) -> Column:
    return F.expr(exact_mean_expression(column, scale))
