"""Number parsing and guarded arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from siting.functions.text import _col, strip_space

# A decimal number with optional sign, at most one point and an optional
# exponent, once surrounding white space is trimmed. ``NaN``, ``1d``,
# ``1,000`` and hexadecimal do not match, unlike a bare cast.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(c: Column | str) -> Column:
    """Parse text as a double; anything that is not a finite decimal number is null."""
    text = strip_space(c)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def to_count(c: Column | str) -> Column:
    """Parse a count: null becomes 0, fractions truncate toward zero, negatives stay."""
    return F.coalesce(to_number(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def rounded_share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` to four places, ties to even on the double quotient; 0 for a zero whole."""
    part, whole = _col(part), _col(whole)
    quotient = part.cast("double") / whole.cast("double")
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.rint(quotient * 10000.0) / 10000.0)


def share_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Unrounded ``part / whole``; 0 when the whole is 0."""
    part, whole = _col(part), _col(whole)
    return F.when(whole == 0, F.lit(0.0)).otherwise(part.cast("double") / whole.cast("double"))


def positive_ratio(part: Column | str, whole: Column | str, scale: float = 1.0) -> Column:
    """``part / whole * scale``, dividing first; 0 unless the whole is positive."""
    part, whole = _col(part), _col(whole)
    ratio = part.cast("double") / whole.cast("double")
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return F.when(whole > 0, ratio).otherwise(F.lit(0.0))


def weighted_score(terms: Iterable[tuple[float, Column | str]]) -> Column:
    """Sum of ``weight * column`` in the order given, in double precision."""
    total = None
    for weight, c in terms:
        term = F.lit(float(weight)) * _col(c).cast("double")
        total = term if total is None else total + term
    if total is None:
        raise ValueError("weighted_score needs at least one term")
    return total
