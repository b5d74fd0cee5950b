"""Numeric coercion and value-quality predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantflux.functions.tagfuncs import trim_tag

# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coerce_numeric(col) -> Column:
    """Text to double; anything that is not a plain number (``NaN``, ``1d``, ``Bad``, '') is NULL.

    A regular expression guards the cast because Spark reads ``'1d'`` as 1.0 and
    keeps ``'NaN'`` and ``'Infinity'``.
    """
    t = trim_tag(col)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def is_finite(col) -> Column:
    """Not NULL, not NaN, not infinite."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(col) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def good_value(is_good, value) -> Column:
    """A usable sample: flagged good and holding a finite number."""
    return F.coalesce(_c(is_good), F.lit(False)) & is_finite(value)
