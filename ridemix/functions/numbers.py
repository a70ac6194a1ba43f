"""Numeric column expressions that avoid floating-point errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnull,
    log1p,
    signum,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite; null input returns null."""
    return F.abs(value) < math.inf


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and positive; in Spark, ``> 0`` alone is true for NaN."""
    return is_finite(value) & (as_column(value) > 0)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregations ignore them."""
    return when(is_finite(value), as_column(value))


def percentage(part: str, total: str, decimals: int = 2) -> Column:
    """Compute ``100 * part / total``, rounding half away from zero.

    ``part`` and ``total`` are counts, given as column names or SQL expressions. Rounding uses
    integer arithmetic: in floating point, 23 / 160 * 100 is slightly less than 14.375 and would
    round down. Returns null if ``total`` is zero or null. ``part`` must be non-negative.
    """
    scale = 10**decimals
    scaled_pct = f"(({part}) * {200 * scale}L + abs({total})) DIV (({total}) * 2L)"
    return expr(f"CASE WHEN ({total}) != 0 THEN ({scaled_pct}) / {scale} END")


def floor_to_multiple(value: ColumnOrName, step: float) -> Column:
    """Round a value down to a multiple of ``step``, returning a double.

    Unlike ``floor``, this does not convert to a 64-bit integer, so extreme values are not clamped.
    """
    if not 0 < step < math.inf:
        raise ValueError(f"step must be a positive number, got {step}")
    value = as_column(value)
    remainder = value % float(step)
    return value - remainder - when(remainder < 0, float(step)).otherwise(0.0)


def magnitude_bin(value: ColumnOrName) -> Column:
    """Return a monotonically non-decreasing log-scale bin index, with bins about 3% wide."""
    return floor(signum(value) * log1p(F.abs(as_column(value).cast("double"))) * 32)


def fingerprint(*values: ColumnOrName) -> Column:
    """Compute a null-aware 64-bit hash.

    Unlike plain ``xxhash64``, this distinguishes ``(null, 5)`` from ``(5, null)``.
    """
    return xxhash64(*values, *(isnull(value) for value in values))
