"""Buckets: named, mutually exclusive row categories used in share reports."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when


@dataclass(frozen=True)
class Bucket:
    """A category of rows defined by a predicate.

    Attributes:
        label: Name used in long-format tables and in the ``percentage_<label>`` column.
        tag: Alphanumeric suffix of the ``maxP<tag>`` and ``minP<tag>`` columns.
        condition: Spark SQL predicate that selects the bucket's rows.
    """

    label: str
    tag: str
    condition: str

    @property
    def count_column(self) -> str:
        """Name of the bucket's count column in an aggregated table."""
        return f"p{self.tag.lower()}"

    @property
    def percentage_column(self) -> str:
        """Name of the bucket's percentage column in a wide-format table."""
        return f"percentage_{self.label}"


# Published passenger buckets. A null count is distinct from zero passengers.
UNKNOWN_COUNT_BUCKET = Bucket("null", "null", "passenger_count IS NULL")
KNOWN_COUNT_BUCKETS = (
    Bucket("zero", "0", "passenger_count = 0"),
    Bucket("1p", "1", "passenger_count = 1"),
    Bucket("2p", "2", "passenger_count = 2"),
    Bucket("3p", "3", "passenger_count = 3"),
    Bucket("4p_plus", "G3", "passenger_count > 3"),
)
PASSENGER_BUCKETS = (UNKNOWN_COUNT_BUCKET, *KNOWN_COUNT_BUCKETS)


def bucket_label(buckets: Sequence[Bucket] = PASSENGER_BUCKETS) -> Column:
    """Return a ``bucket`` column with each row's bucket label, or null if no bucket matches."""
    labels = (when(expr(bucket.condition), bucket.label) for bucket in buckets)
    return coalesce(*labels).alias("bucket")


def bands(column: str, edges: Sequence[float]) -> tuple[Bucket, ...]:
    """Bin a numeric column into half-open ``[low, high)`` bands.

    Edges 0, 1 and 3 produce ``under_1``, ``1_to_3`` and ``3_plus``. Values that are null,
    non-finite or below the first edge go to ``unknown``, so every row is in exactly one band.
    """
    bounds = [float(edge) for edge in edges]
    if not bounds or not all(
        low < high for low, high in pairwise([-math.inf, *bounds, math.inf])
    ):
        raise ValueError(
            f"band edges must be finite and strictly increasing, got {list(edges)}"
        )
    quoted_column = "`{}`".format(column.replace("`", "``"))

    def in_range(low: float, high: float) -> str:
        return (
            f"{quoted_column} >= double('{low}') AND {quoted_column} < double('{high}')"
        )

    bins = (
        Bucket(_band_label(low, high), str(index), in_range(low, high))
        for index, (low, high) in enumerate(pairwise([*bounds, math.inf]))
    )
    return (
        *bins,
        Bucket("unknown", "unknown", f"({in_range(bounds[0], math.inf)}) IS NOT TRUE"),
    )


def _band_label(low: float, high: float) -> str:
    low_text, high_text = (repr(edge).removesuffix(".0") for edge in (low, high))
    if high == math.inf:
        return f"{low_text}_plus"
    return f"under_{high_text}" if low == 0 else f"{low_text}_to_{high_text}"
