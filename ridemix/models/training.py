"""Helpers for preparing training data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from ridemix.functions.periods import JANUARY_2021, date_literal
from ridemix.sources.tables import PICKUP_COLUMN

_EXAMPLES_PER_TASK = 100_000


def split_by_date(
    trips: DataFrame, cutoff: date = JANUARY_2021.first
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before ``cutoff`` and those picked up on or after it."""
    is_before_cutoff = to_date(PICKUP_COLUMN) < date_literal(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def order_deterministically(
    examples: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition and sort examples so that their order depends only on ``keys`` and ``num_rows``.

    MLlib's sampling and summation depend on row order. Without this, the same trips would produce
    slightly different models on clusters of different sizes.
    """
    num_partitions = num_rows // _EXAMPLES_PER_TASK + 1
    return examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
