"""Deterministic sampling that depends on the data and the seed, but not on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ridemix.functions.numbers import fingerprint

# Beyond this many standard deviations, the binomial tail mass is negligible at double precision.
_SEARCH_RADIUS = 12


def sampled_counts(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Return each group's ``size`` and its row count (``drawn``) in a Bernoulli sample.

    Each row is sampled with probability ``fraction``. ``rand(seed)`` depends on the input
    partitioning, and hashing a row's content would select either all of its duplicates or none.
    Rows within a group are interchangeable, so they are counted and each group gets a single
    binomial draw.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    sample_size = (
        col("size")
        if fraction == 1
        else _sample_binomial(col("size"), fraction, col("_key"))
    )
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("size"))
        .withColumn("_key", fingerprint(lit(seed), *keys))
        .select(*keys, "size", sample_size.alias("drawn"))
    )


def _sample_binomial(n: Column, p: float, seed: Column) -> Column:
    """Draw from Binomial(n, p) by weighted reservoir sampling of the outcomes near the mean."""
    radius = _SEARCH_RADIUS * (sqrt(n * p * (1 - p)) + 1)
    lower_bound = greatest(floor(n * p - radius), lit(0))
    upper_bound = least(ceil(n * p + radius), n)

    def build_state(selected: Column, mass: Column, cumulative_mass: Column) -> Column:
        return struct(
            selected.alias("taken"), mass.alias("mass"), cumulative_mass.alias("so_far")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        cumulative_mass = acc["so_far"] + acc["mass"]
        uniform = shiftrightunsigned(xxhash64(seed, outcome), 11) / float(1 << 53)
        selected = when(uniform * cumulative_mass < acc["mass"], outcome).otherwise(
            acc["taken"]
        )
        pmf_ratio = (n - outcome) / (outcome + 1) * (p / (1 - p))
        return build_state(selected, acc["mass"] * pmf_ratio, cumulative_mass)

    initial_state = build_state(lower_bound, lit(1.0), lit(0.0))
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "taken"
    ]
