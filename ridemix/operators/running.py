"""Running totals and exact quantiles that avoid sorting a whole group in a single task.

Each group is partitioned by value range into slices, which are summed in parallel. Only the slice
totals, a few hundred per group, are shuffled to a single task to compute each slice's offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ridemix.functions.numbers import magnitude_bin
from ridemix.operators.joins import null_safe_join
from ridemix.operators.tally import sum_columns


def running_total(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<weight>`` (inclusive cumulative sum) and ``total_<weight>`` (group total).

    ``counts_df`` must have one row per group and numeric value. Null values sort first.
    """
    sliced_df = counts_df.withColumn("_slice", magnitude_bin(value_col))
    return _accumulate_within_slices(
        sliced_df,
        _compute_slice_totals(sliced_df, keys, weight_cols),
        keys,
        value_col,
        weight_cols,
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``size`` and one nearest-rank quantile column per entry in ``percents``.

    The quantile for ``p`` is the value at rank ``ceil(p * size / 100)`` in ascending order. Values
    must not be null. Equal values are counted before the shuffle, and only slices that contain a
    target rank are sorted. Unlike Spark's ``percentile``, this never holds a group in memory.
    """
    if not all(0 < percent <= 100 for percent in percents.values()):
        raise ValueError(f"percents must lie in 1..100, got {list(percents.values())}")
    ranks = {
        name: f"((total_copies * {percent:d} + 99) DIV 100)"
        for name, percent in percents.items()
    }
    sliced_df = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("_slice", magnitude_bin(value_col))
    )
    target_slices_df = _compute_slice_totals(sliced_df, keys, ["copies"]).filter(
        " OR ".join(
            f"{rank} - before_copies BETWEEN 1 AND copies" for rank in ranks.values()
        )
    )
    quantile_exprs = (
        F.min(when(expr(f"running_copies >= {rank}"), col(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return (
        _accumulate_within_slices(
            sliced_df, target_slices_df, keys, value_col, ["copies"]
        )
        .groupBy(*keys)
        .agg(F.max("total_copies").alias("size"), *quantile_exprs)
    )


def _compute_slice_totals(
    sliced_df: DataFrame, keys: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Compute each weight's sum, offset (``before_``) and group total (``total_``) per slice."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("_slice")
    totals = {f"total_{name}": F.sum(name).over(group_window) for name in weight_cols}
    offsets = {
        f"before_{name}": F.sum(name).over(running_window) - col(name)
        for name in weight_cols
    }
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*sum_columns(*weight_cols))
        .withColumns(totals | offsets)
    )


def _accumulate_within_slices(
    sliced_df: DataFrame,
    slice_totals_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    window = Window.partitionBy(*slice_keys).orderBy(value_col)
    running_totals = {
        f"running_{name}": col(f"before_{name}") + F.sum(name).over(window)
        for name in weight_cols
    }
    return (
        null_safe_join(sliced_df, slice_totals_df.drop(*weight_cols), slice_keys)
        .withColumns(running_totals)
        .drop("_slice", *(f"before_{name}" for name in weight_cols))
    )
