"""Pivot and unpivot wide tables with a dynamic schema: one set of columns per category value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

MEASURES = ("percentage", "max_amount", "min_amount")

# A higher passenger count is a data entry error and would add three columns per count below it.
MAX_WIDE_COUNT = 1000

# Maps each category value to its three column names, in output order.
Layout = Mapping[int | None, tuple[str, str, str]]


class TooManyColumnsError(ValueError):
    """Raised when the data would produce more columns than a wide table allows."""


def build_count_layout(max_count: int | None, measure: str = "percentage") -> Layout:
    """Build the layout for a null passenger count and every count from 0 to ``max_count``."""
    if max_count is not None and max_count > MAX_WIDE_COUNT:
        raise TooManyColumnsError(
            f"the greatest passenger count is {max_count}, above the limit of {MAX_WIDE_COUNT} "
            "for a table with columns per count; correct the data or use daily_share_long"
        )
    counts = () if max_count is None else range(max_count + 1)
    return {
        None: (f"{measure}_null", "maxPnull", "minPnull"),
        **{
            count: (f"{measure}_{count}p", f"maxP{count}", f"minP{count}")
            for count in counts
        },
    }


def build_value_layout(values: Iterable[int], prefix: str) -> Layout:
    """Build a layout with ``other`` for unlisted values, then ``values`` in ascending order."""
    tags = {None: "other", **{value: f"{prefix}{value}" for value in sorted(values)}}
    return {
        value: (f"percentage_{tag}", f"max_{tag}", f"min_{tag}")
        for value, tag in tags.items()
    }


def layout_columns(layout: Layout) -> list[str]:
    """Return all column names of a layout, in order."""
    return [name for names in layout.values() for name in names]


def pivot_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    layout: Layout,
    defaults: Sequence[str],
) -> DataFrame:
    """Pivot one row per group and category into one row per group with the layout's columns.

    ``defaults`` are three SQL expressions that fill missing or null measures. A group's rows, at
    most one per layout value, are collected into a map and expanded in the final projection. With
    hundreds of values this plans and runs faster than ``pivot``, which uses one aggregate per
    column. A group whose values are all outside the layout still produces a row.
    """
    # Map keys cannot be null, so cast the category to a string and use "None" for null.
    map_key = coalesce(col(category_col).cast("string"), lit(str(None)))
    values_sql = ", ".join(f"'{value}'" for value in layout)
    measures_sql = ", ".join(
        f"coalesce(_by_key[key].{measure}, {default})"
        for measure, default in zip(MEASURES, defaults, strict=True)
    )
    indexed_cols = enumerate(layout_columns(layout))
    map_entry = when(expr(f"_key IN ({values_sql})"), struct("_key", "_cell"))
    return (
        long_df.select(*keys, map_key.alias("_key"), struct(*MEASURES).alias("_cell"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("_by_key"))
        .selectExpr(
            *keys,
            f"flatten(transform(array({values_sql}), key -> array({measures_sql}))) AS _row",
        )
        .selectExpr(
            *keys, *(f"get(_row, {index}) AS `{name}`" for index, name in indexed_cols)
        )
    )


def unpivot_long(
    wide_df: DataFrame, keys: Sequence[str], category_col: str, layout: Layout
) -> DataFrame:
    """Unpivot to one row per group and layout value; the inverse of :func:`pivot_wide`."""
    stack_args = ", ".join(
        f"bigint({'NULL' if value is None else value}), `{share_col}`, `{max_col}`, `{min_col}`"
        for value, (share_col, max_col, min_col) in layout.items()
    )
    aliases = ", ".join([category_col, *MEASURES])
    return wide_df.selectExpr(
        *keys, f"stack({len(layout)}, {stack_args}) AS ({aliases})"
    )


def unpivot_counts(wide_df: DataFrame, measure: str = "percentage") -> DataFrame:
    """Unpivot passenger counts to one row per ``date`` and ``bucket`` ('null', '0', '1', ...)."""
    num_buckets = sum(name.startswith("maxP") for name in wide_df.columns)
    long_df = unpivot_long(
        wide_df, ["date"], "bucket", build_count_layout(num_buckets - 2, measure)
    )
    return long_df.select(
        "date",
        coalesce(col("bucket").cast("string"), lit("null")).alias("bucket"),
        col("percentage").alias(measure),
        "max_amount",
        "min_amount",
    )
