"""Bucket aggregates: the row count and max and min amount of each bucket, per group.

Every share report with a fixed set of buckets is derived from these aggregates. They are computed
in one conditional aggregation, which needs a single shuffle of one row per group and task,
regardless of bucket skew. The aggregates are mergeable, so rollups, rolling windows and streams
can reuse them instead of rescanning the source rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from ridemix.functions.buckets import Bucket
from ridemix.functions.numbers import ColumnOrName, finite_or_null, percentage


@dataclass(frozen=True)
class BucketAggregator:
    """Computes, merges and formats the aggregates for a set of buckets.

    Example::

        aggregator = BucketAggregator(PASSENGER_BUCKETS, amount="total_amount")
        aggregator.by(trips, "date").select("date", *aggregator.wide())

    The aggregated DataFrame has the columns ``trips`` (the group's row count) and, per bucket,
    ``p<tag>``. If ``amount`` is set, it also has ``maxP<tag>`` and ``minP<tag>``, computed over
    the finite amounts.
    """

    buckets: Sequence[Bucket]
    amount: str | None = None

    @property
    def count_columns(self) -> list[str]:
        """The count column names, in bucket order."""
        return [bucket.count_column for bucket in self.buckets]

    def by(
        self, df: DataFrame, *keys: ColumnOrName, also: Sequence[Column] = ()
    ) -> DataFrame:
        """Compute the bucket aggregates per group, followed by any extra aggregates in ``also``."""
        if self.amount:
            df = df.withColumn("_amount", finite_or_null(self.amount))
        agg_exprs = []
        for bucket in self.buckets:
            agg_exprs.append(f"count_if({bucket.condition}) AS {bucket.count_column}")
            agg_exprs += [
                f"{agg_func}(if({bucket.condition}, _amount, NULL)) AS {name}"
                for agg_func, name in self._extremes(bucket).items()
            ]
        return df.groupBy(*keys).agg(
            *map(expr, [*agg_exprs, "count(*) AS trips"]), *also
        )

    def of_totals(self, totals_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        """Like :meth:`by`, for pre-aggregated rows with a ``trips`` count and max/min amounts."""
        agg_exprs = []
        for bucket in self.buckets:
            agg_exprs.append(
                f"sum(if({bucket.condition}, trips, 0)) AS {bucket.count_column}"
            )
            agg_exprs += [
                f"{agg_func}(if({bucket.condition}, {agg_func}_amount, NULL)) AS {name}"
                for agg_func, name in self._extremes(bucket).items()
            ]
        return totals_df.groupBy(*keys).agg(
            *map(expr, [*agg_exprs, "sum(trips) AS trips"])
        )

    def merge(self) -> list[Column]:
        """Return expressions that merge several rows of bucket aggregates into one."""
        agg_exprs = []
        for bucket in self.buckets:
            bucket_cols = {"sum": bucket.count_column, **self._extremes(bucket)}
            agg_exprs += [
                f"{agg_func}({name}) AS {name}"
                for agg_func, name in bucket_cols.items()
            ]
        return [expr(agg_expr) for agg_expr in [*agg_exprs, "sum(trips) AS trips"]]

    def wide(self, fill_empty: float | None = None) -> list[Column]:
        """Return each bucket's percentage column and, if ``amount`` is set, its max and min.

        A bucket with no amounts gets ``fill_empty`` as its max and min. The default, null,
        distinguishes an empty bucket from a zero-amount trip.
        """
        fill_sql = "NULL" if fill_empty is None else f"double('{float(fill_empty)}')"
        columns = []
        for bucket in self.buckets:
            columns.append(
                percentage(bucket.count_column, "trips").alias(bucket.percentage_column)
            )
            columns += [
                expr(f"coalesce({name}, {fill_sql}) AS {name}")
                for name in self._extremes(bucket).values()
            ]
        return columns

    def long(self, keep_empty: bool = False) -> Column:
        """Explode to one row per bucket: ``bucket``, ``trips``, ``percentage`` and max/min."""
        bucket_structs = (
            struct(
                lit(bucket.label).alias("bucket"),
                expr(f"{bucket.count_column} AS trips"),
                percentage(bucket.count_column, "trips").alias("percentage"),
                *(
                    expr(f"{name} AS {agg_func}_amount")
                    for agg_func, name in self._extremes(bucket).items()
                ),
            )
            for bucket in self.buckets
        )
        bucket_array = array(*bucket_structs)
        return inline(
            bucket_array
            if keep_empty
            else F.filter(bucket_array, lambda row: row["trips"] > 0)
        )

    def _extremes(self, bucket: Bucket) -> dict[str, str]:
        """Return a bucket's max and min column names, keyed by aggregate function."""
        return (
            {agg_func: f"{agg_func}P{bucket.tag}" for agg_func in ("max", "min")}
            if self.amount
            else {}
        )


def amount_extremes(amount: ColumnOrName = "total_amount") -> list[Column]:
    """Return the ``max_amount`` and ``min_amount`` aggregates over a group's finite amounts."""
    amount = finite_or_null(amount)
    return [F.max(amount).alias("max_amount"), F.min(amount).alias("min_amount")]


def merged_extremes() -> list[Column]:
    """Return aggregates that merge ``max_amount`` and ``min_amount`` across groups."""
    return [
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]
