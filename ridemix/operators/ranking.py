"""Per-group ranking: the top k rows, and rows that set a new running maximum.

Both operators prune most rows in parallel before comparing the remaining candidates, so a skewed
group is never processed in full by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ridemix.functions.numbers import ColumnOrName
from ridemix.operators.joins import LookupTable

_NUM_SHARDS = 4096


def top_k_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_breakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the ``k`` distinct rows with the highest values per group, ranked in ``place``.

    Values must not be null. Ties are ordered by ``tie_breakers`` ascending, nulls last.

    A first scan hashes each group's rows into shards and takes the maximum of each. These maxima
    come from distinct rows, so the k-th largest is a lower bound for the top k.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    df = df.select(*keys, value_col, *tie_breakers)
    window = Window.partitionBy(*keys)
    lower_bounds_df = (
        df.groupBy(*keys, pmod(xxhash64(value_col, *tie_breakers), lit(2 * k)))
        .agg(F.max(value_col).alias("_floor"))
        .withColumn("_rank", row_number().over(window.orderBy(desc("_floor"))))
        .filter(col("_rank") == k)
        .select(*keys, "_floor")
    )
    rank = row_number().over(
        window.orderBy(desc(value_col), *map(asc_nulls_last, tie_breakers))
    )
    return (
        LookupTable(lower_bounds_df, keys)
        .join(df, "left")
        .filter(isnull("_floor") | (col(value_col) >= col("_floor")))
        .drop("_floor")
        .distinct()
        .select(*keys, rank.alias("place"), value_col, *tie_breakers)
        .filter(col("place") <= k)
    )


def find_new_maxima(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows whose value is strictly greater than all earlier values in their group.

    The result has the key, order and value columns plus ``previous_max``, which is null for the
    first row of a group.

    Only the first occurrence of a value can be a new maximum, so values are deduplicated before
    the shuffle. A new maximum of a group is also one in any subset that contains it, so the
    remaining candidates are pruned per shard first.
    """

    def filter_new_maxima(
        candidates_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        previous_max = F.max(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return candidates_df.withColumn("previous_max", previous_max).filter(
            isnull("previous_max") | (col(value_col) > col("previous_max"))
        )

    deduped_df = (
        df.groupBy(*keys, value_col)
        .agg(F.min(struct(*order_cols)).alias("_first"))
        .select(*keys, "_first.*", value_col)
    )
    return filter_new_maxima(
        filter_new_maxima(
            deduped_df, *keys, pmod(xxhash64(value_col), lit(_NUM_SHARDS))
        ),
        *keys,
    )
