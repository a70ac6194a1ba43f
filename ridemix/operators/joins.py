"""Null-safe joins, plus broadcast lookups and Bloom filters to avoid shuffling the larger side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, expr, shiftrightunsigned
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from ridemix.functions.numbers import ColumnOrName, as_column, fingerprint
from ridemix.sources.storage import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.ridemix.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# The Bloom filter has at most 2^21 64-bit words; each key sets four bits in a single word.
_FILTER_WORD_BITS = 21
_BITS_PER_KEY = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


class LookupTable:
    """A lookup table with one row per key, for joining to a large fact table.

    The table is materialized once and its size is estimated in the same pass. If it fits within
    the session's broadcast limit, it is broadcast and the fact table is not shuffled. Otherwise a
    sort-merge join shuffles both sides, and adaptive query execution splits skewed partitions.

    Attributes:
        rows: The materialized DataFrame.
        figures: The value of each aggregate passed as a keyword argument, by name.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> None:
        limit = rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        size_bytes = expr(f"sum({_row_bytes(rows.schema)})")
        self.rows, self.figures = materialize_with_metrics(
            rows, bytes=size_bytes, **aggregates
        )
        self._keys = keys
        self._strategy = (
            "broadcast" if (self.figures["bytes"] or 0) <= int(limit) else "merge"
        )

    def join(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``fact_df`` on the left: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be a {how} join")
        return null_safe_join(fact_df, self.rows.hint(self._strategy), self._keys, how)


def mark_possible_matches(
    fact_df: DataFrame,
    join_cols: Sequence[ColumnOrName],
    keys_df: DataFrame,
    flag_col: str,
) -> DataFrame:
    """Flag rows whose ``join_cols`` may match a row of ``keys_df``, using a null-safe Bloom filter.

    The filter is stored as a table of its non-zero words. Its size is bounded regardless of the
    number of keys, so it is broadcast. There are no false negatives. The false positive rate is
    below 1% for up to ten million keys and rises beyond that.
    """
    cast_cols = (
        as_column(col).try_cast(field.dataType)
        for col, field in zip(join_cols, keys_df.schema)
    )
    word_index = shiftrightunsigned("_hash", 64 - _FILTER_WORD_BITS).alias("_word")
    bits = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bits))
    bloom_filter_df = (
        keys_df.select(fingerprint(*keys_df.columns).alias("_hash"))
        .groupBy(word_index)
        .agg(bit_or(mask).alias("_bits"))
    )
    return (
        fact_df.withColumn("_hash", fingerprint(*cast_cols))
        .select("*", word_index)
        .join(broadcast(bloom_filter_df), "_word", "left")
        .withColumn(flag_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_hash", "_word", "_bits")
    )


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates the in-memory size of a row or struct in bytes."""
    field_sizes = (
        _value_bytes(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join(["8L", *field_sizes])


def _value_bytes(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, StructType):
        return f"8 + {_row_bytes(data_type, f'{value_sql}.')}"
    if isinstance(data_type, ArrayType):
        item_size = _value_bytes("item", data_type.elementType)
        return f"16 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size}), 0)"
    raise TypeError(
        f"cannot measure {value_sql}, which is a {data_type.simpleString()}"
    )
