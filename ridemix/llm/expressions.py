"""Column expression helpers for text and array columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    from_json,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK = 256


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def row_struct(columns: Sequence[str]) -> Column:
    """Pack arbitrarily named columns into a struct to avoid collisions with temporary columns."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in columns))


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def part(values: Column, start: Column, stop: Column) -> Column:
    """Return ``values[start:stop]``. Avoids ``slice``, which copies the whole array in a lambda."""
    sliced = transform(sequence(start, stop - 1), lambda i: values[i])
    return when(start < stop, sliced).otherwise(array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine`` (sum or maximum) and initial value 0.

    Appending to an array copies it, so the result is built in chunks.
    """
    zero = lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(values, array(initial), append_next)

    def split_into_chunks(values: Column) -> Column:
        size = F.size(values)
        starts = sequence(lit(0), size, lit(_SCAN_CHUNK))
        return transform(
            starts, lambda i: part(values, i, least(i + _SCAN_CHUNK, size))
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda xs: aggregate(xs, zero, lambda a, b: combine(a, b))
        )
        bases = F.slice(scan(totals, zero), 1, F.size(chunks))
        return zip_with(
            chunks, bases, lambda xs, base: F.slice(scan(xs, base), 2, _SCAN_CHUNK)
        )

    return flatten(let(let(numbers, split_into_chunks), scan_chunks))


def range_index(key: Column, bounds: Sequence[int | str], data_type: str) -> Column:
    """Count the bounds that are <= ``key`` by binary search. ``bounds`` must be ascending."""
    if not bounds:
        return lit(0)
    # Encode the bounds as JSON so the query plan holds one literal regardless of their number.
    bounds_array = from_json(lit(json.dumps(bounds)), f"array<{data_type}>")
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda i, step: when(
            get(bounds_array, i + step - 1) <= key, i + step
        ).otherwise(i),
    )
