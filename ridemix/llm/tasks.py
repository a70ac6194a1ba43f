"""Utilities for running Python functions over size-bounded Arrow batches on executors."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ridemix.sources.storage import StoragePath, scratch_path

Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Make a source checkout of this library importable on the session's executors."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = StoragePath(spark, f"{scratch_path(spark, 'library')}.zip").create(
        buffer.getvalue()
    )
    spark.sparkContext.addPyFile(archive_path.uri)


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: Any
) -> DataFrame:
    """Run ``func(batches, **kwargs)`` on each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def rebatch_by_bytes(
    batches: Batches, column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables whose text column exceeds ``target_bytes`` by at most one row."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 64)
        start = 0
        while start < len(batch):
            base_offset = end_offsets[start - 1] if start else 0
            stop = min(
                int(np.searchsorted(end_offsets, base_offset + remaining_bytes)) + 1,
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            start = stop
            remaining_bytes = remaining_bytes - (end_offsets[stop - 1] - base_offset)
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Lazily yield ``(key, batches)`` groups from input sorted by an integer key column."""

    def slice_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch[column].to_numpy(), return_index=True)
            for key, start, stop in zip(
                keys.tolist(), starts, [*starts[1:], len(batch)]
            ):
                yield key, batch.slice(start, stop - start)

    for key, group in groupby(slice_by_key(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(values: np.ndarray, lengths: Iterable[int]) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 hash mixer in which each output bit depends on all input bits."""
    # The shifts and multipliers come from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_numbers(count: int, seed: int) -> np.ndarray:
    """Generate seeded uint64 values that are reproducible across machines and NumPy versions."""
    return mix_hash64(
        mix_hash64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed)
    )
