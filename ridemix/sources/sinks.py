"""Writers for plain Parquet output directories."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ridemix.sources.storage import StoragePath, OwnedStoragePath, scratch_path

# Spark pads part file numbers to five digits, so any more files would not sort correctly by name.
MAX_ORDERED_FILES = 100_000

# Approximate maximum number of rows sorted per task (roughly 200 MB of trip data).
ROWS_PER_SORT = 1_000_000


@contextmanager
def output_folder(
    spark: SparkSession, path: str, replace: bool = False, all_at_once: bool = False
) -> Iterator[str]:
    """Yield the directory a job should write to so that its output ends up at ``path``.

    Fails fast if the output already exists, unless ``replace`` is set. In that case the job writes
    to a sibling staging directory, which is moved into place on success. The previous output is
    kept as the hidden sibling ``.<name>.replaced-<token>``. Set ``all_at_once`` to stage new
    outputs too, which is useful when an output takes multiple writes.
    """
    target = StoragePath(spark, path)
    target_exists = target.exists()
    if target_exists and not replace:
        raise FileExistsError(
            f"{path} already exists; choose another path or ask to replace it"
        )
    if not (target_exists or all_at_once):
        yield path
        return
    staging_dir = target.hidden_sibling("draft")
    yield staging_dir.uri
    if target_exists:
        target.move_to(target.hidden_sibling("replaced"))
    staging_dir.move_to(target)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write evenly sized Parquet files by coalescing small partitions and splitting skewed ones."""
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)


def write_ordered(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str],
    files: int,
    leave_out: Sequence[str] = (),
    row_count: int = 0,
) -> None:
    """Write ``files`` Parquet files that are globally sorted when read in file name order.

    A single range shuffle handles both the global sort and the repartition. Rows with equal
    ``order_by`` values go to the same file, so fewer files are written only if there are too few
    distinct sort keys. Use ``leave_out`` to drop columns that are needed only for sorting.

    Pass ``row_count`` for potentially large tables; an estimate is enough. Files exceeding
    :data:`ROWS_PER_SORT` rows are then sorted in chunks staged in the scratch directory.
    """
    if not 1 <= files <= MAX_ORDERED_FILES:
        raise ValueError(f"files must lie in 1..{MAX_ORDERED_FILES}, got {files}")
    num_partitions = files * max(1, -(-row_count // (files * ROWS_PER_SORT)))
    sorted_df = rows.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    if num_partitions == files:
        sorted_df.drop(*leave_out).write.parquet(path)
    else:
        _write_merged_partitions(sorted_df.drop(*leave_out), path, files)


def _write_merged_partitions(sorted_df: DataFrame, path: str, files: int) -> None:
    """Stage each partition as a part file, then concatenate consecutive parts into output files.

    Each part is scanned separately because Spark orders the files within a scan by size, and a
    plain ``coalesce`` to multiple partitions groups them by data locality.
    """
    spark = sorted_df.sparkSession
    scratch = OwnedStoragePath(spark, scratch_path(spark, "sorted-pieces"))
    try:
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(scratch.uri)
        file_names = sorted(
            scratch.names("part-*"), key=lambda name: int(name.split("-")[1])
        )
        part_dfs = [
            spark.read.schema(sorted_df.schema).parquet((scratch / name).uri)
            for name in file_names
        ]
        bounds = sorted({len(part_dfs) * i // files for i in range(files + 1)})
        merged_dfs = [
            _union_in_order(part_dfs[start:stop]).coalesce(1)
            for start, stop in pairwise(bounds)
        ]
        # Prevent the union of single-partition DataFrames from collapsing into one partition.
        with session_setting(spark, "spark.sql.unionOutputPartitioning", "false"):
            _union_in_order(merged_dfs).write.parquet(path)
    finally:
        scratch.remove()


def _union_in_order(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames in partition order, using a balanced tree to keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return _union_in_order(dfs[:mid]).union(_union_in_order(dfs[mid:]))
