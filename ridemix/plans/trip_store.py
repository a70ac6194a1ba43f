"""A trip store that compacts nightly load partitions into an archive partitioned by pickup month.

The store is a :class:`~ridemix.sources.versioned.VersionedTable` with the partitions
``load_<date>`` and ``month_<first day>``. Rows move between them in one atomic commit, so readers
see each row exactly once, even if a run is interrupted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    struct,
    substring_index,
    to_date,
)

from ridemix.functions.periods import DateRange, period_start
from ridemix.operators.joins import LookupTable
from ridemix.sources.sinks import session_setting
from ridemix.sources.tables import PICKUP_COLUMN
from ridemix.sources.versioned import VersionedTable

_LOAD, _MONTH = "load_", "month_"


def store_loads(trips: DataFrame, store_path: str) -> None:
    """Append trips to the store, partitioned by the date of ``loaded_at``."""
    load_partition = concat(lit(_LOAD), to_date("loaded_at").cast("string"))
    store = VersionedTable(trips.sparkSession, store_path, "folder")
    store.append(trips.withColumn("folder", load_partition))


def compact_loads(
    spark: SparkSession,
    store_path: str,
    cut_off: date,
    file_bytes: int = 512 * 1024 * 1024,
) -> None:
    """Compact load partitions dated before ``cut_off`` into pickup month partitions.

    Each month that receives rows is rewritten into as few files of about ``file_bytes`` as possible.
    Later loads and unaffected months are not read. Trips with a null pickup time share a partition.
    """
    if file_bytes < 1:
        raise ValueError(f"file_bytes must be positive, got {file_bytes}")
    store = VersionedTable(spark, store_path, rebalance=False)
    # Date strings sort chronologically, except for years after 9999, which start with a plus sign.
    loads_to_compact = {
        name for name in store.partitions if f"{_LOAD}-" <= name < f"{_LOAD}{cut_off}"
    }
    if not loads_to_compact:
        return
    month = coalesce(
        period_start(PICKUP_COLUMN, "month").cast("string"), lit("unknown")
    )
    trips = _with_source_file(store.read(loads_to_compact)).withColumn(
        "folder", concat(lit(_MONTH), month)
    )
    if existing_months := store.partitions_of(trips) & store.partitions:
        trips = trips.union(_with_source_file(store.read(existing_months)))
    repartitioned_trips = _repartition_by_file_size(trips, file_bytes)
    # Avoid a sort: Spark sorts each task's rows by partition column unless the concurrent writer
    # limit exceeds the number of partitions the task writes.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        store.overwrite_partitions(repartitioned_trips, also_clear=loads_to_compact)


def stored_trips(
    spark: SparkSession, store_path: str, dates: DateRange | None = None
) -> DataFrame:
    """Read stored trips, adding ``folder_kind`` and ``folder_date`` from their partition name.

    If ``dates`` is given, filter by pickup date and prune month partitions outside the range.
    """
    store = VersionedTable(spark, store_path)
    if dates is None:
        trips = store.read()
    else:
        lower_bound = f"{_MONTH}{dates.first.replace(day=1)}"
        upper_bound = f"{_MONTH}{dates.last}"
        partitions = (
            name
            for name in store.partitions
            if name.startswith(_LOAD) or lower_bound <= name <= upper_bound
        )
        trips = store.read(partitions).filter(dates.holds(PICKUP_COLUMN))
    kind, date_text = (substring_index("folder", "_", count) for count in (1, -1))
    partition_columns = {"folder_kind": kind, "folder_date": date_text.try_cast("date")}
    return trips.withColumns(partition_columns).drop("folder")


def _with_source_file(df: DataFrame) -> DataFrame:
    source_metadata = struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.row_index"
    )
    return df.withColumn("_origin", source_metadata)


def _repartition_by_file_size(df: DataFrame, file_bytes: int) -> DataFrame:
    """Repartition so that each task writes one file of about ``file_bytes`` to one table partition.

    Row size is estimated as the average for its source file. Rows are hashed on source file and row
    index, which distributes even duplicate rows and is deterministic across task retries.
    """
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("file_path"))
    file_offset = F.sum("_files").over(Window.orderBy("folder")) - col("_files")
    file_allocation = LookupTable(
        df.groupBy("folder", "_origin.file_path", "_origin.file_size")
        .count()
        .withColumn("bytes", row_fraction * col("file_size"))
        .groupBy("folder")
        .agg(ceil(F.sum("bytes") / file_bytes).cast("int").alias("_files"))
        .withColumn("_first", file_offset.cast("int")),
        ["folder"],
        files=F.sum("_files"),
    )
    partition_id = col("_first") + pmod(F.hash("_origin"), col("_files"))
    assigned_rows = (
        file_allocation.join(df)
        .withColumn("_task", partition_id)
        .drop("_origin", "_files", "_first")
    )
    return assigned_rows.repartitionById(
        file_allocation.figures["files"], "_task"
    ).drop("_task")
