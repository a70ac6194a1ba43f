"""Jobs that ingest delivered CSV trips into persistent tables.

Each run is a single commit to a :class:`~ridemix.sources.versioned.VersionedTable`: an interrupted
run leaves the table unchanged, and rerunning with the same files is idempotent.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
    xxhash64,
)

from ridemix.functions.periods import period_start
from ridemix.operators.joins import LookupTable, null_safe_join, mark_possible_matches
from ridemix.operators.tally import amount_extremes
from ridemix.plans.common import get_trips_with_pickup_date, trip_count
from ridemix.sources.deliveries import (
    validate_lines,
    get_header_lines,
    parse_trips,
    read_lines,
)
from ridemix.sources.storage import materialize, materialize_with_metrics, scratch_path
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_COLUMNS, load
from ridemix.sources.versioned import VersionedTable, partition_name

# Auxiliary partitions: the rejected lines, and a log with one row per ingested file.
QUARANTINE_PARTITION = "_quarantine"
FILE_LOG_PARTITION = "_files"

# Merge key: an incoming trip matches an existing row if all of these columns are equal.
MATCH_COLUMNS = (PICKUP_COLUMN, DROPOFF_COLUMN, "trip_distance", "total_amount")


def load_delivery(spark: SparkSession, lines_path: str, table_path: str) -> None:
    """Load a delivery's new files into a typed trip table and quarantine their invalid lines.

    Previously loaded files are skipped without being opened, unless they have since been touched
    or moved. Those are read again and identified by name and content.
    """
    table = VersionedTable(spark, table_path)
    file_log = table.read([FILE_LOG_PARTITION]) if table.exists else None
    load_files(read_lines(spark, lines_path, file_log), table_path)


def load_files(lines: DataFrame, table_path: str) -> None:
    """Append the data lines of new files to a typed trip table, quarantining invalid lines.

    A file is new unless an earlier run loaded its id, or its name with the same content. Trips are
    partitioned by pickup month and rejected lines go to a separate quarantine partition. A single
    shuffle-free write handles both, so each line is parsed once and lands in exactly one partition.
    """
    table = VersionedTable(
        lines.sparkSession, table_path, "pickup_month", rebalance=False
    )
    content_hash = bit_xor(xxhash64("file_name", "line_no", "line_text")).alias(
        "content_hash"
    )
    files = lines.groupBy("file_id").agg(content_hash)
    if table.exists:
        file_log = table.read([FILE_LOG_PARTITION])
        files = materialize(files.join(file_log, "file_id", "left_anti"))
        new_files = files.join(file_log, "content_hash", "left_anti")
        lines = LookupTable(new_files.select("file_id"), ["file_id"]).join(
            lines, "left_semi"
        )
    is_rejected = isnotnull("reason")
    month = _pickup_month().cast("string")
    output_columns = {
        "pickup_month": when(is_rejected, QUARANTINE_PARTITION).otherwise(month),
        "line_text": when(is_rejected, col("line_text")),
    }
    validated = validate_lines(lines).withColumns(output_columns).drop("file_name")
    log_entries = files.withColumn("pickup_month", lit(FILE_LOG_PARTITION))
    table.append(validated.unionByName(log_entries, allowMissingColumns=True))


def loaded_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the trips accepted by :func:`load_files`, with their source file and line number."""
    return (
        VersionedTable(spark, table_path)
        .read()
        .select("file_id", "line_no", *TRIP_COLUMNS)
    )


def quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the lines rejected by :func:`load_files`, with their rejection reason."""
    quarantine = VersionedTable(spark, table_path).read([QUARANTINE_PARTITION])
    return quarantine.select("file_id", "line_no", "line_text", "reason")


def store_issues(lines: DataFrame, table_path: str) -> None:
    """Store the trips from the latest version of each file name, superseding earlier versions.

    Writes are append-only. A new version's trips go to their pickup month partitions, and the file
    log records it as current even if it has no trips. Superseded trips are filtered out by
    :func:`issued_trips` and physically deleted when their partition is compacted.
    """
    table = VersionedTable(
        lines.sparkSession, table_path, "pickup_month", rebalance=False
    )
    versions = _get_latest_file_versions(get_header_lines(lines))
    if table.exists:
        stored_versions = _get_latest_file_versions(
            table.read([FILE_LOG_PARTITION])
        ).withColumnRenamed("file_id", "held")
        versions = null_safe_join(versions, stored_versions, ["file_name"], "left")
        versions = versions.filter("held IS NULL OR held < file_id")
    new_versions = LookupTable(versions.drop("held"), ["file_id"])

    # Join first to avoid parsing lines from superseded versions.
    trips = parse_trips(new_versions.join(lines.drop("file_name")), list(TRIP_COLUMNS))
    trip_rows = trips.drop("line_text").withColumn(
        "pickup_month", _pickup_month().cast("string")
    )
    log_entries = new_versions.rows.withColumn("pickup_month", lit(FILE_LOG_PARTITION))
    rows = trip_rows.unionByName(log_entries, allowMissingColumns=True)
    table.append(rows, resolve=partial(_filter_current_file_versions, table))


def issued_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the trips of the current file versions in a table written by :func:`store_issues`."""
    table = VersionedTable(spark, table_path)
    trips = _filter_current_file_versions(table, table.read())
    return trips.select("file_name", "file_id", "line_no", *TRIP_COLUMNS)


def _get_latest_file_versions(files: DataFrame) -> DataFrame:
    return files.groupBy("file_name").agg(F.max("file_id").alias("file_id"))


def _filter_current_file_versions(table: VersionedTable, rows: DataFrame) -> DataFrame:
    current_file_ids = _get_latest_file_versions(
        table.read([FILE_LOG_PARTITION])
    ).select("file_id")
    return LookupTable(current_file_ids, ["file_id"]).join(rows, "left_semi")


def _pickup_month() -> Column:
    return period_start(PICKUP_COLUMN, "month").alias("pickup_month")


def merge_files(trips: DataFrame, lines: DataFrame, table_path: str) -> None:
    """Upsert delivered trips: update the passenger count of matched trips and insert the rest.

    The table is initialised from ``trips``. Later runs merge into the table itself and rewrite
    only the affected month partitions. ``origin`` records whether a row is unchanged
    (``stored``), ``updated`` or ``inserted``.

    Only existing rows that pass a Bloom filter of the incoming trips take part in the join. All
    other rows, including those in unaffected months, are copied without a shuffle.
    """
    table = VersionedTable(
        lines.sparkSession, table_path, "pickup_month", rebalance=False
    )
    month = partition_name(col("pickup_month"))
    source, metrics = materialize_with_metrics(
        _deduplicate_trips(lines), months=collect_set(month)
    )
    if table.exists:
        target = table.read(metrics["months"])
    else:
        target = trips.select(
            *TRIP_COLUMNS, lit("stored").alias("origin"), _pickup_month()
        )

    flagged = mark_possible_matches(
        target, MATCH_COLUMNS, source.select(*MATCH_COLUMNS), "maybe"
    )
    may_match = col("maybe") & month.isin(metrics["months"])
    candidates = flagged.filter(may_match)
    new_counts = source.select(
        *MATCH_COLUMNS, col("passenger_count").alias("new_count")
    )
    is_changed = isnotnull("new_count") & ~equal_null("new_count", "passenger_count")
    updates = null_safe_join(candidates, new_counts, MATCH_COLUMNS, "left").withColumns(
        {
            "origin": when(is_changed, "updated").otherwise(col("origin")),
            "passenger_count": coalesce("new_count", "passenger_count"),
        }
    )
    existing_keys = candidates.select(*MATCH_COLUMNS).distinct()
    inserts = null_safe_join(source, existing_keys, MATCH_COLUMNS, "left_anti")
    parts = (
        flagged.filter(~may_match),
        updates,
        inserts.withColumn("origin", lit("inserted")),
    )
    merged = reduce(DataFrame.union, (part.select(*target.columns) for part in parts))
    table.overwrite_partitions(merged)


def _deduplicate_trips(lines: DataFrame) -> DataFrame:
    """Return the latest trip for each merge key, by file id and line number."""
    latest = max_by(struct(*TRIP_COLUMNS), struct("file_id", "line_no")).alias("trip")
    trips = parse_trips(lines, list(TRIP_COLUMNS)).groupBy(*MATCH_COLUMNS).agg(latest)
    return trips.select("trip.*").select("*", _pickup_month())


def csv_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into a new table and return its trips."""
    table_path = scratch_path(spark, "loaded-trips")
    load_files(load(spark, data_dir, "trip_lines"), table_path)
    return loaded_trips(spark, table_path)


def csv_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into a new table and return the quarantined lines."""
    table_path = scratch_path(spark, "loaded-trips")
    load_files(load(spark, data_dir, "trip_lines"), table_path)
    return quarantined_lines(spark, table_path)


def csv_replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest version of every delivered file and aggregate the trips by file and day."""
    table_path = scratch_path(spark, "issued-trips")
    store_issues(load(spark, data_dir, "trip_lines"), table_path)
    unknown_count_trips = count_if(isnull("passenger_count")).alias(
        "unknown_count_trips"
    )
    return (
        get_trips_with_pickup_date(issued_trips(spark, table_path))
        .groupBy("file_name", "date", "file_id")
        .agg(trip_count(), unknown_count_trips, *amount_extremes())
    )


def merge_csv_into_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered files into the stored trips and aggregate by day and passenger count."""
    table_path = scratch_path(spark, "merged-trips")
    merge_files(
        load(spark, data_dir, "trips"), load(spark, data_dir, "trip_lines"), table_path
    )
    merge_counts = (
        count_if(col("origin") == name).alias(name) for name in ("inserted", "updated")
    )
    return (
        VersionedTable(spark, table_path)
        .read()
        .groupBy(to_date(PICKUP_COLUMN).alias("date"), "passenger_count")
        .agg(trip_count(), *merge_counts, *amount_extremes())
    )
