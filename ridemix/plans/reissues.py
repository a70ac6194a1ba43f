"""Diffs between versions of reissued files, used to explain changes in published shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, when

from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import sum_columns
from ridemix.plans.loading import MATCH_COLUMNS
from ridemix.sources.deliveries import get_header_lines, parse_trips
from ridemix.sources.tables import load


def reissue_changes(lines: DataFrame) -> DataFrame:
    """Return the trips added, withdrawn or amended since the previous version of each file name.

    The result has one row per trip and passenger count whose line count differs between the two
    versions. Files with a single version are not parsed. To avoid joining versions, each line is
    counted once for its own file and once for the next version of that file.
    """
    version_window = Window.partitionBy("file_name").orderBy("file_id")
    versions = get_header_lines(lines).select(
        "file_id",
        lag("file_id").over(version_window).alias("earlier_id"),
        lead("file_id").over(version_window).alias("later_id"),
    )
    reissued = LookupTable(
        versions.dropna("all", subset=["earlier_id", "later_id"]), ["file_id"]
    )
    diff_columns = [*MATCH_COLUMNS, "passenger_count"]
    stack_expr = (
        "stack(2, file_id, earlier_id, 0, 1, later_id, file_id, 1, 0) "
        "AS (file_id, previous_file_id, old_lines, new_lines)"
    )
    trip_window = Window.partitionBy("file_id", *MATCH_COLUMNS)
    change_type = (
        when(F.sum("old_lines").over(trip_window) == 0, "added")
        .when(F.sum("new_lines").over(trip_window) == 0, "withdrawn")
        .otherwise("amended")
    )
    return (
        parse_trips(reissued.join(lines), diff_columns)
        .selectExpr(stack_expr, *diff_columns)
        .dropna(subset=["file_id", "previous_file_id"])
        .groupBy("file_id", "previous_file_id", *diff_columns)
        .agg(*sum_columns("old_lines", "new_lines"))
        .withColumn("change", change_type)
        .filter("old_lines != new_lines")
    )


def csv_reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of all delivered files."""
    return reissue_changes(load(spark, data_dir, "trip_lines"))
