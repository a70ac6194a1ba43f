"""Month-end close: publish daily shares from delivered CSV files and reconcile the line counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    min_by,
    nullif,
    when,
)

from ridemix.functions.periods import DateRange
from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import sum_columns
from ridemix.plans.common import (
    VALID_PASSENGER_COUNT_FILTER,
    SHARES,
    get_trips_with_pickup_date,
)
from ridemix.plans.share_jobs import OUTPUT_FILES
from ridemix.sources.deliveries import (
    IS_DATA_LINE,
    validate_lines,
    get_header_lines,
    read_lines,
)
from ridemix.sources.sinks import output_folder, write_ordered, write_table
from ridemix.sources.storage import materialize, materialize_with_metrics, scratch_path
from ridemix.sources.tables import PICKUP_COLUMN, TRIP_COLUMNS

QUARANTINE_FOLDER = "_quarantine"
RECONCILIATION_FOLDER = "_account"
LINE_STATUSES = ("replaced", "rejected", "repeated", "left_out", "published")


def close_month(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    month: date,
    replace: bool = False,
) -> None:
    """Publish daily shares for the month containing ``month``, using each file's latest version.

    Malformed lines go to ``_quarantine`` in the output, with their rejection reasons. Trips are
    deduplicated on all trip columns and attributed to the first file containing them. ``_account``
    reports per file how many data lines were replaced, rejected, repeated, left out (no pickup in
    the month, or a negative count) and published. Nothing is published unless the counts reconcile.
    """
    with output_folder(spark, output_path, replace, all_at_once=True) as folder:
        lines = read_lines(spark, input_path)
        superseded = _get_superseded_file_versions(lines)
        current_lines = superseded.join(lines, "left_anti")
        classified = _classify_lines(
            current_lines, DateRange.month(month.year, month.month)
        )
        trips = (
            classified.filter("is_due")
            .groupBy(*TRIP_COLUMNS)
            .agg(F.min("file_id").alias("file_id"))
        )
        daily_by_file = materialize(
            SHARES.by(get_trips_with_pickup_date(trips), "file_id", "date")
        )
        daily, output_metrics = materialize_with_metrics(
            daily_by_file.groupBy("date").agg(*SHARES.merge()), trips=F.sum("trips")
        )
        reconciliation, recon_metrics = materialize_with_metrics(
            _account(superseded.join(lines, "left"), classified, daily_by_file),
            published=F.sum("published"),
            unbalanced=expr(
                f"count_if(data_lines != {' + '.join(LINE_STATUSES)} OR repeated < 0)"
            ),
        )
        if recon_metrics["unbalanced"] or (recon_metrics["published"] or 0) != (
            output_metrics["trips"] or 0
        ):
            raise ValueError(
                f"the account {recon_metrics} does not agree with the table's {output_metrics}"
            )
        write_ordered(
            daily.select("date", "trips", *SHARES.wide()),
            folder,
            ["date"],
            OUTPUT_FILES,
        )
        rejected = classified.filter("reason IS NOT NULL").drop("is_due", *TRIP_COLUMNS)
        write_table(rejected, f"{folder}/{QUARANTINE_FOLDER}")
        write_table(reconciliation, f"{folder}/{RECONCILIATION_FOLDER}")


def _get_superseded_file_versions(lines: DataFrame) -> LookupTable:
    latest_file_id = F.max("file_id").over(Window.partitionBy("file_name"))
    named_files = get_header_lines(lines).filter(isnotnull("file_name"))
    versions = named_files.select("file_id", latest_file_id.alias("replaced_by"))
    return LookupTable(versions.filter("file_id < replaced_by"), ["file_id"])


def _classify_lines(lines: DataFrame, dates: DateRange) -> DataFrame:
    """Validate the lines, flag those to publish, and materialize the result to avoid reparsing.

    A line without a pickup time is not rejected, but is never eligible for publication.
    """
    reason = nullif("reason", lit("no_pickup"))
    is_eligible = (
        reason.isNull()
        & dates.holds(PICKUP_COLUMN)
        & expr(VALID_PASSENGER_COUNT_FILTER)
    )
    classified = validate_lines(lines).withColumns(
        {
            "reason": reason,
            "line_text": when(reason.isNotNull(), col("line_text")),
            "is_due": coalesce(is_eligible, lit(False)),
        }
    )
    path = scratch_path(lines.sparkSession, "judged-lines")
    classified.write.parquet(path)
    return lines.sparkSession.read.schema(classified.schema).parquet(path)


def _account(lines: DataFrame, judged: DataFrame, tallies: DataFrame) -> DataFrame:
    input_counts = lines.groupBy("file_id", "replaced_by").agg(
        min_by("file_name", "line_no").alias("file_name"),
        expr(f"count_if({IS_DATA_LINE}) AS data_lines"),
    )
    status_counts = judged.groupBy("file_id").agg(
        count("reason").alias("rejected"),
        expr("count_if(reason IS NULL AND NOT is_due) AS left_out"),
        count_if("is_due").alias("due"),
    )
    return (
        input_counts.join(status_counts, "file_id", "left")
        .join(tallies.groupBy("file_id").agg(*sum_columns("trips")), "file_id", "left")
        .fillna(0, ["rejected", "left_out", "due", "trips"])
        .withColumns(
            {
                "replaced": expr("if(replaced_by IS NULL, 0, data_lines)"),
                "repeated": col("due") - col("trips"),
                "published": col("trips"),
            }
        )
        .select("file_id", "file_name", "data_lines", *LINE_STATUSES)
    )
