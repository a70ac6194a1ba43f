"""Command-line interface with one subcommand per job and one option per job parameter.

``input_path`` maps to ``--input`` and ``bin_width`` maps to ``--bin-width``. DataFrame parameters
take an input path. If a job returns a DataFrame, the first rows are printed, or the full result is
written to ``--save``.
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from types import UnionType
from typing import Any, get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridemix.functions.periods import DateRange
from ridemix.models import (
    allocation,
    change_points,
    clusters,
    forecast,
    passenger_buckets,
    trip_amounts,
)
from ridemix.plans import (
    amounts,
    categories,
    cleaning,
    daily,
    estimates,
    every_count,
    export,
    history,
    inspection,
    loading,
    month_close,
    occupancy,
    quality,
    reissues,
    rollups,
    share_jobs,
    trip_store,
    trip_versions,
    zones,
)
from ridemix.sources.deliveries import read_lines
from ridemix.sources.sinks import output_folder
from ridemix.sources.streams import stream_deliveries, stream_feed
from ridemix.sources.tables import SCHEMAS, read_csv, read_table
from ridemix.streaming import arrivals, corrections, first_reports

COMMANDS: dict[str, Callable[..., Any]] = {
    # Publishing daily tables from delivered CSV files
    "shares": share_jobs.publish_shares,
    "extremes": share_jobs.publish_extremes,
    "every-count": share_jobs.publish_every_count,
    "every-count-sql": share_jobs.publish_every_count_sql,
    "sql": share_jobs.query_views,
    "report": share_jobs.publish_report,
    "per-100-passengers": share_jobs.passenger_rate_report,
    "close-month": month_close.close_month,
    # Validating and loading deliveries
    "validate-files": inspection.validate_files,
    "infer-types": inspection.infer_types,
    "load": loading.load_delivery,
    "quarantine": loading.quarantined_lines,
    "store-issues": loading.store_issues,
    "issued-trips": loading.issued_trips,
    "reissue-changes": reissues.reissue_changes,
    "merge": loading.merge_files,
    # Maintaining historical data
    "backfill": history.backfill,
    "apply-loads": history.apply_loads,
    "monthly-tables": history.write_monthly_tables,
    "combine-months": history.combined_monthly_tables,
    "store-loads": trip_store.store_loads,
    "compact-loads": trip_store.compact_loads,
    "stored-trips": trip_store.stored_trips,
    "trip-versions": trip_versions.write_version_history,
    "trips-as-of": trip_versions.trips_as_of,
    "export": export.export_trips,
    "show": read_table,
    # Data quality of stored trips
    "validate-loads": quality.validate_loads,
    "profile": quality.column_profile,
    "restatements": quality.restatements,
    "anomalies": quality.share_anomalies,
    "outages": quality.count_outages,
    "without-repeats": cleaning.shares_without_repeats,
    "net-of-refunds": cleaning.net_of_refunds,
    # Shares by time and category
    "trips-within": daily.trips_within,
    "count-stats": daily.count_stats,
    "count-range": every_count.count_range,
    "bucket-counts": daily.bucket_counts,
    "daily": daily.shares_and_extremes,
    "daily-from-stats": daily.shares_from_stats,
    "daily-long": daily.long_shares,
    "daily-every-count": every_count.every_count_shares,
    "bands": categories.band_shares,
    "categories": categories.category_shares,
    "by-grain": rollups.shares_by_grain,
    "typical-week": rollups.weekly_profile,
    "rollup": rollups.period_rollup,
    "vendor-payment": rollups.vendor_payment_totals,
    # Shares by location
    "zone-shares": zones.zone_shares,
    "zone-table": zones.wide_zone_table,
    "borough-flows": zones.borough_flows,
    "gap-filled": zones.gap_filled_shares,
    "rolling-week": zones.rolling_week_shares,
    "compare-periods": zones.compare_periods,
    # Amounts and occupancy
    "revenue": amounts.revenue_shares,
    "extreme-trips": amounts.extreme_trips,
    "top-trips": amounts.top_trips,
    "quantiles": amounts.amount_quantiles,
    "histogram": amounts.histogram,
    "outliers": amounts.outlier_trips,
    "trimmed-extremes": amounts.trimmed_extremes,
    "peak-on-board": occupancy.peak_on_board,
    "poolable": occupancy.poolable_share,
    # Estimates
    "estimate-quantiles": estimates.estimated_quantiles,
    "sketch-days": estimates.write_day_sketches,
    "estimate-distinct": estimates.distinct_trips,
    "frequent-routes": estimates.frequent_routes,
    "sampled-shares": estimates.sampled_shares,
    # Streaming
    "stream-files": arrivals.start_delivered_shares,
    "stream-shares": first_reports.start_daily_shares,
    "stream-boroughs": first_reports.start_borough_windows,
    "stream-closed-days": first_reports.start_closed_days,
    "stream-alerts": first_reports.start_record_alerts,
    "stream-trips": corrections.start_trip_table,
    "stream-corrected-shares": corrections.start_corrected_shares,
    "current-trips": corrections.current_trips,
    # Models
    "allocate-unknown": allocation.allocate_unknown_counts,
    "cluster-mixes": clusters.cluster_mixes,
    "train-buckets": passenger_buckets.train_bucket_model,
    "predict-buckets": passenger_buckets.predict_buckets,
    "predicted-shares": passenger_buckets.shares_with_predictions,
    "train-amounts": trip_amounts.train_amount_model,
    "predict-amounts": trip_amounts.predict_amounts,
    "believable-extremes": trip_amounts.believable_extremes,
    "forecast": forecast.forecast_shares,
    "shifts": change_points.find_shifts,
}

# ``add_argument`` keyword arguments for each parameter type.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[float]: {"type": float, "nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    time: {"type": time.fromisoformat, "metavar": "HH:MM"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    DateRange: {"type": DateRange.parse, "metavar": "YYYY-MM-DD..YYYY-MM-DD"},
    DataFrame: {"metavar": "PATH"},
}

# Readers for streaming DataFrame parameters, keyed by parameter name.
_STREAM_READERS = {"feed": stream_feed, "arrivals": stream_deliveries}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"ridemix {args.command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    try:
        _run_job(spark, COMMANDS[args.command], args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"ridemix {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job function signatures."""
    parser = argparse.ArgumentParser(
        "ridemix", description="Passenger-mix reports on cab trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        help_text = _help_text(job)
        subparser = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        signature = inspect.signature(job, eval_str=True)
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
        if _STREAM_READERS.keys() & signature.parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to print; default: 20"
            )
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result as Parquet"
            )
            if "replace" not in signature.parameters:
                subparser.add_argument("--replace", action="store_true")
    return parser


def _help_text(job: Callable[..., Any]) -> str:
    """Return a job's docstring, replacing references to other jobs with their command names."""
    command_names = {func.__name__: name for name, func in COMMANDS.items()}
    doc = inspect.getdoc(job).replace("``", "'")
    return re.sub(
        r":func:`(\w+)`", lambda match: repr(command_names.get(match[1], match[1])), doc
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    kwargs = dict(
        _OPTION_TYPES[get_args(hint)[0] if isinstance(hint, UnionType) else hint]
    )
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    flag = "--" + parameter.name.removesuffix("_path").replace("_", "-")
    subparser.add_argument(flag, dest=parameter.name, **kwargs)


def _run_job(
    spark: SparkSession, job: Callable[..., Any], args: argparse.Namespace
) -> None:
    def invoke_job() -> Any:
        parameters = inspect.signature(job, eval_str=True).parameters.values()
        return job(
            *(_resolve_argument(spark, parameter, args) for parameter in parameters)
        )

    if getattr(args, "save", None):
        with output_folder(spark, args.save, args.replace) as output_dir:
            invoke_job().write.parquet(output_dir)
        return
    result = invoke_job()
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    name = parameter.name
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    if name in _STREAM_READERS:
        return _STREAM_READERS[name](spark, value, args.files_per_batch)
    if name == "lines":
        return read_lines(spark, value)
    if value.endswith((".csv", ".csv.gz")):
        return read_csv(spark, value, SCHEMAS.get(name))
    return read_table(spark, value)
