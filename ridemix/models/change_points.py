"""Detect persistent change points in the passenger mix of the city, a vendor or a zone.

Trips are aggregated by series (the city, a vendor or a pickup zone) and day. The steps are:

1. Drop outage days, on which many passenger counts are unknown.
2. Remove weekly seasonality by subtracting each series' day-of-week effect.
3. Down-weight trips by the series' overdispersion (daily variance beyond sampling noise).
   Otherwise, large samples would make every small fluctuation significant.
4. Drop outliers such as holidays and brief faults: days that differ from both the preceding and
   the following two weeks.
5. Recursively split each series where the two sides differ most, while the difference is
   significant (binary segmentation with Pearson's chi-square).
6. Find shifts between consecutive persistent segments, excluding those that later revert.
7. Attribute a shift to a vendor only if other vendors did not shift similarly in the same zones,
   and to a zone only if its vendors did not shift similarly elsewhere. Keep a citywide shift unless
   such vendor or zone shifts explain it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    percentile,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zip_with,
)

from ridemix.functions.buckets import KNOWN_COUNT_BUCKETS, Bucket
from ridemix.operators.tally import sum_columns
from ridemix.plans.common import KNOWN_SHARES_AGG, SHARES, filter_valid_count_trips
from ridemix.sources.storage import materialize, materialize_with_metrics
from ridemix.sources.tables import load

_SERIES_KEYS = ("dimension", "id")
_BUCKET_COLUMNS = KNOWN_SHARES_AGG.count_columns
_WEIGHT_COLUMNS = ("weight", *_BUCKET_COLUMNS)
_PEER_COLUMNS = tuple(f"peer_{name}" for name in _WEIGHT_COLUMNS)

_OUTAGE_SHARE = 0.25
_NEIGHBOUR_DAYS = 14

# The upper quartile of the square of a standard normal variable.
_NORMAL_QUARTILE = 1.323

# Chi-square critical values at four degrees of freedom, for p = 1/1,000 and p = 1/500,000.
# The second is strict to account for multiple testing across every day of every series.
_OUTLIER_THRESHOLD = 18.5
_SHIFT_THRESHOLD = 32.0


def find_shifts(
    trips: DataFrame, lasting_days: int = 56, min_shift_points: float = 2.0
) -> DataFrame:
    """Find non-reverting passenger mix shifts between segments of at least ``lasting_days``.

    ``dimension`` identifies the source of a shift: the ``vendor`` or ``zone`` with that ``id``, or
    the whole ``city``. ``change_date`` is the first day of the new mix, and ``shift_points`` is the
    percentage of trips that moved to other buckets. ``bucket`` is the bucket with the largest gain,
    reported with its percentage of known-count trips before and after the shift.
    """
    counts = SHARES.by(
        filter_valid_count_trips(trips), "date", "vendorid", "pulocationid"
    )
    return find_shifts_in_aggregates(counts, lasting_days, min_shift_points)


def find_shifts_in_aggregates(
    counts: DataFrame, lasting_days: int = 56, min_shift_points: float = 2.0
) -> DataFrame:
    """Like :func:`find_shifts`, but for counts by ``date``, ``vendorid`` and ``pulocationid``."""
    daily_series = _drop_outlier_days(
        _weight_by_dispersion(_remove_weekly_seasonality(_build_daily_series(counts)))
    )
    shifts = materialize(
        _find_persistent_shifts(
            _split_into_segments(materialize(daily_series)), lasting_days
        )
        .withColumn("score", _chi_square("before", "after"))
        .filter(
            (col("score") >= _SHIFT_THRESHOLD)
            & (col("shift_points") >= min_shift_points)
        )
    )
    return (
        _drop_explained_city_shifts(_filter_peer_divergent_shifts(shifts))
        .withColumn("winner", greatest(*map(_bucket_gain, KNOWN_COUNT_BUCKETS)))
        .select(
            *_SERIES_KEYS,
            "change_date",
            "winner.bucket",
            "winner.percentage_before",
            "winner.percentage_after",
            F.round("shift_points", 2).alias("shift_points"),
            F.round("score", 1).alias("score"),
            "trips_before",
            "trips_after",
        )
    )


def _build_daily_series(counts: DataFrame) -> DataFrame:
    """Aggregate known-count trips and bucket counts by series and day, excluding outage days.

    The ``peer_`` columns distribute the same trips according to the peer group's mix. A vendor's
    peers are the other vendors in each zone; a zone's peers are the other zones of each vendor.
    """
    stack_expr = (
        "stack(3, 'vendor', vendorid, pulocationid, 'zone', pulocationid, vendorid, "
        "'city', NULL, vendorid) AS (dimension, id, place)"
    )

    def sum_over_peers(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("dimension", "place", "date")) - col(
            name
        )

    scale = when(isnotnull("id"), try_divide("weight", sum_over_peers("weight")))
    return (
        counts.selectExpr("*", stack_expr, "trips - pnull AS weight")
        .withColumns(
            {f"peer_{name}": sum_over_peers(name) * scale for name in _WEIGHT_COLUMNS}
        )
        .filter("id IS NOT NULL OR dimension = 'city'")
        .groupBy(*_SERIES_KEYS, "date")
        .agg(*sum_columns("trips", *_WEIGHT_COLUMNS, *_PEER_COLUMNS))
        .filter(col("weight") >= (1 - _OUTAGE_SHARE) * col("trips"))
        .withColumn("trips", col("weight"))
        .repartition(counts.sparkSession.sparkContext.defaultParallelism, *_SERIES_KEYS)
    )


def _remove_weekly_seasonality(daily_series: DataFrame) -> DataFrame:
    def compute_share(name: str, *extra_keys: str) -> Column:
        window = Window.partitionBy(*_SERIES_KEYS, *extra_keys)
        return F.sum(name).over(window) / F.sum("weight").over(window)

    adjusted_counts = {
        name: col(name)
        - col("weight") * (compute_share(name, "weekday") - compute_share(name))
        for name in _BUCKET_COLUMNS
    }
    return (
        daily_series.withColumn("weekday", weekday("date"))
        .withColumns(adjusted_counts)
        .drop("weekday")
    )


def _weight_by_dispersion(daily_series: DataFrame) -> DataFrame:
    """Divide each series' counts by the largest overdispersion factor among its buckets.

    The factor is the ratio of observed to sampling variance. It is estimated from the upper
    quartile of squared day-to-day differences, which is robust to shifts and holidays.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    date_window = series_window.orderBy("date")
    weight = col("weight")

    def compute_squared_z_score(name: str) -> Column:
        mean_share = F.sum(name).over(series_window) / F.sum(weight).over(series_window)
        share_diff = col(name) / weight - lag(col(name) / weight).over(date_window)
        sampling_variance = (
            mean_share
            * (1 - mean_share)
            * (1 / weight + lag(1 / weight).over(date_window))
        )
        return try_divide(share_diff**2, sampling_variance)

    squared_z_scores = {
        f"step_{name}": compute_squared_z_score(name) for name in _BUCKET_COLUMNS
    }
    dispersions = (
        percentile(name, 0.75).over(series_window) / _NORMAL_QUARTILE
        for name in squared_z_scores
    )
    return (
        daily_series.withColumns(squared_z_scores)
        .withColumn("dispersion", greatest(lit(1.0), *dispersions))
        .withColumns({name: col(name) / col("dispersion") for name in _WEIGHT_COLUMNS})
        .select(*daily_series.columns)
    )


def _drop_outlier_days(daily_series: DataFrame) -> DataFrame:
    date_window = Window.partitionBy(*_SERIES_KEYS).orderBy("day_number")
    frames = {
        "before": date_window.rangeBetween(-_NEIGHBOUR_DAYS, -1),
        "after": date_window.rangeBetween(1, _NEIGHBOUR_DAYS),
    }
    rolling_sums = {
        f"{name}_{side}": F.sum(name).over(frame)
        for side, frame in frames.items()
        for name in _WEIGHT_COLUMNS
    }
    return (
        daily_series.withColumn("day_number", unix_date("date"))
        .withColumns(
            rolling_sums | {f"{name}_own": col(name) for name in _WEIGHT_COLUMNS}
        )
        .filter(
            least(*(_chi_square("own", side) for side in frames)) <= _OUTLIER_THRESHOLD
        )
        .select(*daily_series.columns)
    )


def _split_into_segments(daily_series: DataFrame) -> DataFrame:
    """Add the segment key ``spell``: the latest split date on or before each day, or null."""
    next_segment = when(col("date") >= col("cut"), col("cut")).otherwise(col("spell"))
    segments = daily_series.withColumn("spell", lit(None).cast("date"))
    while True:
        with_splits, metrics = materialize_with_metrics(
            _with_best_split(segments), cuts=count("cut")
        )
        if not metrics["cuts"]:
            return segments
        segments = with_splits.withColumn("spell", next_segment).drop("cut")


def _with_best_split(segments: DataFrame) -> DataFrame:
    """Add ``cut``: each segment's best split date, or null if no split is significant."""
    segment_window = Window.partitionBy(*_SERIES_KEYS, "spell")
    preceding_window = segment_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_sums = {}
    for name in _WEIGHT_COLUMNS:
        split_sums[f"{name}_before"] = F.sum(name).over(preceding_window)
        split_sums[f"{name}_after"] = F.sum(name).over(segment_window) - F.sum(
            name
        ).over(preceding_window)
    score = _chi_square("before", "after")
    best_split = max_by("date", when(score >= _SHIFT_THRESHOLD, score)).over(
        segment_window
    )
    return segments.withColumns(split_sums).select(
        *segments.columns, best_split.alias("cut")
    )


def _find_persistent_shifts(segments: DataFrame, lasting_days: int) -> DataFrame:
    """Pair each persistent segment's totals (``_after``) with the previous one's (``_before``).

    A shift is dropped as reverted if any later mix is within half the shift's magnitude of any
    earlier mix. This excludes both the start and the end of a temporary change. The latest segment
    can revert a shift even if it is still shorter than ``lasting_days``.
    """
    date_window = Window.partitionBy(*_SERIES_KEYS).orderBy("change_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    forward_window = date_window.rowsBetween(0, Window.unboundedFollowing)
    total_columns = ("trips", *_WEIGHT_COLUMNS, *_PEER_COLUMNS)
    is_persistent = col("days") >= lasting_days
    is_current = lead("days").over(date_window).isNull() & (
        col("days") >= _NEIGHBOUR_DAYS
    )

    def reverts_to(mix: Column) -> Column:
        return exists(
            "mixes_after",
            lambda later_mix: _total_variation_percent(mix, later_mix)
            < col("shift_points") / 2,
        )

    return (
        segments.groupBy(*_SERIES_KEYS, "spell")
        .agg(
            F.min("date").alias("change_date"),
            (datediff(F.max("date"), F.min("date")) + 1).alias("days"),
            *(F.sum(name).alias(f"{name}_after") for name in total_columns),
        )
        .withColumn("mix", _share_vector("after"))
        .withColumn("settled_mix", when(is_persistent | is_current, col("mix")))
        .withColumn("mixes_after", collect_list("settled_mix").over(forward_window))
        .filter(is_persistent)
        .withColumns(
            {
                f"{name}_before": lag(f"{name}_after").over(date_window)
                for name in total_columns
            }
        )
        .withColumn("mixes_before", collect_list("mix").over(preceding_window))
        .withColumn(
            "shift_points",
            _total_variation_percent(_share_vector("before"), col("mix")),
        )
        .filter(~exists("mixes_before", reverts_to))
    )


def _filter_peer_divergent_shifts(shifts: DataFrame) -> DataFrame:
    """Keep shifts that differ from the peer baseline significantly and by over half their size.

    The baseline assumes that each bucket grows by the same factor as it did in the peer group.
    """
    projected_shares = {
        name: f"{_share_sql('before', name)} * coalesce(try_divide(peer_{name}_after * "
        f"peer_weight_before, peer_{name}_before * peer_weight_after), 1)"
        for name in _BUCKET_COLUMNS
    }
    projected_total = " + ".join(projected_shares.values())
    changes = {}
    for name, share in projected_shares.items():
        share_before = _share_sql("before", name)
        changes[f"actual_{name}"] = expr(
            f"{_share_sql('after', name)} - {share_before}"
        )
        expected_change = f"try_divide({share}, {projected_total}) - {share_before}"
        changes[f"expected_{name}"] = expr(f"coalesce({expected_change}, 0)")
    excess_sql = " + ".join(
        f"actual_{name} * (actual_{name} - 2 * expected_{name})"
        for name in _BUCKET_COLUMNS
    )
    residuals = {name: f"actual_{name} - expected_{name}" for name in _BUCKET_COLUMNS}
    is_significant = _chi_square("before", "after", residuals) >= _OUTLIER_THRESHOLD
    return shifts.withColumns(changes).filter(is_significant & (expr(excess_sql) > 0))


def _drop_explained_city_shifts(shifts: DataFrame) -> DataFrame:
    """Drop citywide shifts at least half explained by vendor or zone shifts on nearby dates."""
    daily_trips_moved = col("shift_points") * col("trips_after") / col("days")
    nearby_dates = sequence(
        *(date_add("change_date", sign * _NEIGHBOUR_DAYS) for sign in (-1, 1))
    )
    explained_by_date = (
        shifts.filter("dimension != 'city'")
        .select(
            explode(nearby_dates).alias("change_date"),
            daily_trips_moved.alias("explained"),
        )
        .groupBy("change_date")
        .agg(*sum_columns("explained"))
        .withColumn("dimension", lit("city"))
    )
    return shifts.join(explained_by_date, ["dimension", "change_date"], "left").filter(
        isnull("explained") | (col("explained") < daily_trips_moved / 2)
    )


def _share_vector(suffix: str) -> Column:
    return array(*(expr(_share_sql(suffix, name)) for name in _BUCKET_COLUMNS))


def _total_variation_percent(mix: Column, other_mix: Column) -> Column:
    """Return the total variation distance between two passenger mixes, as a percentage."""
    abs_diffs = zip_with(
        mix, other_mix, lambda share, other_share: F.abs(share - other_share)
    )
    return 50 * aggregate(abs_diffs, lit(0.0), lambda acc, diff: acc + diff)


def _bucket_gain(bucket: Bucket) -> Column:
    """Build a struct of a bucket's percentage-point gain, label and before/after percentages."""
    percentage_before = 100 * expr(_share_sql("before", bucket.count_column))
    percentage_after = 100 * expr(_share_sql("after", bucket.count_column))
    return struct(
        (percentage_after - percentage_before).alias("points"),
        lit(bucket.label).alias("bucket"),
        F.round(percentage_before, 2).alias("percentage_before"),
        F.round(percentage_after, 2).alias("percentage_after"),
    )


def _share_sql(suffix: str, bucket: str) -> str:
    return f"{bucket}_{suffix} / weight_{suffix}"


def _chi_square(
    left: str, right: str, differences: Mapping[str, str] | None = None
) -> Column:
    """Compute Pearson's chi-square homogeneity statistic, with pooled bucket counts floored at one.

    ``left`` and ``right`` are the column suffixes of the two samples. ``differences`` optionally
    gives a SQL expression per bucket to test in place of the difference in shares.
    """
    share_diffs = {
        name: f"{_share_sql(left, name)} - {_share_sql(right, name)}"
        for name in _BUCKET_COLUMNS
    }
    terms = " + ".join(
        f"pow({difference}, 2) / greatest({name}_{left} + {name}_{right}, 1)"
        for name, difference in (differences or share_diffs).items()
    )
    return expr(f"({terms}) * weight_{left} * weight_{right}")


def share_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent passenger mix shifts for the city and for each vendor and pickup zone."""
    return find_shifts(load(spark, data_dir, "trips"))
