"""Sigma clipping: iteratively remove outliers from each group until convergence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ridemix.operators.joins import LookupTable
from ridemix.sources.storage import materialize

# A value exactly on the threshold is kept; this margin stops rounding errors from clipping it.
_ROUNDING_MARGIN = 1 + 1e-11

# A shifted variance is stable if its origin is within this many standard deviations of the mean.
_MAX_STABLE_OFFSET = 30

# Power-of-two scale factor that prevents overflow when squaring values; 1 for typical magnitudes.
_SCALE_SQL = "pow(2, 300 * coalesce(int(log2(greatest(abs(min), abs(max))) / 300), 0))"

_CONVERGED_SQL = (
    "(min = max OR trusted AND mean - min <= reach AND max - mean <= reach)"
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float
) -> DataFrame:
    """Clip each group at ``sigmas`` population standard deviations until convergence.

    Returns one row per group with ``rounds`` (iterations that dropped values), the ``kept`` and
    ``dropped`` counts, and the ``max``, ``min`` and ``mean`` of the kept values. Values must be
    finite.

    The input is scanned once and reduced to counts per value. A group's kept values always form an
    interval, so the state is one row per group, and each iteration is a single aggregation over
    the counts of the groups that have not converged.
    """
    if not sigmas >= 1:
        raise ValueError(
            f"sigmas must be at least 1, or a group could vanish; got {sigmas}"
        )
    counts_df = materialize(df.groupBy(*keys, col(value_col).alias("value")).count())
    initial_state = {
        "mean": 0.0,
        "unit": 1.0,
        "reach": 0.0,
        "trusted": False,
        "rounds": 0,
        "dropped": 0,
    }
    active_df = counts_df.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    state_df = _compute_next_state(active_df, keys, sigmas)
    while True:
        state = LookupTable(
            state_df, keys, unsettled=expr(f"count_if(NOT {_CONVERGED_SQL})")
        )
        if not state.figures["unsettled"]:
            return state.rows.drop("unit", "reach", "trusted")
        active_df = state.join(counts_df).filter(
            f"NOT {_CONVERGED_SQL} AND value BETWEEN min AND max"
        )
        state_df = state.rows.filter(_CONVERGED_SQL).unionByName(
            _compute_next_state(active_df, keys, sigmas)
        )


def _compute_next_state(
    counts_df: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Recompute each group's statistics over the values within ``reach`` of its previous mean.

    Moments are taken about the previous mean. If that is far from the new mean, e.g. after a huge
    outlier is dropped, the variance loses precision. ``trusted`` is then set to false, and the
    next iteration recomputes the statistics without dropping any values.
    """
    shifted_sql = "(kept_value / unit - mean / unit)"
    kept_value_sql = (
        "if(NOT trusted OR abs(value - mean) <= reach, value, NULL) AS kept_value"
    )
    moments_df = (
        counts_df.selectExpr("*", kept_value_sql)
        .groupBy(*keys, "mean", "unit", "rounds", "dropped")
        .agg(
            expr("sum(count) AS seen"),
            expr("sum(if(kept_value IS NULL, 0, count)) AS kept"),
            expr("max(kept_value) AS max"),
            expr("min(kept_value) AS min"),
            expr(f"sum(count * {shifted_sql}) AS shifts"),
            expr(f"sum(count * {shifted_sql} * {shifted_sql}) AS squares"),
        )
    )
    stddev_sql = "sqrt(greatest(squares / kept - pow(shifts / kept, 2), 0D))"
    is_stable_sql = (
        f"abs(shifts / kept) <= {_MAX_STABLE_OFFSET} * nanvl({stddev_sql}, 0D)"
    )
    return moments_df.selectExpr(
        *keys,
        "rounds + int(kept < seen) AS rounds",
        "kept",
        "dropped + seen - kept AS dropped",
        "max",
        "min",
        "least(greatest(mean + shifts / kept * unit, min), max) AS mean",
        f"{_SCALE_SQL} AS unit",
        f"{stddev_sql} * unit * double('{sigmas * _ROUNDING_MARGIN}') AS reach",
        f"unit = {_SCALE_SQL} AND {is_stable_sql} AS trusted",
    )
