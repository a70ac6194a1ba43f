"""Regression model of trip amounts, used to exclude outliers from the max and min amounts."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile,
    rint,
    when,
)

from ridemix.functions.buckets import bucket_label
from ridemix.functions.numbers import is_positive
from ridemix.functions.periods import minutes_between
from ridemix.models.training import order_deterministically, split_by_date
from ridemix.operators.tally import amount_extremes
from ridemix.plans.common import filter_valid_count_trips, trip_count
from ridemix.sources.sinks import output_folder
from ridemix.sources.storage import materialize, scratch_path
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, load

# Rate codes with separate pricing: flat airport fare, out of town, negotiated fare.
_SPECIAL_RATES = (2, 3, 5)

# Card payments include the tip.
_CARD_PAYMENT_TYPE = 1

# Trips are grouped into logarithmic bins about 13% wide.
_BINS_PER_LOG_UNIT = 8


def filter_completed_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a positive duration, distance and amount."""
    return trips.filter(_is_completed())


def _is_completed() -> Column:
    has_duration = col(DROPOFF_COLUMN) > col(PICKUP_COLUMN)
    return has_duration & is_positive("trip_distance") & is_positive("total_amount")


def train_amount_model(
    trips: DataFrame, model_path: str, replace: bool = False, wild_factor: float = 4.5
) -> None:
    """Fit and save a linear regression of amount on distance and duration for completed trips.

    A single scan bins the trips by distance, duration and price level, and the model is fitted to
    the weighted bin means. Least squares is sensitive to the few amounts that are thousands of
    times too high, so bins over ``wild_factor`` times above or below the median price level are
    excluded as outliers.
    """
    if not wild_factor >= 1:
        raise ValueError(f"wild_factor must be at least 1, got {wild_factor}")
    max_bin_distance = math.log(wild_factor) * _BINS_PER_LOG_UNIT
    spark = trips.sparkSession
    with output_folder(spark, model_path, replace) as output_dir:
        binned_df = materialize(_aggregate_similar_trips(trips))
        median_bin_expr = percentile("price_class", 0.5, col("weight"))
        num_bins, median_bin = binned_df.agg(count("*"), median_bin_expr).first()
        train_df = binned_df.filter(
            F.abs(col("price_class") - median_bin) <= max_bin_distance
        )
        if train_df.isEmpty():
            # With no training data, fit one all-zero row of weight 1 so the model predicts 0.
            dummy_exprs = (
                f"{int(name == 'weight')} AS {name}" for name in binned_df.columns
            )
            train_df = spark.range(1).selectExpr(*dummy_exprs)
        regression = LinearRegression(
            labelCol="total_amount", weightCol="weight", solver="normal", regParam=1e-6
        )
        sorted_df = order_deterministically(train_df, binned_df.columns, num_bins)
        features = array_to_vector(array(*_regression_terms()))
        regression.fit(sorted_df.withColumn("features", features)).save(output_dir)


def predict_amounts(trips: DataFrame, model_path: str) -> DataFrame:
    """Score completed trips with a saved model, adding a ``predicted_amount`` column.

    The model is applied as a column expression to avoid building a feature vector per trip.
    """
    predicted = _predict_amount(model_path).alias("predicted_amount")
    return _with_features(filter_completed_trips(trips)).select(
        *trips.columns, predicted
    )


def _predict_amount(model_path: str) -> Column:
    model = LinearRegressionModel.load(model_path)
    term_coefs = zip(
        _regression_terms(), model.coefficients.toArray().tolist(), strict=True
    )
    amount = sum((term * coef for term, coef in term_coefs), lit(model.intercept))
    return greatest(amount, lit(0.0))


def believable_extremes(
    trips: DataFrame, model_path: str, factor: float = 3.0
) -> DataFrame:
    """Return the total ``trips`` and the max and min non-outlier amounts per day and bucket.

    ``doubted`` counts outliers: trips over ``factor`` times above or below the saved model's
    prediction. ``unpriced`` counts trips that lack a positive duration, distance or amount. Both
    are excluded from the max and min.
    """
    if not factor >= 1:
        raise ValueError(f"factor must be at least 1, got {factor}")
    amount = col("total_amount")
    predicted = col("predicted_amount")
    is_inlier = amount.between(predicted / factor, predicted * factor)
    return (
        _with_features(filter_valid_count_trips(trips))
        .withColumn(
            "predicted_amount", when(_is_completed(), _predict_amount(model_path))
        )
        .groupBy("date", bucket_label())
        .agg(
            trip_count(),
            count_if(~is_inlier).alias("doubted"),
            count_if(predicted.isNull()).alias("unpriced"),
            *amount_extremes(when(is_inlier, amount)),
        )
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the model's feature columns, none of which is derived from a charge.

    A distance too long for the duration, or a duration too long for the distance, is a meter
    error. Such values are capped at a plausible limit and the row is flagged as ``repaired``.
    """
    duration = minutes_between(PICKUP_COLUMN, DROPOFF_COLUMN)
    miles = least("trip_distance", 1 + duration * 1.5)
    minutes = least(duration, 60 + miles * 15)
    return trips.withColumns(
        {
            "miles": miles,
            "minutes": minutes,
            "repaired": (miles < col("trip_distance")) | (minutes < duration),
            "rate": when(col("ratecodeid").isin(*_SPECIAL_RATES), col("ratecodeid")),
            "by_card": col("payment_type").eqNullSafe(_CARD_PAYMENT_TYPE).cast("int"),
        }
    )


def _aggregate_similar_trips(trips: DataFrame) -> DataFrame:
    """Compute the means and count (``weight``) of completed trips not flagged as ``repaired``.

    Trips are grouped by rate, card payment, and binned distance, duration and price level. Values
    are summed as whole thousandths so that the result does not depend on row order.
    """
    price_level = col("total_amount") / (2 + col("miles") + col("minutes") / 5)
    # Applied inside the aggregates because a filter would recompute each duration several times.
    is_valid = ~col("repaired")
    mean_exprs = (
        (avg(when(is_valid, rint(col(name) * 1000))) / 1000).alias(name)
        for name in ("miles", "minutes", "total_amount")
    )
    return (
        _with_features(filter_completed_trips(trips))
        .groupBy(
            "rate",
            "by_card",
            _log_bin(col("miles") + 1).alias("miles_class"),
            _log_bin(col("minutes") + 1).alias("minutes_class"),
            _log_bin(price_level).alias("price_class"),
        )
        .agg(*mean_exprs, count_if(is_valid).alias("weight"))
        .filter(col("weight") > 0)
    )


def _regression_terms() -> list[Column]:
    """Return distance, duration, the card and special-rate indicators, and their interactions."""
    base_terms = (col("miles"), col("minutes"))
    rate_flags = (col("rate").eqNullSafe(rate).cast("int") for rate in _SPECIAL_RATES)
    flag_terms = (
        flag * term
        for flag in (col("by_card"), *rate_flags)
        for term in (1.0, *base_terms)
    )
    return [*base_terms, *flag_terms]


def _log_bin(value: Column) -> Column:
    return floor(log(value) * _BINS_PER_LOG_UNIT)


def trip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on trips before 2021, then predict amounts for the later trips."""
    train_df, test_df = split_by_date(load(spark, data_dir, "trips"))
    model_path = scratch_path(spark, "amount-model")
    train_amount_model(train_df, model_path)
    return predict_amounts(test_df, model_path).select(
        PICKUP_COLUMN,
        "passenger_count",
        "trip_distance",
        "total_amount",
        "predicted_amount",
    )


def daily_believable_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all trips and return the daily max and min amounts, excluding outliers."""
    trips = load(spark, data_dir, "trips")
    model_path = scratch_path(spark, "amount-model")
    train_amount_model(trips, model_path)
    return believable_extremes(trips, model_path)
