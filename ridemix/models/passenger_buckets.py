"""Predict a trip's passenger bucket from its vendor, zone and time to impute unknown counts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
)

from ridemix.functions.buckets import KNOWN_COUNT_BUCKETS
from ridemix.models.training import order_deterministically, split_by_date
from ridemix.operators.joins import LookupTable
from ridemix.operators.tally import sum_columns
from ridemix.plans.common import (
    KNOWN_SHARES_AGG,
    SHARES,
    filter_valid_count_trips,
    filter_known_count_trips,
)
from ridemix.sources.sinks import output_folder
from ridemix.sources.storage import materialize_with_metrics, scratch_path
from ridemix.sources.tables import PICKUP_COLUMN, load

PROBABILITY_COLUMNS = tuple(
    f"probability_{bucket.label}" for bucket in KNOWN_COUNT_BUCKETS
)

# Model features. All are categorical, and null is treated as a separate category.
_FEATURE_EXPRESSIONS = {
    "vendor_trait": "vendorid",
    "zone_trait": "pulocationid",
    "hour_trait": f"hour({PICKUP_COLUMN})",
    "weekend_trait": f"weekday({PICKUP_COLUMN}) >= 5",
}
_NUM_HASHED_FEATURES = 1 << 13

# L2 penalty, in units of trips. It regularises rare zones and weakens as the training set grows.
_PENALTY_TRIPS = 10.0

# The loss is convex, so training always converges to the tolerance and needs no iteration limit.
_TOLERANCE = 1e-6
_UNLIMITED = 2**31 - 1


def train_bucket_model(
    trips: DataFrame, model_path: str, replace: bool = False
) -> None:
    """Fit a multinomial logistic regression to the trips with a known count, and save it.

    Trips with identical features are pre-aggregated. This leaves the likelihood unchanged and lets
    the optimiser iterate over roughly ten thousand weighted rows instead of individual trips.
    """
    with output_folder(trips.sparkSession, model_path, replace) as folder:
        counts, metrics = materialize_with_metrics(
            KNOWN_SHARES_AGG.by(
                _with_raw_features(filter_known_count_trips(trips)),
                *_FEATURE_EXPRESSIONS,
            ),
            cells=count("*"),
            trips=F.sum("trips"),
        )
        examples = order_deterministically(
            _build_training_examples(counts),
            [*_FEATURE_EXPRESSIONS, "label", "weight"],
            metrics["cells"],
        )
        regression = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            standardization=False,
            regParam=_PENALTY_TRIPS / (metrics["trips"] or 1),
            tol=_TOLERANCE,
            maxIter=_UNLIMITED,
        )
        regression.fit(_with_hashed_features(examples)).save(folder)


def predict_buckets(trips: DataFrame, model_path: str) -> DataFrame:
    """Score every trip with a saved model, adding the five ``probability_<bucket>`` columns.

    Each distinct feature combination is scored once, then joined back to the trips.
    """
    trips_with_features = _with_raw_features(trips)
    distinct_features = _with_hashed_features(
        trips_with_features.select(*_FEATURE_EXPRESSIONS).distinct()
    )
    predictions = (
        LogisticRegressionModel.load(model_path)
        .transform(distinct_features)
        .select(*_FEATURE_EXPRESSIONS, vector_to_array("probability").alias("all"))
        .select(
            *_FEATURE_EXPRESSIONS,
            *(
                get("all", index).alias(name)
                for index, name in enumerate(PROBABILITY_COLUMNS)
            ),
        )
    )
    return (
        LookupTable(predictions, list(_FEATURE_EXPRESSIONS))
        .join(trips_with_features)
        .drop(*_FEATURE_EXPRESSIONS)
    )


def shares_with_predictions(trips: DataFrame, model_path: str) -> DataFrame:
    """Compute daily shares of the five known buckets, imputing unknown counts with a saved model.

    Each unknown-count trip is split across the buckets by predicted probability, without rounding.
    """
    unknown_trips = filter_valid_count_trips(trips).filter(isnull("passenger_count"))
    predicted_counts = (
        predict_buckets(unknown_trips, model_path)
        .groupBy("date")
        .agg(*sum_columns(*PROBABILITY_COLUMNS))
    )
    shares = (
        (100 * (col(bucket.count_column) + col(name)) / col("trips")).alias(
            bucket.percentage_column
        )
        for bucket, name in zip(KNOWN_COUNT_BUCKETS, PROBABILITY_COLUMNS, strict=True)
    )
    return (
        SHARES.by(filter_valid_count_trips(trips), "date")
        .join(predicted_counts, "date", "left")
        .fillna(0.0, list(PROBABILITY_COLUMNS))
        .select("date", "trips", col("pnull").alias("unknown_trips"), *shares)
    )


def _with_raw_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items())
    )


def _build_training_examples(counts: DataFrame) -> DataFrame:
    """Build one example with a ``label`` and ``weight`` per feature combination and bucket.

    Each bucket also gets one pseudo-observation with null features, so unseen buckets keep a
    nonzero probability.
    """
    label_and_weight = posexplode(array(*KNOWN_SHARES_AGG.count_columns)).alias(
        "label", "weight"
    )
    labels = counts.sparkSession.range(len(KNOWN_COUNT_BUCKETS), numPartitions=1)
    return (
        counts.select(*_FEATURE_EXPRESSIONS, label_and_weight)
        .filter(col("weight") > 0)
        .unionByName(
            labels.selectExpr("id AS label", "1 AS weight"), allowMissingColumns=True
        )
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    category_columns = {
        f"{name}_category": coalesce(col(name).cast("string"), lit("none"))
        for name in _FEATURE_EXPRESSIONS
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(category_columns),
        outputCol="features",
    )
    return hasher.transform(df.withColumns(category_columns))


def passenger_bucket_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on trips before 2021, then score trips from 2021 onwards."""
    train_trips, test_trips = split_by_date(
        filter_valid_count_trips(load(spark, data_dir, "trips"))
    )
    model_path = scratch_path(spark, "bucket-model")
    train_bucket_model(train_trips, model_path)
    trips_to_score = test_trips.select(
        PICKUP_COLUMN, "vendorid", "pulocationid", "passenger_count"
    )
    return predict_buckets(trips_to_score, model_path)


def daily_share_with_predicted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all known-count trips, then compute daily shares with unknown counts imputed."""
    trips = load(spark, data_dir, "trips")
    model_path = scratch_path(spark, "bucket-model")
    train_bucket_model(trips, model_path)
    return shares_with_predictions(trips, model_path)
