"""Model tests using brute-force references, held-out trips and synthetic data with known results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import lit, year

from ridemix.functions.periods import JANUARY_2021
from ridemix.models import (
    allocation,
    change_points,
    clusters,
    forecast,
    passenger_buckets,
    trip_amounts,
)
from ridemix.plans.common import SHARES
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN, TRIP_COLUMNS, load
from tests.support import (
    KNOWN_LABELS,
    assert_same_rows,
    make_dataframe,
    group_rows,
    kept_trips,
    records,
    collect_sorted_rows,
    trip,
)

NEW_YEAR = datetime(2021, 1, 1)


def count_known_buckets(trips) -> np.ndarray:
    counts = Counter(row["bucket"] for row in trips)
    return np.array([counts[label] for label in KNOWN_LABELS], dtype=float)


def mix(trips) -> np.ndarray:
    counts = count_known_buckets(trips)
    return counts / counts.sum()


class TestAllocation:
    @staticmethod
    def brute_force(trips: list[dict], iterations: int) -> list[tuple]:
        zones = group_rows(trips, "pulocationid")
        city_counts = count_known_buckets(trips)
        weights = {
            key: (count_known_buckets(group) + 1) / (city_counts + len(zones))
            for key, group in zones.items()
        }
        daily_rows = []
        for (day,), group in group_rows(trips, "date").items():
            unknown_weights = [
                weights[row["pulocationid"],]
                for row in group
                if row["bucket"] == "null"
            ]
            known_counts, shares = count_known_buckets(group), np.full(5, 0.2)
            for _ in range(iterations):
                allocated_counts = sum(
                    shares * weight / (shares @ weight) for weight in unknown_weights
                )
                shares = (known_counts + allocated_counts) / len(group)
            daily_rows.append(
                (day, len(group), len(unknown_weights), *(100 * shares).tolist())
            )
        return daily_rows

    def test_matches_brute_force(self, spark, data_dir):
        result = allocation.unknown_count_allocation(spark, data_dir)
        assert_same_rows(
            collect_sorted_rows(result), self.brute_force(kept_trips(data_dir), 20)
        )

    def test_handles_days_exceeding_zones_per_row(self, spark, awkward_dir):
        trips = load(spark, awkward_dir, "trips")
        result = allocation.allocate_unknown_counts(
            trips, iterations=3, zones_per_row=2
        )
        assert_same_rows(
            collect_sorted_rows(result), self.brute_force(kept_trips(awkward_dir), 3)
        )


class TestClusters:
    def test_points_are_exact_and_assigned_to_nearest_centroid(self, spark, data_dir):
        labeled_trips = (
            row | {"hour": row[PICKUP_COLUMN].hour}
            for row in kept_trips(data_dir)
            if row["bucket"] != "null" and row["pulocationid"] is not None
        )
        trips_by_zone_hour = group_rows(labeled_trips, "pulocationid", "hour")
        rows = collect_sorted_rows(clusters.zone_hour_mix_clusters(spark, data_dir))
        expected = [
            (*key, len(group), *mix(group).tolist())
            for key, group in trips_by_zone_hour.items()
        ]
        assert_same_rows([row[:-1] for row in rows], expected)
        if rows:
            points = np.array([row[3:8] for row in rows])
            labels = np.array([r[8] for r in rows])
            assert set(labels) == {0, 1, 2, 3}
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in range(4)]
            )
            distances = np.linalg.norm(points[:, None] - centroids, axis=2)
            assigned_distances = distances[np.arange(len(points)), labels]
            assert np.mean(assigned_distances <= distances.min(axis=1) + 0.001) >= 0.99

    def test_is_independent_of_partitioning(self, spark, awkward_dir):
        trips = load(spark, awkward_dir, "trips")
        first, second = (
            clusters.cluster_mixes(trips.repartition(partitions))
            for partitions in (1, 5)
        )
        assert collect_sorted_rows(first) == collect_sorted_rows(second)

    @pytest.mark.parametrize("different", [1, 2, 4])
    def test_up_to_k_distinct_points_get_separate_clusters(self, spark, different):
        counts = [0] * 300 + list(range(different))
        trips = [
            trip("2020-01-01", count, pulocationid=zone)
            for zone, count in enumerate(counts)
        ]
        rows = collect_sorted_rows(
            clusters.cluster_mixes(make_dataframe(spark, "trips", trips))
        )
        assert (
            len({row[3:] for row in rows})
            == len({row[-1] for row in rows})
            == different
        )


class TestBucketModel:
    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark, tmp_path_factory):
        """Train a model on one-passenger trips from vendor 1 and five-passenger trips from vendor 2."""
        trips = [
            trip("2020-01-01", 1, vendorid=1),
            trip("2020-01-01", 5, vendorid=2),
        ] * 1000
        path = str(tmp_path_factory.mktemp("model") / "buckets")
        passenger_buckets.train_bucket_model(
            make_dataframe(spark, "trips", trips), path
        )
        return path

    def test_scores_all_holdout_trips_and_beats_frequency_baseline(
        self, spark, data_dir
    ):
        trips = kept_trips(data_dir)
        columns = (PICKUP_COLUMN, "vendorid", "pulocationid", "passenger_count")
        holdout = [
            tuple(row[name] for name in columns)
            for row in trips
            if row[PICKUP_COLUMN] >= NEW_YEAR
        ]
        rows = collect_sorted_rows(
            passenger_buckets.passenger_bucket_model(spark, data_dir)
        )
        assert_same_rows([row[:4] for row in rows], holdout)
        assert all(min(row[4:]) >= 0 and math.isclose(sum(row[4:]), 1) for row in rows)

        labeled = [(min(row[3], 4), row[4:]) for row in rows if row[3] is not None]
        if len(labeled) >= 1000:
            frequencies = mix(row for row in trips if row[PICKUP_COLUMN] < NEW_YEAR)
            log_loss = fmean(
                -math.log(probabilities[bucket]) for bucket, probabilities in labeled
            )
            assert log_loss <= 0.97 * fmean(
                -math.log(frequencies[bucket]) for bucket, _ in labeled
            )

    def test_fit_converges_before_max_iterations(
        self, spark, sample_dir, tmp_path, monkeypatch
    ):
        fitted = []
        monkeypatch.setattr(
            LogisticRegressionModel, "save", lambda model, _: fitted.append(model)
        )
        trips = load(spark, sample_dir, "trips")
        passenger_buckets.train_bucket_model(trips, str(tmp_path / "model"))
        losses = fitted[0].summary.objectiveHistory
        assert len(losses) < fitted[0].getMaxIter()
        assert losses[-10] - losses[-1] < 1e-5

    def test_saved_model_ignores_passenger_count_and_handles_unseen_values(
        self, spark, model
    ):
        trips = [trip("2021-01-01", count, vendorid=2) for count in (None, 1, 5)]
        trips.append(trip(None, vendorid=None, pulocationid=-7))
        scored = passenger_buckets.predict_buckets(
            make_dataframe(spark, "trips", trips), model
        )
        unseen, *seen = collect_sorted_rows(
            scored, "vendorid", *passenger_buckets.PROBABILITY_COLUMNS
        )
        assert seen == [seen[0]] * 3
        assert seen[0][-1] > 0.9
        assert sum(unseen[1:]) == pytest.approx(1)

    def test_predictions_impute_only_null_passenger_counts(
        self, spark, model, awkward_dir
    ):
        trips = load(spark, awkward_dir, "trips")
        unlabeled = trips.filter("passenger_count IS NULL").dropna(subset=PICKUP_COLUMN)
        scored = passenger_buckets.predict_buckets(unlabeled, model)
        predictions = collect_sorted_rows(
            scored, PICKUP_COLUMN, *passenger_buckets.PROBABILITY_COLUMNS
        )
        expected = []
        for (day,), group in group_rows(kept_trips(awkward_dir), "date").items():
            probabilities = [
                np.array(row[1:]) for row in predictions if row[0].date() == day
            ]
            shares = (
                100 * (count_known_buckets(group) + sum(probabilities)) / len(group)
            )
            expected.append((day, len(group), len(probabilities), *shares.tolist()))
        assert_same_rows(
            collect_sorted_rows(
                passenger_buckets.shares_with_predictions(trips, model)
            ),
            expected,
        )


class TestAmountModel:
    @staticmethod
    def ride(miles: float, minutes: float, multiplier: float = 1, **overrides) -> dict:
        """Build a trip whose amount is the synthetic fare scaled by ``multiplier``."""
        amount = multiplier * (3 + 2.5 * miles + 0.5 * minutes)
        dropoff = {DROPOFF_COLUMN: NEW_YEAR + timedelta(minutes=minutes)}
        return trip(NEW_YEAR, 1, amount, trip_distance=miles, **dropoff, **overrides)

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark, tmp_path_factory):
        """Train a model on trips where 1 in 50 is an outlier at 5,000 times the normal fare."""
        rng = Random(0)
        trips = [
            cls.ride(rng.uniform(0.5, 8), rng.randint(6, 40), 1 if i % 50 else 5000)
            for i in range(1000)
        ]
        path = str(tmp_path_factory.mktemp("model") / "amounts")
        trip_amounts.train_amount_model(make_dataframe(spark, "trips", trips), path)
        return path

    def test_scores_all_holdout_trips_and_beats_median_baseline(self, spark, data_dir):
        def is_completed(row: dict) -> bool:
            measures = (row["trip_distance"] or 0, row["total_amount"] or 0)
            has_duration = (
                row[PICKUP_COLUMN]
                and row[DROPOFF_COLUMN]
                and row[DROPOFF_COLUMN] > row[PICKUP_COLUMN]
            )
            return has_duration and all(0 < value < math.inf for value in measures)

        trips = list(filter(is_completed, records(data_dir, "trips")))
        columns = (PICKUP_COLUMN, "passenger_count", "trip_distance", "total_amount")
        holdout = [
            tuple(row[name] for name in columns)
            for row in trips
            if row[PICKUP_COLUMN] >= NEW_YEAR
        ]
        rows = collect_sorted_rows(trip_amounts.trip_amount_model(spark, data_dir))
        assert_same_rows([row[:4] for row in rows], holdout)
        assert all(math.isfinite(row[4]) for row in rows)
        if len(rows) >= 1000:
            baseline = median(
                row["total_amount"] for row in trips if row[PICKUP_COLUMN] < NEW_YEAR
            )
            error = median(abs(row[3] - row[4]) for row in rows)
            assert error <= median(abs(row[3] - baseline) for row in rows) / 2

    def test_saved_model_ignores_outliers_and_charge_columns(self, spark, model):
        charge_columns = [
            name for name, dtype in TRIP_COLUMNS.items() if dtype == "double"
        ]
        charge_columns.remove("trip_distance")
        trips = make_dataframe(spark, "trips", [self.ride(4, 20, ratecodeid=77)])
        trips = trips.union(
            trips.withColumns(dict.fromkeys(charge_columns, lit(1234.0)))
        )
        first, second = collect_sorted_rows(
            trip_amounts.predict_amounts(trips, model), "predicted_amount"
        )
        assert first == second == pytest.approx((23,), abs=0.05)

    def test_training_on_two_conflicting_trips_gives_finite_predictions(
        self, spark, tmp_path
    ):
        trips = make_dataframe(
            spark, "trips", [self.ride(4, 20), self.ride(4, 20, 5000)]
        )
        trip_amounts.train_amount_model(trips, str(tmp_path / "model"))
        scored = trip_amounts.predict_amounts(trips, str(tmp_path / "model"))
        assert [math.isfinite(row[-1]) for row in collect_sorted_rows(scored)] == [
            True,
            True,
        ]

    def test_outlier_amounts_are_counted_but_excluded_from_min_max(self, spark, model):
        trips = [
            self.ride(4, 20, multiplier)
            for multiplier in (-1, 0.01, 0.5, 1, 2, 100, math.nan)
        ]
        trips.append(self.ride(4, 20, 100, passenger_count=None))
        trips.append(self.ride(0, 20, 5000, passenger_count=2))
        assert collect_sorted_rows(
            trip_amounts.believable_extremes(
                make_dataframe(spark, "trips", trips), model
            )
        ) == [
            (NEW_YEAR.date(), "1p", 7, 2, 2, 46, 11.5),
            (NEW_YEAR.date(), "2p", 1, 0, 1, None, None),
            (NEW_YEAR.date(), "null", 1, 1, 0, None, None),
        ]


@pytest.mark.parametrize(
    ("train", "predict"),
    [
        (passenger_buckets.train_bucket_model, passenger_buckets.predict_buckets),
        (trip_amounts.train_amount_model, trip_amounts.predict_amounts),
    ],
)
def test_training_is_deterministic_across_partition_counts(
    spark, sample_dir, tmp_path, train, predict
):
    trips = load(spark, sample_dir, "trips")
    predictions = []
    for partitions in (1, 5):
        train(trips.repartition(partitions), str(tmp_path / str(partitions)))
        predictions.append(
            collect_sorted_rows(
                predict(trips, str(tmp_path / str(partitions))).drop(*trips.columns)
            )
        )
    assert predictions[0] == predictions[1]


class TestForecast:
    def test_error_is_comparable_to_eight_week_seasonal_baseline(
        self, spark, sample_dir
    ):
        trips_by_day = group_rows(
            (row for row in kept_trips(sample_dir) if row["bucket"] != "null"), "date"
        )
        rows = collect_sorted_rows(forecast.daily_share_forecast(spark, sample_dir))
        assert [row[0] for row in rows] == [date(2021, 1, day) for day in range(1, 32)]
        lookback_days = [
            NEW_YEAR.date() - timedelta(days=offset + 1) for offset in range(56)
        ]
        errors = []
        for day, *shares in rows:
            same_weekdays = (
                past_day
                for past_day in lookback_days
                if past_day.weekday() == day.weekday()
            )
            baseline = 100 * mix(
                row
                for past_day in same_weekdays
                for row in trips_by_day.get((past_day,), ())
            )
            if (day,) in trips_by_day:
                actual = 100 * mix(trips_by_day[day,])
                errors.append(
                    (abs(shares - actual).mean(), abs(baseline - actual).mean())
                )
        forecast_mae, baseline_mae = np.mean(errors, axis=0)
        assert forecast_mae <= 1.2 * baseline_mae + 0.1

    def test_is_complete_and_does_not_leak_future_data(self, spark, awkward_dir):
        trips = load(spark, awkward_dir, "trips")
        rows = collect_sorted_rows(forecast.forecast_shares(trips, JANUARY_2021))
        assert len(rows) == 31
        assert all(
            min(row[1:]) >= 0 and math.isclose(sum(row[1:]), 100) for row in rows
        )
        training_trips = trips.filter(year(PICKUP_COLUMN) < 2021)
        assert_same_rows(
            collect_sorted_rows(forecast.forecast_shares(training_trips, JANUARY_2021)),
            rows,
        )

    def test_is_robust_to_single_day_volume_spike(self, spark):
        days = [NEW_YEAR - timedelta(days=offset + 1) for offset in range(364)]
        trips = [trip(day, count) for day in days for count in (1, 1, 1, 2)]
        trips_with_spike = make_dataframe(
            spark, "trips", trips + [trip(days[200], 2)] * 5000
        )
        rows = collect_sorted_rows(
            forecast.forecast_shares(trips_with_spike, JANUARY_2021), "percentage_2p"
        )
        assert [share for (share,) in rows] == pytest.approx([25] * 31, abs=2)

    def test_uses_trips_older_than_one_year(self, spark):
        trips = [
            trip(NEW_YEAR - timedelta(days=offset), 1 + (offset > 400))
            for offset in range(1, 500)
        ]
        forecast_df = forecast.forecast_shares(
            make_dataframe(spark, "trips", trips), JANUARY_2021
        )
        assert all(
            0 < share < 1
            for (share,) in collect_sorted_rows(forecast_df, "percentage_2p")
        )

    @pytest.mark.parametrize(("count", "days"), [(2, 31), (None, 0)])
    def test_handles_single_trip_history(self, spark, count, days):
        trips = make_dataframe(spark, "trips", [trip("2009-05-05", count)])
        rows = collect_sorted_rows(forecast.forecast_shares(trips, JANUARY_2021))
        assert_same_rows(
            [row[1:] for row in rows], [(0.0, 0.0, 100.0, 0.0, 0.0)] * days
        )


class TestShifts:
    START = datetime(2020, 1, 6)

    def history(self, spark, get_mean_2p, days: int = 280):
        """Generate 200 trips a day for vendor 1, averaging ``get_mean_2p(day)`` two-passenger trips."""
        rng, trips = Random(0), []
        for day in range(days):
            mean_2p, time = get_mean_2p(day), self.START + timedelta(days=day)
            counts = (
                rng.choices([2, 1], [mean_2p, 200 - mean_2p], k=200)
                if mean_2p
                else [None] * 200
            )
            trips += [trip(time, count, pulocationid=None) for count in counts]
        return make_dataframe(spark, "trips", trips)

    @staticmethod
    def usual(day: int) -> int | None:
        """Return the baseline number of two-passenger trips for ``day``.

        Includes weekend peaks, a three-week outage (None), and spikes of two and ten days.
        """
        if 30 <= day < 51:
            return None
        if day in (70, 71) or 220 <= day < 230:
            return 150
        return 80 if day % 7 >= 5 else 40

    def test_ignores_seasonality_spikes_and_outages(self, spark):
        assert (
            collect_sorted_rows(
                change_points.find_shifts(self.history(spark, self.usual))
            )
            == []
        )

    def test_detects_date_and_magnitude_of_persistent_shift(self, spark):
        def get_shifted_mean(day: int) -> int | None:
            return self.usual(day) + 30 if day >= 140 else self.usual(day)

        [shift] = change_points.find_shifts(
            self.history(spark, get_shifted_mean)
        ).collect()
        assert (shift.dimension, shift.id, shift.bucket) == ("vendor", 1, "2p")
        assert abs((shift.change_date - self.START.date()).days - 140) <= 1
        assert shift.shift_points == pytest.approx(15, abs=2)

    def shifts_in_city(self, spark, get_share_offset, size: int = 100) -> list[tuple]:
        """Simulate three vendors in four zones with daily noise in the two-passenger share.

        Return the detected shifts as (dimension, id, week) tuples.
        """
        rng, count_rows = np.random.default_rng(0), []
        for day in range(280):
            base_share = 0.2 + 0.1 * (day % 7 >= 5) + rng.normal(0, 0.02)
            for vendor, zone in product(range(3), range(4)):
                trips_2p = int(
                    rng.binomial(size, base_share + get_share_offset(day, vendor, zone))
                )
                trip_date = self.START.date() + timedelta(days=day)
                count_rows += [
                    (trip_date, vendor, zone, 2, trips_2p),
                    (trip_date, vendor, zone, 1, size - trips_2p),
                ]
        keys = ["date", "vendorid", "pulocationid"]
        totals = spark.createDataFrame(count_rows, [*keys, "passenger_count", "trips"])
        aggregates = SHARES.of_totals(totals, *keys)
        shifts = change_points.find_shifts_in_aggregates(aggregates, min_shift_points=0)
        rows = collect_sorted_rows(shifts, "dimension", "id", "change_date")
        return [
            (*series, round((change_date - self.START.date()).days / 7))
            for *series, change_date in rows
        ]

    def test_ignores_daily_noise_at_100x_volume(self, spark):
        assert self.shifts_in_city(spark, lambda *_: 0, size=10_000) == []

    def test_ignores_temporary_shift(self, spark):
        assert (
            self.shifts_in_city(spark, lambda day, *_: 0.15 * (110 <= day < 170)) == []
        )

    def test_attributes_each_shift_to_correct_dimension(self, spark):
        def get_share_offset(day: int, vendor: int, zone: int) -> float:
            active_shifts = (
                vendor == 1 and day >= 70,
                day >= 140,
                zone == 2 and day >= 210,
            )
            return 0.15 * sum(active_shifts)

        shifts = self.shifts_in_city(spark, get_share_offset)
        assert shifts == [("city", None, 20), ("vendor", 1, 10), ("zone", 2, 30)]

    def test_insufficient_history_returns_no_shifts(
        self, spark, awkward_dir, empty_dir
    ):
        assert change_points.share_change_points(spark, awkward_dir).isEmpty()
        assert change_points.share_change_points(spark, empty_dir).isEmpty()
