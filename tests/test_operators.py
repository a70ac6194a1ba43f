"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import avg, count_if, expr, spark_partition_id, var_pop

from ridemix.operators.clipping import sigma_clip
from ridemix.operators.joins import LookupTable, mark_possible_matches
from ridemix.operators.ranking import find_new_maxima, top_k_distinct
from ridemix.operators.running import exact_quantiles
from ridemix.operators.sampling import sampled_counts
from ridemix.operators.wide import build_value_layout, unpivot_long, pivot_wide
from ridemix.plans.amounts import trimmed_amount_extremes
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_monthly_amounts,
    collect_sorted_rows,
    settings,
)


def make_key_value_df(spark, groups: dict):
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "key string, value double")


def exact_sigma_clip(values: list[float], sigmas: int) -> tuple:
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [
            value for value in retained if (value - mean) ** 2 <= sigmas**2 * variance
        ]
        if len(inliers) == len(retained):
            stats = map(float, (max(retained), min(retained), mean))
            return (iterations, len(retained), len(values) - len(retained), *stats)
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_lookup_joins_hot_and_null_keys(spark, changes):
    keys = [None] * 900 + [1] * 900 + [2] * 900 + [3, 4, 4]
    names = {None: "nothing", 1: "hot", 3: "rare", 5: "unused"}
    facts = spark.createDataFrame([(key,) for key in keys], "key int")
    expected = {
        "inner": [(key, names[key]) for key in keys if key in names],
        "left": [(key, names.get(key)) for key in keys],
        "left_semi": [(key,) for key in keys if key in names],
        "left_anti": [(key,) for key in keys if key not in names],
    }
    with settings(spark, changes):
        lookup = LookupTable(
            spark.createDataFrame(names.items(), "key int, name string"), ["key"]
        )
        for how, rows in expected.items():
            assert Counter(collect_sorted_rows(lookup.join(facts, how))) == Counter(
                rows
            )


@pytest.mark.parametrize(
    "changes", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_lookup_matches_hot_keys_across_integer_types(spark, changes):
    facts = spark.range(40_000, numPartitions=4).selectExpr(
        "cast(id % 2 AS int) AS key"
    )
    with settings(spark, changes):
        assert (
            LookupTable(spark.range(3).toDF("key"), ["key"]).join(facts).count()
            == 40_000
        )


def test_key_filter_flags_all_matches_with_few_false_positives(spark):
    facts = spark.range(200_000).selectExpr(
        "int(nullif(id, 0)) AS key", "double('-0') AS zero"
    )
    keys = spark.range(0, 200_000, 2).selectExpr("nullif(id, 0) AS key", "0D AS zero")
    marked_df = mark_possible_matches(facts, facts.columns, keys, "maybe")
    flagged_counts = dict(
        marked_df.groupBy(expr("key % 2 <=> 1")).agg(count_if("maybe")).collect()
    )
    assert flagged_counts[False] == 100_000 and flagged_counts[True] < 10


def test_lookup_size_estimate_includes_nested_columns(spark):
    df = spark.sql(
        "SELECT 1 AS key, array_repeat(struct(repeat('x', 1000)), 50) AS items"
    )
    assert 50_000 < LookupTable(df, ["key"]).figures["bytes"] < 55_000


def test_large_lookup_splits_hot_key_across_partitions(spark):
    facts = spark.range(64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id"
    )
    small_partitions_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, NO_BROADCAST_CONF | small_partitions_conf):
        joined = LookupTable(facts.select("key").distinct(), ["key"]).join(facts)
        row_counts = Counter(
            partition_id
            for partition_id, _ in joined.select(spark_partition_id(), "id").collect()
        )
    assert row_counts.total() == 64_000
    assert max(row_counts.values()) < 64_000 / 4


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = Random(0)
    groups = {
        None: [7],
        "equal": [2.5] * 40,
        "zeros": [-0.0, 0.0, -0.0, 1],
        "close": [100 + rng.random() for _ in range(301)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-5, 30) for _ in range(200)],
    }
    percentiles = {"least": 1, "middle": 50, "high": 95, "greatest": 100}
    expected = [
        (
            key,
            size,
            *(
                sorted_values[math.ceil(p * size / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
        for sorted_values, size in [(sorted(map(float, values)), len(values))]
    ]
    result = exact_quantiles(
        make_key_value_df(spark, groups), ["key"], "value", percentiles
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("k", [1, 4, 50])
def test_top_k_distinct_deduplicates_and_breaks_ties(spark, k):
    rng = Random(k)
    rows = [
        (
            rng.choice([None, 1, 1, 1, 2]),
            rng.randrange(6),
            rng.choice([None, *range(5)]),
        )
        for _ in range(400)
    ]
    expected = []
    for key in (None, 1, 2):
        distinct_rows = {row[1:] for row in rows if row[0] == key}
        sorted_rows = sorted(
            distinct_rows, key=lambda row: (-row[0], row[1] is None, row[1])
        )
        expected += [
            (key, rank, *row) for rank, row in enumerate(sorted_rows[:k], start=1)
        ]
    df = spark.createDataFrame(rows, "key int, value int, tie int")
    assert_same_rows(
        collect_sorted_rows(top_k_distinct(df, ["key"], "value", ["tie"], k)), expected
    )


def test_new_maxima_are_independent_of_row_order_and_duplicates(spark):
    rng = Random(0)
    groups = {"rising": range(50), "flat": [3] * 9, None: rng.choices(range(99), k=200)}
    rows = [
        (key, time, value)
        for key, values in groups.items()
        for time, value in enumerate(values)
    ]
    expected = [
        (key, time, value, max(groups[key][:time], default=None))
        for key, time, value in rows
        if value > max(groups[key][:time], default=-1)
    ]
    duplicated_rows = rng.sample(rows * 2, len(rows) * 2)
    df = spark.createDataFrame(duplicated_rows, "key string, time int, value int")
    assert_same_rows(
        collect_sorted_rows(find_new_maxima(df, ["key"], ["time"], "value")), expected
    )


def test_sigma_clip_handles_boundary_and_extreme_values(spark):
    groups = {
        None: [4.2],
        "equal": [0.1] * 50,
        "on the limit": [10.3] * 25 + [17.9],
        "past the limit": [10.3] * 26 + [17.9],
        "cascade": [10, 11, 12] * 30 + [20, 1e2, 1e4, -1e6, 1e12, 1e19],
        "far from zero": [1e12 + step / 4 for step in range(80)] + [1e12 + 500],
        "too large to square": [10, 11, 12] * 30 + [1e200, -1e300],
        "too large to add": [1.7e308, 1.6e308] * 40 + [1e308],
        "too small to square": [1e-200, 2e-200] * 40 + [1e-190],
    }
    expected = [(key, *exact_sigma_clip(values, 5)) for key, values in groups.items()]
    assert_same_rows(
        collect_sorted_rows(
            sigma_clip(make_key_value_df(spark, groups), ["key"], "value", 5)
        ),
        expected,
    )


def test_trimmed_extremes_match_exact_sigma_clip(spark, data_dir):
    groups = get_monthly_amounts(data_dir)
    expected = [
        (*key, *exact_sigma_clip(amounts, 5)) for key, amounts in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(trimmed_amount_extremes(spark, data_dir)), expected
    )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(spark):
    def draw_sample(partitions: int, seed: int) -> list[tuple]:
        df = spark.range(300_000, numPartitions=partitions).selectExpr(
            "nullif(id % 2, 0) AS key"
        )
        return collect_sorted_rows(sampled_counts(df, ["key"], 0.1, seed))

    baseline = draw_sample(partitions=1, seed=0)
    assert [size for _, size, _ in baseline] == [150_000, 150_000]
    assert all(abs(sample_size - 15_000) < 500 for _, _, sample_size in baseline)
    assert (
        draw_sample(partitions=7, seed=0)
        == baseline
        != draw_sample(partitions=1, seed=1)
    )


@pytest.mark.parametrize(
    ("size", "fraction"), [(1, 0.1), (3, 0.999), (400, 0.3), (9, 0), (9, 1)]
)
def test_sampled_counts_are_binomial(spark, size, fraction):
    df = spark.range(4000 * size).selectExpr("id % 4000 AS key")
    counts_df = sampled_counts(df, ["key"], fraction, seed=0)
    mean, variance = counts_df.agg(avg("drawn"), var_pop("drawn")).first()
    expected_variance = size * fraction * (1 - fraction)
    assert mean == pytest.approx(
        size * fraction, abs=4 * math.sqrt(expected_variance / 4000)
    )
    assert variance == pytest.approx(expected_variance, rel=0.15, abs=0.003)


def test_pivot_and_unpivot_round_trip(spark):
    layout = build_value_layout([7, -3], prefix="zone_")
    rows = [
        (1, None, 25.0, 3.0, -1.0),
        (1, 7, 75.0, None, None),
        (2, -3, 100.0, 0.0, 0.0),
    ]
    schema = (
        "day int, zone bigint, percentage double, max_amount double, min_amount double"
    )
    long_df = spark.createDataFrame(rows, schema)
    wide_df = pivot_wide(
        long_df, ["day"], "zone", layout, defaults=("0D", "NULL", "NULL")
    )
    assert wide_df.columns[1::3] == [
        "percentage_other",
        "percentage_zone_-3",
        "percentage_zone_7",
    ]
    default_rows = [
        (day, zone, 0.0, None, None) for day, zone in [(1, -3), (2, None), (2, 7)]
    ]
    assert_same_rows(
        collect_sorted_rows(unpivot_long(wide_df, ["day"], "zone", layout)),
        rows + default_rows,
    )
