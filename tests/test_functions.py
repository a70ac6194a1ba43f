"""Tests for column expressions, checked against exact arithmetic and hand-picked cases."""

from __future__ import annotations

import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, lit

from ridemix.functions.buckets import bands, bucket_label
from ridemix.functions.fields import (
    field_at,
    parse_header,
    infer_field_type,
    parse_field,
)
from ridemix.functions.numbers import (
    fingerprint,
    floor_to_multiple,
    magnitude_bin,
    percentage,
)
from ridemix.functions.periods import (
    DateRange,
    minutes_between,
    merge_month_ranges,
    period_start,
)
from ridemix.sources.tables import DROPOFF_COLUMN, PICKUP_COLUMN
from tests.support import make_dataframe, collect_sorted_rows, trip


def evaluate_expression(spark, expression, data_type: str, values: list) -> list:
    """Evaluate ``expression`` over a column named ``value`` and return results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        result for _, result in collect_sorted_rows(df.select("position", expression))
    ]


def test_percentage_rounds_the_exact_value_half_up(spark):
    pairs_df = spark.range(1, 401).selectExpr(
        "id AS whole", "explode(sequence(0, id)) AS part"
    )
    for whole, part, result in collect_sorted_rows(
        pairs_df.select("*", percentage("part", "whole"))
    ):
        assert (
            result == math.floor(Fraction(10_000 * part, whole) + Fraction(1, 2)) / 100
        )


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("23", "-160", -14.38),
        ("23000000000000", "160000000000000", 14.38),
        ("22999999999999", "160000000000000", 14.37),
        ("1", "0", None),
        ("1", "int(NULL)", None),
    ],
)
def test_percentage_handles_large_negative_zero_and_null_totals(
    spark, part, whole, expected
):
    assert spark.range(1).select(percentage(part, whole)).first()[0] == expected


def test_floor_to_multiple_handles_negative_and_extreme_values(spark):
    cases = {
        -5.0: -5.0,
        -0.5: -5.0,
        -1e-300: -5.0,
        0.0: 0.0,
        4.99: 0.0,
        5.0: 5.0,
        1e20: 1e20,
    }
    results = evaluate_expression(
        spark, floor_to_multiple("value", 5), "double", list(cases)
    )
    assert results == list(cases.values())


def test_magnitude_bin_is_non_decreasing(spark):
    values = [-1e308, -7.0, -1e-9, -0.0, 0.0, 1e-9, 1.0, 1.01, 1.5, 1e19, 1e308]
    bins = evaluate_expression(spark, magnitude_bin("value"), "double", values)
    assert bins == sorted(bins)


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(None, 5), (5, None)], "a int, b int")
    assert df.select(fingerprint("a", "b")).distinct().count() == 2


def test_every_value_maps_to_one_band(spark):
    values = [None, math.nan, math.inf, -0.1, -0.0, 0.49, 0.5, 3.0, 1e300]
    labels = evaluate_expression(
        spark, bucket_label(bands("value", [0, 0.5, 3])), "double", values
    )
    assert labels == ["unknown"] * 4 + ["under_0.5"] * 2 + ["0.5_to_3"] + ["3_plus"] * 2


@pytest.mark.parametrize("edges", [[], [1, 1], [2, 1], [0, math.inf], [math.nan]])
def test_rejects_invalid_band_edges(edges):
    with pytest.raises(ValueError, match="strictly increasing"):
        bands("value", edges)


# The malformed fields are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"2": 2, "2.0": 2, "-0": 0, "007": 7, "-999999999.0": -999_999_999},
            ["2.", "2.00", "2.5", "+2", " 2", "2\n", "1234567890", "٢", "-", ".0"],
        ),
        (
            "double",
            {"12": 12.0, "-3.5": -3.5, ".40": 0.4, "-.5": -0.5, "9" * 15: 1e15 - 1},
            ["1.", ".", "1e3", "NaN", "Infinity", "9" * 16, "1.2.3", "1d", "0x1"],
        ),
        (
            "timestamp_ntz",
            {
                "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
                "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
                "0001-01-01 00:00:00": datetime.min,
            },
            [
                "2021-02-29 00:00:00",
                "2020-01-01 24:00:00",
                "0000-01-01 00:00:00",
                "2020-01-01",
            ],
        ),
        ("string", {" ": " ", '"N"': '"N"'}, []),
    ],
)
def test_parse_field_accepts_only_well_formed_values(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([None, "", *unreadable])
    results = evaluate_expression(
        spark, parse_field("value", data_type), "string", list(expected)
    )
    assert results == list(expected.values())


def test_infers_narrowest_field_type(spark):
    cases = {
        "-12": "int",
        "1.0": "double",
        "1234567890": "double",
        "2020-01-01 00:00:00": "timestamp",
        "2020-02-30 00:00:00": "string",
        "N": "string",
        "": None,
    }
    assert evaluate_expression(
        spark, infer_field_type("value"), "string", list(cases)
    ) == list(cases.values())


def test_field_at_matches_str_split(spark):
    lines = ["", ",", "a", "a,b", ",b,", "ü,,€,d", "a,b,c,d,e,f"]
    fields = array(*(field_at("value", lit(position)) for position in range(6)))
    expected = [["", *line.split(","), *[""] * 5][:6] for line in lines]
    assert evaluate_expression(spark, fields, "string", lines) == expected


def test_parse_header_lowercases_only_ascii_letters(spark):
    kelvin = "\N{KELVIN SIGN}"
    names = evaluate_expression(
        spark, parse_header("value"), "string", [f"Ab,{kelvin},"]
    )
    assert names == [["ab", kelvin, ""]]


def test_periods_ignore_the_daylight_saving_gap(spark):
    df = make_dataframe(
        spark,
        "trips",
        [trip("2020-03-08 02:30:45", **{DROPOFF_COLUMN: "2020-03-08 03:30:45"})],
    )
    expected = {
        "minute": datetime(2020, 3, 8, 2, 30),
        "hour": datetime(2020, 3, 8, 2),
        "day": date(2020, 3, 8),
        "week": date(2020, 3, 2),
        "month": date(2020, 3, 1),
        "quarter": date(2020, 1, 1),
        "year": date(2020, 1, 1),
    }
    start_cols = (period_start(PICKUP_COLUMN, grain).alias(grain) for grain in expected)
    assert collect_sorted_rows(
        df.select(*start_cols, minutes_between(PICKUP_COLUMN, DROPOFF_COLUMN))
    ) == [(*expected.values(), 60.0)]


def test_date_ranges():
    assert DateRange.parse("2020-02-01..2020-02-29") == DateRange.month(2020, 2)
    assert str(DateRange.parse("2020-02-03")) == "2020-02-03..2020-02-03"
    with pytest.raises(ValueError, match="before it starts"):
        DateRange.parse("2020-02-02..2020-02-01")


def test_merges_adjacent_months_into_one_range():
    ranges = merge_month_ranges(
        [date(2020, 3, 9), date(2020, 1, 1), date(2019, 12, 31), date(2020, 1, 5)]
    )
    assert list(map(str, ranges)) == [
        "2019-12-01..2020-01-31",
        "2020-03-01..2020-03-31",
    ]
