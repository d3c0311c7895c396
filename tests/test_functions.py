"""Boundary and edge-case tests for column expressions."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from airtraffic.functions import bands, callsigns, clock, geo, units
from airtraffic.functions.means import ExactMean
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.rows import create_df


def apply_column_function(spark, column_fn, data_type, values) -> list:
    df = create_df(spark, {"value": data_type}, [{"value": value} for value in values])
    return [
        row["result"]
        for row in records(df.select(column_fn(F.col("value")).alias("result")))
    ]


def round_half_away_from_zero(value: Decimal, digits: int) -> float:
    return float(value.quantize(Decimal(10) ** -digits, ROUND_HALF_UP))


def place(latitude, longitude) -> geo.Position:
    return geo.Position(F.lit(float(latitude)), F.lit(float(longitude)))


def test_normalize_callsign_trims_only_leading_and_trailing_spaces(spark):
    raw_callsigns = [" a b  ", "\tX\t", "\u00a0X ", "   ", "", None]
    expected = ["a b", "\tX\t", "\u00a0X", None, None, None]
    assert (
        apply_column_function(
            spark, callsigns.normalize_callsign, "string", raw_callsigns
        )
        == expected
    )


def test_operator_code_requires_three_ascii_letters_followed_by_digit(spark):
    raw_callsigns = ["abC1", "ABC12X", "ABCD1", "AB12", "ÄBC1", "ABC٣", "\nABC1", None]
    assert apply_column_function(
        spark, callsigns.operator_code, "string", raw_callsigns
    ) == ["ABC", "ABC", *[None] * 6]


def test_altitude_band_lower_bounds_are_inclusive(spark):
    altitudes_ft = [
        -1.0,
        9999.0,
        10_000.0,
        19_999.0,
        20_000.0,
        30_000.0,
        math.inf,
        math.nan,
        None,
    ]
    assert apply_column_function(spark, bands.band_order, "double", altitudes_ft) == [
        1,
        1,
        2,
        2,
        3,
        4,
        4,
        4,
        4,
    ]
    band_labels = apply_column_function(
        spark,
        lambda value: bands.altitude_band(value, unknown_apart=True),
        "double",
        altitudes_ft,
    )
    assert band_labels[-3:] == ["30k+ ft", "unknown", "unknown"]


@pytest.mark.parametrize("digits", [0, 1])
def test_fast_round_matches_decimal_rounding(spark, digits):
    rng = random.Random(digits)
    values = [i / 100 for i in range(-500, 500)] + [
        rng.uniform(-1e15, 1e15) for _ in range(200)
    ]
    expected = [
        round_half_away_from_zero(Decimal(repr(value)), digits) for value in values
    ]
    assert (
        apply_column_function(
            spark, lambda value: units.fast_round(value, digits), "double", values
        )
        == expected
    )


def test_unit_conversions_preserve_missing_values_and_avoid_negative_zero(spark):
    altitudes_ft = apply_column_function(
        spark, units.altitude_ft, "double", [3047.9, -0.1, None, math.nan, -math.inf]
    )
    assert list(map(str, altitudes_ft)) == ["10000.0", "0.0", "None", "nan", "-inf"]
    assert apply_column_function(
        spark, units.velocity_kmh, "double", [61.11, 0.125]
    ) == [220.0, 0.5]


def compute_group_means(spark, groups: list[list], taken_back: tuple = ()):
    mean = ExactMean("value", digits=1)
    rows = [
        {"group": group_id, "value": value, "sign": sign}
        for group_id, group_values in enumerate(groups)
        for sign, values in ((1, [*group_values, *taken_back]), (-1, taken_back))
        for value in values
    ]
    df = create_df(spark, {"group": "int", "value": "double", "sign": "int"}, rows)
    return df.groupBy("group").agg(*mean.parts("sign")).select("group", mean.result())


def test_exact_mean_matches_decimal_arithmetic_on_rounding_ties(spark):
    rng = random.Random(1)
    groups = [
        [rng.randint(-9999, 9999) / 10 for _ in range(rng.choice((2, 4, 6)))]
        for _ in range(500)
    ]
    decimal_means = [
        sum(Decimal(repr(value)) for value in values) / len(values) for values in groups
    ]
    assert_same_rows(
        compute_group_means(spark, groups),
        list(enumerate(round_half_away_from_zero(mean, 1) for mean in decimal_means)),
    )


def test_exact_mean_preserves_precision_for_small_and_large_values(spark):
    groups = [
        [0.0499996],
        [-0.049999999999999996],
        [0.1, -1e-20],
        [-0.1, 0.0],
        [3e12 + 0.05],
        [1e22, 0.45, -1e22],
    ]
    assert to_sorted_tuples(compute_group_means(spark, groups)) == list(
        enumerate([0.0, 0.0, 0.0, -0.1, 3e12 + 0.1, 0.2])
    )


def test_exact_mean_handles_extreme_values_and_retractions(spark):
    groups = [
        [None],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [math.inf, -math.inf],
        [1e300, 3e300],
    ]
    expected = list(enumerate([None, 1.0, math.nan, math.inf, math.nan, 2e300]))
    assert_same_rows(compute_group_means(spark, groups), expected)
    assert_same_rows(
        compute_group_means(spark, groups, taken_back=(0.3, math.nan, -math.inf, None)),
        expected,
    )


def test_dates_are_utc_and_out_of_range_epochs_do_not_raise(spark):
    dates = apply_column_function(
        spark, clock.utc_date, "bigint", [-1, 0, 86_399, 86_400, 2**62, None]
    )
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
        None,
    ]
    assert apply_column_function(
        spark, lambda value: clock.from_epoch(value).isNotNull(), "bigint", [2**63 - 1]
    ) == [True]


def test_period_boundaries_include_start_and_exclude_end(spark):
    boundaries = apply_column_function(
        spark,
        lambda start: clock.period_boundaries(start, F.lit(120), 60),
        "bigint",
        [-1, 0, 1, 61, 120],
    )
    assert boundaries == [[0, 60], [0, 60], [60], None, None]


def test_distance_handles_antimeridian_pole_and_antipode(spark):
    km_per_degree = geo.EARTH_RADIUS_KM * math.pi / 180
    pairs = [
        ((0, 179.5), (0, -179.5)),
        ((89, 0), (89, 180)),
        ((10, 20), (10, 20)),
        ((33.3, 10), (-33.3, -170)),
    ]
    distances = (
        spark.range(1)
        .select(*(geo.distance_km(place(*a), place(*b)) for a, b in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [km_per_degree, 2 * km_per_degree, 0, 180 * km_per_degree]
    )


def test_destination_point_round_trips_with_bearing_and_distance(spark):
    start, end = place(48, 170), place(-12, -150)
    destination = geo.destination_point(
        start, geo.bearing(start, end), geo.distance_km(start, end)
    )
    assert list(spark.range(1).select(*destination).first()) == pytest.approx(
        [-12, -150]
    )


@pytest.mark.parametrize(
    "edges", [(50, 25, -125, -65), (25, 50, -65, -125), (math.nan, 50, -125, -65)]
)
def test_bounding_box_rejects_invalid_bounds(edges):
    with pytest.raises(ValueError, match="minimum"):
        geo.BoundingBox(*edges)
