"""Tests that evaluate the models on held-out data and on synthetic flights with known ground truth."""

import math
import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from airtraffic.models import (
    altitude,
    corridors,
    forecast,
    ground_flag,
    next_position,
    phases,
    unusual,
)
from airtraffic.operators.glitches import repair_glitches
from airtraffic.queries import estimates
from airtraffic.queries.aircraft import FLIGHT_LEGS_SQL
from airtraffic.sources import dataset
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.rows import (
    timestamp_at,
    make_box,
    create_bronze_df,
    write_data_dir,
    make_bronze_row,
    make_silver_row,
    silver,
)


def great_circle_distance_km(
    lat_a: float, lon_a: float, lat_b: float, lon_b: float
) -> float:
    lat_a_rad, lat_b_rad, delta_lon_rad = map(
        math.radians, (lat_a, lat_b, lon_b - lon_a)
    )
    return 6371 * math.acos(
        min(
            1,
            math.sin(lat_a_rad) * math.sin(lat_b_rad)
            + math.cos(lat_a_rad) * math.cos(lat_b_rad) * math.cos(delta_lon_rad),
        )
    )


def make_flight_reports(
    icao24: str, start: tuple, end: tuple, departure_offset: int = -1500, **overrides
) -> list[dict]:
    """Build 11 reports at five-minute intervals, linearly interpolating the position from start to end."""
    positions = np.linspace(start, end, 11).tolist()
    shared_fields = {
        "altitude_ft": 35_000.0,
        "velocity_kmh": 800.0,
        "true_track": 90.0,
        **overrides,
    }
    return [
        make_silver_row(
            icao24,
            departure_offset + 300 * n,
            latitude=lat,
            longitude=lon,
            **shared_fields,
        )
        for n, (lat, lon) in enumerate(positions)
    ]


def test_phase_clusters_explain_most_of_the_variance(spark, sample_dir, job_log):
    phases_pdf = (
        estimates.flight_phase_clusters(spark, sample_dir).toArrow().to_pandas()
    )
    features = phases_pdf[list(phases.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std()
    within_cluster_sse = (
        ((scaled - scaled.groupby(phases_pdf.phase).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.45 * (scaled**2).to_numpy().sum()
    assert set(phases_pdf.phase) <= set(range(6))
    assert "flight phase centres" in job_log.text


def test_phase_model_skips_invalid_reports_and_handles_constant_features(spark):
    altitudes_ft = [1000.0, 1000.0, 35_000.0, None, math.nan, math.inf]
    rows = [
        make_silver_row("a1", second or None, altitude_ft=value, vertical_rate=0.0)
        for second, value in enumerate(altitudes_ft)
    ]
    reports_df = silver(
        spark, [*rows, make_silver_row("a2", 0, vertical_rate=0.0, on_ground=None)]
    )
    model = phases.PhaseModel.fit(reports_df)
    assert to_sorted_tuples(model.assign(reports_df), "phase", "altitude_ft") == [
        (0, 1000.0),
        (0, 1000.0),
        (1, 35_000.0),
    ]
    assert [
        centroid["velocity_kmh"] for centroid in model.centres_in_original_units()
    ] == [720.0, 720.0]


def test_ground_flag_model_has_high_recall_on_held_out_reports(spark, sample_dir):
    rows = records(estimates.ground_flag_model(spark, sample_dir))
    for label in (True, False):
        matches = [
            row["predicted_on_ground"] is label
            for row in rows
            if row["on_ground"] is label
        ]
        assert len(matches) > 300 and np.mean(matches) >= 0.9


def test_every_held_out_report_gets_a_ground_probability(spark, awkward_dir):
    predictions = estimates.ground_flag_model(spark, awkward_dir).toArrow()
    held_out_sql = """
        SELECT icao24, event_time, on_ground FROM silver_history
        WHERE on_ground IS NULL OR snapshot_ts >= '2024-03-02 00:00:00+00'
    """
    assert_same_rows(predictions.select(range(3)), run_sql(awkward_dir, held_out_sql))
    for row in records(predictions):
        assert 0 <= row["ground_probability"] <= 1 and row["predicted_on_ground"] is (
            row["ground_probability"] >= 0.5
        )


def test_ground_flag_model_trained_on_one_class_predicts_that_class(spark):
    model = ground_flag.GroundFlagModel.fit(
        silver(spark, [make_silver_row("a1", 0), make_silver_row("a1", 1)])
    )
    missing_features_df = silver(
        spark,
        [
            make_silver_row(
                "a2", 0, altitude_ft=None, velocity_kmh=math.nan, on_ground=None
            )
        ],
    )
    assert to_sorted_tuples(
        model.predict(missing_features_df), "predicted_on_ground"
    ) == [(False,)]


def test_altitude_imputation_halves_baseline_error_on_held_out_rows(spark, sample_dir):
    rows = records(
        estimates.altitude_fill_model(spark, sample_dir).dropna(subset="baro_altitude")
    )
    model_error, baseline_error = (
        median(abs(row[prediction_col] - row["baro_altitude"]) for row in rows)
        for prediction_col in ("predicted_altitude", "geo_altitude")
    )
    assert len(rows) > 1000 and model_error <= baseline_error / 2


def test_altitude_model_is_robust_to_outliers(spark):
    def make_training_row(index: int) -> dict:
        geo_altitude = 50.0 * index
        baro_altitude = (geo_altitude * 0.97 - 20, 30_000.0, math.nan, None)[
            max(0, index % 20 - 16)
        ]
        return make_bronze_row(
            "a1",
            index,
            geo_altitude=geo_altitude,
            baro_altitude=baro_altitude,
            velocity=None,
        )

    model = altitude.AltitudeModel.fit(
        create_bronze_df(spark, [make_training_row(index) for index in range(240)])
    )
    held_out_df = create_bronze_df(
        spark,
        [
            make_bronze_row("a2", 0, geo_altitude=geo_altitude)
            for geo_altitude in (5025.0, 1e300)
        ],
    )
    expected = [(pytest.approx(5025 * 0.97 - 20, abs=1),), (1e300,)]
    assert (
        to_sorted_tuples(model.predict(held_out_df), "predicted_altitude") == expected
    )


def test_forecast_outperforms_mean_baseline(spark, data_root):
    forecast_df = forecast.forecast_traffic(
        dataset.silver(spark, f"{data_root}/sf0.1"), estimates.FORECAST_DAY
    )
    errors = forecast.total_errors(forecast_df)
    assert errors["forecast_error"] < errors["baseline_error"]


def test_forecast_captures_daily_seasonality_without_data_leakage(spark):
    ground_rows = [
        make_silver_row(
            "a0", hour * SECONDS_PER_HOUR, on_ground=True, origin_country="Grounded"
        )
        for hour in range(-48, 0)
    ]
    airborne_rows = [
        make_silver_row(
            "a1", day * SECONDS_PER_DAY + 9 * SECONDS_PER_HOUR + n, origin_country=None
        )
        for day in (-2, -1)
        for n in range(3)
    ]
    forecast_day_rows = [
        make_silver_row("a1", 5 * SECONDS_PER_HOUR, origin_country=None),
        make_silver_row("a2", 0, origin_country="Newcomer"),
    ]
    forecast_df = forecast.forecast_traffic(
        silver(spark, ground_rows + airborne_rows + forecast_day_rows), timestamp_at(0)
    ).drop("baseline")
    assert_same_rows(
        forecast_df,
        [
            (
                None,
                timestamp_at(hour * SECONDS_PER_HOUR),
                int(hour == 5),
                3.0 * (hour == 9),
            )
            for hour in range(24)
        ],
    )


def test_next_position_model_outperforms_last_position_baseline(spark, sample_dir):
    predictions_df = estimates.next_position_model(spark, sample_dir)
    rows = records(
        predictions_df.join(dataset.silver(spark, sample_dir), ["icao24", "event_time"])
    )
    model_error, baseline_error = (
        median(
            great_circle_distance_km(
                row[lat_col], row[lon_col], row["next_latitude"], row["next_longitude"]
            )
            for row in rows
        )
        for lat_col, lon_col in (
            ("predicted_latitude", "predicted_longitude"),
            ("latitude", "longitude"),
        )
    )
    assert len(rows) > 1000 and model_error <= baseline_error / 4


def test_every_held_out_example_gets_valid_coordinates(spark, awkward_dir):
    predictions = estimates.next_position_model(spark, awkward_dir).toArrow()
    held_out_sql = """
        SELECT icao24, event_time, epoch(lead(event_time) OVER track - event_time)::BIGINT AS seconds_ahead,
               lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
        FROM silver_history WHERE event_time IS NOT NULL WINDOW track AS (PARTITION BY icao24 ORDER BY event_time)
        QUALIFY NOT on_ground AND isfinite(velocity) AND isfinite(true_track) AND seconds_ahead BETWEEN 60 AND 600
            AND lead(event_time) OVER track >= '2024-03-02 00:00:00+00'
    """
    assert_same_rows(predictions.select(range(5)), run_sql(awkward_dir, held_out_sql))
    for row in records(predictions):
        assert (
            abs(row["predicted_latitude"]) <= 90
            and abs(row["predicted_longitude"]) <= 180
        )


def test_untrained_model_uses_dead_reckoning_across_antimeridian(spark):
    track = [
        make_silver_row("a1", second, latitude=0.0, longitude=179.9, true_track=90.0)
        for second in (0, 300)
    ]
    examples_df = next_position.examples(silver(spark, track))
    predictions_df = next_position.NextPositionModel.fit(
        examples_df.where(F.lit(False))
    ).predict(examples_df)
    expected = [(0.0, 179.9 + math.degrees(60 / 6371) - 360)]
    assert_same_rows(
        predictions_df.select("predicted_latitude", "predicted_longitude"), expected
    )


def test_repairs_isolated_glitches_but_preserves_sustained_anomalies(spark):
    expected_rows = make_flight_reports("a1", (0, 10), (0, 20))
    for row in expected_rows[7:9]:
        row.update(altitude_ft=90_000.0)
    # Inject two glitches, the second at midnight.
    glitches = {2: {"velocity_kmh": 5000.0}, 5: {"latitude": 40.0, "altitude_ft": 0.0}}
    input_rows = [
        row | glitches.get(index, {}) for index, row in enumerate(expected_rows)
    ]
    repaired_df = repair_glitches(
        silver(spark, [*input_rows, make_silver_row("a1", None)])
    )
    assert_same_rows(repaired_df.drop("repaired"), silver(spark, expected_rows))
    assert to_sorted_tuples(repaired_df.where("repaired"), "event_time") == [
        (timestamp_at(-900),),
        (timestamp_at(0),),
    ]


def test_flags_only_injected_anomalous_flights(spark):
    rng = random.Random(2)
    normal_rows = [
        row
        for index in range(200)
        for row in make_flight_reports(
            f"n{index}",
            (40, -100),
            (40, -92 + rng.random()),
            altitude_ft=rng.uniform(3e4, 4e4),
        )
    ]
    zigzag_rows = make_flight_reports("zigzag", (40, -100), (40, -99.5))
    for row in zigzag_rows[1::2]:
        row.update(latitude=40.65, true_track=260.0)
    high_altitude_rows = make_flight_reports(
        "too high", (40, -100), (40, -91.5), altitude_ft=120_000.0
    )
    high_speed_rows = make_flight_reports(
        "too fast", (40, -100), (40, -70), velocity_kmh=3000.0
    )
    normal_rows[5].update(latitude=0.0, longitude=0.0, altitude_ft=120_000.0)
    scores_df = unusual.score_flight_anomalies(
        silver(spark, normal_rows + zigzag_rows + high_altitude_rows + high_speed_rows)
    )
    expected = [("zigzag", "path"), ("too high", "height"), ("too fast", "speed")]
    assert_same_rows(
        scores_df.where("is_unusual").select("icao24", "main_aspect"), expected
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_every_flight_is_scored_and_anomaly_rate_is_low(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = estimates.unusual_flights(spark, data_dir).toArrow()
    assert_same_rows(
        scores.select(range(5)), run_sql(data_dir, FLIGHT_LEGS_SQL).select(range(5))
    )
    assert np.isfinite(scores["score"].to_numpy()).all()
    assert scores["is_unusual"].to_numpy().mean() < 0.15


def test_corridors_match_synthetic_routes_and_preserve_direction(spark):
    routes = [
        ((40, -100), (40, -90)),
        ((40, -90), (40, -100)),
        ((0, 180), (6, 188)),
        ((40, -100), (40, -90)),
    ]
    rows = [
        {**row, "longitude": (row["longitude"] + 180) % 360 - 180}
        for route_index, (start, end) in enumerate(routes)
        for offset in range(-5, 6)
        for row in make_flight_reports(
            f"r{route_index}n{offset}",
            np.add(start, offset / 50),
            np.add(end, offset / 50),
            200 * offset,
        )
    ]
    for offset, detour_row in enumerate(rows[-121:]):
        detour_row["latitude"] += 3 - 0.6 * abs(offset % 11 - 5)
    rows[5].update(latitude=0.0, longitude=0.0, altitude_ft=None)
    short_flight_rows = [
        row
        for index in range(5)
        for row in make_flight_reports(f"hop{index}", (40, -100), (40, -99.6))
    ]
    round_trip_rows = (
        make_flight_reports("round trip", (30, -100), (35, -100))
        + make_flight_reports("round trip", (35, -100), (30, -100), 1500)[1:]
    )
    reports_df = silver(
        spark,
        rows
        + short_flight_rows
        + round_trip_rows
        + make_flight_reports("one-off", (30, -100), (34, -96)),
    )

    centrelines = defaultdict(list)
    for point in records(
        corridors.find_air_corridors(reports_df, waypoints=3).orderBy("point_number")
    ):
        assert (
            point["is_corridor"] == (point["flights"] >= 3) and point["spread_km"] < 15
        )
        position = round(point["latitude"]), round(point["longitude"]) % 360
        centrelines[point["corridor_id"], point["flights"]].append(position)
    assert sorted(
        (flight_count, centreline)
        for (_, flight_count), centreline in centrelines.items()
    ) == [
        (1, [(30, 260), (32, 262), (34, 264)]),
        (1, [(30, 260), (35, 260), (30, 260)]),
        (5, [(40, 260), (40, 260), (40, 260)]),
        (11, [(0, 180), (3, 184), (6, 188)]),
        (11, [(40, 260), (40, 265), (40, 270)]),
        (11, [(40, 260), (43, 265), (40, 270)]),
        (11, [(40, 270), (40, 265), (40, 260)]),
    ]


def test_corridors_split_legs_at_implausible_jumps_and_keep_single_report_tracks(spark):
    shared_icao24_rows = make_flight_reports(
        "shared", (40, -100), (40, -95)
    ) + make_flight_reports("shared", (10, 20), (15, 20), 1800)
    points_df = corridors.find_air_corridors(
        silver(
            spark, [*shared_icao24_rows, make_silver_row("lone", 0, latitude=-30.0)]
        ),
        waypoints=2,
    )
    expected = [(1, 40.0, -100.0), (2, 40.0, -95.0), (1, 10.0, 20.0), (2, 15.0, 20.0)]
    expected += [(1, -30.0, -100.0), (2, -30.0, -100.0)]
    assert_same_rows(
        points_df.select("point_number", "latitude", "longitude"), expected
    )


def test_every_leg_in_smallest_sample_is_assigned_to_a_cluster(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    track_counts = Counter(
        to_sorted_tuples(
            corridors.resample_tracks(dataset.silver(spark, data_dir), 7), "icao24"
        )
    )
    assert (
        track_counts
        >= Counter(to_sorted_tuples(run_sql(data_dir, FLIGHT_LEGS_SQL), "icao24"))
        != Counter()
    )
    flights_per_waypoint_df = (
        estimates.air_corridors(spark, data_dir).groupBy("point_number").sum("flights")
    )
    assert to_sorted_tuples(flights_per_waypoint_df) == [
        (point_number, track_counts.total()) for point_number in range(1, 8)
    ]


def test_arrival_time_model_outperforms_median_baseline_eightfold(spark, sample_dir):
    rows = records(estimates.arrival_time_model(spark, sample_dir))
    baseline_seconds = median(row["remaining_seconds"] for row in rows)
    model_error = median(
        abs(row["predicted_seconds"] - row["remaining_seconds"]) for row in rows
    )
    assert len(rows) > 1000 and 8 * model_error < median(
        abs(baseline_seconds - row["remaining_seconds"]) for row in rows
    )


def test_predicts_arrival_time_for_every_airborne_trip_report_without_training_data(
    spark, tmp_path
):
    airfields = [
        make_box(1, "airfield", 39, 41, -101, -99),
        make_box(2, "airfield", 39, 41, -91, -89),
    ]
    edge_cases = {
        100: {"velocity_kmh": None, "altitude_ft": math.nan},
        3700: {"latitude": 0.0, "velocity_kmh": 0.0},
    }
    excluded_reports = {200: {"on_ground": None}, 300: {"callsign": "OTHER"}, 4100: {}}
    ground_reports = {
        0: {"on_ground": True},
        4000: {"on_ground": True, "longitude": -90.0},
    }
    rows = [
        make_silver_row("a1", second, callsign="ONE") | overrides
        for second, overrides in (
            edge_cases | excluded_reports | ground_reports
        ).items()
    ]
    data_dir = write_data_dir(tmp_path, silver_history=rows, bounding_boxes=airfields)
    predictions = to_sorted_tuples(estimates.arrival_time_model(spark, data_dir))
    assert [row[:4] for row in predictions] == [
        ("a1", timestamp_at(100), 2, 3900),
        ("a1", timestamp_at(3700), 2, 300),
    ]
    assert [row[4] for row in predictions] == pytest.approx([3900, 300], abs=200)


def test_tracks_across_a_cell_boundary_share_a_corridor(spark):
    rows = [
        row
        for n in range(6)
        for row in make_flight_reports(
            f"a{n}", (40.45 + n / 50, 179.45 + n / 50), (40, 170)
        )
    ]
    assert set(
        to_sorted_tuples(corridors.find_air_corridors(silver(spark, rows)), "flights")
    ) == {(6,)}


def test_sample_corridors_have_low_average_spread(spark, sample_dir):
    points = records(estimates.air_corridors(spark, sample_dir))
    assert (
        np.average(
            [point["spread_km"] for point in points],
            weights=[point["flights"] for point in points],
        )
        < 60
    )
