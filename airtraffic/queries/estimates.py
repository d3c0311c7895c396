"""Approximate aggregations and ML queries. Each predictive model logs evaluation metrics on held-out data."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtraffic.functions.columns import finite_or_null
from airtraffic.models import (
    altitude,
    arrival,
    corridors,
    forecast,
    ground_flag,
    next_position,
    phases,
    unusual,
)
from airtraffic.operators import sketches
from airtraffic.plans.summaries import AIRCRAFT_SKETCHES, rebuild_aircraft_sketches
from airtraffic.queries.workspace import create_bronze_workspace
from airtraffic.schemas import CONTACT_KEYS
from airtraffic.sources import dataset
from airtraffic.sources.scratch import materialize

log = logging.getLogger(__name__)

SILVER_HELD_OUT_FROM = datetime(2024, 3, 2, tzinfo=UTC)
BRONZE_HELD_OUT_FROM = datetime(2024, 3, 9, tzinfo=UTC)
FORECAST_DAY = datetime(2024, 3, 3, tzinfo=UTC)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct aircraft counts per country from stored daily sketches."""
    namespace = create_bronze_workspace(spark, data_dir)
    rebuild_aircraft_sketches(namespace)
    return sketches.estimate_distinct_aircraft(
        namespace.table(AIRCRAFT_SKETCHES).read()
    )


def approx_flight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude and speed quantiles per country to show the distributions behind the Gold averages."""
    return sketches.estimate_flight_quantiles(dataset.silver(spark, data_dir))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent callsigns in Bronze, such as factory defaults, with their counts."""
    return sketches.get_top_callsigns(dataset.bronze(spark, data_dir))


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airborne report to a flight phase by clustering on altitude, speed and vertical rate."""
    silver = dataset.silver(spark, data_dir)
    model = phases.PhaseModel.fit(silver)
    log.info("flight phase centres: %s", model.centres_in_original_units())
    return model.assign(silver)


def ground_flag_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = SILVER_HELD_OUT_FROM
) -> DataFrame:
    """Predict the ground flag for reports that are missing it or fall in the holdout period."""
    silver = dataset.silver(spark, data_dir)
    is_train = F.isnotnull("on_ground") & (F.col("snapshot_ts") < held_out_from)
    predictions = ground_flag.GroundFlagModel.fit(silver.filter(is_train)).predict(
        silver.filter(~is_train)
    )
    log.info(
        "ground flag model on held-out reports: %s",
        ground_flag.recall_by_class(predictions),
    )
    return predictions.select(
        *CONTACT_KEYS, "on_ground", "ground_probability", "predicted_on_ground"
    )


def altitude_fill_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = BRONZE_HELD_OUT_FROM
) -> DataFrame:
    """Predict barometric altitude for airborne rows that are missing it or fall in the holdout period."""
    df = altitude.filter_imputable_rows(dataset.bronze(spark, data_dir))
    is_train = finite_or_null("baro_altitude").isNotNull() & (
        F.col("snapshot_time") < int(held_out_from.timestamp())
    )
    predictions = altitude.AltitudeModel.fit(df.filter(is_train)).predict(
        df.filter(~is_train)
    )
    log.info("altitude model on held-out rows: %s", altitude.median_errors(predictions))
    passthrough_cols = (
        "icao24",
        "last_contact",
        "snapshot_time",
        "geo_altitude",
        "baro_altitude",
    )
    return predictions.select(*passthrough_cols, "predicted_altitude")


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly airborne traffic per country for `day` from prior days and return it with the actuals."""
    hourly_forecast = materialize(
        forecast.forecast_traffic(dataset.silver(spark, data_dir), day)
    )
    log.info("traffic forecast: %s", forecast.total_errors(hourly_forecast))
    return hourly_forecast.drop("baseline")


def next_position_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = SILVER_HELD_OUT_FROM
) -> DataFrame:
    """Predict the aircraft's next reported position for each held-out report."""
    examples = materialize(next_position.examples(dataset.silver(spark, data_dir)))
    is_train = F.col("next_time") < held_out_from
    predictions = next_position.NextPositionModel.fit(
        examples.filter(is_train)
    ).predict(examples.filter(~is_train))
    log.info(
        "next position model on held-out reports: %s",
        next_position.median_errors(predictions),
    )
    return predictions.select(
        *CONTACT_KEYS,
        "seconds_ahead",
        "next_latitude",
        "next_longitude",
        "predicted_latitude",
        "predicted_longitude"
    )


def arrival_time_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = SILVER_HELD_OUT_FROM
) -> DataFrame:
    """Predict the time to landing for each airborne report in the held-out trips."""
    examples = materialize(
        arrival.build_examples(
            dataset.silver(spark, data_dir), dataset.read_boxes(spark, data_dir)
        )
    )
    is_train = F.col("arrived_at") < held_out_from
    predictions = arrival.ArrivalModel.fit(examples.filter(is_train)).predict(
        examples.filter(~is_train)
    )
    log.info(
        "arrival model on held-out trips: %s",
        arrival.median_errors(predictions, examples.filter(is_train)),
    )
    return predictions.select(
        *CONTACT_KEYS, "destination_box_id", "remaining_seconds", "predicted_seconds"
    )


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each flight from its path, altitude and speed."""
    return unusual.score_flight_anomalies(dataset.silver(spark, data_dir))


def air_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flight tracks, compute each cluster's centre line for the map and flag busy clusters as corridors."""
    return corridors.find_air_corridors(dataset.silver(spark, data_dir))
