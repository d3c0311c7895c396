"""Predict an aircraft's position at its next report, to update the map between polls."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import seconds_between
from airtraffic.functions.columns import clamp, finite_or_null, is_finite
from airtraffic.functions.geo import (
    Position,
    bearing,
    distance_km,
    get_position,
    normalize_angle,
    destination_point,
)
from airtraffic.models.fitting import fit_robust_linear, linear_combination
from airtraffic.operators.clean import filter_airborne
from airtraffic.operators.timeline import with_neighbours
from airtraffic.schemas import CONTACT_KEYS

HORIZON_SECONDS = (60, 600)
TYPICAL_ERROR_KM = 2.0
MAX_SPEED_M_S = 400.0


def examples(silver_df: DataFrame) -> DataFrame:
    """Return airborne reports with speed, heading and a next report within the horizon, labelled with its position.

    `turn_rate` and `acceleration` are derived from the previous report and default to 0 if there is no recent one.
    """
    reports_df = with_neighbours(
        silver_df,
        HORIZON_SECONDS[1],
        before=("velocity", "true_track"),
        after=("latitude", "longitude"),
    )
    seconds_ahead = seconds_between("event_time", "after.event_time")

    def compute_rate(delta: Column) -> Column:
        return F.zeroifnull(
            finite_or_null(
                F.try_divide(delta, seconds_between("before.event_time", "event_time"))
            )
        )

    return (
        filter_airborne(reports_df)
        .filter(
            is_finite("velocity")
            & is_finite("true_track")
            & seconds_ahead.between(*HORIZON_SECONDS)
        )
        .select(
            *CONTACT_KEYS,
            "latitude",
            "longitude",
            "velocity",
            "true_track",
            F.zeroifnull(finite_or_null("vertical_rate")).alias("vertical_rate"),
            compute_rate(
                normalize_angle(F.col("true_track") - F.col("before.true_track"))
            ).alias("turn_rate"),
            compute_rate(F.col("velocity") - F.col("before.velocity")).alias(
                "acceleration"
            ),
            seconds_ahead.cast("bigint").alias("seconds_ahead"),
            F.col("after.event_time").alias("next_time"),
            F.col("after.latitude").alias("next_latitude"),
            F.col("after.longitude").alias("next_longitude"),
        )
    )


@dataclass(frozen=True)
class NextPositionModel:
    """Dead reckoning with learned along-track and cross-track corrections for climbs, turns and speed changes."""

    along: list[float]
    across: list[float]

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "NextPositionModel":
        flown_km = distance_km(get_position(), _prefixed_position("next"))
        bearing_offset = F.radians(
            bearing(get_position(), _prefixed_position("next")) - F.col("true_track")
        )
        corrections = [
            flown_km * F.cos(bearing_offset) - _dead_reckoning_km(),
            flown_km * F.sin(bearing_offset),
        ]
        return cls(
            *fit_robust_linear(
                examples_df, _features(), corrections, TYPICAL_ERROR_KM
            ).tolist()
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add `predicted_latitude` and `predicted_longitude`, using only `seconds_ahead` from the next report."""
        along_km = F.col("along_km")
        across_km = F.col("across_km")
        predicted = destination_point(
            get_position(),
            F.col("true_track") + F.degrees(F.atan2(across_km, along_km)),
            F.hypot(along_km, across_km),
        )
        return (
            examples_df.withColumn(
                "along_km",
                _dead_reckoning_km() + linear_combination(_features(), self.along),
            )
            .withColumn("across_km", linear_combination(_features(), self.across))
            .withColumns(
                {
                    "predicted_latitude": predicted.latitude,
                    "predicted_longitude": predicted.longitude,
                }
            )
            .drop("along_km", "across_km")
        )


def median_errors(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the median position error in kilometres of the model and of a last-known-position baseline."""
    errors = (
        F.percentile_approx(
            distance_km(prediction, _prefixed_position("next")), 0.5
        ).alias(name)
        for name, prediction in (
            ("model_error_km", _prefixed_position("predicted")),
            ("standstill_error_km", get_position()),
        )
    )
    return predictions_df.agg(*errors).first().asDict()


def _prefixed_position(prefix: str) -> Position:
    return Position(F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude"))


def _dead_reckoning_km() -> Column:
    return clamp("velocity", 0.0, MAX_SPEED_M_S) * F.col("seconds_ahead") / 1000


def _features() -> list[Column]:
    """Return distance features in kilometres, clamped so that a single outlier cannot dominate the fit."""
    seconds = F.col("seconds_ahead")
    baseline_km = _dead_reckoning_km()
    turn_angle = F.radians(clamp(F.col("turn_rate") * seconds, -90.0, 90.0))
    return [
        baseline_km,
        baseline_km * clamp("vertical_rate", 0.0, 20.0) / 20,
        baseline_km * clamp("vertical_rate", -20.0, 0.0) / 20,
        baseline_km * clamp(turn_angle, -0.1, 0.1),
        baseline_km * turn_angle**2,
        clamp("acceleration", -0.5, 0.5) * seconds**2 / 2000,
    ]
