"""Predict the remaining flight time of an airborne aircraft with a known destination."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_HOUR, period_index, seconds_between
from airtraffic.functions.columns import clamp, finite_or_null
from airtraffic.functions.geo import distance_km, get_position
from airtraffic.models.fitting import fit_robust_linear, linear_combination
from airtraffic.operators.airfields import detect_trips_with_callsign
from airtraffic.operators.clean import filter_airborne
from airtraffic.operators.relational import materialize_lookup
from airtraffic.schemas import CONTACT_KEYS

CRUISE_KMH, CRUISE_FT = 800.0, 35_000.0
FLYABLE_KMH = (150.0, 1200.0)
FLYABLE_FT = (0.0, 45_000.0)
TYPICAL_ERROR_SECONDS = 200.0
# A position is an outlier if passing through it adds more than this distance to the direct route.
MAX_DETOUR_KM = 300.0


def build_examples(silver_df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Build one example per airborne report of a trip, with `km_to_go` and the label `remaining_seconds`.

    The join key includes the hour, so an address and callsign shared by many aircraft does not become a hot key.
    """
    centre = F.struct(
        _box_midpoint("lat", 90).alias("latitude"),
        _box_midpoint("lon", 180).alias("longitude"),
    )
    airfields_df = materialize_lookup(boxes.select("box_id", centre.alias("centre")))
    trips_df = detect_trips_with_callsign(silver_df, boxes)
    for endpoint in ("origin", "destination"):
        trips_df = trips_df.join(
            airfields_df.toDF(f"{endpoint}_box_id", endpoint), f"{endpoint}_box_id"
        )
    trips_df = trips_df.withColumn(
        "hour",
        F.explode(
            F.sequence(
                period_index("departed_at", SECONDS_PER_HOUR),
                period_index("arrived_at", SECONDS_PER_HOUR),
            )
        ),
    )

    origin = get_position("origin")
    destination = get_position("destination")
    route_km = distance_km(origin, destination)
    direct_km = distance_km(get_position(), destination)
    is_outlier = (
        distance_km(origin, get_position()) + direct_km > route_km + MAX_DETOUR_KM
    )
    time_based_km = F.greatest(
        route_km
        - seconds_between("departed_at", "event_time") / SECONDS_PER_HOUR * CRUISE_KMH,
        F.lit(0.0),
    )
    return (
        filter_airborne(silver_df)
        .withColumn("hour", period_index("event_time", SECONDS_PER_HOUR))
        .join(trips_df, ["icao24", "callsign", "hour"])
        .filter(
            (F.col("departed_at") < F.col("event_time"))
            & (F.col("event_time") < F.col("arrived_at"))
        )
        .select(
            *CONTACT_KEYS,
            "destination_box_id",
            "arrived_at",
            "velocity_kmh",
            "altitude_ft",
            F.when(is_outlier, time_based_km).otherwise(direct_km).alias("km_to_go"),
            seconds_between("event_time", "arrived_at")
            .cast("bigint")
            .alias("remaining_seconds"),
        )
    )


@dataclass(frozen=True)
class ArrivalModel:
    """A learned correction to the ETA at typical cruise speed. Reported speed has more weight at higher altitudes."""

    coefficients: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "ArrivalModel":
        residual = F.col("remaining_seconds") - _eta_seconds(F.lit(CRUISE_KMH))
        return cls(
            fit_robust_linear(
                df, _features(), [residual], TYPICAL_ERROR_SECONDS, passes=5
            )[0].tolist()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, which is finite and non-negative even when readings are missing."""
        seconds = _eta_seconds(F.lit(CRUISE_KMH)) + linear_combination(
            _features(), self.coefficients
        )
        return df.withColumn("predicted_seconds", F.greatest(seconds, F.lit(0.0)))


def median_errors(
    predictions_df: DataFrame, training_df: DataFrame
) -> dict[str, float | None]:
    """Return the median absolute error in seconds of the model and of always predicting the median training label."""
    median_label = training_df.agg(
        F.percentile_approx("remaining_seconds", 0.5)
    ).first()[0]
    errors = (
        F.percentile_approx(F.abs(prediction - F.col("remaining_seconds")), 0.5).alias(
            name
        )
        for name, prediction in (
            ("model_error", F.col("predicted_seconds")),
            ("baseline_error", F.lit(median_label)),
        )
    )
    return predictions_df.agg(*errors).first().asDict()


def _box_midpoint(axis: str, limit: int) -> Column:
    return (
        clamp(f"{axis}_min", -limit, limit) + clamp(f"{axis}_max", -limit, limit)
    ) / 2


def _eta_seconds(speed_kmh: Column) -> Column:
    return F.col("km_to_go") / speed_kmh * SECONDS_PER_HOUR


def _features() -> list[Column]:
    speed = F.coalesce(
        clamp(finite_or_null("velocity_kmh"), *FLYABLE_KMH), F.lit(CRUISE_KMH)
    )
    scaled_alt = (
        F.coalesce(clamp(finite_or_null("altitude_ft"), *FLYABLE_FT), F.lit(CRUISE_FT))
        / CRUISE_FT
    )
    eta_hours = (
        _eta_seconds(speed_kmh) / SECONDS_PER_HOUR
        for speed_kmh in (F.lit(CRUISE_KMH), speed)
    )
    return [
        term * weight
        for term in (F.lit(1.0), *eta_hours)
        for weight in (F.lit(1.0), scaled_alt, scaled_alt**2)
    ]
