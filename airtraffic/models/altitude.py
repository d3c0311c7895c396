"""Impute missing barometric altitude from satellite altitude, so those reports do not default to the top band."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import clamp, is_finite
from airtraffic.models.fitting import fit_robust_linear, linear_combination
from airtraffic.operators.clean import filter_airborne, valid_rows

TYPICAL_ERROR_METRES = 50.0
# The correction is not extrapolated beyond these altitudes.
VALID_ALTITUDE_RANGE_METRES = (-500.0, 20_000.0)


def filter_imputable_rows(bronze_df: DataFrame) -> DataFrame:
    """Return the raw rows that are valid, airborne and have a finite satellite altitude."""
    return filter_airborne(valid_rows(bronze_df)).filter(is_finite("geo_altitude"))


@dataclass(frozen=True)
class AltitudeModel:
    """Predicts barometric altitude as the satellite altitude plus a learned correction.

    The two altitudes diverge with height, at a rate that depends on air temperature and therefore on latitude.
    """

    coefficients: list[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "AltitudeModel":
        """Fit on the rows from `filter_imputable_rows` that have a barometric altitude."""
        residual = F.col("baro_altitude") - F.col("geo_altitude")
        coefficients = fit_robust_linear(
            df.filter(is_finite(residual)),
            _features(),
            [residual],
            TYPICAL_ERROR_METRES,
        )
        return cls(coefficients[0].tolist())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_altitude`, in metres, to rows from `filter_imputable_rows`."""
        return df.withColumn(
            "predicted_altitude",
            F.col("geo_altitude") + linear_combination(_features(), self.coefficients),
        )


def median_errors(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the median absolute error in metres of the model and of the uncorrected satellite altitude."""
    errors = (
        F.percentile_approx(
            F.abs(F.col(prediction_col) - F.col("baro_altitude")), 0.5
        ).alias(name)
        for name, prediction_col in (
            ("model_error", "predicted_altitude"),
            ("geo_altitude_error", "geo_altitude"),
        )
    )
    return (
        predictions_df.filter(is_finite("baro_altitude")).agg(*errors).first().asDict()
    )


def _features() -> list[Column]:
    scaled_alt = clamp("geo_altitude", *VALID_ALTITUDE_RANGE_METRES) / 10_000
    scaled_abs_lat = F.abs("latitude") / 45
    return [
        F.lit(1.0),
        scaled_alt,
        scaled_alt * scaled_abs_lat,
        scaled_alt * scaled_abs_lat**2,
        scaled_alt**2,
    ]
