"""Cluster reports into flight phases such as climb, cruise and descent, as an alternative to fixed altitude bands."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import all_of, is_finite
from airtraffic.models.fitting import fit_kmeans, aggregate_to_grid, squared_distance
from airtraffic.operators.clean import filter_airborne
from airtraffic.schemas import CONTACT_KEYS

FEATURE_COLUMNS = ("altitude_ft", "velocity_kmh", "vertical_rate")
# In standard deviations.
GRID_STEP = 0.1


@dataclass(frozen=True)
class PhaseModel:
    """k-means centres of the standardised features. Phases are numbered by ascending centre altitude."""

    means: np.ndarray
    deviations: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, silver_df: DataFrame, num_phases: int = 6) -> "PhaseModel":
        reports_df = _filter_valid_airborne(silver_df)
        stats_df = reports_df.agg(
            *(
                F.zeroifnull(agg_fn(name))
                for agg_fn in (F.avg, F.stddev_pop)
                for name in FEATURE_COLUMNS
            )
        )
        means, stddevs = np.reshape(stats_df.first(), (2, len(FEATURE_COLUMNS)))
        model = fit_kmeans(
            aggregate_to_grid(
                reports_df, _standardise_features(means, stddevs), GRID_STEP
            ),
            num_phases,
        )
        centres = (
            sorted(map(tuple, model.clusterCenters()))
            if model
            else [(0.0,) * len(FEATURE_COLUMNS)]
        )
        return cls(means, stddevs, np.array(centres))

    def centres_in_original_units(self) -> list[dict[str, float]]:
        return [
            dict(zip(FEATURE_COLUMNS, centre))
            for centre in (self.centres * self.deviations + self.means).tolist()
        ]

    def assign(self, silver_df: DataFrame) -> DataFrame:
        """Return each airborne report whose three features are finite, with the `phase` of the nearest centre."""
        scaled_cols = [f"scaled_{name}" for name in FEATURE_COLUMNS]
        candidates = (
            F.struct(
                squared_distance(scaled_cols, centre).alias("distance"),
                F.lit(phase).alias("phase"),
            )
            for phase, centre in enumerate(self.centres)
        )
        reports_df = _filter_valid_airborne(silver_df).withColumns(
            dict(zip(scaled_cols, _standardise_features(self.means, self.deviations)))
        )
        return reports_df.select(
            *CONTACT_KEYS,
            *FEATURE_COLUMNS,
            F.array_min(F.array(*candidates))["phase"].alias("phase"),
        )


def _filter_valid_airborne(silver_df: DataFrame) -> DataFrame:
    return filter_airborne(silver_df).filter(all_of(map(is_finite, FEATURE_COLUMNS)))


def _standardise_features(means: np.ndarray, stddevs: np.ndarray) -> list[Column]:
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURE_COLUMNS, means.tolist(), stddevs.tolist())
    ]
