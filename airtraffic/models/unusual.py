"""Anomaly scoring for flights, based on how far their path, altitude and speed deviate from normal flights."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.clock import SECONDS_PER_HOUR, seconds_between
from airtraffic.functions.columns import clamp, finite_or_null
from airtraffic.functions.geo import distance_km, get_position, normalize_angle
from airtraffic.models.fitting import fit_kmeans, aggregate_to_grid, squared_distance
from airtraffic.operators.glitches import repair_glitches
from airtraffic.operators.timeline import AIRCRAFT_KEYS, summarize_runs
from airtraffic.operators.tracks import compute_leg_steps
from airtraffic.sources.scratch import materialize

FEATURE_GROUPS = {
    "path": ("detour", "turning"),
    "height": ("ceiling", "porpoising"),
    "speed": ("top_speed", "pace"),
}
FEATURE_COLUMNS = [
    feature for features in FEATURE_GROUPS.values() for feature in features
]

# Lower bound on a feature's scale. Features are log-scaled, so differences below about 10% never carry much weight.
MIN_SPREAD = 0.1
# Interdecile range (10th to 90th percentile) of the standard normal distribution.
NORMAL_INTERDECILE = 2.563
# For training, standardised features are clipped to this limit and aggregated to a grid with this step size.
TRAINING_LIMIT = 4.0
GRID_STEP = 0.25


def compute_flight_features(silver: DataFrame) -> DataFrame:
    """Return one row per flight leg with its log-scaled features. A feature that cannot be measured is null.

    * `detour`: extra distance flown relative to the direct distance. `turning`: total heading change, in half turns.
    * `ceiling`: maximum altitude. `porpoising`: altitude gained and lost beyond one climb and one descent.
    * `top_speed`: maximum reported speed. `pace`: average speed derived from the positions.

    Isolated faulty readings do not reflect the flight, so they are repaired first and only counted in `glitches`.
    """
    reports = repair_glitches(silver).withColumn(
        "true_track", finite_or_null("true_track")
    )
    steps = compute_leg_steps(reports, carry=("altitude_ft", "true_track"))
    track_point = F.struct("event_time", "latitude", "longitude")
    measures = {
        "first": (F.min, track_point),
        "last": (F.max, track_point),
        "reports": (F.sum, F.lit(1)),
        "glitches": (F.sum, F.col("repaired").cast("int")),
        "flown_km": (F.sum, "step_km"),
        "turned": (
            F.sum,
            F.abs(normalize_angle(F.col("true_track") - F.col("before.true_track"))),
        ),
        "lowest": (F.min, "altitude_ft"),
        "highest": (F.max, "altitude_ft"),
        "up_and_down": (
            F.sum,
            F.abs(F.col("altitude_ft") - F.col("before.altitude_ft")),
        ),
        "fastest": (F.max, "velocity_kmh"),
    }
    direct_km = distance_km(get_position("first"), get_position("last"))
    hours = seconds_between("first.event_time", "last.event_time") / SECONDS_PER_HOUR
    raw_features = {
        "detour": (F.col("flown_km") - direct_km) / (direct_km + 10),
        "turning": F.col("turned") / 180,
        "ceiling": F.col("highest") / 5000,
        "porpoising": (F.col("up_and_down") - 2 * (F.col("highest") - F.col("lowest")))
        / 10_000,
        "top_speed": F.col("fastest") / 100,
        "pace": F.try_divide("flown_km", hours) / 100,
    }
    return summarize_runs(steps, AIRCRAFT_KEYS, F.isnull("before"), measures).select(
        "icao24",
        F.col("run_number").alias("leg_number"),
        F.col("first.event_time").alias("start_time"),
        F.col("last.event_time").alias("end_time"),
        "reports",
        "glitches",
        *(
            F.log1p(clamp(raw_features[feature], 0.0, 1e9)).alias(feature)
            for feature in FEATURE_COLUMNS
        ),
    )


def score_flight_anomalies(
    silver: DataFrame,
    num_clusters: int = 8,
    min_cluster_share: float = 0.05,
    threshold: float = 6.0,
) -> DataFrame:
    """Return each flight leg with its anomaly `score`, a score per feature group, and the top contributing group.

    Airliners, light aircraft and short hops have different normal behaviour, so legs are clustered on robustly
    standardised features. Each cluster with at least `min_cluster_share` of the legs is a normal profile. A leg's
    score is its distance to the nearest normal profile, and `is_unusual` is true if the score exceeds `threshold`.
    """
    legs = materialize(compute_flight_features(silver))
    deciles = legs.agg(
        *(F.percentile_approx(feature, [0.1, 0.5, 0.9]) for feature in FEATURE_COLUMNS)
    ).first()
    legs = legs.withColumns(
        {
            feature: _standardise_feature(feature, values)
            for feature, values in zip(FEATURE_COLUMNS, deciles)
        }
    )

    nearest = F.array_min(
        F.array(
            *map(
                _profile_distances,
                _fit_normal_profiles(legs, num_clusters, min_cluster_share),
            )
        )
    )
    contributions = (
        F.struct(F.col(f"nearest.{group}").alias("part"), F.lit(group).alias("name"))
        for group in FEATURE_GROUPS
    )
    score = F.sqrt("nearest.all")
    return legs.withColumn("nearest", nearest).select(
        *(name for name in legs.columns if name not in FEATURE_COLUMNS),
        *(
            F.sqrt(f"nearest.{group}").alias(f"{group}_score")
            for group in FEATURE_GROUPS
        ),
        score.alias("score"),
        F.greatest(*contributions)["name"].alias("main_aspect"),
        (score > threshold).alias("is_unusual"),
    )


def _standardise_feature(feature: str, deciles: list[float] | None) -> Column:
    """Return the feature's robust z-score, centred on the median. Nulls are imputed as 0, i.e. the median."""
    low, median, high = deciles or (0.0, 0.0, 0.0)
    return F.zeroifnull(
        (F.col(feature) - median) / max((high - low) / NORMAL_INTERDECILE, MIN_SPREAD)
    )


def _fit_normal_profiles(
    legs: DataFrame, num_clusters: int, min_cluster_share: float
) -> list[np.ndarray]:
    cells = aggregate_to_grid(
        legs,
        [
            clamp(feature, -TRAINING_LIMIT, TRAINING_LIMIT)
            for feature in FEATURE_COLUMNS
        ],
        GRID_STEP,
    )
    model = fit_kmeans(cells, num_clusters)
    if model is None:
        return [np.zeros(len(FEATURE_COLUMNS))]
    cluster_sizes = dict(
        model.transform(cells).groupBy("prediction").sum("weight").collect()
    )
    min_size = min(
        min_cluster_share * sum(cluster_sizes.values()), max(cluster_sizes.values())
    )
    return [
        centre
        for index, centre in enumerate(model.clusterCenters())
        if cluster_sizes.get(index, 0) >= min_size
    ]


def _profile_distances(profile: np.ndarray) -> Column:
    """Return a struct of a leg's squared distances to a profile, over `all` features and per feature group."""
    centre = dict(zip(FEATURE_COLUMNS, profile))
    groups = {"all": FEATURE_COLUMNS, **FEATURE_GROUPS}
    distances = (
        squared_distance(group, [centre[feature] for feature in group]).alias(name)
        for name, group in groups.items()
    )
    return F.struct(*distances)
