"""Classify reports as grounded or airborne to impute null `on_ground` flags, which Gold counts as neither."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtraffic.functions.columns import finite_or_null, total
from airtraffic.models.fitting import linear_combination, aggregate_to_grid
from airtraffic.sources.scratch import materialize_with_metrics

FEATURE_COLUMNS = ("altitude_ft", "velocity_kmh", "vertical_rate")
# Features are log-scaled, so one step is about 10% of a reading's magnitude.
GRID_STEP = 0.1


@dataclass(frozen=True)
class GroundFlagModel:
    """Logistic regression on log magnitudes and missing-value indicators, with balanced class weights."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, silver_df: DataFrame) -> "GroundFlagModel":
        """Fit on the reports with a non-null `on_ground` flag."""
        on_ground = F.col("on_ground")
        weight = F.col("weight")
        cells_df, class_counts = materialize_with_metrics(
            aggregate_to_grid(
                silver_df.filter(on_ground.isNotNull()),
                _features(),
                GRID_STEP,
                "on_ground",
            ),
            grounded=total(F.when(on_ground, weight)),
            airborne=total(F.when(~on_ground, weight)),
        )
        if not (class_counts["grounded"] and class_counts["airborne"]):
            return cls(
                math.log(
                    (class_counts["grounded"] + 1) / (class_counts["airborne"] + 1)
                ),
                [0.0] * len(_features()),
            )
        class_size = F.when(on_ground, class_counts["grounded"]).otherwise(
            class_counts["airborne"]
        )
        balanced_df = cells_df.withColumns(
            {"label": on_ground.cast("double"), "weight": weight / class_size}
        )
        model = LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
        ).fit(balanced_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def predict(self, silver_df: DataFrame) -> DataFrame:
        """Add `ground_probability` and `predicted_on_ground`, which are never null."""
        probability = 1 / (
            1
            + F.exp(
                -self.intercept - linear_combination(_features(), self.coefficients)
            )
        )
        scored_df = silver_df.withColumn("ground_probability", probability)
        return scored_df.withColumn(
            "predicted_on_ground", F.col("ground_probability") >= 0.5
        )


def recall_by_class(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the recall of the grounded and airborne classes."""
    on_ground = F.col("on_ground")
    is_correct = (F.col("predicted_on_ground") == on_ground).cast("double")
    recall_df = predictions_df.agg(
        F.avg(F.when(on_ground, is_correct)).alias("grounded_recall"),
        F.avg(F.when(~on_ground, is_correct)).alias("airborne_recall"),
    )
    return recall_df.first().asDict()


def _features() -> list[Column]:
    values = [finite_or_null(name) for name in FEATURE_COLUMNS]
    log_magnitudes = [F.zeroifnull(F.log1p(F.abs(value))) for value in values]
    return log_magnitudes + [value.isNull().cast("double") for value in values]
