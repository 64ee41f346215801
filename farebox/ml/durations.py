"""Predict trip duration from the features available at pickup.

Traffic has a multiplicative effect on duration, so the model is linear in log space: a quadratic in
log distance, plus an offset for each weekday hour and each weekend hour.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import rules
from farebox.functions.estimates import rule_minutes
from farebox.ml.linear import LinearModel, fit_linear
from farebox.ml.moments import Moments, compute_moments_by_group
from farebox.operators.splits import split_train_test

_COLUMNS = ("log_miles", "log_miles_squared", "log_minutes")
_SLOTS = 2 * 24

# Shrink each slot's offset towards zero, as if the slot had this many extra trips with zero residual.
_PRIOR_TRIPS = 5


@dataclass(frozen=True)
class DurationModel:
    """Models log duration in minutes as a curve over distance, plus one offset per time slot."""

    curve: LinearModel
    allowances: list[float]

    def transform(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`, clamped so that the implied speed is valid for a clean trip."""
        minutes = F.exp(
            self.curve.prediction() + F.get(F.lit(self.allowances), _time_slot())
        )
        minutes_at_1mph = 60 * F.col("trip_distance")
        min_minutes = minutes_at_1mph / rules.SPEED_RULE.high
        max_minutes = minutes_at_1mph / rules.SPEED_RULE.low
        predicted = F.least(F.greatest(minutes, min_minutes), max_minutes)
        return _with_log_miles(trips).select(
            *trips.columns, predicted.alias("predicted_minutes")
        )


def fit_duration_model(train: DataFrame) -> DurationModel:
    """Fit the distance curve and the time slot offsets in a single scan of clean trips."""
    log_df = _with_log_miles(train).withColumn(
        "log_minutes", F.log("trip_duration_minutes")
    )
    moments_by_slot = compute_moments_by_group(log_df, _COLUMNS, _time_slot())
    curve = fit_linear(Moments.total(_COLUMNS, moments_by_slot.values()))
    slot_offsets = [0.0] * _SLOTS
    for slot, moments in moments_by_slot.items():
        slot_offsets[slot] = (
            -curve.mean_error(moments) * moments.count / (moments.count + _PRIOR_TRIPS)
        )
    return DurationModel(curve, slot_offsets)


def predict_test_durations(df: DataFrame) -> DataFrame:
    """Return each test trip's actual duration, heuristic estimate and model prediction."""
    train, test = split_train_test(df)
    rule_estimate = rule_minutes(F.col("trip_distance"), F.col("pickup_hour")).alias(
        "rule_minutes"
    )
    predictions = fit_duration_model(train).transform(test)
    return predictions.select(
        "row_id", "trip_duration_minutes", rule_estimate, "predicted_minutes"
    )


def _time_slot() -> Column:
    return F.col("is_weekend") * 24 + F.col("pickup_hour")


def _with_log_miles(trips: DataFrame) -> DataFrame:
    log_df = trips.withColumn("log_miles", F.log("trip_distance"))
    return log_df.withColumn(
        "log_miles_squared", F.col("log_miles") * F.col("log_miles")
    )
