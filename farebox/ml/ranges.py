"""Fare quotes with prediction intervals at a configurable coverage level.

Uses split conformal prediction (Lei et al., 2018): the model is fitted on one split of the training
data, and its residuals on the remaining calibration split determine the intervals.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.errors import NoTrainingRowsError, SettingError
from farebox.functions.estimates import rule_minutes
from farebox.ml.fares import fit_baseline
from farebox.ml.features import CLASS_TARGET, FARE_TARGET
from farebox.ml.linear import LinearModel
from farebox.operators.splits import is_validation, split_train_test

DEFAULT_COVERAGE = 0.9


@dataclass(frozen=True)
class QuoteRanges:
    """A fare model with lower and upper residual quantiles, per distance class and overall."""

    model: LinearModel
    errors_by_class: dict[str, list[float]]
    errors: list[float]

    def transform(self, trips_df: DataFrame) -> DataFrame:
        """Add `quoted_fare`, `low_fare` and `high_fare`, clipping the interval bounds at zero."""
        quantiles = F.lit(self.errors)
        for class_name, class_quantiles in self.errors_by_class.items():
            quantiles = F.when(
                F.col(CLASS_TARGET) == class_name, F.lit(class_quantiles)
            ).otherwise(quantiles)
        low, high = (
            F.greatest(F.col("quoted_fare") + quantiles[index], F.lit(0.0))
            for index in (0, 1)
        )
        return _with_quote(trips_df, self.model).withColumns(
            {"low_fare": low, "high_fare": high}
        )


def fit_quote_ranges(
    train_df: DataFrame, coverage: float = DEFAULT_COVERAGE
) -> QuoteRanges:
    """Fit the baseline model and calibrate its prediction intervals in two scans.

    Residuals are rounded to the cent and counted before computing quantiles. The cleaning limits
    bound the number of distinct values, so task memory does not grow with the number of trips.
    """
    if not 0 < coverage < 1:
        raise SettingError(f"The coverage must lie between 0 and 1, unlike {coverage}")
    model = fit_baseline(train_df.filter(~is_validation()))
    residual = F.rint((F.col(FARE_TARGET) - F.col("quoted_fare")) * 100) / 100
    tail_probability = (1 - coverage) / 2
    quantiles_by_class = dict(
        _with_quote(train_df.filter(is_validation()), model)
        .groupBy(CLASS_TARGET, residual.alias("error"))
        .count()
        .rollup(CLASS_TARGET)
        .agg(
            F.percentile(
                "error", [tail_probability, 1 - tail_probability], F.col("count")
            )
        )
        .collect()
    )
    overall_quantiles = quantiles_by_class.pop(None, None)
    if overall_quantiles is None:
        raise NoTrainingRowsError
    return QuoteRanges(model, quantiles_by_class, overall_quantiles)


def predict_test_ranges(df: DataFrame, coverage: float = DEFAULT_COVERAGE) -> DataFrame:
    """Return the actual fare, quoted fare and prediction interval for each test trip."""
    train_df, test_df = split_train_test(df)
    quoted_df = fit_quote_ranges(train_df, coverage).transform(test_df)
    return quoted_df.select(
        "row_id", CLASS_TARGET, FARE_TARGET, *quoted_df.drop(*test_df.columns).columns
    )


def _with_quote(trips_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add `quoted_fare` using an estimated duration, as the live job must at pickup time."""
    estimated_minutes = rule_minutes(F.col("trip_distance"), F.col("pickup_hour"))
    pickup_model = model.with_feature_renamed("trip_duration_minutes", "_rule_minutes")
    estimated_df = trips_df.withColumn("_rule_minutes", estimated_minutes)
    return estimated_df.select(
        *trips_df.columns, pickup_model.prediction().alias("quoted_fare")
    )
