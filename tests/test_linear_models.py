"""Tests comparing the linear fare models with brute-force reference fits and Spark ML."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from farebox.errors import NoTrainingRowsError
from farebox.ml import estimators, linear
from farebox.ml.fares import fit_baseline, fit_robust, fit_zone_tariffs
from farebox.ml.features import FARE_COLUMNS, FARE_FEATURES, scale_features
from farebox.ml.huber import fit_huber
from farebox.ml.linear import fit_linear
from farebox.ml.moments import compute_moments
from farebox.ml.ranges import predict_test_ranges
from farebox.ml.tuning import PENALTY_GRID
from farebox.operators.cleaning import clean_trips
from farebox.queries import live, models, places
from farebox.queries.inputs import CLEANING_SQL, load_model_rows
from tests.brute_force import (
    build_design_matrix,
    elastic_net,
    huber,
    score_linear_model,
    scores,
    split,
)
from tests.building import make_dataframe, write_parquet_file, make_trip
from tests.comparing import as_pandas, connect_duckdb


def test_baseline_coefficients_minimise_ridge_objective(spark, data_dir, model):
    actual = dict(models.ridge_fare_coefficients(spark, data_dir).collect())
    expected = dict(zip(["intercept", *FARE_FEATURES], elastic_net(split(model)[0])))
    assert actual == approx(expected, abs=1e-8)


def test_grid_coefficients_minimise_elastic_net_objective(spark, data_dir, model):
    train, _ = split(model)
    actual = as_pandas(
        models.elastic_net_fare_coefficients(spark, data_dir), "feature_name"
    )
    assert len(actual) == 36 and set(actual.train_rows) == {len(train)}
    for penalty, rows in actual.groupby(["reg_param", "elastic_net"]):
        by_feature = rows.set_index("feature_name").loc[list(FARE_FEATURES)]
        expected = elastic_net(train, *penalty)[1:]
        assert by_feature.coefficient.to_numpy() == approx(expected, abs=1e-8)
        stddevs = build_design_matrix(train)[:, 1:].std(axis=0)
        assert by_feature.scaled_coefficient.to_numpy() == approx(
            expected * stddevs, abs=1e-8
        )


@pytest.mark.parametrize("penalty", PENALTY_GRID[2:])
def test_fit_from_moments_matches_spark_ml(spark, small_dir, penalty):
    trips_df = load_model_rows(spark, small_dir)
    prediction = fit_linear(
        compute_moments(trips_df, FARE_COLUMNS), penalty
    ).prediction()
    spark_ml_df = (
        estimators.build_scaled_regression(penalty).fit(trips_df).transform(trips_df)
    )
    assert (
        spark_ml_df.agg(F.max(F.abs(prediction - F.col("predicted_fare")))).first()[0]
        < 0.01
    )


def test_scaled_pipeline_predictions_match_baseline(spark, data_dir, model):
    train, test = split(model)
    actual = as_pandas(models.train_scaled_fare_model(spark, data_dir), "row_id")
    assert list(actual.row_id) == list(test.row_id)
    assert actual.predicted_fare.to_numpy() == approx(
        build_design_matrix(test) @ elastic_net(train), abs=1e-7
    )


def test_each_file_version_is_scored_with_model_trained_on_original_files(
    spark, data_dir, model
):
    sql = f"WITH delivered AS (FROM reissued_trips), {CLEANING_SQL} FROM model"
    file_versions = (
        connect_duckdb(data_dir).execute(sql).df().groupby(["source_file", "issued_at"])
    )
    coefs = elastic_net(split(model)[0])
    expected = {
        key: approx((len(rows), *score_linear_model(coefs, rows)[:2]))
        for key, rows in file_versions
    }
    actual = models.new_file_fare_errors(spark, data_dir).collect()
    assert {row[:2]: row[2:5] for row in actual} == expected


def test_tuning_selects_penalty_with_lowest_validation_rmse_and_refits(
    spark, data_dir, model
):
    train, test = split(model)
    is_validation = train.row_id // 5 % 5 == 0
    rows = models.tune_fare_model(spark, data_dir).collect()
    assert [row[:2] for row in rows] == list(PENALTY_GRID)
    best = min(rows, key=lambda row: row.validation_rmse)
    for row in rows:
        coefs = elastic_net(train[~is_validation], *row[:2])
        assert row.validation_rmse == approx(
            score_linear_model(coefs, train[is_validation])[0]
        )
        assert row.is_best == (row is best)
        expected_metrics = approx(
            score_linear_model(elastic_net(train, *row[:2]), test)
        )
        assert row[4:] == (expected_metrics if row.is_best else (None, None, None))


def test_cross_validation_reports_out_of_fold_rmse(spark, data_dir, model):
    rows = models.cross_validated_fare_model(spark, data_dir).collect()
    assert len(rows) == 20
    for row in rows:
        in_fold = model.row_id % 5 == row.fold
        coefs = elastic_net(model[~in_fold], row.reg_param, row.elastic_net)
        assert row.fold_rows == in_fold.sum()
        assert row.rmse == approx(score_linear_model(coefs, model[in_fold])[0])
        assert row.mean_rmse == approx(
            np.mean([other.rmse for other in rows if other[:2] == row[:2]])
        )


def test_feature_importance_is_rmse_increase_when_feature_is_dropped(
    spark, data_dir, model
):
    train, test = split(model)
    baseline_rmse = score_linear_model(elastic_net(train), test)[0]
    rows = models.fare_feature_importance(spark, data_dir).collect()
    assert sorted(row.feature_name for row in rows) == sorted(FARE_FEATURES)
    for name, *actual in rows:
        ablated_rmse = score_linear_model(elastic_net(train.assign(**{name: 0})), test)[
            0
        ]
        assert actual == approx([ablated_rmse, ablated_rmse - baseline_rmse], abs=1e-8)


def test_prediction_intervals_use_validation_residual_quantiles(spark, data_dir, model):
    train, test = split(model)
    is_validation = train.row_id // 5 % 5 == 0
    coefs = elastic_net(train[~is_validation])

    def predict_fares(rows):
        heuristic_minutes = 4 * rows.trip_distance + rows.pickup_hour % 5 + 3
        return (
            build_design_matrix(rows.assign(trip_duration_minutes=heuristic_minutes))
            @ coefs
        )

    validation = train[is_validation]
    residuals = (validation.fare_amount - predict_fares(validation)).groupby(
        validation.trip_distance_bucket
    )
    actual = as_pandas(models.fare_quote_ranges(spark, data_dir), "row_id")
    assert actual.quoted_fare.to_numpy() == approx(predict_fares(test))
    for bound, probability in (("low_fare", 0.05), ("high_fare", 0.95)):
        expected = predict_fares(test) + test.trip_distance_bucket.map(
            residuals.quantile(probability)
        )
        assert actual[bound].to_numpy() == approx(
            expected.clip(lower=0).to_numpy(), abs=0.0051
        )


@pytest.mark.parametrize("coverage", [0.5, 0.9])
def test_prediction_intervals_achieve_target_coverage_on_test_set(
    spark, sample_dir, coverage
):
    actual = as_pandas(
        predict_test_ranges(load_model_rows(spark, sample_dir), coverage), "row_id"
    )
    is_covered = actual.fare_amount.between(actual.low_fare, actual.high_fare)
    assert is_covered.mean() == approx(coverage, abs=0.03)


def test_backtest_trains_only_on_prior_months(spark, data_dir, model):
    months = model.tpep_pickup_datetime.dt.to_period("M")
    expected = {}
    for month, test in model.groupby(months):
        if len(train := model[months < month]) >= 100:
            metrics = score_linear_model(elastic_net(train), test)[:2]
            expected[month.start_time.date()] = approx(
                (len(train), len(test), *metrics)
            )
    actual = models.monthly_fare_backtest(spark, data_dir).collect()
    assert {row.month_start: row[1:] for row in actual} == expected


def test_errors_by_zone_use_single_global_model(spark, data_dir, model):
    train, test = split(model)
    coefs = elastic_net(train)
    actual = {
        row[0]: row[1:] for row in models.fare_error_by_zone(spark, data_dir).collect()
    }
    assert set(actual) == set(test.pulocationid)
    for zone, rows in test.groupby("pulocationid"):
        means = rows.fare_amount.mean(), (build_design_matrix(rows) @ coefs).mean()
        assert actual[zone] == approx(
            (len(rows), *means, *score_linear_model(coefs, rows)[:2])
        )


def test_huber_predictions_match_exact_solution(spark, data_dir, model):
    train, test = split(model)
    fares = train.fare_amount.to_numpy()
    expected = build_design_matrix(test) @ huber(
        build_design_matrix(train), fares, fares.std()
    )
    actual = as_pandas(models.huber_fare_model(spark, data_dir), "row_id")
    assert actual.predicted_fare.to_numpy() == approx(expected, abs=1e-7)


def test_huber_converges_when_most_initial_residuals_exceed_threshold(spark):
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=200)
    targets = 2 * inputs + rng.normal(size=200) + 500 * (rng.random(200) < 0.2)
    df = spark.createDataFrame(np.column_stack([inputs, targets]).tolist(), ["x", "y"])
    actual = fit_huber(df, compute_moments(df, ["x", "y"]), threshold=1.0)
    expected = huber(np.column_stack([np.ones(200), inputs]), targets, 1.0)
    assert [actual.intercept, actual.coefficients["x"]] == approx(expected, abs=1e-6)


def test_streaming_quotes_use_baseline_model(spark, data_dir, model):
    events = connect_duckdb(data_dir).execute(f"""{live.WITH_ESTIMATES_SQL}
        SELECT DISTINCT *, 4 * miles + pickup_hour % 5 + 3 AS trip_duration_minutes
        FROM dated ORDER BY event_id""").df()
    features = events[list(FARE_FEATURES)].astype("Float64").astype(float)
    expected = build_design_matrix(features) @ elastic_net(split(model)[0])
    expected[~features.passenger_count.between(1, 6)] = np.nan
    quotes = sorted(live.stream_model_scoring(spark, data_dir).collect())
    assert [quote.event_id for quote in quotes] == list(events.event_id)
    assert [quote.predicted_fare is None for quote in quotes] == list(
        np.isnan(expected)
    )
    assert np.array([quote[1] for quote in quotes], float) == approx(
        expected, nan_ok=True
    )


def test_zone_tariffs_match_per_zone_least_squares(spark, data_dir, clean):
    expected = {}
    for zone, rows in clean.groupby("pulocationid"):
        if len(rows) >= 30:
            design_matrix = build_design_matrix(rows, ["trip_distance", "minutes"])
            coefs, (sse,), *_ = np.linalg.lstsq(
                design_matrix, rows.fare_amount, rcond=None
            )
            expected[zone] = approx((len(rows), *coefs, np.sqrt(sse / len(rows))))
    actual = places.zone_fare_models(spark, data_dir).collect()
    assert {row.pulocationid: row[1:] for row in actual} == expected


def test_zone_tariff_is_null_without_unique_solution(spark):
    steps = [1 + step / 10 for step in range(30)]
    rows = [
        make_trip(minutes=10 * step, trip_distance=3.3, pulocationid=1)
        for step in steps
    ]
    rows += [
        make_trip(minutes=7 * step + 1, trip_distance=step, pulocationid=2)
        for step in steps
    ]
    rows += [
        make_trip(minutes=5 * step**2, trip_distance=step, pulocationid=3)
        for step in steps
    ]
    rows += [make_trip(pulocationid=4)] * 29
    trips_df = clean_trips(make_dataframe(spark, rows))
    tariffs = {row[0]: row[2:] for row in fit_zone_tariffs(trips_df).collect()}
    assert tariffs == {1: (None,) * 4, 2: (None,) * 4, 3: approx((15, 0, 0, 0))}


@pytest.mark.parametrize("fit", [fit_baseline, fit_robust])
def test_constant_features_get_zero_coefficients(spark, fit):
    rows = [
        make_trip(
            passenger_count=1.1, trip_distance=float(miles), fare_amount=5.0 + 2 * miles
        )
        for miles in range(1, 20)
    ]
    coefs = fit(clean_trips(make_dataframe(spark, rows))).coefficients
    assert coefs.pop("trip_distance") == approx(2, abs=0.05)
    assert set(coefs.values()) == {0.0}


@pytest.mark.parametrize("fit", [fit_baseline, fit_robust])
def test_constant_target_fits_intercept_only_and_empty_input_raises(spark, fit):
    trips_df = clean_trips(
        make_dataframe(
            spark, [make_trip(minutes=m, fare_amount=15.1) for m in (9, 14, 31)]
        )
    )
    fitted_model = fit(trips_df)
    assert (fitted_model.intercept, set(fitted_model.coefficients.values())) == (
        15.1,
        {0.0},
    )
    with pytest.raises(NoTrainingRowsError):
        fit(trips_df.limit(0))


@pytest.mark.parametrize("rows_per_file", [49, 61, 100, 103])
def test_constant_features_are_detected_across_multiple_files(
    spark, tmp_path, rows_per_file
):
    for part in range(4):
        row_ids = range(part * rows_per_file, (part + 1) * rows_per_file)
        overrides = [
            {"row_id": n, "minutes": 9 + n % 17, "fare_amount": 9.0 + n % 7}
            for n in row_ids
        ]
        rows = [
            make_trip(datetime(2025, 3, 3), trip_distance=3.3, **values)
            for values in overrides
        ]
        write_parquet_file(tmp_path / f"raw_trips.parquet/{part}.parquet", rows)
    trips_df = load_model_rows(spark, str(tmp_path))
    assert fit_zone_tariffs(trips_df).collect() == [
        (1, 4 * rows_per_file, None, None, None, None)
    ]
    scaled = np.array([row.features for row in scale_features(trips_df).collect()])
    assert list(scaled.any(axis=0)) == [
        name == "trip_duration_minutes" for name in FARE_FEATURES
    ]


def test_lasso_fit_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_SWEEPS", 2)
    with pytest.raises(RuntimeError, match="converge"):
        fit_linear(
            compute_moments(load_model_rows(spark, small_dir), FARE_COLUMNS),
            PENALTY_GRID[-1],
        )


def test_loaded_tuned_model_matches_exact_solution(spark, data_dir, model):
    train, test = split(model)
    actual = as_pandas(models.tuned_fare_predictions(spark, data_dir), "row_id")
    (penalty,) = set(zip(actual.reg_param, actual.elastic_net))
    assert list(actual.row_id) == list(test.row_id) and penalty in PENALTY_GRID
    expected = score_linear_model(elastic_net(train, *penalty), test)
    assert scores(actual.fare_amount, actual.predicted_fare) == approx(expected)
