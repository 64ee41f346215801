"""Retrain the fare model as monthly files are corrected or added, and select the version to serve.

The model store has a `version-N` folder per model and a record identifying the serving version.
Each file version is aggregated into moments once, so additional model versions need no extra scan.
"""

from collections import defaultdict
from dataclasses import asdict
from datetime import datetime, timedelta
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import NoInputError
from farebox.frames import create_small_dataframe
from farebox.ml.fares import BASELINE_PENALTY
from farebox.ml.features import FARE_COLUMNS, select_model_rows
from farebox.ml.linear import LinearModel, fit_linear
from farebox.ml.moments import Moments, compute_moments_by_group
from farebox.operators.cleaning import clean_trips
from farebox.schemas import PICKUP_TIME
from farebox.session import run_concurrently
from farebox.sources.issues import FileVersion, read_file_versions
from farebox.sources.records import load_record, save_record
from farebox.sources.trip_files import file_key, read_trip_files

# Row IDs change between file versions, so trips are held out by date: every fifth day of the month.
_TEST_DAY_STEP = 5
_EPOCH = datetime(1970, 1, 1)


def promote_fare_model(
    spark: SparkSession,
    trips: str,
    issues: str,
    store: str,
    max_error_ratio: float = 0.999,
) -> DataFrame:
    """Train a candidate for each new file version, and promote it if it beats the serving model.

    Model version 0 is fitted on the original `trips`. Each later model is fitted on all training
    rows as of its file version, and is promoted if its RMSE on that file version's test rows is
    below `max_error_ratio` times the serving model's. Returns the decision for every file version.
    A rerun processes only file versions that have no model version in the store.
    """
    versioned_trips = read_file_versions(spark, issues)
    versions = _load_saved_versions(spark, store)
    processed = [FileVersion(*version["issue"]) for version in versions[1:]]
    available = {
        FileVersion(*row)
        for row in versioned_trips.select(*FileVersion._fields).distinct().collect()
    }
    pending = sorted(
        available - set(processed), key=lambda v: (v.version, v.source_file)
    )
    file_versions = [None, *processed, *pending]
    if len(versions) < len(file_versions):
        original_moments, versioned_moments = run_concurrently(
            spark,
            lambda: _compute_file_moments(read_trip_files(spark, trips), F.lit(0)),
            lambda: _compute_file_moments(versioned_trips, F.col("version")),
        )
        train_by_file = {
            key: moments
            for (key, _, is_test), moments in original_moments.items()
            if not is_test
        }
        test = Moments.total(
            FARE_COLUMNS,
            [moments for key, moments in original_moments.items() if key[2]],
        )
        for number, file_version in enumerate(file_versions):
            if file_version:
                train_by_file[file_version.file_key] = versioned_moments[
                    file_version.file_key, file_version.version, False
                ]
                test = versioned_moments[
                    file_version.file_key, file_version.version, True
                ]
            if number == len(versions):
                train = Moments.total(FARE_COLUMNS, train_by_file.values())
                version = {
                    "issue": file_version,
                    **_build_next_version(versions, train, test, max_error_ratio),
                }
                versions.append(
                    save_record(spark, f"{store}/version-{number}", "version", version)
                )
    save_record(spark, store, "serving", {"version": versions[-1]["serving_version"]})
    return _build_promotion_report(spark, versions[1:])


def load_serving_model(
    spark: SparkSession, store: str
) -> tuple[LinearModel, float | None]:
    """Load the serving model and the test RMSE recorded when it was evaluated."""
    serving = load_record(spark, store, "serving")
    if serving is None:
        raise NoInputError(f"No fare model is in service in {store}")
    version = load_record(spark, f"{store}/version-{serving['version']}", "version")
    return LinearModel(**version["model"]), version["candidate_rmse"]


def _load_saved_versions(spark: SparkSession, store: str) -> list[dict]:
    records = (
        load_record(spark, f"{store}/version-{number}", "version") for number in count()
    )
    return list(takewhile(bool, records))


def _compute_file_moments(raw: DataFrame, version: Column) -> dict[tuple, Moments]:
    """Compute moments by (file key, version, is_test); missing keys default to empty moments."""
    is_test = F.dayofmonth(PICKUP_TIME) % _TEST_DAY_STEP == 0
    group_key = F.struct(
        file_key().alias("file"), version.alias("version"), is_test.alias("is_test")
    )
    moments = compute_moments_by_group(
        select_model_rows(clean_trips(raw)), FARE_COLUMNS, group_key
    )
    return defaultdict(lambda: Moments.total(FARE_COLUMNS), moments)


def _build_next_version(
    history: list[dict], train: Moments, test: Moments, max_ratio: float
) -> dict:
    """Build the next version record with its metrics; `model` is None if no training rows remain."""
    number = len(history)
    candidate = (
        fit_linear(train, BASELINE_PENALTY) if train.count or not history else None
    )
    serving_version = history[-1]["serving_version"] if history else number
    incumbent = (
        LinearModel(**history[serving_version]["model"]) if history else candidate
    )
    can_evaluate = bool(train.count and test.count)
    serving_rmse, candidate_rmse = (
        model.rmse(test) if can_evaluate else None for model in (incumbent, candidate)
    )
    promoted = can_evaluate and candidate_rmse < max_ratio * serving_rmse
    return {
        "version": number,
        "model": candidate and asdict(candidate),
        "train_rows": train.count,
        "test_rows": test.count,
        "serving_rmse": serving_rmse,
        "candidate_rmse": candidate_rmse,
        "promoted": promoted,
        "serving_version": number if promoted else serving_version,
    }


def _build_promotion_report(spark: SparkSession, versions: list[dict]) -> DataFrame:
    def build_row(version: dict) -> dict:
        file_version = FileVersion(*version["issue"])
        issued_at = _EPOCH + timedelta(microseconds=file_version.version)
        return version | {
            "source_file": file_version.source_file,
            "issued_at": issued_at,
        }

    return create_small_dataframe(
        spark,
        map(build_row, versions),
        "source_file string, issued_at timestamp_ntz, version int, train_rows bigint, "
        "test_rows bigint, serving_rmse double, candidate_rmse double, promoted boolean, "
        "serving_version int",
    )
