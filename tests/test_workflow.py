"""Tests for the model jobs' saved outputs and the workflow that orchestrates the jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from farebox.errors import NoInputError
from farebox.ml.fares import select_fare_predictions
from farebox.ml.features import FARE_FEATURES, select_model_rows
from farebox.ml.metrics import compute_fare_metrics
from farebox.operators.run_history import (
    extract_learning_curves,
    extract_model_metrics,
    reconcile_stream_records,
)
from farebox.operators.splits import split_train_test
from farebox.plans import scoring, training, workflow
from farebox.queries.inputs import WITH_TRIPS_SQL
from farebox.sources import csv, files
from farebox.sources.processed import read_processed
from farebox.sources.records import load_all_records, load_record
from farebox.sources.tables import table_path
from tests.building import write_parquet_file, make_trip
from tests.comparing import connect_duckdb
from tests.stopping import SimulatedCrash, crash_after


@pytest.fixture(scope="module")
def sources(small_dir) -> tuple[str, str]:
    return table_path(small_dir, "raw_trips"), table_path(small_dir, "trip_events")


@pytest.fixture(scope="module")
def output(spark, sources, tmp_path_factory) -> Path:
    """Return the output path of a workflow resumed after crashes in a model job and the streaming job."""
    output_dir = tmp_path_factory.mktemp("workflow")
    with pytest.raises(SimulatedCrash), crash_after(training, "tune", calls=1):
        workflow.run_workflow(spark, *sources, str(output_dir))
    completed_mtimes = get_record_mtimes(output_dir)
    assert len(completed_mtimes) == 3
    with pytest.raises(StreamingQueryException), crash_after(
        csv, "overwrite_single_file", 2
    ):
        workflow.run_workflow(spark, *sources, str(output_dir))
    workflow.run_workflow(spark, *sources, str(output_dir))
    assert completed_mtimes.items() < get_record_mtimes(output_dir).items()
    return output_dir


@pytest.fixture(scope="module")
def processed(output) -> str:
    return f"{output}/process_monthly_trips/clean_trips"


def get_record_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*_record.json")}


def test_resumed_workflow_reports_same_counts_as_uninterrupted_run(
    spark, small_dir, output
):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {table})" for table in ("delivered", "clean", "model")
    )
    sql = f"{WITH_TRIPS_SQL} SELECT {count_subqueries}, count(*) FROM trip_events"
    ((raw_count, clean_count, model_count, event_count),) = (
        connect_duckdb(small_dir).sql(sql).fetchall()
    )
    processing_row, *training_rows, streaming_row = workflow.build_workflow_report(
        spark, str(output)
    ).collect()
    assert processing_row == ("process_monthly_trips", raw_count, clean_count, None)
    assert [row.job_name for row in training_rows] == [
        job.name for job in workflow.MODEL_JOBS
    ]
    assert {row[1:3] for row in training_rows} == {(clean_count, model_count)}
    assert all(0 < row.fare_rmse < 20 for row in training_rows)
    assert streaming_row == ("stream_period_summary", event_count, event_count, None)


def test_rerun_skips_completed_jobs(spark, sources, output):
    mtimes_before = get_record_mtimes(output)
    assert workflow.run_workflow(spark, *sources, str(output)).count() == 6
    assert get_record_mtimes(output) == mtimes_before


def test_reprocessing_invalidates_model_records(spark, sources, tmp_path):
    files.write_text(spark, f"{tmp_path}/tune_fare_model/tuning_record.json", "{}")
    with pytest.raises(SimulatedCrash), crash_after(
        workflow.processing, "process_trips", calls=0
    ):
        workflow.run_workflow(spark, *sources, str(tmp_path))
    assert load_record(spark, f"{tmp_path}/tune_fare_model", "tuning") is None


def test_trips_are_reprocessed_only_when_input_files_change(spark, sources, tmp_path):
    def run_until_training() -> int:
        with pytest.raises(SimulatedCrash), crash_after(
            workflow, "read_processed", calls=0
        ):
            workflow.run_workflow(
                spark, f"{tmp_path}/in/*.parquet", sources[1], f"{tmp_path}/out"
            )
        return load_record(
            spark, f"{tmp_path}/out/process_monthly_trips", "processing"
        )["raw_rows"]

    write_parquet_file(tmp_path / "in/a.parquet", [make_trip()])
    assert run_until_training() == 1
    mtimes_before = get_record_mtimes(tmp_path)
    assert run_until_training() == 1 and get_record_mtimes(tmp_path) == mtimes_before
    write_parquet_file(tmp_path / "in/b.parquet", [make_trip(row_id=1)])
    assert run_until_training() == 2


def test_unmatched_glob_does_not_invalidate_records(spark, sources, output):
    mtimes_before = get_record_mtimes(output)
    with pytest.raises(NoInputError):
        workflow.run_workflow(
            spark, f"{output}/absent-*.parquet", sources[1], str(output)
        )
    assert get_record_mtimes(output) == mtimes_before


def test_missing_events_table_fails_before_any_job_runs(spark, sources, tmp_path):
    with pytest.raises(NoInputError, match="no table"):
        workflow.run_workflow(
            spark, sources[0], f"{tmp_path}/absent", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()
    with pytest.raises(NoInputError, match="process_monthly_trips has not finished"):
        workflow.build_workflow_report(spark, f"{tmp_path}/out")


def test_truncated_record_is_treated_as_incomplete(spark, tmp_path):
    # Deliberately truncated JSON that simulates a crash mid-write.
    (tmp_path / "scaled_record.json").write_text('{"rows_used": 1')
    assert load_record(spark, str(tmp_path), "scaled") is None


def test_history_reports_read_saved_job_records(spark, output):
    records = load_all_records(spark, str(output))
    metrics = {row.model_name: row for row in extract_model_metrics(records).collect()}
    report_rows = workflow.build_workflow_report(spark, str(output)).dropna().collect()
    model_names = ("linear_regression", "scaled", "tuning", "neural")
    assert [(metrics[n].rows_used, metrics[n].rmse) for n in model_names] == [
        row[2:] for row in report_rows
    ]
    assert 0.5 < metrics["logistic_regression"].accuracy <= 1
    epochs = load_record(spark, f"{output}/train_neural_fare_model", "neural")["epochs"]
    assert extract_learning_curves(records).count() == epochs == 5
    assert reconcile_stream_records(records).first().is_consistent


def test_baseline_record_includes_features_class_distribution_and_confusion_matrix(
    output,
):
    record = json.loads(
        (output / "train_baseline_models/models_record.json").read_text()
    )
    classifier = record["logistic_regression"]
    assert record["linear_regression"]["features"] == list(FARE_FEATURES)
    assert "trip_distance" not in classifier["features"]
    class_distribution = classifier["class_distribution"]
    assert sum(row["trip_count"] for row in class_distribution) == record["rows_used"]
    assert (
        sum(cell["trip_count"] for cell in classifier["confusion"])
        == record["test_rows"]
    )


def test_reloaded_models_reproduce_saved_metrics(spark, output, processed):
    _, test_df = split_train_test(select_model_rows(read_processed(spark, processed)))
    scaled_dir = f"{output}/train_scaled_fare_model"
    neural_dir = f"{output}/train_neural_fare_model"
    pipeline_metrics = compute_fare_metrics(
        training.load_scaled_model(scaled_dir).transform(test_df)
    )
    assert pipeline_metrics["rmse"] == approx(
        load_record(spark, scaled_dir, "scaled")["rmse"], rel=1e-12
    )
    predictions_df = select_fare_predictions(
        test_df, training.load_fare_network(spark, neural_dir).prediction()
    )
    assert compute_fare_metrics(predictions_df) == approx(
        load_record(spark, neural_dir, "neural")["test_metrics"]
    )


@pytest.mark.parametrize("job", ["train_scaled_fare_model", "train_neural_fare_model"])
def test_saved_model_scores_new_files_and_flags_fare_drift(
    spark, output, tmp_path, job
):
    trips = [
        make_trip(source_file="usual", fare_amount=18.5),
        make_trip(source_file="dear", fare_amount=60.0),
    ]
    input_path = write_parquet_file(
        tmp_path / "in.parquet",
        [*trips, make_trip(minutes=0), make_trip(pulocationid=None)],
    )
    rows = scoring.score_trip_files(
        spark, f"{output}/{job}", input_path, f"{tmp_path}/out"
    ).collect()
    assert {row.source_file: row.is_degraded for row in rows} == {
        "usual": False,
        "dear": True,
    }
    assert spark.read.parquet(f"{tmp_path}/out").count() == 2


def test_scoring_requires_trained_model(spark, sources, tmp_path):
    with pytest.raises(NoInputError, match="train one first"):
        scoring.score_trip_files(spark, str(tmp_path), sources[0], f"{tmp_path}/out")


def test_model_jobs_respect_sample_fraction_and_max_rows(spark, processed, tmp_path):
    training.tune_penalties(spark, processed, str(tmp_path), sample_fraction=0.25)
    record = load_record(spark, str(tmp_path), "tuning")
    assert record["rows_used"] == approx(0.25 * record["input_rows"], rel=0.15)
    assert (
        sum(row["trip_count"] for row in record["udf"]["summary"])
        == record["input_rows"]
    )

    training.train_fare_network(
        spark, processed, str(tmp_path), 1, batch_size=4, max_rows=100
    )
    record = load_record(spark, str(tmp_path), "neural")
    assert record["train_rows"] + record["test_rows"] == record["rows_used"] == 100
    assert (record["batch_size"], len(record["training_history"]["loss"])) == (4, 1)


@pytest.mark.parametrize("job", workflow.MODEL_JOBS, ids=lambda job: job.name)
def test_model_job_requires_processed_table(spark, tmp_path, job):
    with pytest.raises(NoInputError, match="process the trips first"):
        job.run(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
