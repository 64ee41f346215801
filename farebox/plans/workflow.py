"""End-to-end workflow: trip processing, the four training jobs and the streaming summary."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import DataFrame, SparkSession

from farebox.errors import NoInputError
from farebox.frames import create_small_dataframe
from farebox.plans import processing, training
from farebox.schemas import EVENT_SCHEMA
from farebox.sources import files, parquet
from farebox.sources.processed import read_processed
from farebox.sources.records import load_record, mark_unfinished
from farebox.sources.tables import read_columns
from farebox.sources.trip_files import get_file_sizes, find_trip_files
from farebox.streaming import periods, replay

log = logging.getLogger(__name__)

PROCESSING_JOB = "process_monthly_trips"
LIVE_JOB = "stream_period_summary"


@dataclass(frozen=True)
class ModelJob:
    """A training job, its run record kind, and the key path to the test RMSE in that record."""

    name: str
    run: Callable[[SparkSession, str, str], DataFrame]
    kind: str
    rmse_path: tuple[str, ...]


MODEL_JOBS = (
    ModelJob(
        "train_baseline_models",
        training.train_baselines,
        "models",
        ("linear_regression", "rmse"),
    ),
    ModelJob(
        "train_scaled_fare_model", training.train_scaled_model, "scaled", ("rmse",)
    ),
    ModelJob(
        "tune_fare_model",
        training.tune_penalties,
        "tuning",
        ("tuning", "test_metrics", "rmse"),
    ),
    ModelJob(
        "train_neural_fare_model",
        training.train_fare_network,
        "neural",
        ("test_metrics", "rmse"),
    ),
)


def run_workflow(
    spark: SparkSession, trips: str, events: str, output: str
) -> DataFrame:
    """Run each job that has not yet completed under `output`, and return a report on all jobs.

    `trips` is the location of the monthly trip files and `events` that of the event archive. To
    resume an interrupted run, rerun with the same `output`. New or changed trip files trigger
    reprocessing and retraining. A different event archive requires a new `output`.
    """
    # Fail fast on invalid input paths, before running long jobs or invalidating existing outputs.
    find_trip_files(spark, trips)
    read_columns(spark, events, EVENT_SCHEMA.names)

    table_path = _ensure_processed(spark, trips, output)
    row_count = read_processed(spark, table_path).count()
    size_bytes = files.size_bytes(spark, table_path)
    log.info("The processed table holds %d trips in %d bytes", row_count, size_bytes)

    for job in MODEL_JOBS:
        if not _is_finished(spark, f"{output}/{job.name}", job.kind):
            job.run(spark, table_path, f"{output}/{job.name}")

    stream_folder = f"{output}/{LIVE_JOB}"
    if not _is_finished(spark, stream_folder, periods.RECORD_KIND):
        feed = replay.replay_archive(
            spark, events, EVENT_SCHEMA.names, f"{stream_folder}/feed"
        )
        periods.run_period_summary(feed, stream_folder)
    return build_workflow_report(spark, output)


def build_workflow_report(spark: SparkSession, output: str) -> DataFrame:
    """Return each job's row counts and fare RMSE from the run records of a completed workflow."""

    def load_job_record(job_name: str, kind: str) -> dict:
        record = load_record(spark, f"{output}/{job_name}", kind)
        if record is None:
            raise NoInputError(
                f"{job_name} has not finished in {output}; run the workflow again"
            )
        return record

    processing_record = load_job_record(PROCESSING_JOB, processing.RECORD_KIND)
    report_rows = [
        (
            PROCESSING_JOB,
            processing_record["raw_rows"],
            processing_record["clean_rows"],
            None,
        )
    ]
    for job in MODEL_JOBS:
        record = load_job_record(job.name, job.kind)
        rmse = reduce(getitem, job.rmse_path, record)
        report_rows.append((job.name, record["input_rows"], record["rows_used"], rmse))
    stream_record = load_job_record(LIVE_JOB, periods.RECORD_KIND)
    report_rows.append(
        (LIVE_JOB, stream_record["total_events"], stream_record["total_events"], None)
    )
    return create_small_dataframe(
        spark,
        report_rows,
        "job_name string, rows_read bigint, rows_used bigint, fare_rmse double",
    )


def _ensure_processed(spark: SparkSession, trips: str, output: str) -> str:
    folder = f"{output}/{PROCESSING_JOB}"
    table_path = processing.processed_path(folder)
    record = load_record(spark, folder, processing.RECORD_KIND) or {}
    if parquet.is_write_complete(spark, table_path) and record.get(
        "input_files"
    ) == get_file_sizes(spark, trips):
        log.info("Reusing the outputs in %s", folder)
        return table_path
    # Invalidate models trained on the previous table so that stale metrics are not reported.
    for job in MODEL_JOBS:
        if load_record(spark, f"{output}/{job.name}", job.kind) is not None:
            mark_unfinished(spark, f"{output}/{job.name}", job.kind)
    processing.process_trips(spark, trips, folder)
    return table_path


def _is_finished(spark: SparkSession, folder: str, kind: str) -> bool:
    finished = load_record(spark, folder, kind) is not None
    if finished:
        log.info("Reusing the outputs in %s", folder)
    return finished
