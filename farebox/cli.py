"""Command-line interface. Arguments and help come from each job's signature and docstring."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farebox.errors import JobError
from farebox.operators.run_history import extract_model_metrics
from farebox.plans import (
    compaction,
    daily_revenue,
    exports,
    processing,
    promotion,
    refresh,
    scoring,
    training,
    unification,
    workflow,
)
from farebox.queries import catalogue
from farebox.schemas import ZONE_COLUMNS
from farebox.session import build_session
from farebox.sources import parquet
from farebox.sources.processed import read_processed
from farebox.sources.records import load_all_records
from farebox.sources.tables import read_columns
from farebox.streaming import demand, ingest, periods, quotes
from farebox.streaming.feed import Feed

log = logging.getLogger("farebox")

MAX_DISPLAY_ROWS = 30


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a data directory, optionally saving the full result as Parquet."""
    result = catalogue()[name](spark, data_dir)
    return result if output is None else parquet.overwrite(result, output)


def run_sql(
    spark: SparkSession, processed: str, sql_file: str, output: str
) -> DataFrame:
    """Run a SQL file on the `taxi_trips` view and save the result as CSV, named after the file."""
    sql_path = Path(sql_file)
    trips = read_processed(spark, processed)
    queries = {sql_path.stem: sql_path.read_text(encoding="utf-8")}
    return exports.export_query_results(trips, queries, output)[sql_path.stem]


def saved_results(spark: SparkSession, folder: str) -> DataFrame:
    """Show the metrics of all models with records saved under a directory."""
    return extract_model_metrics(load_all_records(spark, folder)).orderBy(
        "model_name", "saved_at"
    )


BATCH_COMMANDS = {
    "workflow": workflow.run_workflow,
    "process": processing.process_trips,
    "rebuild": processing.rebuild_processed,
    "quarantine": processing.quarantine_trips,
    "repair": processing.repair_trips,
    "unify": unification.unify_trips,
    "compact": compaction.compact_processed,
    "list-files": exports.list_trip_files,
    "preview": exports.preview_file,
    "export-csv": exports.export_csv,
    "sql": run_sql,
    "train-baselines": training.train_baselines,
    "train-scaled": training.train_scaled_model,
    "tune": training.tune_penalties,
    "train-network": training.train_fare_network,
    "score": scoring.score_trip_files,
    "score-held-out": scoring.score_held_out,
    "promote": promotion.promote_fare_model,
    "results": saved_results,
    "build-refreshable": refresh.build_refreshable,
    "refresh": refresh.apply_issues,
    "build-daily": daily_revenue.build_daily_revenue,
    "merge-daily": daily_revenue.merge_issues,
    "progress": periods.batch_progress,
    "query": run_query,
}

STREAMING_COMMANDS = {
    "live-summary": periods.run_period_summary,
    "live-estimates": quotes.run_fare_estimates,
    "live-slices": quotes.run_slice_summary,
    "live-quotes": quotes.run_model_quotes,
    "live-events": ingest.run_unique_events,
    "live-trips": ingest.run_trip_ingest,
    "live-zones": demand.run_hourly_zone_demand,
    "live-districts": demand.run_sliding_district_demand,
    "live-surges": demand.run_surge_alerts,
    "live-dropoffs": demand.run_expected_dropoffs,
}

_STREAM_OPTIONS = ("files_per_batch", "trigger_interval", "run_seconds")

# Readers that load a streaming job's DataFrame arguments from paths given on the command line.
_TABLE_READERS = {
    "trips": read_processed,
    "zones": lambda spark, path: read_columns(spark, path, ZONE_COLUMNS),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"farebox {command}")
    try:
        if command in STREAMING_COMMANDS:
            result = _run_streaming_job(spark, STREAMING_COMMANDS[command], **arguments)
        else:
            result = BATCH_COMMANDS[command](spark, **arguments)
    except JobError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farebox", description="Taxi-trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (BATCH_COMMANDS | STREAMING_COMMANDS).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        if name in STREAMING_COMMANDS:
            subparser.add_argument(
                "source", help="the folder in which Parquet files land"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="limits the intake rate"
            )
            subparser.add_argument(
                "--trigger-interval", help="keep running, e.g. '30 seconds'"
            )
            subparser.add_argument(
                "--run-seconds", type=float, help="stop after this long"
            )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI argument for each job parameter except the first (the session or feed)."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if job is run_query and name == "name":
            names = sorted(catalogue())
            parser.add_argument(
                name, choices=names, metavar=name, help=", ".join(names)
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name)
        else:
            value_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _run_streaming_job(
    spark: SparkSession, job: Callable, source: str, **arguments
) -> DataFrame:
    feed_factory = ingest.trip_feed if job is ingest.run_trip_ingest else Feed
    feed = feed_factory(
        spark, source, **{name: arguments.pop(name) for name in _STREAM_OPTIONS}
    )
    for name in arguments.keys() & _TABLE_READERS.keys():
        arguments[name] = _TABLE_READERS[name](spark, arguments[name])
    return job(feed, **arguments)
