"""Reports on the JSON records saved by previous runs.

The input has one row per ingested file: `run_id`, `job_kind`, `saved_at` and the raw text as
`payload`. Runs may be duplicated and payloads may be malformed. Metrics are extracted in the scan
tasks before deduplication, so the large payloads are never shuffled.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import join_lookup, create_small_dataframe
from farebox.functions.json_values import (
    PARSER_SETTINGS,
    number,
    parse_document,
    extract_bigint,
    extract_json_object,
)
from farebox.functions.values import prevent_inlining
from farebox.session import set_defaults
from farebox.sources.workspace import materialize

log = logging.getLogger(__name__)

FARE_METRICS = ("rmse", "mae", "r2")
CLASSIFIER_METRICS = ("accuracy", "f1")
CURVE_METRICS = ("loss", "scaled_mae", "scaled_rmse")

_FARE_FIELDS = "rmse: variant, mae: variant, r2: variant"
_TRIAL_FIELDS = "regParam: variant, elasticNetParam: variant, validation_rmse: variant"

# Read schema per job kind, limited to the fields that the reports use.
RECORD_SCHEMAS = {
    "models": f"""struct<
        sample_rows: variant,
        linear_regression: struct<{_FARE_FIELDS}>,
        logistic_regression: struct<accuracy: variant, f1: variant>>""",
    "scaled": f"struct<rows_used: variant, {_FARE_FIELDS}>",
    "tuning": f"""struct<
        rows_used: variant,
        tuning: struct<
            param_grid: array<struct<{_TRIAL_FIELDS}>>, test_metrics: struct<{_FARE_FIELDS}>>>""",
    "neural": f"""struct<
        rows_used: variant,
        test_metrics: struct<{_FARE_FIELDS}>,
        training_history: struct<
            loss: array<variant>, scaled_mae: array<variant>, scaled_rmse: array<variant>>>""",
    "stream": """struct<
        total_events: variant,
        micro_batch_count: variant,
        micro_batches: array<struct<micro_batch_id: variant, trip_count: variant>>,
        summary: array<struct<trip_count: variant>>>""",
}


@dataclass(frozen=True)
class SavedModelSpec:
    """The location of a model's metrics within its job's JSON record."""

    name: str
    kind: str
    rows_field: str
    scores_prefix: str
    scores: tuple[str, ...] = FARE_METRICS


SAVED_MODEL_SPECS = (
    SavedModelSpec("linear_regression", "models", "sample_rows", "linear_regression."),
    SavedModelSpec(
        "logistic_regression",
        "models",
        "sample_rows",
        "logistic_regression.",
        CLASSIFIER_METRICS,
    ),
    SavedModelSpec("scaled", "scaled", "rows_used", ""),
    SavedModelSpec("tuning", "tuning", "rows_used", "tuning.test_metrics."),
    SavedModelSpec("neural", "neural", "rows_used", "test_metrics."),
)


def parse_valid_records(records: DataFrame, kind: str) -> DataFrame:
    """Parse one job kind's valid JSON objects into `run_id` plus a column per top-level field."""
    parsed = _parse_documents(records, [kind]).select(
        "run_id", _record_struct(kind).alias("record")
    )
    return parsed.filter(F.col("record").isNotNull()).select("run_id", "record.*")


def extract_model_metrics(records: DataFrame) -> DataFrame:
    """Extract each saved model's metrics and flag its latest run. Log and skip malformed records."""
    metrics = materialize(_extract_metric_rows(records).distinct(), "saved_scores")
    latest_run_rows = []
    for model_name, run_count, latest_run in (
        metrics.groupBy("model_name").agg(F.count("*"), F.max(_recency_key())).collect()
    ):
        if model_name is None:
            log.warning(
                "Skipped %d unreadable records, the last of run %d",
                run_count,
                latest_run.run_id,
            )
        else:
            latest_run_rows.append((model_name, latest_run.run_id))
    latest_runs = create_small_dataframe(
        records.sparkSession, latest_run_rows, "model_name string, latest_run bigint"
    )
    return join_lookup(metrics, latest_runs, ["model_name"]).select(
        "run_id",
        "model_name",
        "saved_at",
        "rows_used",
        *FARE_METRICS,
        *CLASSIFIER_METRICS,
        (F.col("run_id") == F.col("latest_run")).alias("is_latest"),
    )


def count_tuning_wins(records: DataFrame) -> DataFrame:
    """Count how often each regularization parameter pair was tried and was best in its run."""
    trials = F.transform(
        "tuning.param_grid",
        lambda trial, index: F.struct(
            number(trial.validation_rmse).alias("rmse"),
            index.alias("place"),
            number(trial.regParam).alias("reg_param"),
            number(trial.elasticNetParam).alias("elastic_net"),
        ),
    )
    valid_trials = F.filter(
        trials,
        lambda trial: (
            trial.rmse.isNotNull()
            & trial.reg_param.isNotNull()
            & trial.elastic_net.isNotNull()
        ),
    )
    # Sorting by RMSE, with grid index as the tiebreaker, puts a run's best trial first.
    return (
        parse_valid_records(records, "tuning")
        .select(
            "run_id", F.posexplode(F.sort_array(valid_trials)).alias("rank", "trial")
        )
        .select("run_id", "rank", "trial.*")
        .distinct()
        .groupBy("reg_param", "elastic_net")
        .agg(
            F.count("*").alias("trials"),
            F.count_if(F.col("rank") == 0).alias("wins"),
            F.avg("rmse").alias("avg_validation_rmse"),
        )
    )


def extract_learning_curves(records: DataFrame) -> DataFrame:
    """Return one row per neural network run and epoch, flagging the first lowest-loss epoch."""
    curves = parse_valid_records(records, "neural").select(
        "run_id",
        *[
            F.transform(_array_or_empty(f"training_history.{name}"), number).alias(name)
            for name in CURVE_METRICS
        ],
    )
    epoch = F.col("place") + 1
    return (
        curves.distinct()
        .withColumn("best_epoch", F.array_position("loss", F.array_min("loss")))
        .select(
            "run_id",
            "best_epoch",
            F.posexplode(F.arrays_zip(*CURVE_METRICS)).alias("place", "point"),
        )
        .select(
            "run_id",
            epoch.alias("epoch"),
            "point.*",
            epoch.eqNullSafe(F.col("best_epoch")).alias("is_best_epoch"),
        )
    )


def reconcile_stream_records(records: DataFrame) -> DataFrame:
    """Check each streaming run's micro-batches and summary against its reported totals."""
    batches = _array_or_empty("micro_batches")
    batch_ids = F.array_compact(
        F.transform(batches, lambda batch: number(batch.micro_batch_id))
    )
    counts = parse_valid_records(records, "stream").select(
        "run_id",
        extract_bigint(F.col("total_events")).alias("total_events"),
        extract_bigint(F.col("micro_batch_count")).alias("stated_batches"),
        F.size(batches).cast("bigint").alias("listed_batches"),
        F.size(F.array_distinct(batch_ids)).cast("bigint").alias("distinct_batches"),
        _total_trips(batches).alias("batch_events"),
        _total_trips(_array_or_empty("summary")).alias("summary_events"),
    )
    is_consistent = (
        F.col("batch_events").eqNullSafe(F.col("total_events"))
        & F.col("summary_events").eqNullSafe(F.col("total_events"))
        & F.col("listed_batches").eqNullSafe(F.col("stated_batches"))
        & F.col("distinct_batches").eqNullSafe(F.col("stated_batches"))
    )
    return (
        counts.distinct()
        .withColumn("is_consistent", is_consistent)
        .drop("stated_batches")
    )


def _parse_documents(records: DataFrame, kinds: list[str]) -> DataFrame:
    set_defaults(records.sparkSession, PARSER_SETTINGS)
    document = prevent_inlining(parse_document(F.col("payload")))
    return records.filter(F.col("job_kind").isin(kinds)).withColumn(
        "document", document
    )


def _record_struct(kind: str) -> Column:
    return F.when(
        F.col("job_kind") == kind,
        extract_json_object(F.col("document"), RECORD_SCHEMAS[kind]),
    )


def _extract_metric_rows(records: DataFrame) -> DataFrame:
    """Return one row per record and model. A malformed record yields one row with a null model."""
    kinds = sorted({spec.kind for spec in SAVED_MODEL_SPECS})
    metric_structs = F.array_compact(
        F.array(*[_metric_struct(spec) for spec in SAVED_MODEL_SPECS])
    )
    return (
        _parse_documents(records, kinds)
        .withColumns({kind: _record_struct(kind) for kind in kinds})
        .select("run_id", "saved_at", F.inline_outer(metric_structs))
    )


def _metric_struct(spec: SavedModelSpec) -> Column:
    def extract_metric(name: str) -> Column:
        if name not in spec.scores:
            return F.lit(None).cast("double")
        return number(F.col(f"{spec.kind}.{spec.scores_prefix}{name}"))

    record = F.col(spec.kind)
    metrics = F.struct(
        F.lit(spec.name).alias("model_name"),
        extract_bigint(record[spec.rows_field]).alias("rows_used"),
        *[
            extract_metric(name).alias(name)
            for name in FARE_METRICS + CLASSIFIER_METRICS
        ],
    )
    return F.when(record.isNotNull(), metrics)


def _recency_key() -> Column:
    return F.struct("saved_at", "run_id")


def _array_or_empty(field: str) -> Column:
    return F.coalesce(field, F.array())


def _total_trips(entries: Column) -> Column:
    return F.aggregate(
        entries,
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + F.coalesce(extract_bigint(entry.trip_count), F.lit(0)),
    )
