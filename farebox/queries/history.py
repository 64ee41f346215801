"""Reports built from saved run records."""

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import run_history
from farebox.sources.tables import run_records

WITH_RUNS_SQL = """
WITH runs AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT run_id, job_kind, saved_at,
            CASE WHEN json_valid(payload) THEN payload END AS body
        FROM run_records
    )
    WHERE json_type(body) = 'OBJECT'
)"""

# Extract the number at a JSON path, or null if the value is missing or not numeric.
_JSON_NUMBER_SQL = "if(json_type({0}, {1}) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), {0} ->> ({1}), NULL)::DOUBLE"


def saved_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all saved models in one table, without retraining."""
    return run_history.extract_model_metrics(run_records(spark, data_dir))


SAVED_RESULTS_REPORT_SQL = f"""{WITH_RUNS_SQL}, places (job_kind, model_name, path, is_fare) AS (
    VALUES ('models', 'linear_regression', '$.linear_regression', true),
        ('models', 'logistic_regression', '$.logistic_regression', false),
        ('scaled', 'scaled', '$', true), ('tuning', 'tuning', '$.tuning.test_metrics', true),
        ('neural', 'neural', '$.test_metrics', true)
)
SELECT run_id, model_name, saved_at,
    {_JSON_NUMBER_SQL.format("body", "if(job_kind = 'models', '$.sample_rows', '$.rows_used')")}::BIGINT
        AS rows_used,
    if(is_fare, {_JSON_NUMBER_SQL.format("body", "path || '.rmse'")}, NULL) AS rmse,
    if(is_fare, {_JSON_NUMBER_SQL.format("body", "path || '.mae'")}, NULL) AS mae,
    if(is_fare, {_JSON_NUMBER_SQL.format("body", "path || '.r2'")}, NULL) AS r2,
    if(is_fare, NULL, {_JSON_NUMBER_SQL.format("body", "path || '.accuracy'")}) AS accuracy,
    if(is_fare, NULL, {_JSON_NUMBER_SQL.format("body", "path || '.f1'")}) AS f1,
    row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, run_id DESC) = 1 AS is_latest
FROM runs JOIN places USING (job_kind)
"""


def tuning_grid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each regularization setting performed best across saved tuning runs."""
    return run_history.count_tuning_wins(run_records(spark, data_dir))


TUNING_GRID_HISTORY_SQL = f"""{WITH_RUNS_SQL}, entries AS (
    SELECT run_id, unnest(grid) AS entry, generate_subscripts(grid, 1) AS place
    FROM (SELECT *, json_extract(body, '$.tuning.param_grid[*]') AS grid FROM runs)
    WHERE job_kind = 'tuning'
), tried AS (
    SELECT run_id, place, {_JSON_NUMBER_SQL.format("entry", "'$.regParam'")} AS reg_param,
        {_JSON_NUMBER_SQL.format("entry", "'$.elasticNetParam'")} AS elastic_net,
        {_JSON_NUMBER_SQL.format("entry", "'$.validation_rmse'")} AS rmse
    FROM entries
)
SELECT reg_param, elastic_net, count(*) AS trials, count(*) FILTER (standing = 1) AS wins,
    avg(rmse) AS avg_validation_rmse
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rmse, place) AS standing
    FROM tried WHERE reg_param + elastic_net + rmse IS NOT NULL
)
GROUP BY reg_param, elastic_net
"""


def training_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fare network's saved learning curves, flagging each run's best epoch."""
    return run_history.extract_learning_curves(run_records(spark, data_dir))


_CURVE_POINT_PATH_SQL = "'$.training_history.{}[' || place || ']'"

TRAINING_LOSS_HISTORY_SQL = f"""{WITH_RUNS_SQL}, epochs AS (
    SELECT run_id, body, unnest(range(greatest(
        json_array_length(body, '$.training_history.loss'),
        json_array_length(body, '$.training_history.scaled_mae'),
        json_array_length(body, '$.training_history.scaled_rmse')
    )::BIGINT)) AS place
    FROM runs WHERE job_kind = 'neural'
), points AS (
    SELECT run_id, (place + 1)::INT AS epoch,
        {_JSON_NUMBER_SQL.format("body", _CURVE_POINT_PATH_SQL.format("loss"))} AS loss,
        {_JSON_NUMBER_SQL.format("body", _CURVE_POINT_PATH_SQL.format("scaled_mae"))} AS scaled_mae,
        {_JSON_NUMBER_SQL.format("body", _CURVE_POINT_PATH_SQL.format("scaled_rmse"))} AS scaled_rmse
    FROM epochs
)
SELECT *, loss IS NOT NULL
    AND row_number() OVER (PARTITION BY run_id ORDER BY loss NULLS LAST, epoch) = 1 AS is_best_epoch
FROM points
"""


def saved_stream_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check saved streaming run records for missing or duplicate micro-batches."""
    return run_history.reconcile_stream_records(run_records(spark, data_dir))


SAVED_STREAM_RECORD_CHECK_SQL = f"""{WITH_RUNS_SQL}, lists AS (
    SELECT run_id, {_JSON_NUMBER_SQL.format("body", "'$.total_events'")}::BIGINT AS total_events,
        {_JSON_NUMBER_SQL.format("body", "'$.micro_batch_count'")} AS stated_batches,
        json_extract(body, '$.micro_batches[*]') AS batches,
        json_extract(body, '$.summary[*]') AS periods
    FROM runs WHERE job_kind = 'stream'
), figures AS (
    SELECT run_id, total_events, stated_batches, len(batches) AS listed_batches,
        len(list_distinct([{_JSON_NUMBER_SQL.format("b", "'$.micro_batch_id'")} FOR b IN batches]))
            AS distinct_batches,
        coalesce(list_sum([{_JSON_NUMBER_SQL.format("b", "'$.trip_count'")} FOR b IN batches]), 0)::BIGINT
            AS batch_events,
        coalesce(list_sum([{_JSON_NUMBER_SQL.format("p", "'$.trip_count'")} FOR p IN periods]), 0)::BIGINT
            AS summary_events
    FROM lists
)
SELECT * EXCLUDE (stated_batches),
    (batch_events = total_events AND summary_events = total_events
        AND listed_batches = stated_batches AND distinct_batches = stated_batches) IS TRUE
        AS is_consistent
FROM figures
"""
