"""Streaming jobs that estimate each event's fare with the fixed formula or the trained model."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.functions import rules
from farebox.functions.estimates import rule_minutes
from farebox.functions.features import calendar_fields
from farebox.ml.fares import fit_baseline
from farebox.ml.features import select_model_rows
from farebox.ml.linear import LinearModel
from farebox.operators.splits import split_train_test
from farebox.sources import parquet
from farebox.sources.records import load_record, save_record
from farebox.streaming.events import (
    estimate_rollup_aggs,
    estimate_mean_aggs,
    estimate_sum_aggs,
    with_estimates,
)
from farebox.streaming.feed import Feed
from farebox.streaming.sinks import append_sink, batch_sink, deduplicating_sink, upsert

IDS_PER_SLICE = 1000

# Consecutive slices share a shard, so a live micro-batch rewrites few shards. Runs of slices are
# assigned round-robin to a fixed number of shards, however sparse the IDs are. A prime shard count
# keeps the distribution even.
_SLICES_PER_RUN = 100_000
_NUM_SHARDS = 127

_SLICE_MEASURES = ("estimated_fare", "distance")
_SLICE_SCHEMA = "micro_batch_id bigint, trip_count bigint, avg_estimated_fare double, avg_distance double"


def run_fare_estimates(feed: Feed, output: str) -> DataFrame:
    """Enrich events with calendar fields and estimates, append them to a table, and return it."""
    estimates_df = with_estimates(feed.read()).drop("received_at")
    feed.run(append_sink(estimates_df, f"{output}/estimates"))
    return parquet.read(feed.spark, f"{output}/estimates", estimates_df.schema)


def run_slice_summary(
    feed: Feed, output: str, ids_per_slice: int = IDS_PER_SLICE
) -> DataFrame:
    """Upsert the trip count, mean fare and mean distance per event ID slice and return the table.

    Any slice can receive new events and the number of slices is unbounded, so the totals are kept
    in a table rather than in streaming state.
    """
    table_path = f"{output}/slices"
    slice_id = F.expr(f"event_id div {ids_per_slice:d}").alias("micro_batch_id")
    shard_expr = F.expr(f"pmod(micro_batch_id div {_SLICES_PER_RUN}, {_NUM_SHARDS})")
    merge_aggs = [
        *estimate_mean_aggs(*_SLICE_MEASURES),
        *estimate_rollup_aggs(*_SLICE_MEASURES),
    ]

    def write_batch(events: DataFrame, batch_id: int) -> None:
        totals_df = with_estimates(events).groupBy(slice_id).agg(*estimate_sum_aggs())
        upsert(
            totals_df, batch_id, table_path, ["micro_batch_id"], shard_expr, merge_aggs
        )

    feed.run(batch_sink(feed.read(), table_path, write_batch))
    slices_df = parquet.read(feed.spark, table_path, StructType.fromDDL(_SLICE_SCHEMA))
    return slices_df.orderBy("micro_batch_id")


def run_model_quotes(feed: Feed, trips: DataFrame, output: str) -> DataFrame:
    """Score events with the baseline fare model and return a table with one quote per event.

    The model is trained on the cleaned `trips` and saved on the first run. Every run scores with
    the saved model, so prices stay consistent across restarts.
    """
    quotes_df = with_model_fare(
        feed.read(), _load_or_train_model(feed.spark, trips, output)
    )
    table_path = f"{output}/quotes"
    feed.run(
        deduplicating_sink(
            quotes_df.select("event_id", "received_at", "predicted_fare"), table_path
        )
    )
    return parquet.read(
        feed.spark, table_path, quotes_df.select("event_id", "predicted_fare").schema
    )


def with_model_fare(events: DataFrame, model: LinearModel) -> DataFrame:
    """Add `predicted_fare`, which is null if any input is missing or fails the cleaning rules."""
    duration_minutes = rule_minutes(F.col("trip_distance"), F.col("pickup_hour"))
    is_valid = rules.passes_all_rules([rules.PASSENGER_COUNT_RULE, rules.DISTANCE_RULE])
    return (
        events.withColumns(calendar_fields(F.col("event_timestamp")))
        .withColumn("trip_duration_minutes", duration_minutes)
        .withColumn("predicted_fare", F.when(is_valid, model.prediction()))
    )


def _load_or_train_model(
    spark: SparkSession, trips: DataFrame, output: str
) -> LinearModel:
    if load_record(spark, output, "fare_model") is None:
        train_df, _ = split_train_test(select_model_rows(trips))
        save_record(spark, output, "fare_model", asdict(fit_baseline(train_df)))
    return LinearModel(**load_record(spark, output, "fare_model"))
