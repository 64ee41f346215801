"""Compare every query that has a SQL equivalent against DuckDB on sample and edge-case data."""

import pytest
from pyspark.sql import DataFrameWriter

from farebox.queries import (
    history,
    live,
    model_table,
    models,
    places,
    publishing,
    quality,
    summaries,
)
from tests.comparing import assert_matches_sql
from tests.stopping import simulate_executor_loss

ORDERED_QUERIES = {
    publishing.preview_monthly_file: publishing.PREVIEW_MONTHLY_FILE_SQL,
    summaries.trips_by_hour: summaries.TRIPS_BY_HOUR_SQL,
    summaries.payment_type_summary: summaries.PAYMENT_TYPE_SUMMARY_SQL,
    summaries.distance_bucket_summary: summaries.DISTANCE_BUCKET_SUMMARY_SQL,
    summaries.monthly_revenue: summaries.MONTHLY_REVENUE_SQL,
    summaries.weekend_bucket_summary: summaries.WEEKEND_BUCKET_SUMMARY_SQL,
    summaries.pickup_period_summary: summaries.PICKUP_PERIOD_SUMMARY_SQL,
    live.stream_period_summary: live.EVENT_PERIOD_SUMMARY_SQL,
    live.stream_micro_batch_summary: live.EVENT_SLICE_SUMMARY_SQL,
}

UNORDERED_QUERIES = {
    publishing.process_monthly_trips: publishing.PROCESSED_TRIPS_SQL,
    publishing.materialize_clean_trips: publishing.RETENTION_BY_FILE_SQL,
    publishing.export_trips_csv: publishing.ALL_RAW_TRIPS_SQL,
    publishing.refresh_reissued_files: publishing.CURRENT_TRIPS_SQL,
    publishing.upsert_daily_revenue: publishing.CURRENT_DAILY_REVENUE_SQL,
    quality.raw_schema_report: quality.RAW_SCHEMA_REPORT_SQL,
    quality.missing_value_counts: quality.MISSING_VALUE_COUNTS_SQL,
    quality.numeric_ranges: quality.NUMERIC_RANGES_SQL,
    quality.trip_features: quality.TRIP_FEATURES_SQL,
    quality.cleaning_rule_audit: quality.CLEANING_RULE_AUDIT_SQL,
    quality.repair_rejected_trips: quality.REPAIRED_TRIPS_SQL,
    quality.quarantine_rejected_trips: quality.QUARANTINE_REJECTED_TRIPS_SQL,
    quality.file_quality_report: quality.FILE_QUALITY_REPORT_SQL,
    quality.meter_vendor_report: quality.METER_VENDOR_REPORT_SQL,
    quality.late_trip_arrivals: quality.LATE_TRIP_ARRIVALS_SQL,
    quality.repeated_trips: quality.DUPLICATE_TRIPS_SQL,
    quality.reissue_change_report: quality.REISSUE_CHANGE_REPORT_SQL,
    summaries.trip_summary_cube: summaries.TRIP_SUMMARY_CUBE_SQL,
    summaries.hourly_demand_series: summaries.HOURLY_DEMAND_SERIES_SQL,
    summaries.daily_revenue_trend: summaries.DAILY_REVENUE_TREND_SQL,
    summaries.net_monthly_revenue: summaries.NET_MONTHLY_REVENUE_SQL,
    summaries.daily_peak_load: summaries.DAILY_PEAK_LOAD_SQL,
    summaries.adhoc_trip_sql: summaries.CARD_TIPS_SQL,
    places.zone_demand_summary: places.ZONE_DEMAND_SUMMARY_SQL,
    places.district_flow_matrix: places.DISTRICT_FLOW_MATRIX_SQL,
    places.zone_cab_balance: places.ZONE_CAB_BALANCE_SQL,
    places.top_routes_by_period: places.TOP_ROUTES_BY_PERIOD_SQL,
    places.route_fare_outliers: places.ROUTE_FARE_OUTLIERS_SQL,
    model_table.model_feature_vectors: model_table.MODEL_FEATURE_VECTORS_SQL,
    model_table.distance_class_index: model_table.DISTANCE_CLASS_INDEX_SQL,
    model_table.feature_statistics: model_table.FEATURE_STATISTICS_SQL,
    model_table.standardized_features: model_table.STANDARDIZED_FEATURES_SQL,
    model_table.scaled_feature_vectors: model_table.SCALED_FEATURE_VECTORS_SQL,
    model_table.feature_correlations: model_table.FEATURE_CORRELATIONS_SQL,
    model_table.monthly_feature_drift: model_table.MONTHLY_FEATURE_DRIFT_SQL,
    model_table.every_fifth_row_split: model_table.EVERY_FIFTH_ROW_SPLIT_SQL,
    models.fare_estimate_metrics: models.FARE_ESTIMATE_METRICS_SQL,
    models.distance_rule_metrics: models.DISTANCE_RULE_METRICS_SQL,
    history.saved_results_report: history.SAVED_RESULTS_REPORT_SQL,
    history.tuning_grid_history: history.TUNING_GRID_HISTORY_SQL,
    history.training_loss_history: history.TRAINING_LOSS_HISTORY_SQL,
    history.saved_stream_record_check: history.SAVED_STREAM_RECORD_CHECK_SQL,
    live.stream_fare_estimates: live.EVENT_ESTIMATES_SQL,
    live.stream_unique_events: live.UNIQUE_EVENTS_SQL,
    live.stream_clean_trip_ingest: live.TRIPS_BY_FILE_AND_MONTH_SQL,
    live.stream_hourly_zone_demand: live.HOURLY_ZONE_DEMAND_SQL,
    live.stream_sliding_district_demand: live.SLIDING_DISTRICT_DEMAND_SQL,
    live.stream_demand_surges: live.DEMAND_SURGES_SQL,
    live.stream_expected_dropoffs: live.EXPECTED_DROPOFFS_SQL,
}


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_ordered_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), ORDERED_QUERIES[query], data_dir, ordered=True
    )


@pytest.mark.parametrize("query", UNORDERED_QUERIES)
def test_unordered_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), UNORDERED_QUERIES[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        publishing.upsert_daily_revenue,
        model_table.every_fifth_row_split,
        places.route_fare_outliers,
        live.stream_hourly_zone_demand,
        live.stream_expected_dropoffs,
    ],
)
def test_query_matches_sql_after_repeated_executor_loss(
    spark, awkward_dir, monkeypatch, query
):
    original_save = DataFrameWriter.save

    def save_after_executor_loss(*args, **options):
        simulate_executor_loss(spark)
        original_save(*args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_after_executor_loss)
    result_df = query(spark, awkward_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_matches_sql(result_df, UNORDERED_QUERIES[query], awkward_dir)
