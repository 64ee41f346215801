"""Data quality queries: raw trip profiling, cleaning audits and source file checks."""

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.features import pickup_period
from farebox.operators import cleaning, deliveries, profiling
from farebox.plans.processing import quarantine_trips, repair_trips
from farebox.queries.inputs import (
    CLEANING_SQL,
    CORE_COLUMNS_SQL,
    WITH_TRIPS_SQL,
    load_clean_trips,
)
from farebox.schemas import DERIVED_COLUMNS, DROPOFF_TIME, PICKUP_TIME
from farebox.sources import csv, tables
from farebox.sources.workspace import new_run_folder


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw column's stored type and non-null count, and save the report as CSV."""
    raw_df = spark.read.parquet(tables.table_path(data_dir, "raw_trips"))
    return csv.overwrite_single_file(
        profiling.build_schema_report(raw_df), new_run_folder(spark, "schema")
    )


RAW_SCHEMA_REPORT_SQL = f"""
WITH listed AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_position, column_type
    FROM (DESCRIBE raw_trips)
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM raw_trips) ON COLUMNS(*)
    INTO NAME column_name VALUE filled_rows
)
SELECT column_name, column_position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS dtype,
    column_name IN (
        SELECT column_name FROM (DESCRIBE SELECT {CORE_COLUMNS_SQL} FROM raw_trips)
    ) AS is_core,
    (SELECT count(*) FROM raw_trips) AS row_count, filled_rows
FROM listed JOIN filled USING (column_name)
"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the seven columns that cleaning requires."""
    return profiling.null_counts(tables.raw_trips(spark, data_dir))


MISSING_VALUE_COUNTS_SQL = """
SELECT count(*) - count(tpep_pickup_datetime) AS tpep_pickup_datetime,
    count(*) - count(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
    count(*) - count(passenger_count) AS passenger_count,
    count(*) - count(trip_distance) AS trip_distance,
    count(*) - count(payment_type) AS payment_type,
    count(*) - count(fare_amount) AS fare_amount,
    count(*) - count(total_amount) AS total_amount
FROM raw_trips
"""


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max passenger count, distance, fare and total before cleaning."""
    return profiling.numeric_ranges(tables.raw_trips(spark, data_dir))


NUMERIC_RANGES_SQL = "SELECT {} FROM raw_trips".format(
    ", ".join(
        f"{agg_func}({col_name}) FILTER (NOT isnan({col_name})) AS {agg_func}_{col_name}"
        for col_name in (
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "total_amount",
        )
        for agg_func in ("min", "max")
    )
)


def approx_raw_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of raw distances, durations and amounts to assess cleaning thresholds."""
    return profiling.approximate_quantiles(tables.raw_trips(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the derived columns and pickup period for all raw trips, including invalid ones."""
    features_df = cleaning.with_features(tables.raw_trips(spark, data_dir))
    return features_df.select(
        "row_id", *DERIVED_COLUMNS, pickup_period().alias("pickup_period")
    )


TRIP_FEATURES_SQL = f"""{WITH_TRIPS_SQL}
SELECT row_id, trip_duration_minutes, pickup_hour, pickup_day_of_week, pickup_month, is_weekend,
    fare_per_mile, average_speed_mph, trip_distance_bucket, pickup_period
FROM featured
"""


def cleaning_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips that fail each cleaning rule, and those that fail only that rule."""
    return cleaning.audit_rules(tables.raw_trips(spark, data_dir))


WITH_RULE_RESULTS_SQL = f"""{WITH_TRIPS_SQL}, verdicts AS (
    SELECT row_id, source_file, unnest(range(14)) AS place,
        unnest(['missing_tpep_pickup_datetime', 'missing_tpep_dropoff_datetime',
            'missing_passenger_count', 'missing_trip_distance', 'missing_payment_type',
            'missing_fare_amount', 'missing_total_amount',
            'duration', 'distance', 'passengers', 'fare', 'total', 'speed', 'fare_per_mile'
        ]) AS rule_name,
        unnest([tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL,
            isnan(passenger_count) IS NOT FALSE, miles IS NULL, payment_type IS NULL,
            isnan(fare_amount) IS NOT FALSE, isnan(total_amount) IS NOT FALSE,
            minutes <= 0 OR minutes > 180, miles <= 0 OR miles > 100,
            NOT isnan(passenger_count) AND passenger_count NOT BETWEEN 1 AND 6,
            NOT isnan(fare_amount) AND (fare_amount <= 0 OR fare_amount > 500),
            NOT isnan(total_amount) AND (total_amount <= 0 OR total_amount > 1000),
            average_speed_mph NOT BETWEEN 1 AND 100, fare_per_mile NOT BETWEEN 1 AND 100
        ]) AS failed
    FROM featured
)"""

CLEANING_RULE_AUDIT_SQL = f"""{WITH_RULE_RESULTS_SQL}
SELECT rule_name, count(*) FILTER (failed) AS failed_rows,
    count(*) FILTER (failed AND failures = 1) AS sole_failures
FROM (SELECT *, count(*) FILTER (failed) OVER (PARTITION BY row_id) AS failures FROM verdicts)
GROUP BY rule_name
"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the trips rejected by cleaning and list the failed rules for each."""
    source_path = tables.table_path(data_dir, "raw_trips")
    quarantine_df = quarantine_trips(
        spark, source_path, new_run_folder(spark, "quarantine")
    )
    return quarantine_df.select("row_id", "source_file", "failed_rules")


QUARANTINE_REJECTED_TRIPS_SQL = f"""{WITH_RULE_RESULTS_SQL}
SELECT row_id, source_file, string_agg(rule_name, ',' ORDER BY place) AS failed_rules
FROM verdicts WHERE failed GROUP BY row_id, source_file
"""


def repair_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rejected trips that pass cleaning after imputation, and list the imputed columns."""
    source_path = tables.table_path(data_dir, "raw_trips")
    return repair_trips(spark, source_path, new_run_folder(spark, "repaired")).select(
        *("row_id", PICKUP_TIME, DROPOFF_TIME, "passenger_count", "trip_distance"),
        *("fare_amount", "total_amount", "filled_columns"),
    )


REPAIRED_TRIPS_SQL = f"""{WITH_TRIPS_SQL}, routes AS (
    SELECT pulocationid, dolocationid, quantile_disc(miles, 0.5) AS usual_miles,
        quantile_disc(tpep_dropoff_datetime - tpep_pickup_datetime, 0.5) AS usual_time
    FROM model GROUP BY ALL HAVING count(*) >= 5
), gaps AS (
    SELECT *,
        (passenger_count > 0 AND NOT isnan(passenger_count)) IS NOT TRUE AS no_passengers,
        (trip_distance > 0 AND NOT isnan(trip_distance)) IS NOT TRUE AS no_miles,
        (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE AS no_end
    FROM raw_trips ANTI JOIN clean USING (row_id)
), filled AS (
    SELECT * REPLACE (
        if(no_passengers, (SELECT quantile_disc(c.passenger_count, 0.5) FROM clean AS c),
            passenger_count) AS passenger_count,
        if(no_miles, usual_miles, trip_distance) AS trip_distance,
        if(no_end, tpep_pickup_datetime + usual_time, tpep_dropoff_datetime)
            AS tpep_dropoff_datetime
    )
    FROM gaps LEFT JOIN routes USING (pulocationid, dolocationid)
)
SELECT row_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    fare_amount, total_amount,
    list_where(['passenger_count', 'trip_distance', 'tpep_dropoff_datetime'],
        [no_passengers, no_miles, no_end]) AS filled_columns
FROM (WITH delivered AS (FROM filled), {CLEANING_SQL} FROM clean)
"""


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, out-of-month, unknown-zone and duplicate rows per monthly file."""
    raw_df = tables.raw_trips(spark, data_dir)
    zones_df = tables.taxi_zones(spark, data_dir)
    return deliveries.summarize_file_quality(raw_df, zones_df)


FILE_QUALITY_REPORT_SQL = f"""
SELECT source_file, count(*) AS raw_rows,
    count(*) FILTER (
        tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR payment_type IS NULL
        OR (isnan(passenger_count) OR isnan(trip_distance) OR isnan(fare_amount)
            OR isnan(total_amount)) IS NOT FALSE
    ) AS incomplete_rows,
    count(*) FILTER (
        NOT contains(source_file, strftime(tpep_pickup_datetime, '%Y-%m'))
    ) AS out_of_month_rows,
    count(*) FILTER (is_unlisted) AS unlisted_zone_rows,
    count(*) FILTER (copy_number > 1) AS repeated_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY {CORE_COLUMNS_SQL} ORDER BY row_id) AS copy_number,
        pulocationid NOT IN (SELECT locationid FROM taxi_zones)
        OR dolocationid NOT IN (SELECT locationid FROM taxi_zones) AS is_unlisted
    FROM raw_trips
)
GROUP BY source_file
"""


def meter_vendor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows and totals that do not match their itemized charges, per meter vendor."""
    return deliveries.summarize_vendor_quality(tables.raw_trips(spark, data_dir))


METER_VENDOR_REPORT_SQL = f"""{WITH_TRIPS_SQL}, gaps AS (
    SELECT row_id AS clean_id,
        total_amount - (fare_amount + surcharge_amount + tip_amount + tolls_amount) AS gap
    FROM clean
)
SELECT vendor_code, count(*) AS raw_rows, count(*) - count(clean_id) AS rejected_rows,
    rejected_rows / raw_rows AS rejected_share, count(*) FILTER (isfinite(gap)) AS checked_totals,
    count(*) FILTER (isfinite(gap) AND gap > 0.005) AS totals_too_high,
    count(*) FILTER (isfinite(gap) AND gap < -0.005) AS totals_too_low
FROM raw_trips LEFT JOIN gaps ON clean_id = row_id GROUP BY vendor_code
"""


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pickup month's cumulative completeness by arrival delay in months."""
    return deliveries.late_arrivals(load_clean_trips(spark, data_dir))


LATE_TRIP_ARRIVALS_SQL = f"""{WITH_TRIPS_SQL}, lags AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month_start,
        date_diff('month', month_start, try_strptime(
            regexp_extract(source_file, '[0-9]{{4}}-(0[1-9]|1[0-2])'), '%Y-%m'
        ))::INT AS months_late
    FROM clean
)
SELECT month_start, months_late, count(*) AS trip_count, max(standing) AS delivered_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY month_start ORDER BY months_late NULLS LAST) standing
    FROM lags
)
GROUP BY month_start, months_late
"""


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within or across files. Cleaning does not deduplicate them."""
    return deliveries.repeated_trips(tables.raw_trips(spark, data_dir))


DUPLICATE_TRIPS_SQL = f"""
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
    count(DISTINCT source_file) AS file_count
FROM raw_trips GROUP BY {CORE_COLUMNS_SQL} HAVING count(*) > 1
"""


def reissue_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows added, removed and unchanged in each reissued file since its previous version."""
    raw_df = tables.raw_trips(spark, data_dir)
    reissued_df = tables.reissued_trips(spark, data_dir)
    return deliveries.diff_file_versions(raw_df, reissued_df)


REISSUE_CHANGE_REPORT_SQL = f"""
WITH issues AS (
    SELECT *, lag(issued_at) OVER (PARTITION BY source_file ORDER BY issued_at) AS replaces
    FROM (SELECT DISTINCT source_file, issued_at FROM reissued_trips)
), new_rows AS (
    SELECT source_file, issued_at, {CORE_COLUMNS_SQL} FROM reissued_trips
), old_rows AS (
    SELECT issues.source_file, issues.issued_at, {CORE_COLUMNS_SQL}
    FROM issues JOIN (FROM new_rows UNION ALL BY NAME FROM raw_trips) AS versions
        ON issues.source_file = versions.source_file
        AND issues.replaces IS NOT DISTINCT FROM versions.issued_at
), counted AS (
    SELECT source_file, issued_at, count(*) FILTER (side = 'old') AS rows_before,
        count(*) FILTER (side = 'new') AS rows_after,
        count(*) FILTER (side = 'both') AS unchanged_rows
    FROM (
        SELECT *, 'old' AS side FROM old_rows
        UNION ALL SELECT *, 'new' FROM new_rows
        UNION ALL SELECT *, 'both' FROM (FROM old_rows INTERSECT ALL FROM new_rows)
    )
    GROUP BY source_file, issued_at
)
SELECT *, rows_before - unchanged_rows AS removed_rows, rows_after - unchanged_rows AS added_rows
FROM counted
"""
