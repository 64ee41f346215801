"""Jobs that build, refresh and export tables. Each job returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import daily_revenue, exports, processing, refresh, workflow
from farebox.queries.inputs import CLEANING_SQL, CORE_COLUMNS_SQL, WITH_TRIPS_SQL
from farebox.schemas import CORE_COLUMNS
from farebox.sources.named_outputs import decode_folder_name
from farebox.sources.tables import raw_trips, table_path
from farebox.sources.workspace import new_run_folder


def process_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job and return the processed table it published."""
    source_path = table_path(data_dir, "raw_trips")
    return processing.process_trips(
        spark, source_path, new_run_folder(spark, "processing")
    )


PROCESSED_TRIPS_SQL = f"""{WITH_TRIPS_SQL}
SELECT row_id, {CORE_COLUMNS_SQL}, trip_duration_minutes, pickup_hour, pickup_day_of_week,
    pickup_month, is_weekend, fare_per_mile, average_speed_mph, trip_distance_bucket
FROM clean
"""


def materialize_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed table and report retained and removed row counts per file."""
    source_path = table_path(data_dir, "raw_trips")
    return processing.rebuild_processed(
        spark, source_path, new_run_folder(spark, "processed")
    )


RETENTION_BY_FILE_SQL = f"""{WITH_TRIPS_SQL}
SELECT raw_trips.source_file, count(*) AS raw_rows, count(clean.row_id) AS clean_rows,
    count(*) - count(clean.row_id) AS removed_rows, count(clean.row_id) / count(*) AS retention_rate
FROM raw_trips LEFT JOIN clean ON raw_trips.row_id = clean.row_id
GROUP BY ROLLUP (raw_trips.source_file)
"""


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every raw monthly file to CSV losslessly and read the result back."""
    return exports.export_csv(
        spark, table_path(data_dir, "raw_trips"), new_run_folder(spark, "csv")
    )


ALL_RAW_TRIPS_SQL = "SELECT * FROM raw_trips"


def preview_monthly_file(
    spark: SparkSession, data_dir: str, file_name: str = "tripdata_2025-01.parquet"
) -> DataFrame:
    """Return a monthly file's first 1,000 rows and save them as CSV along with its column list."""
    source_path = table_path(data_dir, "raw_trips")
    return exports.preview_file(
        spark, source_path, file_name, new_run_folder(spark, "preview")
    )


PREVIEW_MONTHLY_FILE_SQL = """
SELECT * FROM raw_trips WHERE source_file = 'tripdata_2025-01.parquet' ORDER BY row_id LIMIT 1000
"""


def load_files_by_pattern(
    spark: SparkSession, data_dir: str, pattern: str = "tripdata_2025-*.parquet"
) -> DataFrame:
    """Write the raw trips as monthly files, then load and summarize those matching `pattern`."""
    landing_dir = new_run_folder(spark, "landing")
    exports.split_into_files(raw_trips(spark, data_dir), landing_dir)
    files_df = exports.list_trip_files(spark, f"{landing_dir}/{pattern}")
    return files_df.withColumn(
        "file_name", decode_folder_name(files_df.file_name)
    ).orderBy("file_name")


def refresh_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table, refresh it with the reissued files, and return its trips."""
    table_dir = new_run_folder(spark, "refreshed")
    refresh.build_refreshable(spark, table_path(data_dir, "raw_trips"), table_dir)
    refresh.apply_issues(spark, table_path(data_dir, "reissued_trips"), table_dir)
    trips_df = refresh.read_current_trips(spark, table_dir)
    return trips_df.select("source_file", "row_id", *CORE_COLUMNS, "pickup_month")


WITH_CURRENT_TRIPS_SQL = f"""
WITH delivered AS (
    FROM raw_trips WHERE source_file NOT IN (SELECT source_file FROM reissued_trips)
    UNION ALL BY NAME
    (FROM reissued_trips QUALIFY issued_at = max(issued_at) OVER (PARTITION BY source_file))
), {CLEANING_SQL}"""

CURRENT_TRIPS_SQL = f"""{WITH_CURRENT_TRIPS_SQL}
SELECT source_file, row_id, {CORE_COLUMNS_SQL}, pickup_month FROM clean
"""


def upsert_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue table, merge the reissued files into it, and return it."""
    output_dir = new_run_folder(spark, "daily_revenue")
    daily_revenue.build_daily_revenue(
        spark, table_path(data_dir, "raw_trips"), output_dir
    )
    daily_revenue.merge_issues(
        spark, table_path(data_dir, "reissued_trips"), output_dir
    )
    return daily_revenue.read_daily_revenue(spark, output_dir)


CURRENT_DAILY_REVENUE_SQL = f"""{WITH_CURRENT_TRIPS_SQL}
SELECT pickup_date, count(*) AS trip_count, sum(total_amount) AS total_revenue,
    avg(trip_distance) AS avg_distance
FROM clean GROUP BY pickup_date
"""


def run_full_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run processing, the four model jobs and the streaming summary, and report on each."""
    trips_path = table_path(data_dir, "raw_trips")
    events_path = table_path(data_dir, "trip_events")
    return workflow.run_workflow(
        spark, trips_path, events_path, new_run_folder(spark, "workflow")
    )
