"""Grouped summaries of clean trips.

All summaries build on `aggregate_trip_totals`. Its sums use map-side partial aggregation, so each
task shuffles only a few rows regardless of data skew. The totals are also additive, so a single
scan grouped by the combined keys of several summaries can be rolled up into each of them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.functions.features import PERIODS, pickup_period, register_pickup_period
from farebox.operators.splits import DEFAULT_SAMPLE_FRACTION, DEFAULT_SEED, sample_rows

TRIPS_VIEW = "taxi_trips"
CUBE_DIMENSIONS = ("pickup_month", "is_weekend", "trip_distance_bucket", "payment_type")

# Cleaning does not validate tips, so null and non-finite tips are excluded from the tip mean only.
_FINITE_TIP_FILTER = "FILTER (WHERE abs(tip_amount) < double('infinity'))"

_TOTALS = (
    "count(*) AS trips",
    "sum(fare_amount) AS fares",
    "sum(total_amount) AS revenue",
    "sum(trip_distance) AS miles",
    "sum(trip_duration_minutes) AS minutes",
    f"sum(tip_amount) {_FINITE_TIP_FILTER} AS tips",
    f"count(*) {_FINITE_TIP_FILTER} AS known_tips",
)

# SQL expression for each measure, evaluated over the pre-aggregated totals.
_MEASURES = {
    "trip_count": "coalesce(sum(trips), 0)",
    "total_revenue": "coalesce(sum(revenue), 0)",
    "avg_fare": "sum(fares) / sum(trips)",
    "avg_total_amount": "sum(revenue) / sum(trips)",
    "avg_tip_amount": "try_divide(sum(tips), sum(known_tips))",
    "avg_distance": "sum(miles) / sum(trips)",
    "avg_duration_minutes": "sum(minutes) / sum(trips)",
    "speed_mph": "sum(miles) / (sum(minutes) / 60)",
}


def aggregate_trip_totals(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Count `trips` and sum `fares`, `revenue`, `miles`, `minutes` and `tips` per group.

    Spark prunes unused aggregates and does not read their input columns.
    """
    return trips.groupBy(*keys).agg(*map(F.expr, _TOTALS))


def measures(*names: str) -> list[Column]:
    """Return unrounded aggregates, such as `avg_fare`, over `aggregate_trip_totals` output."""
    return [F.expr(f"{_MEASURES[name]} AS {name}") for name in names]


@dataclass(frozen=True)
class Summary:
    """A small grouped report of the trip count and other measures, rounded to two decimals.

    The result is sorted in a single partition to avoid a sampling job and a shuffle.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    busiest_first: bool = False

    def of(self, trips: DataFrame) -> DataFrame:
        """Compute the summary from clean trips."""
        return self.of_totals(aggregate_trip_totals(trips, *self.keys))

    def of_totals(self, totals: DataFrame) -> DataFrame:
        """Roll up `aggregate_trip_totals` output, whose grouping keys must include `self.keys`."""
        summary = (
            totals.coalesce(1)
            .groupBy(*self.keys)
            .agg(*map(F.expr, self._rounded_measures()))
        )
        count_order = [F.desc("trip_count")] if self.busiest_first else []
        return summary.coalesce(1).orderBy(*count_order, *self.keys)

    def as_sql(self) -> str:
        """Return the equivalent Spark SQL query over the `taxi_trips` view."""
        keys = ", ".join(self.keys)
        return f"""
            WITH totals AS (SELECT {keys}, {", ".join(_TOTALS)} FROM {TRIPS_VIEW} GROUP BY {keys})
            SELECT /*+ COALESCE(1) */ {keys}, {", ".join(self._rounded_measures())}
            FROM totals GROUP BY {keys}
            ORDER BY {"trip_count DESC, " if self.busiest_first else ""}{keys}
        """

    def _rounded_measures(self) -> list[str]:
        return [
            f"round({_MEASURES[name]}, 2) AS {name}"
            for name in ("trip_count", *self.measures)
        ]


BY_HOUR = Summary(
    ("pickup_hour",), ("avg_fare", "avg_duration_minutes", "avg_distance")
)
BY_PAYMENT_TYPE = Summary(
    ("payment_type",),
    ("avg_total_amount", "avg_tip_amount", "avg_distance"),
    busiest_first=True,
)
BY_DISTANCE_CLASS = Summary(
    ("trip_distance_bucket",), ("avg_fare", "avg_duration_minutes")
)
BY_MONTH = Summary(
    ("pickup_month",), ("total_revenue", "avg_total_amount", "avg_distance")
)
BY_WEEKEND_AND_CLASS = Summary(
    ("is_weekend", "trip_distance_bucket"), ("avg_fare", "avg_duration_minutes")
)
_BY_PERIOD = Summary(
    ("pickup_period",),
    ("avg_fare", "avg_distance", "avg_duration_minutes"),
    busiest_first=True,
)


def register_trips_view(trips: DataFrame) -> None:
    """Register the `taxi_trips` view of clean trips and the `pickup_period` SQL function."""
    trips.createOrReplaceTempView(TRIPS_VIEW)
    register_pickup_period(trips.sparkSession)


def period_summary(trips: DataFrame) -> DataFrame:
    """Summarize trip count, fare, distance and duration by time of day, busiest first."""
    hourly_totals = aggregate_trip_totals(trips, "pickup_hour")
    return _BY_PERIOD.of_totals(
        hourly_totals.withColumn("pickup_period", pickup_period())
    )


def estimate_period_summary(
    trips: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each period's trip count, mean fare and fare standard error from a sample."""
    sample_stats = (
        sample_rows(trips, fraction, seed)
        .groupBy(pickup_period().alias("pickup_period"))
        .agg(
            F.count("*").alias("drawn"),
            F.avg("fare_amount").alias("avg_fare"),
            (F.stddev_samp("fare_amount") / F.sqrt(F.count("*"))).alias(
                "fare_std_error"
            ),
        )
    )
    periods = create_small_dataframe(
        trips.sparkSession, zip(PERIODS), "pickup_period string"
    )
    sample_size = F.coalesce("drawn", F.lit(0))
    return periods.join(sample_stats, "pickup_period", "left").select(
        "pickup_period",
        sample_size.alias("sample_rows"),
        (sample_size / fraction).alias("estimated_trips"),
        "avg_fare",
        "fare_std_error",
    )


def summary_cube(trips: DataFrame) -> DataFrame:
    """Build a cube by month, weekend, distance bucket and payment type; null marks a subtotal.

    Trips are pre-aggregated to the finest grain, so the cube's 16x row expansion applies to each
    group rather than to each trip.
    """
    agg_exprs = measures(
        "trip_count", "total_revenue", "avg_fare", "avg_duration_minutes"
    )
    return (
        aggregate_trip_totals(trips, *CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(*agg_exprs)
    )
