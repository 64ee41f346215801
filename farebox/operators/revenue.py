"""Revenue net of refunds and duplicates, and tariff change detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import month_start
from farebox.functions.estimates import estimate_completed_trip_fare
from farebox.functions.rules import COMPLETENESS_RULES, RANGE_RULES, passes_all_rules
from farebox.operators.cleaning import clean_trips
from farebox.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_COLUMNS, require_columns

# A refund matches the trip it cancels on these columns, with the amounts negated.
_AMOUNT_COLUMNS = ("fare_amount", "total_amount")
_TRIP_KEY_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "passenger_count",
    "trip_distance",
    *ROUTE_COLUMNS,
    *_AMOUNT_COLUMNS,
)

# Variance floor, so rounding errors between equal price levels don't look significant.
_MIN_VARIANCE = 1e-12


def compute_net_monthly_revenue(raw: DataFrame) -> DataFrame:
    """Compute each calendar month's clean revenue, net of duplicate and refunded trips.

    Cleaning validates rows independently, so it drops a refund but keeps the refunded trip. Making
    a refund's amounts positive groups it with that trip and all its duplicates. This avoids a join
    and lets partial aggregation collapse heavily duplicated trips before the shuffle.
    """
    total = F.col("total_amount")
    charge_count = F.col("charges")
    normalized_amounts = {
        name: F.col(name) * F.signum(total) for name in _AMOUNT_COLUMNS
    }
    # A refund counts even without a payment type, so completeness rules apply only to charges.
    is_charge = ~F.col("is_refund") & passes_all_rules(COMPLETENESS_RULES)
    deduplicated = (
        clean_trips(
            raw.withColumns({"is_refund": total < 0, **normalized_amounts}), RANGE_RULES
        )
        .groupBy(*_TRIP_KEY_COLUMNS)
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.bool_or("is_refund").alias("is_refunded"),
        )
        .filter(charge_count > 0)
    )
    refund_amount = F.when(F.col("is_refunded"), total).otherwise(0.0)
    return deduplicated.groupBy(
        month_start(F.col(PICKUP_TIME)).alias("month_start")
    ).agg(
        F.sum(charge_count).alias("clean_trips"),
        F.sum(charge_count - 1).alias("repeated_trips"),
        F.count_if("is_refunded").alias("refunded_trips"),
        F.sum(charge_count * total).alias("gross_revenue"),
        F.sum((charge_count - 1) * total).alias("repeated_revenue"),
        F.sum(refund_amount).alias("refunded_revenue"),
        F.sum(total - refund_amount).alias("net_revenue"),
    )


def tariff_changes(
    trips: DataFrame,
    min_change: float = 0.03,
    min_standard_errors: float = 5.0,
    min_days: int = 14,
) -> DataFrame:
    """Detect change points in each rate code's price level using binary segmentation.

    A trip's price level is its fare divided by the fixed-formula estimate, which controls for
    distance and duration. The date range is split recursively where within-segment variance is
    lowest. A split needs a relative change of at least `min_change`, to rule out seasonality, and
    a difference of at least `min_standard_errors`, to rule out noise. Each side must have trips on
    at least `min_days` dates, so that weekends aren't mistaken for tariff changes. A model trained
    before a change point is stale.

    The statistics compare the segments between adjacent change points. A rate code with no change
    point reports its most likely date, with `is_change` false. The search runs on daily aggregates.
    """
    require_columns(trips.columns, ["rate_code"], "The trip table")
    days, boundaries = F.col("days"), F.col("cuts")

    def score_splits(start: Column, end: Column) -> Column:
        """Score every split between two indices of `days`. The maximum is the most significant."""
        return F.transform(
            F.sequence(start, end),
            lambda index: _compare_segments(days, start, index, end),
        )

    def find_best_split(start: Column, end: Column) -> Column:
        eligible_splits = F.filter(
            score_splits(start, end), lambda split: split.shorter_side >= min_days
        )
        return F.array_max(eligible_splits)

    def is_change_point(split: Column) -> Column:
        meets_min_change = (
            F.abs(split.level_after / split.level_before - 1) >= min_change
        )
        return meets_min_change & (split.standard_errors >= min_standard_errors)

    def split_segments(acc: Column, iteration: Column) -> Column:
        num_segments = F.size(acc) - 1
        splits = F.zip_with(
            F.slice(acc, 1, num_segments),
            F.slice(acc, 2, num_segments),
            find_best_split,
        )
        new_boundaries = F.transform(
            F.filter(splits, is_change_point), lambda split: -split.earliness
        )
        # Each successful iteration adds a segment, so fewer segments means the search has converged.
        return F.when(num_segments < iteration, acc).otherwise(
            F.array_sort(F.concat(acc, new_boundaries))
        )

    first, last = F.lit(0), F.size(days) - 1
    segmentation = F.aggregate(
        F.sequence(first + 1, last), F.array(first, last), split_segments
    )
    change_points = F.transform(
        F.slice(boundaries, 2, F.size(boundaries) - 2),
        lambda boundary, i: _compare_segments(
            days, boundaries[i], boundary, boundaries[i + 2]
        ),
    )
    has_changes = (F.size(boundaries) > 2).alias("is_change")
    reported_splits = F.when(has_changes, change_points).otherwise(
        F.array(F.array_max(score_splits(first, last)))
    )
    return (
        _compute_running_totals(trips)
        .filter(last > 1)
        .withColumn("cuts", segmentation)
        .select("rate_code", F.inline(reported_splits), has_changes)
        .select(
            *("rate_code", "change_date", "trips_before", "trips_after"),
            *("level_before", "level_after", "standard_errors", "is_change"),
        )
    )


def _compute_running_totals(trips: DataFrame) -> DataFrame:
    """Build `days` per rate code: each date's exclusive prefix sums, then the grand totals."""
    price_level = F.col("fare_amount") / estimate_completed_trip_fare()
    agg_exprs = {
        "trips": F.count("*"),
        "levels": F.sum(price_level),
        "squares": F.sum(price_level * price_level),
    }
    preceding_window = (
        Window.partitionBy("rate_code")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
        for name in agg_exprs
    ]
    grand_totals = F.struct(
        F.max("day").alias("day"), *[F.sum(name).alias(name) for name in agg_exprs]
    )
    return (
        trips.groupBy("rate_code", F.col(PICKUP_TIME).cast("date").alias("day"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumn("before", F.struct("day", *prefix_sums))
        .groupBy("rate_code")
        .agg(
            F.array_append(F.sort_array(F.collect_list("before")), grand_totals).alias(
                "days"
            )
        )
    )


def _compare_segments(
    days: Column, start: Column, split_index: Column, end: Column
) -> Column:
    """Compare the mean price levels of segments [start, split_index) and [split_index, end)."""

    def range_sum(name: str, first: Column, last: Column) -> Column:
        return days[last][name] - days[first][name]

    def range_mean(name: str, first: Column, last: Column) -> Column:
        return F.try_divide(
            range_sum(name, first, last), range_sum("trips", first, last)
        )

    trips_before = range_sum("trips", start, split_index)
    trips_after = range_sum("trips", split_index, end)
    level_before = range_mean("levels", start, split_index)
    level_after = range_mean("levels", split_index, end)
    variance = range_mean("squares", start, end) - range_mean("levels", start, end) ** 2
    variance = F.greatest(variance, F.lit(_MIN_VARIANCE))
    standard_error = F.sqrt(
        F.try_divide(variance, trips_before) + F.try_divide(variance, trips_after)
    )
    return F.struct(
        (F.abs(level_after - level_before) / standard_error).alias("standard_errors"),
        (-split_index).alias("earliness"),
        F.least(split_index - start, end - split_index).alias("shorter_side"),
        days[split_index]["day"].alias("change_date"),
        trips_before.alias("trips_before"),
        trips_after.alias("trips_after"),
        level_before.alias("level_before"),
        level_after.alias("level_after"),
    )
