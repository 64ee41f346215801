"""Forecast daily pickups per zone.

A forecast is the product of the current citywide weekly level, the zone's share of it and the
weekday's share of the zone's week. The level is seasonal, so it uses a short half-life. The shares
are more stable, but noisy in low-volume zones, so they use a long one. A large residual in a zone's
last week signals a level shift (it opened, closed or changed), and it is forecast at its new level.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.values import null_safe_hash
from farebox.schemas import CORE_COLUMNS, PICKUP_TIME
from farebox.sources.workspace import materialize

LEVEL_HALF_LIFE_WEEKS = 4
SHARE_HALF_LIFE_WEEKS = 26

# A zone's weekday shares are shrunk towards the citywide shares, a prior worth this many trips.
PRIOR_TRIPS = 100

# A zone's weekly count has Poisson noise plus about this much relative variation. Once the last
# week's absolute z-score exceeds the threshold, the forecast starts moving towards that week's level.
WEEKLY_VARIATION = 0.1
CHANGE_Z_THRESHOLD = 3

_WEEKDAYS = range(7)


def forecast_zone_trips(
    trips: DataFrame, zones: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return each zone's forecast and actual trips for `days` days starting at `cutoff`.

    The forecast uses only pickups before the cutoff. Trips are scanned once and aggregated by zone
    and date. The model is fitted on deduplicated trips, so a record that a meter sent repeatedly
    counts once; the actuals include duplicates.
    """
    by_zone_day = trips.groupBy(
        F.col("pulocationid").alias("locationid"),
        F.col(PICKUP_TIME).cast("date").alias("day"),
    )
    distinct_count = F.count_distinct(null_safe_hash(*CORE_COLUMNS)).alias("trips")
    demand = materialize(
        by_zone_day.agg(F.count("*").alias("records"), distinct_count),
        "daily_zone_demand",
    )
    history = demand.filter(F.col("day") < cutoff).withColumn(
        "weeks_ago", F.floor((F.datediff(F.lit(cutoff), "day") - 1) / 7)
    )
    horizon = F.explode(F.sequence(F.lit(cutoff), F.date_add(F.lit(cutoff), days - 1)))
    return (
        zones.join(_forecast_weekly_trips(history), "locationid", "left")
        .select("locationid", "expected_week", horizon.alias("day"))
        .join(demand.filter(F.col("day") >= cutoff), ["locationid", "day"], "left")
        .select(
            "locationid",
            F.col("day").alias("forecast_date"),
            F.col("records").alias("actual_trips"),
            F.get("expected_week", F.weekday("day")).alias("forecast_trips"),
        )
        .fillna(0, ["actual_trips", "forecast_trips"])
    )


def _forecast_weekly_trips(history: DataFrame) -> DataFrame:
    """Return each zone's expected trips from Monday to Sunday, as an array.

    A second pass recomputes the citywide statistics without the zones that had an upward level
    shift, whose trips would otherwise inflate the forecasts for all other zones.
    """
    surging_zones = _estimate_zone_weeks(history, city=history).filter("has_risen")
    return _estimate_zone_weeks(
        history, city=history.join(surging_zones, "locationid", "left_anti")
    )


def _estimate_zone_weeks(history: DataFrame, city: DataFrame) -> DataFrame:
    weighted_trips = F.col("trips") * _decay_weight(SHARE_HALF_LIFE_WEEKS)
    weekday_totals = F.array(
        *[
            F.sum(F.when(F.weekday("day") == day, weighted_trips).otherwise(0))
            for day in _WEEKDAYS
        ]
    )
    city_weekday_totals = [
        trips or 0.0 for trips in city.agg(weekday_totals).first()[0]
    ]
    city_total = sum(city_weekday_totals) or 1.0

    zone_total = F.sum(weighted_trips)
    baseline = zone_total * (_estimate_weekly_level(city) / city_total)
    residual = (
        F.sum(F.when(F.col("weeks_ago") == 0, F.col("trips")).otherwise(0)) - baseline
    )
    squared_threshold = CHANGE_Z_THRESHOLD**2 * (
        1 + baseline + (WEEKLY_VARIATION * baseline) ** 2
    )
    shift_weight = 1 - squared_threshold / F.greatest(residual**2, squared_threshold)
    weekday_shares = [
        (weekday_totals[day] + PRIOR_TRIPS * city_weekday_totals[day] / city_total)
        / (zone_total + PRIOR_TRIPS)
        for day in _WEEKDAYS
    ]
    level = baseline + shift_weight * residual
    return history.groupBy("locationid").agg(
        F.transform(F.array(*weekday_shares), lambda share: level * share).alias(
            "expected_week"
        ),
        ((shift_weight > 0.5) & (residual > 0)).alias("has_risen"),
    )


def _estimate_weekly_level(history: DataFrame) -> float:
    """Estimate recent citywide trips per week as an exponentially weighted average.

    Weeks are also weighted by their trip count, so that a week holding only a few misdated trips,
    from before the source files begin, is not mistaken for a week of low demand.
    """
    weekly_totals = history.groupBy("weeks_ago").agg(F.sum("trips").alias("trips"))
    weight = F.col("trips") * _decay_weight(LEVEL_HALF_LIFE_WEEKS)
    return (
        weekly_totals.agg(
            F.try_divide(F.sum(weight * F.col("trips")), F.sum(weight))
        ).first()[0]
        or 0.0
    )


def _decay_weight(half_life_weeks: int) -> Column:
    return F.pow(0.5, F.col("weeks_ago") / half_life_weeks)
