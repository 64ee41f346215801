"""Data quality rules shared by the filter, audit and quarantine steps.

Each rule defines two SQL predicates over a trip and its features. A trip is valid if `holds` is
true for every rule, and a rejection is attributed to each rule whose `fails` is true. For a range
check on a missing value neither is true, so the rejection is attributed to the rule that explains
why the value is missing.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from farebox.schemas import CORE_SCHEMA, DROPOFF_TIME, PICKUP_TIME


class Rule(Protocol):
    """Interface for cleaning rules. `fails` must never evaluate to null."""

    name: str
    holds: str
    fails: str


@dataclass(frozen=True)
class NotNullRule:
    """Require a core column to be neither null nor NaN."""

    column: str

    @property
    def name(self) -> str:
        return f"missing_{self.column}"

    @property
    def holds(self) -> str:
        if CORE_SCHEMA[self.column].dataType == DoubleType():
            return _is_number(self.column)
        return f"{self.column} IS NOT NULL"

    @property
    def fails(self) -> str:
        return f"NOT ({self.holds})"


@dataclass(frozen=True)
class RangeRule:
    """Require a column to be within a range. The upper bound is always inclusive."""

    name: str
    column: str
    low: float
    high: float
    allow_low: bool = True

    @property
    def holds(self) -> str:
        lower_bound_op = ">=" if self.allow_low else ">"
        # Spark orders NaN above every number, so the upper bound excludes it.
        return f"{self.column} {lower_bound_op} {self.low} AND {self.column} <= {self.high}"

    @property
    def fails(self) -> str:
        return f"{_is_number(self.column)} AND NOT ({self.holds})"


@dataclass(frozen=True)
class PickupYearRule:
    """Require pickups to be in the given year. Without this rule, grouping by month mixes years."""

    year: int
    name: str = "pickup_year"

    @property
    def holds(self) -> str:
        start, end = (
            f"TIMESTAMP_NTZ '{year:04d}-01-01'" for year in (self.year, self.year + 1)
        )
        return f"{PICKUP_TIME} >= {start} AND {PICKUP_TIME} < {end}"

    @property
    def fails(self) -> str:
        return f"({self.holds}) IS FALSE"


REQUIRED_COLUMNS = (
    PICKUP_TIME,
    DROPOFF_TIME,
    "passenger_count",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "total_amount",
)
COMPLETENESS_RULES = tuple(NotNullRule(column) for column in REQUIRED_COLUMNS)

# Bounds for a plausible trip, in minutes, miles, passengers, fare units and miles per hour.
DURATION_RULE = RangeRule("duration", "trip_duration_minutes", 0, 180, allow_low=False)
DISTANCE_RULE = RangeRule("distance", "trip_distance", 0, 100, allow_low=False)
PASSENGER_COUNT_RULE = RangeRule("passengers", "passenger_count", 1, 6)
FARE_RULE = RangeRule("fare", "fare_amount", 0, 500, allow_low=False)
TOTAL_AMOUNT_RULE = RangeRule("total", "total_amount", 0, 1000, allow_low=False)
SPEED_RULE = RangeRule("speed", "average_speed_mph", 1, 100)
FARE_PER_MILE_RULE = RangeRule("fare_per_mile", "fare_per_mile", 1, 100)
RANGE_RULES = (
    DURATION_RULE,
    DISTANCE_RULE,
    PASSENGER_COUNT_RULE,
    FARE_RULE,
    TOTAL_AMOUNT_RULE,
    SPEED_RULE,
    FARE_PER_MILE_RULE,
)

CLEANING_RULES = COMPLETENESS_RULES + RANGE_RULES


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    """Return true for rows that pass every rule, and false or null otherwise."""
    return F.expr(" AND ".join(f"({rule.holds})" for rule in rules) or "true")


def fails_any_rule(rules: Iterable[Rule]) -> Column:
    """Return true for rows that fail at least one rule, and false otherwise."""
    return F.expr(" OR ".join(f"({rule.fails})" for rule in rules) or "false")


def _is_number(column: str) -> str:
    return f"{column} IS NOT NULL AND NOT isnan({column})"
