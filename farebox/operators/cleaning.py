"""Trip feature derivation and validation against the cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import minutes_between
from farebox.functions.features import calendar_fields, classify_distance, safe_divide
from farebox.functions.rules import (
    CLEANING_RULES,
    Rule,
    passes_all_rules,
    fails_any_rule,
)
from farebox.functions.values import prevent_inlining
from farebox.schemas import DROPOFF_TIME, PICKUP_TIME


def with_features(raw_df: DataFrame) -> DataFrame:
    """Add the eight derived columns to every trip, valid or not."""
    pickup = F.col(PICKUP_TIME)
    dropoff = F.col(DROPOFF_TIME)
    miles = F.col("trip_distance")
    # Compute the duration once: it is the most expensive cleaning expression and four limits use it.
    minutes = prevent_inlining(minutes_between(pickup, dropoff))
    return raw_df.withColumn("trip_duration_minutes", minutes).withColumns(
        {
            **calendar_fields(pickup),
            "fare_per_mile": safe_divide(F.col("fare_amount"), miles),
            "average_speed_mph": safe_divide(
                miles, F.col("trip_duration_minutes") / 60
            ),
            "trip_distance_bucket": classify_distance(miles),
        }
    )


def clean_trips(raw_df: DataFrame, rules: Sequence[Rule] = CLEANING_RULES) -> DataFrame:
    """Return the trips that pass every rule, with their features. Also supports streaming input."""
    return with_features(raw_df).filter(passes_all_rules(rules))


def get_rejected_trips(
    raw_df: DataFrame, rules: Sequence[Rule] = CLEANING_RULES
) -> DataFrame:
    """Return the raw rows that fail any rule, listing all failed rule names in `failed_rules`."""
    failed_rules = F.concat_ws(
        ",", *[F.when(F.expr(rule.fails), rule.name) for rule in rules]
    )
    rejected_df = with_features(raw_df).filter(fails_any_rule(rules))
    return rejected_df.select(*raw_df.columns, failed_rules.alias("failed_rules"))


def audit_rules(raw_df: DataFrame, rules: Sequence[Rule] = CLEANING_RULES) -> DataFrame:
    """Count the rows that fail each rule and those that fail only that rule, in one pass."""
    failure_flags_df = with_features(raw_df).selectExpr(
        [f"{rule.fails} AS `{rule.name}`" for rule in rules]
    )
    failure_count = F.expr(" + ".join(f"int(`{rule.name}`)" for rule in rules))
    rule_stats = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.expr(f"count_if(`{rule.name}`) AS failed_rows"),
            F.expr(f"count_if(`{rule.name}` AND failures = 1) AS sole_failures"),
        )
        for rule in rules
    ]
    return failure_flags_df.withColumn("failures", failure_count).agg(
        F.inline(F.array(*rule_stats))
    )


def compute_retention_by_file(
    raw_df: DataFrame, rules: Sequence[Rule] = CLEANING_RULES
) -> DataFrame:
    """Count retained and removed rows per source file, plus a grand total (null `source_file`)."""
    raw_rows = F.sum("raw_rows")
    clean_rows = F.sum("clean_rows")
    return (
        with_features(raw_df)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(passes_all_rules(rules)).alias("clean_rows"),
        )
        .rollup("source_file")
        .agg(
            raw_rows.alias("raw_rows"),
            clean_rows.alias("clean_rows"),
            (raw_rows - clean_rows).alias("removed_rows"),
            (clean_rows / raw_rows).alias("retention_rate"),
        )
    )
