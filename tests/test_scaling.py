"""Tests for cluster scalability: physical plans, data skew and shared storage."""

import random
from inspect import signature
from statistics import median_low
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from farebox.frames import join_lookup
from farebox.operators import (
    deliveries,
    fleet,
    revenue,
    routes,
    run_history,
    summaries,
    timeseries,
    zones,
)
from farebox.operators.medians import compute_lower_medians
from farebox.operators.splits import sample_at_most, with_row_position
from farebox.queries import quality
from farebox.queries.inputs import load_clean_trips
from farebox.session import temporary_settings
from farebox.sources import files, tables, workspace
from tests.comparing import assert_matches_sql

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_pushes_down_filters_and_computes_duration_once(
    spark, small_dir, plan_of
):
    plan = plan_of(summaries.BY_HOUR.of(load_clean_trips(spark, small_dir)))
    pushed_filters, read_schema = (
        plan.split(name)[1].splitlines()[0] for name in ("PushedFilters", "ReadSchema")
    )
    assert (
        "LessThanOrEqual(fare_amount,500.0)" in pushed_filters
        and "IsNotNull(payment_type)" in pushed_filters
    )
    assert not any(
        name in read_schema for name in ("meter_note", "tip_amount", "pulocationid")
    )
    assert plan.count(" div ") == 1


@pytest.mark.parametrize(
    "operator",
    [
        summaries.period_summary,
        summaries.summary_cube,
        timeseries.daily_revenue_trend,
        routes.top_routes,
        routes.travel_times,
        routes.distinct_routes,
        zones.zone_demand,
        zones.district_flows,
        fleet.daily_peak_load,
        fleet.zone_balance,
        revenue.tariff_changes,
        deliveries.late_arrivals,
    ],
)
def test_trips_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small_dir, plan_of, operator
):
    takes_zones = "zones" in signature(operator).parameters
    lookups = [tables.taxi_zones(spark, small_dir)] if takes_zones else []
    plan = plan_of(operator(load_clean_trips(spark, small_dir), *lookups))
    assert plan.count("raw_trips.parquet") == 1
    plan_after_scan = plan.split("raw_trips.parquet")[1]
    assert plan_after_scan.index("partial_") < plan_after_scan.index("Exchange")
    for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert node not in plan


def test_payload_is_parsed_once_and_never_shuffled(spark, small_dir, plan_of):
    plan = plan_of(
        run_history.reconcile_stream_records(tables.run_records(spark, small_dir))
    )
    assert plan.count("parseJson") == 1
    assert "payload" not in plan.split(") Exchange")[1]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_distributes_skewed_key_when_lookup_exceeds_broadcast_limit(
    spark, plan_of, how
):
    skewed_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 10 > 0, F.col("id") % 150
    )
    facts_df = spark.range(30_000).withColumn("key", skewed_key)
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    broadcast_join_df, shuffle_join_df = (
        join_lookup(facts_df, lookup_df, ["key"], how, limit) for limit in (10**6, 100)
    )
    assert "Broadcast" in plan_of(broadcast_join_df) and "Broadcast" not in plan_of(
        shuffle_join_df
    )
    expected = facts_df.join(lookup_df, "key", how).orderBy("id").collect()
    assert (
        broadcast_join_df.orderBy("id").collect()
        == shuffle_join_df.orderBy("id").collect()
        == expected
    )
    with temporary_settings(spark, NO_COALESCING):
        key_partitions = shuffle_join_df.select(
            "key", F.spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in key_partitions if row.key == 7}) > 4


def test_duplicate_detection_uses_one_shuffle_and_no_join(spark, awkward_dir, plan_of):
    duplicates_df = quality.repeated_trips(spark, awkward_dir)
    plan = plan_of(duplicates_df)
    assert "Join" not in plan and plan.count(") Exchange") == 1
    assert_matches_sql(duplicates_df, quality.DUPLICATE_TRIPS_SQL, awkward_dir)


def test_reissue_report_pushes_down_source_file_filter(spark, small_dir, plan_of):
    plan = plan_of(quality.reissue_change_report(spark, small_dir))
    assert "In(source_file" in plan.split("raw_trips.parquet")[1].split("ReadSchema")[0]


@pytest.mark.parametrize("count", [1, 777, 50_000, 50_001])
def test_sampling_enforces_exact_row_limit_and_preserves_partitioning(spark, count):
    sampled_df = sample_at_most(
        spark.range(50_000, numPartitions=6).toDF("row_id"), count
    )
    assert sampled_df.count() == min(count, 50_000)
    assert sampled_df.select(F.spark_partition_id()).distinct().count() == min(count, 6)


@pytest.mark.parametrize("bins", [8, 2**16])
def test_medians_are_exact_even_for_tightly_clustered_values(spark, bins):
    rng = random.Random(3)
    groups = {
        "one": [5.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "equal": [0.0] * 50,
        "spread": [rng.uniform(0, 10) for _ in range(101)],
        "dense": [4 + rng.random() * 1e-9 for _ in range(60)] + [0.0, 10.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, ["name", "amount"])
    actual = compute_lower_medians(df, ["name"], "amount", 0, 10, bins).collect()
    assert sorted(actual) == sorted(
        (name, len(v), median_low(v)) for name, v in groups.items()
    )


def test_row_positions_are_contiguous_across_range_partitions(spark, plan_of):
    df = spark.range(5000).selectExpr("id % 3 > 0 AS hot", "xxhash64(id) AS key")
    with temporary_settings(spark, NO_COALESCING):
        numbered_df = with_row_position(df, ["hot", "key"])
    assert len(numbered_df.inputFiles()) == 8 and "Window" not in plan_of(numbered_df)
    assert [row.row_position for row in sorted(numbered_df.collect())] == list(
        range(5000)
    )
    assert with_row_position(df.limit(0), ["key"]).isEmpty()


def test_scratch_directory_uses_shared_storage_and_is_cleaned_up(spark):
    shared_dir = workspace.get_shared_folder(spark)
    with workspace.scratch_folder(spark) as scratch_dir:
        files.write_text(spark, f"{scratch_dir}/note", "é")
        assert (
            scratch_dir.startswith(shared_dir)
            and files.read_text(spark, f"{scratch_dir}/note") == "é"
        )
    assert files.exists(spark, shared_dir) and not files.exists(spark, scratch_dir)


def test_cluster_requires_configured_checkpoint_directory():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
