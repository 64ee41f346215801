"""Tests for the CLI, run against the shared test SparkSession."""

from pathlib import Path

import pytest

from farebox import cli
from farebox.queries import catalogue
from tests.building import (
    EVENTS_SCHEMA,
    ZONES_SCHEMA,
    make_event,
    write_parquet_file,
    make_trip,
)
from tests.comparing import read_single_csv


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.mark.parametrize("command", [*cli.BATCH_COMMANDS, *cli.STREAMING_COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and f"farebox {command}" in capsys.readouterr().out


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [*cli.BATCH_COMMANDS, *cli.STREAMING_COMMANDS, *catalogue()]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_rebuild_sql_tune_and_results_end_to_end(tmp_path, capsys):
    rows = [make_trip(minutes=10 + n, fare_amount=9.0 + n) for n in range(40)]
    assert (
        cli.main(
            [
                "rebuild",
                write_parquet_file(tmp_path / "in.parquet", rows),
                f"{tmp_path}/trips",
            ]
        )
        == 0
    )

    (tmp_path / "volume.sql").write_text("SELECT count(*) AS trips FROM taxi_trips")
    cli.main(
        ["sql", f"{tmp_path}/trips", f"{tmp_path}/volume.sql", f"{tmp_path}/answers"]
    )
    assert read_single_csv(tmp_path / "answers/volume") == [["trips"], ["40"]]

    cli.main(
        [
            "tune",
            f"{tmp_path}/trips",
            f"{tmp_path}/models/a",
            "--sample-fraction",
            "0.9",
        ]
    )
    capsys.readouterr()
    cli.main(["results", f"{tmp_path}/models"])
    assert "tuning" in capsys.readouterr().out


def test_streaming_command_accepts_source_paths_and_files_per_batch(tmp_path, capsys):
    for event_id in (1, 2):
        write_parquet_file(
            tmp_path / f"landing/{event_id}.parquet",
            [make_event(event_id)],
            EVENTS_SCHEMA,
        )
    zones_path = write_parquet_file(
        tmp_path / "zones.parquet",
        [{"locationid": 1, "district": "North"}],
        ZONES_SCHEMA,
    )
    paths = [f"{tmp_path}/landing", zones_path, f"{tmp_path}/out"]
    assert cli.main(["live-districts", *paths, "--files-per-batch", "1"]) == 0
    assert capsys.readouterr().out.count("North") == 4
    assert (tmp_path / "out/district_demand_checkpoint/commits/1").exists()


def test_query_writes_full_result_to_output_path(spark, small_dir, tmp_path):
    cli.main(
        ["query", "cleaning_rule_audit", small_dir, "--output", f"{tmp_path}/audit"]
    )
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 14


def test_missing_input_is_reported_without_traceback(tmp_path, caplog):
    assert cli.main(["process", f"{tmp_path}/*.parquet", f"{tmp_path}/out"]) == 1
    assert "No trip files match" in caplog.text
    assert cli.main(["live-summary", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert "landing folder" in caplog.text


def test_invalid_option_is_reported_without_traceback(tmp_path, caplog):
    cli.main(
        [
            "rebuild",
            write_parquet_file(tmp_path / "in.parquet", [make_trip()]),
            f"{tmp_path}/trips",
        ]
    )
    assert (
        cli.main(
            ["tune", f"{tmp_path}/trips", f"{tmp_path}/out", "--sample-fraction", "3"]
        )
        == 1
    )
    assert "sample fraction" in caplog.text
