"""Generate a small dataset of edge cases. All data is synthetic and only used in tests."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from farebox.schemas import CORE_COLUMNS
from tests.building import (
    EVENTS_SCHEMA,
    REISSUED_TRIPS_SCHEMA,
    JANUARY_FILE,
    MONDAY,
    RECORDS_SCHEMA,
    ZONES_SCHEMA,
    make_event,
    make_refund,
    write_parquet_file,
    make_trip,
)

# In the test session's time zone, the first timestamp does not exist and the second is ambiguous.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
DST_OVERLAP_TIME = datetime(2025, 11, 2, 1, 30)

MARCH_FILE = "tripdata_2025-03.parquet"
EDGE_CASE_FILE_NAMES = (
    "Tripdata_2025-02.parquet",
    "_late [2025-01] 100%.parquet",
    "a/b=c",
    "007",
)
DOUBLE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
EDGE_CASE_NOTES = (
    "",
    " ",
    "null",
    "\\N",
    '"',
    '""',
    "#1",
    'a, "b"\\',
    "  padded\t",
    "one\ntwo\r\nthree\rfour\n",
    "\r",
    "naïve 忘れ物 🚕",
    "long " * 5000,
)


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    trips = _make_typical_trips(rng, 900) + _make_edge_case_trips()
    trips += [
        make_trip(source_file=rng.choice([JANUARY_FILE, MARCH_FILE]))
        for _ in range(500)
    ]
    rng.shuffle(trips)
    row_ids = rng.sample(range(-500, 3000), len(trips) - 2) + [2**62 + 1, 2**62 + 6]
    trips = [row | {"row_id": row_id} for row, row_id in zip(trips, row_ids)]

    write_parquet_file(folder / "raw_trips.parquet", trips)
    write_parquet_file(
        folder / "reissued_trips.parquet",
        _make_reissued_trips(rng, trips),
        REISSUED_TRIPS_SCHEMA,
    )
    write_parquet_file(folder / "trip_events.parquet", _make_events(rng), EVENTS_SCHEMA)
    write_parquet_file(
        folder / "run_records.parquet", _make_run_records(), RECORDS_SCHEMA
    )
    zones = [(1, "North", "Mill"), (2, "north ", "Mill"), (3, None, None)]
    zones += [(4, "unknown", "Quay, É"), (5, "North", "Park")]
    zones += [(6, "South", "Docks"), (40, "South", "Unused")]
    write_parquet_file(
        folder / "taxi_zones.parquet",
        [dict(zip(ZONES_SCHEMA.names, zone)) for zone in zones],
        ZONES_SCHEMA,
    )


def _make_typical_trips(rng: random.Random, count: int) -> list[dict]:
    trips = []
    for _ in range(count):
        pickup = datetime(2024, 12, 20) + timedelta(seconds=rng.randrange(100 * 86400))
        miles = round(rng.expovariate(0.25) + 0.3, 2)
        minutes = round(miles * rng.uniform(2, 5) + 1, 3)
        fare = rng.choice(
            [3 + 2.5 * miles + 0.4 * minutes] * 14 + [rng.uniform(40, 200)]
        )
        trips.append(
            make_trip(
                pickup,
                minutes,
                source_file=rng.choice(
                    [f"tripdata_{pickup:%Y-%m}.parquet"] * 20 + [*EDGE_CASE_FILE_NAMES]
                ),
                passenger_count=rng.choice([1.0, 1.0, 2.0, 2.5, 6.0]),
                trip_distance=miles,
                pulocationid=rng.choice([1, 2, 3, 4, 5, 6, 999, None]),
                dolocationid=rng.choice([1, 2, 2, 3, 6, 0, None]),
                payment_type=rng.choice([0, 1, 1, 2, -7]),
                fare_amount=fare,
                total_amount=fare + 3,
            )
        )
    return trips


def _make_edge_case_trips() -> list[dict]:
    special_floats = (math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 5e-324, 1.7e308)
    return [
        *[make_trip(**{name: None}) for name in CORE_COLUMNS for _ in range(2)],
        *[
            make_trip(**{name: value})
            for name in DOUBLE_COLUMNS
            for value in special_floats
            for _ in range(2)
        ],
        *[{"source_file": name} for name in EDGE_CASE_FILE_NAMES],
        {"source_file": "only_blank_rows.parquet"},
        *[make_trip(meter_note=note, vendor_code=note) for note in EDGE_CASE_NOTES],
        *[
            make_trip(minutes=duration, trip_distance=4.0)
            for duration in (0, -5, 180, 180.0001, 2.4, 2.39)
        ],
        *[
            make_trip(trip_distance=miles, fare_amount=30.0)
            for miles in (1.99, 2.0, 7.99, 8.0)
        ],
        *[
            make_trip(start - timedelta(minutes=40), 95)
            for start in (DST_GAP_TIME, DST_OVERLAP_TIME)
        ],
        *[
            make_trip(start)
            for start in (DST_GAP_TIME, DST_OVERLAP_TIME, datetime(2011, 1, 1))
        ],
        make_trip(datetime(2025, 12, 31, 23, 59, 59, 999999)),
        make_trip(datetime(2026, 1, 1)),
        make_trip(datetime(2025, 7, 4), source_file=MARCH_FILE),
        make_trip(payment_type=9, tip_amount=math.nan),
        *[
            make_refund(make_trip(**overrides))
            for overrides in ({}, {}, {"pulocationid": None}, {"minutes": 21})
        ],
    ]


def _make_reissued_trips(rng: random.Random, trips: list[dict]) -> list[dict]:
    """Build two March reissues without the July trip, a new file, and one with no valid trips."""
    march_trips = [row for row in trips if row["source_file"] == MARCH_FILE]
    first_reissue = [
        row for row in march_trips if row["tpep_pickup_datetime"].month != 7
    ][5:]
    first_reissue.append(make_trip(datetime(2025, 8, 8), source_file=MARCH_FILE))
    second_reissue = [
        row | {"total_amount": 50.0} if rng.random() < 0.1 else row
        for row in first_reissue[9:-1]
    ]
    new_file_trips = [
        make_trip(datetime(2026, 1, day), source_file="tripdata_2026-01.parquet")
        for day in (1, 9)
    ]
    reissues = [
        (datetime(2026, 2, 2), second_reissue),
        (datetime(2026, 2, 1), first_reissue),
        (datetime(2026, 2, 1), new_file_trips),
        (datetime(2026, 3, 8, 2, 30), [{"source_file": EDGE_CASE_FILE_NAMES[1]}]),
    ]
    rows = [
        row | {"issued_at": issued_at}
        for issued_at, reissue in reissues
        for row in reissue
    ]
    return [row | {"row_id": index} for index, row in enumerate(rows)]


def _make_events(rng: random.Random) -> list[dict]:
    events = [
        make_event(
            event_id,
            start + timedelta(seconds=rng.uniform(-3, 3) * 3600),
            rng.choice([0, 1, 30, 600, 3599, 3600, 3600.000001, 9000, -1]),
            passenger_count=rng.choice([1.0, 2.0, 6.0, 0.0, math.nan, None]),
            trip_distance=rng.choice(
                [round(rng.uniform(0, 30), 2)] * 9
                + [0.0, 100.0, 100.01, math.nan, None]
            ),
            pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 999, None]),
            dolocationid=rng.choice([1, 2, 3, None]),
        )
        for start, first_id in ((DST_GAP_TIME, -1500), (DST_OVERLAP_TIME, 2**40))
        for event_id in range(first_id, first_id + 2800, 7)
    ]
    invalid_timestamps = [MONDAY + timedelta(days=400), datetime(2011, 1, 1), None]
    events += [
        make_event(5000 + i, event_timestamp=timestamp)
        for i, timestamp in enumerate(invalid_timestamps)
    ]
    last_hour = DST_OVERLAP_TIME + timedelta(days=1)
    events += [make_event(6000 + i, last_hour, pulocationid=6) for i in range(5)]
    events += rng.sample(events, 40) + [make_event(7000, DST_GAP_TIME)] * 420
    rng.shuffle(events)
    return events


def _make_run_records() -> list[dict]:
    metrics = {"rmse": 5.5, "mae": 2, "r2": 9e-1}

    def make_tuning_payload(*trials: tuple) -> dict:
        keys = ("regParam", "elasticNetParam", "validation_rmse")
        return {"tuning": {"param_grid": [dict(zip(keys, trial)) for trial in trials]}}

    def make_stream_payload(
        total_events, batch_count, batches: list[tuple], summary_counts: list
    ) -> dict:
        return {
            "total_events": total_events,
            "micro_batch_count": batch_count,
            "micro_batches": [
                {"micro_batch_id": batch_id, "trip_count": count}
                for batch_id, count in batches
            ],
            "summary": [{"trip_count": count} for count in summary_counts],
        }

    metrics_by_model = {"linear_regression": metrics, "logistic_regression": {"f1": 1}}
    payloads = [
        ("models", {"sample_rows": 9, **metrics_by_model}),
        (
            "models",
            {
                "rows_used": 3,
                "linear_regression": "n/a",
                "logistic_regression": metrics,
            },
        ),
        ("Models", {"sample_rows": 9}),
        (
            "scaled",
            {"rows_used": "12", "rmse": "5.5", "mae": True, "r2": [1], "accuracy": 1},
        ),
        ("scaled", {"note": 'a "quoted" }', "rows_used": 2**40, **metrics}),
        (
            "tuning",
            make_tuning_payload(
                (0.1, 0, 5.0), (0.01, 0.5, 4.0), (1e-1, 0.0, 4.0), (0.1, 0.5, "n/a")
            ),
        ),
        (
            "tuning",
            make_tuning_payload((0.1, None, 1.0), ("0.1", 0, 1.0), (0.01, 0.5, 7)),
        ),
        ("tuning", {"tuning": {"param_grid": [None, 3], "test_metrics": metrics}}),
        (
            "neural",
            {
                "training_history": {
                    "loss": [None, 0.2, "n/a", 0.2],
                    "scaled_mae": [1] * 6,
                }
            },
        ),
        (
            "neural",
            {"training_history": {"scaled_rmse": [0.5]}, "test_metrics": metrics},
        ),
        ("stream", make_stream_payload(5, 2, [(0, 2), (1, 3)], [1, 4])),
        ("stream", make_stream_payload(5, 2, [(0, 2), (0, 3)], [5])),
        (
            "stream",
            make_stream_payload(5, 3, [(0, 2), (None, None), (1, "n/a")], [5, None]),
        ),
        ("stream", make_stream_payload(None, 0, [], [])),
        ("stream", {"total_events": 0, "micro_batch_count": 0}),
    ]
    # Synthetic payloads that are deliberately malformed.
    malformed_payloads = [
        None,
        "",
        "null",
        "7",
        "disk full",
        '{"rmse": 1',
        '{"rmse": 1} x',
    ]
    malformed_payloads += ["[{}]", "{'r2': 1}"]
    job_kinds = ("models", "scaled", "tuning", "neural", "stream")
    raw_payloads = [
        (kind, json.dumps(payload, indent=1) + "\n") for kind, payload in payloads
    ]
    raw_payloads += [
        (kind, payload)
        for payload in ["{}", *malformed_payloads, "{},{}"]
        for kind in job_kinds
    ]
    records = [
        {
            "run_id": run_id,
            "job_kind": kind,
            "saved_at": MONDAY + timedelta(run_id % 2),
            "payload": payload,
        }
        for run_id, (kind, payload) in enumerate(raw_payloads)
    ]
    return records + records[::2]
