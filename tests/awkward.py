"""A small dataset of edge-case rows. All data is synthetic, including the corrupted text."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa

from tests.brute_force import simulate_days
from tests.support import (
    DELIVERY_SCHEMA,
    WAREHOUSE_SCHEMA,
    make_lake_row,
    make_warehouse_row,
    write_rows,
)

EDGE_CASE_IDS = [
    None,
    "",
    " a",
    "A",
    "a",
    "é",
    "é",
    "\U0001f600",
    "～",
    "x" * 1200,
    "it's",
    "7",
]
EDGE_CASE_BUCKETS = [
    None,
    "",
    "042",
    " 1",
    "100",
    "-1",
    "+1",
    "1\n",
    "n/a",
    "a=b%2F",
    "٤",
    "9" * 300,
    "..",
    "7",
]
EDGE_CASE_BUCKETS += ["__HIVE_DEFAULT_PARTITION__"]
EDGE_CASE_DATES = [
    None,
    "",
    "20240431",
    "20230229",
    "2024-05-14",
    "2024051",
    "202405140",
    "20240514 ",
    "20240514\n",
]
EDGE_CASE_DATES += [
    "2024051T",
    "+2024051",
    "２０２４0514",
    "00000101",
    "00010101",
    "15821010",
    "99991231",
]
COUNTRIES = [
    "GB",
    "GB",
    "GB",
    "US",
    "US",
    "US",
    "gb",
    "GB ",
    "NA",
    "",
    None,
    "\U0001f600",
    "～",
]
OPERATING_SYSTEMS = ["Linux", "Linux", "Darwin", "", None, "two\nlines"]

PARAMS = [
    (date(2024, 1, 15), 0.8, 1.1, 0.27, 0.88),
    (date(2024, 5, 1), 30.0, 70.0, 0.002, 0.04),
    (date(2024, 5, 27), 0.87, 1.0, 1.0, 8.9),
    (date(2024, 6, 20), 0.5, 0.4, 0.3, 2.0),
    (date(2024, 6, 30), 0.88, 0.99, 0.22, 0.86),
    (date(2024, 7, 1), 2.0, 3.0, 0.6, 5.0),
    (date(2025, 1, 1), 0.88, 0.99, 0.22, 0.86),
]

# Each entry is (submission_date, model_win, sample_ids, source_name, check_min_users), used for both fit and score.
REQUESTS = [
    ("2024-06-30", None, None, None, None),
    ("2024-06-30", 30, [7, 7, 42], "warehouse", 0),
    ("2024-05-27", 1, [], "lake", -1),
    ("2024-06-02", 2000, [], "lake", 10),
    ("2024-03-01", 60, [98], "warehouse", 0),
    ("2024-01-14", 10, [], "lake", 1),
    ("2024-06-31", 0, [100], "tape", 1),
    ("2024-6-30", 10, [], "lake", 1),
    ("2024-06-30\n", 10, [], "lake", 1),
    ("2024-06-01", -3, [100], "tape", 1),
    ("2024-06-01", 10, [1, None], "tape", 1),
    ("2024-06-01", 10, [], "Lake", 1),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    visits = list(_generate_visits(rng))
    lake = [
        make_lake_row(client, day, bucket, **dims)
        for client, bucket, day, dims in visits
        if rng.random() < 0.95
    ]
    lake += [
        make_lake_row(rng.choice(EDGE_CASE_IDS), day, rng.choice(EDGE_CASE_BUCKETS))
        for day in EDGE_CASE_DATES * 2
    ]
    lake += [
        make_lake_row("ancient", day, "7")
        for day in (date(2019, 1, 1), date(2024, 5, 1), *EDGE_CASE_DATES)
    ]
    lake += rng.sample(lake, len(lake) // 10)
    rng.shuffle(lake)
    write_rows(folder / "clients_daily.parquet", lake)

    warehouse = [
        make_warehouse_row(
            client, day if rng.random() < 0.99 else None, _parse_bucket(bucket), **dims
        )
        for client, bucket, day, dims in visits
        if rng.random() < 0.9
    ]
    write_rows(folder / "warehouse_daily.parquet", warehouse, WAREHOUSE_SCHEMA)
    write_rows(
        folder / "late_deliveries.parquet",
        _generate_deliveries(rng, visits),
        DELIVERY_SCHEMA,
    )

    columns = ("submission_date_s3", "alpha", "beta", "gamma", "delta")
    write_rows(
        folder / "model_params.parquet",
        [dict(zip(columns, row)) for row in reversed(PARAMS)],
        None,
    )
    _write_requests(folder)
    _write_log(rng, folder / "events.parquet", "user_id", "ts", date(2023, 12, 30), 35)
    _write_log(
        rng,
        folder / "orders.parquet",
        "o_custkey",
        "o_orderdate",
        date(2000, 9, 1),
        125,
    )
    return str(folder)


def _generate_visits(rng: random.Random):
    """Yield visits for regular clients, clients with edge-case keys, and one hot key with about a third of the rows."""
    clients = [
        (f"c{index}", str(rng.choice([1, 7, 42, 63, 64, 85, 99])))
        for index in range(220)
    ]
    clients += [
        (client, bucket)
        for client in EDGE_CASE_IDS
        for bucket in rng.sample(EDGE_CASE_BUCKETS, 3)
    ]
    clients += [
        (None, None),
        (None, "7"),
        ("7", None),
        *(("c0", bucket) for bucket in EDGE_CASE_BUCKETS),
    ]
    start = date(2023, 11, 25)
    for client, bucket in clients:
        first_day, dims = rng.randrange(255), _dims(rng)
        for day in simulate_days(rng, (0.7, 1.5, 0.3, 2.0), 260 - first_day):
            for _ in range(1 if rng.random() < 0.9 else 2):
                yield client, bucket, start + timedelta(first_day + day), (
                    dims if rng.random() < 0.85 else _dims(rng)
                )
    for _ in range(2500):
        yield "cloned", "42", date(2024, 3, 1) + timedelta(rng.randrange(150)), _dims(
            rng
        )


def _dims(rng: random.Random) -> dict:
    return {
        "country": rng.choice(COUNTRIES),
        "os": rng.choice(OPERATING_SYSTEMS),
        "locale": rng.choice(["en-US", "de", None]),
        "app_name": rng.choice(["Desktop"] * 30 + ["desktop", None]),
        "channel": rng.choice(["release"] * 30 + ["beta", None]),
    }


def _parse_bucket(bucket: str | None) -> int | None:
    return (
        int(bucket)
        if bucket
        and len(bucket) < 4
        and bucket.isascii()
        and bucket.lstrip("-").isdigit()
        else None
    )


def _generate_deliveries(rng: random.Random, visits: list) -> list[dict]:
    rows = []
    sampled = rng.sample(visits, 150) + [
        ("newcomer", bucket, date(2024, 6, 9), None) for bucket in ("55", "", None)
    ]
    for client, bucket, day, _ in sampled:
        day -= timedelta(rng.choice([0, 0, 1, 20]))
        for _ in range(rng.choice([1, 1, 3])):
            received_at = datetime.combine(
                day + timedelta(rng.choice([-2, 1, 1, 7, 8, 40])), time(23, 59)
            )
            row = make_lake_row(
                client,
                day if rng.random() < 0.95 else rng.choice(EDGE_CASE_DATES),
                bucket,
                **_dims(rng),
            )
            rows.append(
                {
                    "delivery_id": rng.randrange(-(2**62), 2**62),
                    "received_at": received_at,
                    **row,
                }
            )
    return rows + rng.sample(rows, 30)


def _write_requests(folder: Path) -> None:
    schema = pa.schema(
        [
            ("request_id", pa.int64()),
            ("command", pa.string()),
            ("submission_date", pa.string()),
            ("model_win", pa.int32()),
            ("sample_ids", pa.list_(pa.int32())),
            ("source_name", pa.string()),
            ("check_min_users", pa.int64()),
        ]
    )
    requests = [
        (command, *request) for request in REQUESTS for command in ("fit", "score")
    ] + [("Fit", *REQUESTS[0])]
    rows = [
        dict(zip(schema.names, (index, *request)))
        for index, request in enumerate(requests)
    ]
    write_rows(folder / "run_requests.parquet", rows, schema)


def _write_log(
    rng: random.Random, path: Path, key_col: str, ts_col: str, start: date, n_days: int
) -> None:
    timestamps = [
        datetime.combine(start + timedelta(day), t)
        for day in range(n_days)
        for t in (time.min, time.max)
    ]
    rows = [
        {
            key_col: rng.choice([None, *range(40)]),
            ts_col: rng.choice([None, *timestamps]),
        }
        for _ in range(500)
    ]
    write_rows(
        path, rows, pa.schema([(key_col, pa.int64()), (ts_col, pa.timestamp("us"))])
    )
