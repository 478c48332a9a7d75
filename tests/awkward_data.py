"""A small dataset of edge cases. All rows, including the malformed text, are synthetic.

Each table is written as a directory of two part files to mimic the output of a cluster.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside.functions.keys import format_row_key
from kerbside.schemas import (
    CENTER_SCHEMA,
    ENVELOPE_SCHEMA,
    PICKUP_SCHEMA,
    PICKUP_LINE_SCHEMA,
    TRIP_SCHEMA,
)
from tests.support import NOON, make_kafka_record

# This local time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
BASES = [
    "Z004170",
    "Z004170",
    "z004170",
    "Z004170 ",
    "",
    None,
    "Dépôt",
    "車庫7",
    "Z9" * 900,
]

# IDs are unsorted and non-contiguous; 40.75 is equidistant from centres 0 and 9; cluster 4 is empty.
CENTERS = [
    (9, 40.5, -74.0),
    (0, 41.0, -74.0),
    (3, 0.0, 179.0),
    (4, -80.0, 10.0),
    (2, 0.0, 0.0),
]

CSV_LINES = [
    "2025-03-09 02:30:00,40.75,-74.0,Z004170",
    '"2025-03-17 12:00:00","40.6","-74.1","Z1, yard ""B"""',
    '2025-03-17 12:00:00,40.6,-74.1,""',
    '2025-03-17 12:00:00,40.6,-74.1,"back\\slash\\"',
    "2025-03-17 12:00:00, 4.06e1 ,  -74.1, spaced ,extra,fields",
    "2025-03-17 12:00:00,+.5,1.,#hash",
    "2025-03-17 12:00:00,90,-180,Dépôt",
    "2025-03-17 12:00:00,90.0001,0,Z1",
    "2025-02-30 12:00:00,40.6,-74.1,Z1",
    "2025-03-17 24:00:00,40.6,-74.1,Z1",
    "2025-3-17 12:00:00,40.6,-74.1,Z1",
    "2025-03-17T12:00:00,40.6,-74.1,Z1",
    " 2025-03-17 12:00:00,40.6,-74.1,Z1",
    "2025-03-17 12:00:00.5,40.6,-74.1,Z1",
    "2025-03-17 12:00:00,1.5d,0x1p3,Z1",
    "2025-03-17 12:00:00,NaN,Infinity,Z1",
    "2025-03-17 12:00:00,1e999,-74.1,Z1",
    "2025-03-17 12:00:00,٤٠,-74.1,Z1",
    "2025-03-17 12:00:00,40.6",
    "2025-03-17 12:00:00,40.6,-74.1,",
    "#comment,40.6,-74.1,Z1",
    "dt,lat,lon,base",
    ",,,",
    "2025-03-17 12:00:00,40.6,-74.1,carriage\rreturn",
    " \t",
    "   ",
    "",
]


def _generate_random_pickups(
    rng: random.Random, count: int, start: datetime, hours: int
) -> list[tuple]:
    return [
        (
            start + timedelta(seconds=rng.randrange(hours * 3600)),
            rng.choice([405000, 405000, 410000]) / 1e4 + rng.randrange(-40, 40) / 1e4,
            -74 + rng.randrange(1, 60) / 1e4,
            rng.choice(BASES),
        )
        for _ in range(count)
    ]


def _generate_pickups(rng: random.Random) -> list[tuple]:
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    return [
        *[(DST_GAP_TIME, 40.75, -74.0, "Z004170")] * 400,
        *_generate_random_pickups(rng, 500, datetime(2025, 2, 3), 8 * 168),
        *_generate_random_pickups(rng, 300, datetime(2025, 3, 23, 23), 2),
        *[
            (NOON, *coords, "Z2")
            for coords in [(nan, 0), (0, inf), (None, 0), (91, 0), (0, -181)]
        ],
        (None, None, None, None),
        (None, 40.6, -74.1, "Z3"),
        (datetime(1969, 12, 31, 23, 59, 59, 999999), 40.6, -74.1, "Z3"),
        (datetime(2001, 1, 1), 0.0, 0.0, "Z3"),
        (datetime(2001, 1, 1), -0.0, 0.0, 'quote " and \\ and \n'),
        # Neighbouring points across the antimeridian and across a pole.
        (NOON, 10.0, 179.9999, "Z4"),
        (NOON + minute, 10.0, -179.9998, "Z4"),
        (NOON, 89.9999, 10.0, "Z4"),
        (NOON, 89.9998, -170.0, "Z4"),
        # Gaps exactly at, and just over, the 2-minute and 30-minute thresholds.
        (NOON, 20.0, 20.0, "Z5"),
        (NOON + 2 * minute, 20.0, 20.0, "Z5"),
        (NOON + 4 * minute + microsecond, 20.0, 20.0, "Z5"),
        (NOON + 34 * minute + microsecond, 20.0, 20.0, "Z5"),
        (NOON + 64 * minute + 2 * microsecond, 20.0, 20.0, "Z5"),
    ]


def _to_csv_line(pickup: tuple) -> str:
    return ",".join("" if field is None else str(field) for field in pickup)


def _build_pickup_lines(published_pickups: list[tuple]) -> list[tuple]:
    files = {
        "damaged.csv": ["﻿DT,LAT,LON,BASE", *CSV_LINES],
        "only header.csv": ["dt,lat,lon,base"],
        "süd/50%*.csv": ["", *CSV_LINES[:3], *[CSV_LINES[0]] * 60],
        "plain.csv": ["dt,lat,lon,base", *map(_to_csv_line, published_pickups[:80])],
    }
    rows = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    return [*rows, ("header lost.csv", 7, CSV_LINES[4])]


def _reverse_timestamp(timestamp: datetime) -> str:
    return format_row_key(0, timestamp).removeprefix("0_")


def _generate_topic_records(
    rng: random.Random, published_pickups: list[tuple]
) -> list[tuple]:
    values = [
        *(
            f"{_to_csv_line(pickup)},{_reverse_timestamp(pickup[0])}"
            for pickup in published_pickups
        ),
        *(f"{line},{_reverse_timestamp(NOON)}" for line in CSV_LINES),
        *[f"{CSV_LINES[0]},{_reverse_timestamp(DST_GAP_TIME)}"] * 100,
        "2025-03-17 12:00:00,40.6,-74.1,Z1,not a number",
        "2025-03-17 12:00:00,40.6,-74.1,Z1,not a number,resent with more",
        "2025-03-17 12:00:00,41,-74.1,line\nbreak,7",
        "2025-03-17 12:00:00\n,40.6,-74.1,Z1,8",
        "2025-03-17 12:00:00,40.6\n,-74.1,Z1,9",
        "2025-03-17 12:00:00,40.6,-74.1,Z1,",
        "2025-03-17 12:00:00;40.6;-74.1;Z1;1",
        b"2025-03-17 12:00:00,40.6,-74.1,Z\xc3,1",
        b"",
        None,
    ]
    rng.shuffle(values)
    offsets = {0: 2**32, 1: 0, 5: 999_990}
    records = []
    for value in values:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 20 + [2, 3_000_000])
        timestamp = datetime(2025, 3, 24) + timedelta(milliseconds=rng.randrange(-3, 3))
        records.append(
            make_kafka_record(value, offsets[partition], partition, timestamp)
        )
    return records


def _generate_stored_trips(
    rng: random.Random, published_pickups: list[tuple]
) -> list[tuple]:
    trips = {}
    for pickup in _generate_random_pickups(rng, 300, datetime(2025, 2, 10), 5 * 168):
        cid = rng.choice([0, 0, 0, 1, 9, 11])
        delay = timedelta(milliseconds=rng.choice([-5, 900, 900, rng.randrange(10**7)]))
        trips[format_row_key(cid, pickup[0] + delay)] = (*pickup, cid, 40.0, -74.0)
    for i, pickup in enumerate(published_pickups[:40]):
        stored_pickup = pickup if i % 3 else (*pickup[:3], "corrected")
        trips[format_row_key(rng.choice([0, 9, 11]), pickup[0])] = (
            *stored_pickup,
            9,
            40.0,
            -74.0,
        )
    location = (40.75, -74.0, "Z004170")
    trips |= {
        format_row_key(0, datetime(2025, 3, 3)): (
            datetime(2025, 3, 3, 0, 0, 0, 500),
            *location,
            0,
            1.0,
            2.0,
        ),
        format_row_key(0, datetime(2025, 3, 10)): (
            datetime(2025, 2, 17),
            *location,
            None,
            None,
            None,
        ),
        format_row_key(0, DST_GAP_TIME): (DST_GAP_TIME, *location, 0, 1.0, 2.0),
        format_row_key(1, DST_GAP_TIME): (DST_GAP_TIME, *location, 0, 1.0, 2.0),
        format_row_key(90, DST_GAP_TIME): (None, *location, 9, 1.0, 2.0),
        format_row_key(0, DST_GAP_TIME) + "\n": (NOON, *location, 0, 1.0, 2.0),
        "0_taken": (NOON, nan, -74.0, None, 0, None, None),
        "5_taken": (NOON, *location, 5, 1.0, 2.0),
        "_two_underscores": (NOON, 40.6, -74.1, "", 5, 1.0, 2.0),
        "1": (NOON, *location, 1, 1.0, 2.0),
        "": (None, None, None, None, None, None, None),
    }
    return [(key, *trip) for key, trip in trips.items()]


def write(folder: Path, models_only: bool = False) -> str:
    rng = random.Random(11)
    published_pickups = _generate_random_pickups(rng, 200, datetime(2025, 3, 18), 6)
    fine_centers = [
        (cid, rng.gauss(40.6, 0.2), rng.gauss(-74, 0.02)) for cid in range(119)
    ]
    tables = {
        "centers": (CENTER_SCHEMA, CENTERS),
        "fine_centers": (CENTER_SCHEMA, [(119, *fine_centers[7][1:]), *fine_centers]),
        "pickups": (PICKUP_SCHEMA, _generate_pickups(rng)),
        "pickup_lines": (PICKUP_LINE_SCHEMA, _build_pickup_lines(published_pickups)),
        "topic_records": (
            ENVELOPE_SCHEMA,
            _generate_topic_records(rng, published_pickups),
        ),
        "stored_trips": (TRIP_SCHEMA, _generate_stored_trips(rng, published_pickups)),
    }
    for name, (schema, rows) in tables.items():
        rows = [] if models_only and schema is not CENTER_SCHEMA else rows
        (folder / f"{name}.parquet").mkdir()
        for part in (0, 1):
            records = [
                dict(zip(schema.names, row, strict=True)) for row in rows[part::2]
            ]
            table = pa.Table.from_pylist(records, to_arrow_schema(schema))
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)
