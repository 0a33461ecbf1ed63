"""Small input tables consisting mostly of edge cases. All values are synthetic."""

import datetime as dt
import math
import random

from tests.rows import (
    timestamp_at,
    delivery,
    make_json_record,
    make_violations_at,
    make_violation,
)

NAN, INF = math.nan, math.inf

# The last two names sort differently by code point than by UTF-16 code unit.
LOCATIONS = ["Mill Road", "mill road", "Unknown", "All", "", "\t", "Café", "Cafe\u0301"]
LOCATIONS += [
    "x" * 2_000,
    *(f"Site {number}" for number in range(5)),
    "Ａ",
    "\U0001f6a6",
]
TYPES = [
    "Signal Jump",
    "Signal Jump",
    "signal jump",
    "Wrong Way",
    "Wrong Way\u00a0",
    "\t",
    "null",
]
VEHICLES = ["Car", "Car", "Bus", "Truck", "Motorcycle", "car", None]
POINTS = [
    (10.0, 20.0),
    (10.0005, 20.0015),
    (-8.1235, -0.0004),
    (-8.1235, 0.0),
    (90.0, 180.0),
    (90.0, -10.0),
    (0.0, 179.9999),
    (0.0, -179.9999),
    (91.0, 181.0),
    (1.2e7, -3.5e9),
    (NAN, 20.0),
    (INF, -INF),
    (None, 20.0),
    (10.0, None),
    (None, None),
]
CLOCK_ERROR_TIMESTAMPS = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 500_000),
    dt.datetime(2000, 1, 1),
    dt.datetime(2036, 2, 7, 6, 28, 16),
]
INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "  ",
    "2025-02-30 10:00:00",
    "2025-01-06 24:00:00",
    "2025-01-06T10:00:00",
]
INVALID_TIMESTAMP_STRINGS += [
    "2025-01-06 10:00:00Z",
    "2025-01-06T10:00:00.5Z",
    "\t2025-01-06 10:00:00",
    "soon",
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "violations": _generate_violations(rng),
        "raw_violations": _generate_deliveries(rng),
        "violation_files": _files(rng),
        "violation_lines": _generate_payload_lines(rng),
        "images": _generate_images(rng),
        "detections": _generate_detections(rng),
        "sites": _generate_sites(rng),
    }


def _random_road_coordinates(rng: random.Random) -> tuple[float, float]:
    return round(10 + rng.randrange(120) * 0.0002, 4), round(
        20 + rng.randrange(4) * 0.0003, 4
    )


def _generate_violations(rng: random.Random) -> list[dict]:
    rows = make_violations_at(
        [
            *POINTS * 4,
            *[(10.0, 20.0)] * 250,
            *[_random_road_coordinates(rng) for _ in range(500)],
        ]
    )
    for row in rows:
        row.update(
            violation_id=rng.choice(
                ["", " id-1", "hot", "hot", f"id-{rng.randrange(400)}"]
            ),
            timestamp=timestamp_at(
                days=rng.choice([*range(14), *range(21, 56)]), hours=rng.randrange(24)
            ),
            location=rng.choice(["Mill Road", rng.choice(LOCATIONS)]),
            violation_type=rng.choice(TYPES),
            vehicle_type=rng.choice(VEHICLES),
            severity=rng.choice([1, 2, 3, 4, 5, 0, -1, 99, None]),
        )
    burst_rows = [
        make_violation(timestamp=timestamp_at(days=2, seconds=600 * step))
        for step in range(-2, 40)
    ]
    near_burst_rows = [
        make_violation(location="Site 9", timestamp=timestamp_at(seconds=600.5 * step))
        for step in range(6)
    ]
    missing_value_rows = [
        make_violation(
            location="Site 8", vehicle_type=None, severity=None, latitude=NAN
        )
    ] * 5
    clock_error_rows = [
        make_violation(timestamp=timestamp) for timestamp in CLOCK_ERROR_TIMESTAMPS
    ]
    return [
        *rows,
        *rows[:40],
        *burst_rows,
        *near_burst_rows,
        *missing_value_rows,
        *clock_error_rows,
    ]


def _generate_raw_fields(rng: random.Random, event_time: dt.datetime) -> dict:
    latitude, longitude = rng.choice(
        [(10.0, 20.0), (10.02, 20.0), _random_road_coordinates(rng)]
    )

    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    return {
        "Violation_ID": maybe_corrupt(
            f"id-{rng.randrange(300, 500)}", [None, " ", "hot", " ID-1 "]
        ),
        "Timestamp": maybe_corrupt(
            rng.choice([f" {event_time}", f"{event_time.isoformat()}Z"]),
            INVALID_TIMESTAMP_STRINGS,
        ),
        "Location": rng.choice(
            ["Mill Road", " Mill Road ", None, rng.choice(LOCATIONS)]
        ),
        "Violation_Type": maybe_corrupt(rng.choice(TYPES), [None, "", "   "]),
        "Vehicle_Type": maybe_corrupt(rng.choice(VEHICLES), ["", " Bus "]),
        "Severity": maybe_corrupt(
            "3", ["+4", "05", "3.0", "High", "99999999999", "\t2", None]
        ),
        "Latitude": maybe_corrupt(
            str(latitude), ["NaN", "-Infinity", "1e1", "10,5", "10d", "", None]
        ),
        "Longitude": maybe_corrupt(
            str(longitude), [" .5 ", "-0.0001", "20°", "0x1p3", "n/a"]
        ),
    }


def _generate_deliveries(rng: random.Random) -> list[dict]:
    rows = []
    for record_id in range(400):
        event_time = timestamp_at(minutes=5 * rng.randrange(150))
        delay_seconds = rng.choice(
            [0, 0, 60, 60, 3_600, 3_600.5, -0.5, 10_800, 900_000]
        )
        reported_time = (
            rng.choice(CLOCK_ERROR_TIMESTAMPS[1:])
            if record_id % 100 == 0
            else event_time
        )
        fields = {
            name.lower(): value
            for name, value in _generate_raw_fields(rng, reported_time).items()
        }
        image_id = rng.choice([None, None, 1, rng.randrange(45)])
        received_at = event_time + dt.timedelta(seconds=delay_seconds)
        rows.append(
            delivery(record_id, received_at=received_at, image_id=image_id, **fields)
        )
    return sorted(rows + rows[:60], key=lambda row: row["received_at"])


def _generate_json_record(rng: random.Random) -> str:
    fields = _generate_raw_fields(rng, timestamp_at(hours=rng.randrange(200)))
    mixed_type_fields = {
        "Violation_ID": 17,
        "Severity": True,
        "Latitude": 10.25,
        "location": "ignored",
    }
    nested_fields = {"Device": {"Location": "mast"}}
    return make_json_record(
        **fields | rng.choice([{}, {}, {}, mixed_type_fields, nested_fields])
    )


def _files(rng: random.Random) -> list[dict]:
    arrays = [
        f"[{', '.join(_generate_json_record(rng) for _ in range(15))}]"
        for _ in range(8)
    ]
    record = make_json_record()
    contents = [
        *arrays,
        arrays[0],
        None,
        "",
        " \r\n\t",
        "[]",
        "{}",
        record,
        f"{record}\n{record}\n",
        "42",
    ]
    contents += [
        f"[{record}]\r\nmore",
        f"[{record} {record}]",
        f"[{record}, 3]",
        f"[{record}, null]",
        f"[{record}",
    ]
    return [
        {
            "file_id": file_id,
            "received_at": timestamp_at(hours=file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _generate_payload_lines(rng: random.Random) -> list[dict]:
    record = make_json_record()
    payloads = [_generate_json_record(rng) for _ in range(120)]
    payloads += [
        None,
        "",
        "  ",
        "{}",
        "42",
        "ping",
        record[:-1],
        f" {record} ",
        f"[{record}]",
        record + record,
    ]
    rng.shuffle(payloads)
    return [
        {
            "line_id": line_id,
            "received_at": timestamp_at(minutes=3 * line_id),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]


def _generate_images(rng: random.Random) -> list[dict]:
    return [
        {
            "image_id": image_id,
            "location": rng.choice([None, "Mill Road", *LOCATIONS[:4]]),
            "captured_at": rng.choice(
                [None, *[timestamp_at(minutes=rng.randrange(200))] * 4]
            ),
        }
        for image_id in range(40)
    ]


def _generate_detections(rng: random.Random) -> list[dict]:
    return [
        {
            "image_id": rng.choice([1, rng.randrange(5, 45)]),
            "class_id": rng.choice([2, 2, 3, 5, 7, 0, 9, -1, 255, None]),
        }
        for _ in range(160)
    ]


def _generate_sites(rng: random.Random) -> list[dict]:
    names = [name for name in LOCATIONS if name != "mill road"] + [
        "Site 8",
        "Unwatched",
    ]
    points = [(10.0, 20.0), (10.004, 20.0003), (10.002, 20.0003), *POINTS]
    return [
        {
            "location": name,
            "province": rng.choice(["North", "All", "Unknown", None]),
            "district": rng.choice(["Old Town", "All", None]),
            "latitude": latitude,
            "longitude": longitude,
        }
        for name, (latitude, longitude) in zip(names, points)
    ]
