"""Test each query on small inputs with hand-computed results, independent of the reference SQL."""

import math

import pytest

from kerbside.queries.catalogue import QUERIES
from tests.compare import assert_same_rows
from tests.rows import (
    timestamp_at,
    delivery,
    make_json_record,
    make_violations_at,
    make_violation,
)

JUMP = "Signal Jump"
ROAD = "Mill Road"
CELL = "10.0_20.0"
METRES_PER_DEGREE = 6_371_000 * math.pi / 180

# Ten counts of 1 and one of 12 have mean 2 and this standard deviation, so only 12 is an outlier.
CELL_COUNT_STDDEV = math.sqrt(11)


@pytest.fixture
def run(spark, make_tables):
    return lambda name, **tables: QUERIES[name](spark, make_tables(**tables))


def day(offset):
    return timestamp_at(days=offset).date()


def make_single_hotspot_violations(latitude=10.0, **fields):
    """Build twelve violations in one grid cell and one in each of ten other cells."""
    latitudes = [latitude] * 12 + [float(degrees) for degrees in range(50, 60)]
    return [make_violation(latitude=degrees, **fields) for degrees in latitudes]


def make_site(location, **fields):
    return {"location": location, "latitude": 10.0, "longitude": 20.0} | fields


def make_detections(**class_ids_by_image):
    """Build detection rows from ``image_<id>=[class_id, ...]`` keyword arguments."""
    return [
        {"image_id": int(image_key.removeprefix("image_")), "class_id": class_id}
        for image_key, class_ids in class_ids_by_image.items()
        for class_id in class_ids
    ]


def test_cube_distinguishes_nulls_from_rolled_up_values(run):
    rows = [
        make_violation(vehicle_type=None),
        make_violation(),
        make_violation(location="Zoo Gate"),
    ]
    cube_df = run("violation_cube", violations=rows)
    assert cube_df.count() == 8 * 2 + 8
    assert_same_rows(
        cube_df.filter("rolled_up IN (11, 15)"),
        [
            (11, None, None, None, None, 1, 1),
            (11, None, "Car", None, None, 2, 2),
            (15, None, None, None, None, 3, 2),
        ],
    )


def test_rule_min_support_and_confidence_are_inclusive(run):
    location_type_pairs = (
        [("edge", "Rare")] * 2 + [("edge", JUMP)] * 2 + [("short", "Rare")]
    )
    rows = [
        make_violation(
            location=location, violation_type=violation_type, vehicle_type=None
        )
        for location, violation_type in location_type_pairs
    ]
    rules_df = run("violation_type_rules", violations=rows + [make_violation()] * 1_995)
    assert_same_rows(
        rules_df.filter("violation_type = 'Rare'"),
        [
            ("edge", None, window, day_type, "Rare", 2, 0.5, 0.5 / (3 / 2_000))
            for window in ("0", None)
            for day_type in ("Weekday", None)
        ],
    )


def test_type_window_association_includes_zero_count_pairs(run):
    rows = [make_violation()] * 3 + [
        make_violation(violation_type="Late", timestamp=timestamp_at(hours=23))
    ]
    assert_same_rows(
        run("type_window_association", violations=rows),
        [
            (JUMP, "0", 3, 2.25, 4 / 3, 4.0),
            (JUMP, "21", 0, 0.75, 0.0, 4.0),
            ("Late", "0", 0, 0.75, 0.0, 4.0),
            ("Late", "21", 1, 0.25, 4.0, 4.0),
        ],
    )


def test_heatmap_includes_every_hour_of_week(run):
    rows = [make_violation()] * 3 + [make_violation(timestamp=timestamp_at(seconds=-1))]
    heatmap_df = run("weekday_hour_heatmap", violations=rows)
    assert heatmap_df.count() == 168
    expected_nonzero = [(JUMP, "Mon", 0, 3, 0.75), (JUMP, "Sun", 23, 1, 0.25)]
    assert_same_rows(heatmap_df.filter("share > 0"), expected_nonzero)


def test_top_location_share_is_relative_to_type_total(run):
    rows = [make_violation(location=name) for name in "abcdefghijkk"]
    top_locations_df = run("top_locations_per_type", violations=rows)
    lower_ranked = [
        (JUMP, name, rank, 1, 1 / 12) for rank, name in enumerate("abcdefghi", start=2)
    ]
    assert_same_rows(top_locations_df, [(JUMP, "k", 1, 2, 2 / 12), *lower_ranked])


def test_previous_rank_can_exceed_ten_but_looks_back_only_one_week(run):
    rows = [make_violation(location=name) for name in "abcdefghijkl"]
    rows += [
        make_violation(location="l", timestamp=timestamp_at(weeks=week))
        for week in (1, 3)
    ]
    top_locations_df = run("weekly_top_locations", violations=rows)
    first_week = [
        (day(0), name, rank, 1, None, 0) for rank, name in enumerate("abcdefghij", 1)
    ]
    later_weeks = [(day(7), "l", 1, 1, 12, 1), (day(21), "l", 1, 1, None, 0)]
    assert_same_rows(top_locations_df, first_week + later_weeks)


def test_daily_trend_treats_missing_days_as_zero(run):
    rows = [
        make_violation(timestamp=timestamp_at(days=offset))
        for offset in (0, 0, 0, 6, 7, 20)
    ]
    assert_same_rows(
        run("daily_type_trend", violations=rows),
        [
            (JUMP, day(0), 3, 3 / 7, 3, 3),
            (JUMP, day(6), 1, 4 / 7, 1, 4),
            (JUMP, day(7), 1, 2 / 7, -2, 5),
            (JUMP, day(20), 1, 1 / 7, 1, 6),
        ],
    )


def test_spike_requires_eleven_days_and_nonzero_variance(run):
    daily_counts = {"spiky": [1] * 10 + [12], "brief": [1] * 9 + [99], "flat": [2] * 11}
    rows = [
        make_violation(location=name, timestamp=timestamp_at(days=offset))
        for name in daily_counts
        for offset, count in enumerate(daily_counts[name])
        for _ in range(count)
    ]
    spikes_df = run("location_daily_spikes", violations=rows)
    assert_same_rows(spikes_df, [("spiky", day(10), 12, 2.0, CELL_COUNT_STDDEV)])


def test_location_profile_ignores_nulls_and_breaks_ties_by_lowest_value(run):
    saturday = timestamp_at(days=5, hours=9)
    rows = [
        make_violation(severity=1, vehicle_type=None),
        make_violation(severity=4, vehicle_type=None),
        make_violation(
            severity=99, vehicle_type="Van", violation_type="A", timestamp=saturday
        ),
        make_violation(
            severity=None, violation_id="w", violation_type="A", timestamp=saturday
        ),
        make_violation(location="Unknown", severity=0, vehicle_type=None),
    ]
    assert_same_rows(
        run("location_profiles", violations=rows),
        [
            (ROAD, 4, 2, timestamp_at(), saturday, "A", "Car", 0, 0.5, 2.5),
            ("Unknown", 1, 1, timestamp_at(), timestamp_at(), JUMP, None, 0, 0.0, None),
        ],
    )


def test_hotspot_threshold_is_null_when_coarse_grid_has_too_few_cells(run):
    points = [(10.0, 20.0)] * 12 + [(10 + step / 100, 20.0) for step in range(1, 11)]
    fine_grid_rows = [
        (decimals, 11, 2.0, CELL_COUNT_STDDEV, 2 + 3 * CELL_COUNT_STDDEV, 1, 12)
        for decimals in (2, 3, 4)
    ]
    assert_same_rows(
        run("hotspot_thresholds", violations=make_violations_at(points)),
        [
            (0, 1, 22.0, 0.0, None, 1, 22),
            (1, 2, 11.0, math.sqrt(50), None, 2, 22),
            *fine_grid_rows,
        ],
    )


def test_hotspot_profile_ignores_out_of_range_severities(run):
    next_day_row = make_violation(
        location="Ash Lane", timestamp=timestamp_at(days=1, hours=5), severity=99
    )
    rows = (
        make_single_hotspot_violations()
        + [next_day_row] * 11
        + [next_day_row | {"severity": 5}]
    )
    expected = (CELL, 24, "Ash Lane", JUMP, 0, 2, (12 * 3 + 5) / 13)
    assert_same_rows(run("hotspot_profiles", violations=rows), [expected])


def test_missing_week_resets_hotspot_streak(run):
    rows = [
        make_violation(timestamp=timestamp_at(weeks=week))
        for week in (0, 1, 3, 4, 5, 6)
    ]
    rows += make_single_hotspot_violations(30.0, timestamp=timestamp_at(weeks=6))
    assert_same_rows(
        run("hotspot_persistence", violations=rows),
        [(CELL, 5, day(0), day(35), 3), ("30.0_20.0", 1, day(42), day(42), 1)],
    )


def test_hotspot_changes_include_counts_from_non_hotspot_period(run):
    stored_rows = (
        make_single_hotspot_violations()
        + make_single_hotspot_violations(30.0)
        + make_violations_at((degrees, 1.0) for degrees in range(12))
    )
    new_rows = [
        delivery(),
        delivery(latitude="50.0"),
        delivery(latitude="30.0", timestamp="never"),
    ]
    assert_same_rows(
        run("hotspot_changes", violations=stored_rows, raw_violations=new_rows),
        [
            (CELL, 12, 1, "lasting"),
            ("30.0_20.0", 12, 0, "faded"),
            ("50.0_20.0", 2, 1, "new"),
        ],
    )


def test_hotspot_threshold_is_computed_per_type(run):
    rows = [
        *make_single_hotspot_violations(),
        make_violation(violation_type="Rare", latitude=50.0),
    ]
    assert_same_rows(
        run("hotspots_by_type", violations=rows),
        [(JUMP, CELL, 12, 2 + 3 * CELL_COUNT_STDDEV), ("Rare", "50.0_20.0", 1, None)],
    )


def test_tied_hotspots_share_rank_within_time_window(run):
    sunday_rows = [
        make_violation(latitude=float(n), timestamp=timestamp_at(seconds=-1))
        for n in (1, 1, 2, 2, 3)
    ]
    assert_same_rows(
        run(
            "hotspots_by_time_window",
            violations=make_single_hotspot_violations() + sunday_rows,
        ),
        [
            ("Weekday", "0", CELL, 12, 1),
            ("Weekend", "21", "1.0_20.0", 2, 1),
            ("Weekend", "21", "2.0_20.0", 2, 1),
            ("Weekend", "21", "3.0_20.0", 1, 3),
        ],
    )


def test_neighbourhoods_include_diagonals_but_do_not_cross_antimeridian(run):
    points = [
        (1.0, 2.0),
        (1.001, 2.001),
        (1.002, 2.001),
        (0.0, 180.0),
        (0.0, -180.0),
        (91.0, 0.0),
    ]
    assert_same_rows(
        run("neighbourhood_hotspots", violations=make_violations_at(points)),
        [
            ("1.0_2.0", 1, 2),
            ("1.001_2.001", 1, 3),
            ("1.002_2.001", 1, 2),
            ("0.0_180.0", 1, 1),
            ("0.0_-180.0", 1, 1),
        ],
    )


def test_district_rollup_includes_unknown_areas(run):
    sites = [
        make_site("a", province="P", district="D"),
        make_site("b", province="P"),
        make_site("idle"),
    ]
    assert_same_rows(
        run(
            "district_rollup",
            violations=[make_violation(location=c) for c in "aabz"],
            sites=sites,
        ),
        [
            ("district", "P", "D", 2, 1, 0.5),
            ("district", "P", "Unknown", 1, 1, 0.25),
            ("district", "Unknown", "Unknown", 1, 1, 0.25),
            ("province", "P", "All", 3, 2, 0.75),
            ("province", "Unknown", "All", 1, 1, 0.25),
            ("total", "All", "All", 4, 3, 1.0),
        ],
    )


def test_site_median_distance_is_null_without_valid_coordinate_pairs(run):
    rows = make_violations_at(
        [(10.0, 20.0), (10.001, 20.0), (10.003, 20.0), (11.0, 20.0), (math.nan, 20.0)]
    )
    rows.append(make_violation(location="lost"))
    sites = [make_site(ROAD), make_site("idle"), make_site("lost", latitude=None)]
    assert_same_rows(
        run("site_coordinate_audit", violations=rows, sites=sites),
        [
            (ROAD, 5, 4, 0.002 * METRES_PER_DEGREE, 1),
            ("idle", 0, 0, None, None),
            ("lost", 1, 1, None, None),
        ],
    )


def test_site_name_variant_maps_to_registered_spelling(run):
    rows = [
        make_violation(location=name) for name in ("Café Row", "CAFÉ Row", "Unknown")
    ]
    rows += [
        make_violation(location="Cafe Row", latitude=n)
        for n in (99.0, 99.0, 99.0, 2.0, 2.0, 1.0)
    ]
    assert_same_rows(
        run("unregistered_sites", violations=rows, sites=[make_site("Café Row")]),
        [("CAFÉ Row", 1, 10.0, 20.0, "Café Row"), ("Cafe Row", 6, 2.0, 20.0, None)],
    )


def test_duplicates_with_nulls_and_nan_count_as_one_version(run):
    duplicate = make_violation(
        violation_id="copied", vehicle_type=None, latitude=math.nan
    )
    rows = [
        duplicate,
        duplicate,
        make_violation(),
        make_violation(timestamp=timestamp_at(days=1)),
        make_violation(violation_id="V"),
    ]
    assert_same_rows(
        run("repeated_id_audit", violations=rows),
        [
            ("copied", 2, 1, timestamp_at(), timestamp_at()),
            ("v", 2, 2, timestamp_at(), timestamp_at(days=1)),
        ],
    )


def test_resent_files_excludes_uploads_without_records(run):
    valid_json = f"[{make_json_record()}, {make_json_record()}, {make_json_record(Timestamp='soon')}]"
    contents = [
        valid_json,
        valid_json,
        "[]",
        "[]",
        "[{",
        "[{",
        None,
        None,
        make_json_record(),
    ]
    uploads = [
        {
            "file_id": file_id,
            "received_at": timestamp_at(hours=-file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    assert_same_rows(
        run("resent_files", violation_files=uploads), [(0, timestamp_at(), 2, 1)]
    )


def test_each_raw_value_is_counted_in_exactly_one_quality_category(run):
    rows = [
        delivery(severity=text)
        for text in (None, "", "  ", "\t", "3.7", "High", " 99 ")
    ]
    profile_df = run("field_quality_profile", raw_violations=rows)
    assert_same_rows(profile_df.filter("usable_count < 7"), [("severity", 1, 2, 3, 1)])


def test_evidence_check_returns_first_matching_status(run):
    image_vehicle_pairs = [
        (None, "Car"),
        (2, "Car"),
        (1, " Car "),
        (1, "car"),
        (1, None),
    ]
    rows = [
        delivery(n, image_id=image_id, vehicle_type=vehicle_type)
        for n, (image_id, vehicle_type) in enumerate(image_vehicle_pairs)
    ]
    detections = make_detections(image_1=[2, 2, 7], image_2=[0, None])
    assert_same_rows(
        run("vehicle_evidence_check", raw_violations=rows * 2, detections=detections),
        [
            (0, "v", None, "Car", 0, "no_image"),
            (1, "v", 2, "Car", 0, "no_vehicle_seen"),
            (2, "v", 1, "Car", 2, "confirmed"),
            (3, "v", 1, "car", 0, "unconfirmed"),
            (4, "v", 1, None, 0, "unconfirmed"),
        ],
    )


def test_detector_reruns_are_identified_by_exact_duplicate_boxes(run):
    two_cars = [
        box | {"box_x": x} for x, box in enumerate(make_detections(image_2=[2, 2]))
    ]
    detections = make_detections(image_1=[2, 0] * 3 + [5]) + two_cars
    assert_same_rows(run("detector_reruns", detections=detections), [(1, 3, 4, 2)])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "detector_fallback_rates",
            [(ROAD, 2, 0, 1, 0.5, 3), ("Unknown", 1, 1, 1, 1.0, 0)],
        ),
        (
            "violations_per_detected_vehicle",
            [(ROAD, "Car", 2, 3, 1.5), (ROAD, "Truck", 1, 0, 0.0)],
        ),
        (
            "stream_detected_vehicles",
            [(ROAD, timestamp_at(), "Car", 2), (ROAD, timestamp_at(), "Truck", 1)],
        ),
        (
            "distinct_vehicle_types",
            [
                (1, "Car,Truck", True),
                (2, "Car,Motorcycle,Truck", False),
                (3, "Car,Motorcycle,Truck", False),
                (9, "Bus", True),
            ],
        ),
    ],
)
def test_query_handles_images_without_vehicles_and_orphan_detections(
    run, name, expected
):
    images_with_location = [
        {"image_id": n, "location": ROAD, "captured_at": timestamp_at(minutes=59)}
        for n in (1, 2)
    ]
    tables = {
        "images": [*images_with_location, {"image_id": 3}],
        "detections": make_detections(image_1=[7, 2, 2], image_2=[0], image_9=[5]),
        "raw_violations": [delivery()] * 3,
    }
    assert_same_rows(run(name, **tables), expected)


def test_record_is_late_when_received_at_or_after_window_end(run):
    rows = [
        delivery(received_at=timestamp_at(hours=3, seconds=offset))
        for offset in (-1, 0, 10**8)
    ]
    assert_same_rows(
        run("stream_window_counts", raw_violations=rows), [(timestamp_at(), JUMP, 3, 2)]
    )


def test_each_input_line_is_counted_as_malformed_dropped_or_accepted(run):
    payloads = [
        None,
        " ",
        "ping",
        "{}",
        make_json_record(Latitude="NaN"),
        make_json_record(Latitude="n/a"),
    ]
    lines = [
        {"received_at": timestamp_at(minutes=30), "payload": payload}
        for payload in payloads
    ]
    assert_same_rows(
        run("stream_quality_counters", violation_lines=lines),
        [(timestamp_at(), 6, 3, 1, 2, 1)],
    )


def test_features_round_half_away_from_zero(run):
    row = make_violation(
        timestamp=timestamp_at(seconds=-1), latitude=-74.0445, longitude=-0.0004
    )
    expected = (
        "v",
        timestamp_at(seconds=-1),
        23,
        "Sun",
        "21",
        "Weekend",
        -74.045,
        0.0,
        "-74.045_0.0",
    )
    assert_same_rows(run("violation_features", violations=[row]), [expected])


def test_dashboard_chart_rows_are_numbered_in_display_order(run):
    rows = [make_violation(timestamp=timestamp_at(hours=10))] + [
        make_violation(timestamp=timestamp_at(days=4, hours=9))
    ] * 9
    assert_same_rows(
        run("dashboard_charts", violations=rows),
        [
            ("hourly", "9", 1, 9, 10.9),
            ("hourly", "10", 2, 1, 10.9),
            ("dayofweek", "Mon", 1, 1, 10.9),
            ("dayofweek", "Fri", 2, 9, 10.9),
            ("types", JUMP, 1, 10, 12.0),
            ("locations", ROAD, 1, 10, 12.0),
            ("hotspots", CELL, 1, 10, None),
        ],
    )
