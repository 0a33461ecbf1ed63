"""Edge cases for counts, hotspots and trends, with hand-computed expected results."""

import random

import pytest

from kerbside.functions.outliers import OutlierRule
from kerbside.operators import counts, detections, hotspots, trends
from kerbside.queries.trends import VIOLATION_BURSTS_SQL
from kerbside.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, get_shuffle_row_counts
from tests.rows import timestamp_at, make_violations_at, make_violation


def make_violations_in_cells(cell_counts):
    return make_violations_at(
        (float(cell), 0.0)
        for cell, count in enumerate(cell_counts)
        for _ in range(count)
    )


@pytest.mark.parametrize(
    ("sizes", "hot_sizes"),
    [
        pytest.param([1] * 9 + [50], [1] * 9 + [50], id="ten cells are all hot"),
        pytest.param([1] * 10 + [50], [50], id="eleven cells are judged"),
        pytest.param([3] * 11, [3] * 11, id="equal cells are all hot"),
        pytest.param([1, 2] * 6, [], id="similar cells are not"),
        pytest.param(
            [1] + [4] * 17 + [7], [7], id="a count right on the threshold is hot"
        ),
    ],
)
def test_hotspot_rule(frame, sizes, hot_sizes):
    hotspots_df = hotspots.significant_hotspots(frame(make_violations_in_cells(sizes)))
    assert sorted(row.total_violations for row in hotspots_df.collect()) == hot_sizes


def test_hotspot_rule_and_cell_size_are_configurable(frame):
    df = frame(make_violations_at([(1.01, 2.0), (1.04, 2.0), (1.2, 2.0)]))
    hotspots_df = hotspots.significant_hotspots(
        df, OutlierRule(multiplier=0.5, few=1), decimals=1
    )
    assert_same_rows(hotspots_df, [("1.0_2.0", 2)])


def test_top_locations_breaks_ties_by_code_point(frame):
    df = frame(
        [
            make_violation(location=name)
            for name in ["\U0001f6a6", "Ａ", "b", "B", "z", "z"]
        ]
    )
    assert [row.location for row in counts.top_locations(df, 4).collect()] == list(
        "zBbＡ"
    )


def test_crosstab_includes_all_windows_for_custom_width(frame):
    crosstab_df = counts.type_window_crosstab(
        frame([make_violation(timestamp=timestamp_at(hours=17))]), width_hours=8
    )
    assert crosstab_df.first().asDict() == {
        "violation_type_time_window_8hr": "Signal Jump",
        "0": 0,
        "8": 0,
        "16": 1,
    }


def test_burst_spans_midnight_and_ends_when_max_gap_is_exceeded(frame):
    offsets = [-1_200, -600, 0, 0, 600, 1_201, 1_202, 1_203, 1_204]
    df = frame(
        [make_violation(timestamp=timestamp_at(seconds=offset)) for offset in offsets]
    )
    assert_same_rows(
        trends.violation_bursts(df),
        [("Mill Road", timestamp_at(seconds=-1_200), timestamp_at(seconds=600), 5, 1)],
    )


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    ("gap", "least"), [(600, 5), (600, 4), (600, 1), (300, 2), (0, 3)]
)
def test_bursts_are_not_split_by_day_boundaries_or_skew(
    request, spark, make_tables, large, gap, least
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    offsets_by_location = {
        f"midnight {n}": range(-300 * n, 3_000 - 300 * n, 600) for n in range(-3, 14)
    }
    offsets_by_location["steady"] = range(0, 3 * 86_400, 600)
    offsets_by_location["stuck clock"] = [40_000] * 200 + [40_600, 41_201]
    offsets_by_location["scattered"] = [300 * rng.randrange(3_000) for _ in range(900)]
    rows = [
        make_violation(
            location=name,
            timestamp=timestamp_at(seconds=offset),
            violation_type=rng.choice("abc"),
        )
        for name in offsets_by_location
        for offset in offsets_by_location[name]
    ]
    tables = make_tables(violations=rows)
    violations_df = read_table(spark, tables, "violations").repartition(7)
    bursts_df = trends.violation_bursts(
        violations_df, max_gap_seconds=gap, min_violations=least
    )
    expected_sql = VIOLATION_BURSTS_SQL.replace("600 SECONDS", f"{gap} SECONDS")
    assert_matches_sql(bursts_df, tables, expected_sql.replace(">= 5", f">= {least}"))


def test_bursts_with_missing_locations_types_and_timestamps(frame):
    rows = [make_violation(location=name) for name in (None, "Unknown", "")] * 5
    rows += [make_violation(violation_type=None, timestamp=timestamp_at(hours=9))] * 5
    expected = [
        ("", timestamp_at(), timestamp_at(), 5, 1),
        ("Mill Road", timestamp_at(hours=9), timestamp_at(hours=9), 5, 0),
    ]
    assert_same_rows(trends.violation_bursts(frame(rows)), expected)

    rows += [
        make_violation(timestamp=None),
        make_violation(location="undated", timestamp=None),
    ] * 5
    rows += [
        make_violation(timestamp=timestamp_at(minutes=minutes)) for minutes in (55, 62)
    ]
    expected += [
        ("Mill Road", timestamp_at(minutes=55), timestamp_at(minutes=62), 7, 1),
        ("undated", None, None, 5, 1),
    ]
    assert_same_rows(trends.violation_bursts(frame(rows)), expected)


def test_second_shuffle_contains_only_burst_intervals(frame):
    isolated_rows = [
        make_violation(location=str(i), timestamp=timestamp_at(hours=12))
        for i in range(100)
    ]
    burst_rows = [
        make_violation(timestamp=timestamp_at(hours=3, minutes=10 * step))
        for step in range(50)
    ]
    assert get_shuffle_row_counts(
        trends.violation_bursts(frame(isolated_rows + burst_rows))
    ) == [150, 1]


def test_outages_are_gaps_while_other_locations_report(frame):
    active_days = {
        "steady": [*range(30), -9_000],
        "repaired": [*range(10), *range(20, 30)],
        "removed": [*range(15), 4_100],  # Includes one outlier date in 2036
        "put up late": [-9_130, *range(15, 30)],  # Includes one outlier date in 2000
    }
    rows = [
        make_violation(location=name, timestamp=timestamp_at(days=day))
        for name in active_days
        for day in active_days[name]
    ]
    sparse_rows = [
        make_violation(location="rare", timestamp=timestamp_at(days=day))
        for day in (0, 29)
    ]
    outages_df = trends.location_outages(
        frame(rows * 3 + sparse_rows),
        timestamp_at().date(),
        timestamp_at(days=30).date(),
    )
    assert_same_rows(
        outages_df.drop("expected_violations"),
        [
            ("repaired", timestamp_at(days=9).date(), timestamp_at(days=20).date()),
            ("removed", timestamp_at(days=14).date(), None),
        ],
    )


def test_vehicle_classes_and_defaults_are_configurable(frame):
    images_df = frame([{"image_id": 1}, {"image_id": 2}], "images")
    detection_rows = [{"image_id": 1, "class_id": 1}] * 2 + [
        {"image_id": 3, "class_id": 2}
    ]
    pools_df = detections.image_vehicle_pools(
        images_df, frame(detection_rows, "detections"), {1: "Bike"}, ["Van"]
    )
    assert_same_rows(
        pools_df, [(1, "Bike", True)] * 2 + [(2, "Van", False), (3, "Van", False)]
    )
