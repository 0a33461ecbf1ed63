"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest

from kerbside.queries.catalogue import QUERIES
from tests.compare import get_physical_plan


@pytest.fixture
def plan(spark, odd_tables):
    return lambda name: get_physical_plan(QUERIES[name](spark, odd_tables))


def extract_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("hourly_counts", "timestamp:timestamp"),
        ("dayofweek_counts", "timestamp:timestamp"),
        ("top_locations", "location:string"),
        ("type_3hr_crosstab", "timestamp:timestamp,violation_type:string"),
        ("geo_grid_counts", "latitude:double,longitude:double"),
    ],
)
def test_counts_prune_columns_and_partially_aggregate_before_single_shuffle(
    plan, name, columns
):
    plan_text = plan(name)
    assert re.findall(r"ReadSchema: struct<(.*)>", plan_text) == [columns]
    expensive_ops = [
        op
        for op in extract_plan_operators(plan_text)
        if op in ("HashAggregate", "Exchange", "Sort")
    ]
    assert expensive_ops == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    "name", ["clean_violations", "violation_features", "json_file_audit"]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan, name):
    assert set(extract_plan_operators(plan(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


def test_timestamp_is_parsed_once(plan):
    assert plan("clean_violations").count("as timestamp)") == 1


def test_null_coordinate_filters_are_pushed_down(plan):
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan(
        "geo_grid_counts"
    )


def test_hotspot_threshold_reuses_cell_count_exchange(spark, odd_tables):
    hotspots_df = QUERIES["significant_hotspots"](spark, odd_tables)
    hotspots_df.collect()
    assert "ReusedExchange" in get_physical_plan(hotspots_df)


def test_top_n_limit_is_applied_before_and_after_shuffle(plan):
    assert (
        extract_plan_operators(plan("top_locations_per_type")).count("WindowGroupLimit")
        == 2
    )


def test_coordinate_faults_are_aggregated_before_broadcast_join(plan):
    expensive_ops = [
        op
        for op in extract_plan_operators(plan("coordinate_faults"))
        if re.search("Join|Aggregate", op)
    ]
    assert expensive_ops[:3] == ["HashAggregate", "HashAggregate", "BroadcastHashJoin"]
