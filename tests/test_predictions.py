"""Predictive models, judged on time that they have not seen."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.functions.clock import start_of_day
from kerbside.models import forecast, hotspot_risk, severity
from kerbside.operators.hotspots import significant_hotspots
from kerbside.queries import models, periods
from kerbside.sources.tables import read_table
from tests import odd_rows
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, read_rows, make_violation

HOLDOUT = pd.Timestamp(periods.HOLDOUT_START)


def sum_squared_errors(predicted, actual):
    return np.square(np.asarray(predicted) - np.asarray(actual)).sum()


def test_severity_is_predicted_on_the_scale_for_all_rows_not_trained_on(
    spark, odd_tables
):
    rows = read_rows(odd_tables)
    trains = rows.severity.between(1, 5) & (rows.timestamp < HOLDOUT)
    predicted = models.severity_model(spark, odd_tables).toPandas()
    assert sorted(predicted.violation_id) == sorted(rows.violation_id[~trains])
    assert predicted.predicted_severity.between(1, 5).all()


def test_severity_beats_the_mean_of_each_type(spark, sample_tables):
    training = read_rows(sample_tables).query(
        "1 <= severity <= 5 and timestamp < @HOLDOUT"
    )
    later = (
        models.severity_model(spark, sample_tables)
        .where(severity.has_valid_severity())
        .toPandas()
    )
    type_means = later.violation_type.map(
        training.groupby("violation_type").severity.mean()
    )
    baseline = sum_squared_errors(
        type_means.fillna(training.severity.mean()), later.severity
    )
    assert sum_squared_errors(later.predicted_severity, later.severity) < baseline


def test_severity_effects_add_up_and_unseen_values_have_none(frame, as_if_large):
    grades = {
        ("mild", "Car"): 1,
        ("mild", None): 2,
        ("grave", "Car"): 4,
        ("grave", None): 5,
    }
    seen = [
        make_violation(violation_type=kind, vehicle_type=vehicle, severity=grade)
        for (kind, vehicle), grade in grades.items()
    ]
    model = severity.fit_severity(frame(seen * 50 + [make_violation(severity=99)]))
    unseen = make_violation(
        violation_type="new", vehicle_type="Tram", location="new", severity=3
    )
    for row in severity.with_predicted_severity(
        frame([*seen, unseen]), model
    ).collect():
        assert row.predicted_severity == pytest.approx(row.severity, abs=0.02)


def test_without_graded_rows_severity_is_unknown(spark, make_tables):
    tables = make_tables(
        violations=[make_violation(severity=None), make_violation(severity=0)]
    )
    predicted = models.severity_model(spark, tables).select("predicted_severity")
    assert_same_rows(predicted, [(None,), (None,)])


@pytest.mark.parametrize(
    ("query", "change", "outcome"),
    [
        (models.severity_model, {"severity": 5}, "severity"),
        (models.location_count_forecast, {"location": "Site 1"}, "actual_violations"),
    ],
)
def test_later_rows_do_not_leak_into_predictions(
    spark, make_tables, query, change, outcome
):
    rows = odd_rows.tables()["violations"]
    changed = [row | change if row["timestamp"] >= HOLDOUT else row for row in rows]
    assert changed != rows
    assert_same_rows(
        query(spark, make_tables(violations=changed)).drop(outcome),
        query(spark, make_tables(violations=rows)).drop(outcome),
    )


def test_forecast_covers_every_location_and_beats_repeating_the_last_week(
    spark, tables
):
    rows = read_rows(tables)
    daily = (
        rows.groupby(["location", (rows.timestamp - HOLDOUT).dt.days]).size().to_dict()
    )
    known = set(rows.location[rows.timestamp < HOLDOUT])

    found = models.location_count_forecast(spark, tables).toPandas()
    days = list(
        zip(found.location, (pd.to_datetime(found.forecast_date) - HOLDOUT).dt.days)
    )
    assert sorted(days) == sorted(
        (location, day) for location in known for day in range(14)
    )
    assert found.actual_violations.tolist() == [daily.get(key, 0) for key in days]
    assert found.predicted_violations.between(0, len(rows)).all()

    last_week = [daily.get((location, day % 7 - 7), 0) for location, day in days]
    baseline = sum_squared_errors(last_week, found.actual_violations)
    assert (
        sum_squared_errors(found.predicted_violations, found.actual_violations)
        < baseline
    )


def test_forecast_follows_lasting_changes_but_not_bursts(frame):
    history = {
        "steady": [10] * 28,
        "burst": [10] * 20 + [300] + [10] * 7,
        "put up": [0] * 21 + [10] * 7,
        "taken down": [10] * 21 + [0] * 7,
    }
    rows = [
        make_violation(location=location, timestamp=timestamp_at(days=day))
        for location, counts in history.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    week = forecast.forecast_daily_counts(
        frame(rows), timestamp_at(days=28).date(), days=7
    )
    levels = dict(week.groupBy("location").avg("predicted_violations").collect())
    assert levels == pytest.approx(
        {name: counts[-1] for name, counts in history.items()}, abs=1
    )


def test_forecast_learns_from_days_of_any_age(frame):
    def level(early_count):
        counts = [early_count] * 30 + [10] * 40
        rows = [
            make_violation(timestamp=timestamp_at(days=day))
            for day, n in enumerate(counts)
            for _ in range(n)
        ]
        days = forecast.forecast_daily_counts(
            frame(rows), timestamp_at(days=70).date(), days=7
        )
        return days.agg(F.avg("predicted_violations")).first()[0]

    assert 9 < level(8) < 9.8 and level(10) == pytest.approx(10)


@pytest.mark.parametrize("busy_factor", [1, 26])
def test_risk_tells_chronic_from_passing_hotspots_however_busy_one_week_is(
    frame, busy_factor
):
    dice = random.Random(3)
    rows = [
        make_violation(timestamp=timestamp_at(weeks=week)) for week in (-1_300, 600)
    ]
    for week in range(10):
        counts = {cell: dice.randint(1, 3) for cell in range(80)} | {
            0: 60,
            10 + week: 60,
        }
        for cell, count in counts.items():
            count *= busy_factor if week == 2 else 1
            rows += [
                make_violation(timestamp=timestamp_at(weeks=week), latitude=float(cell))
            ] * count
    risks = hotspot_risk.hotspot_risk(
        frame([*rows, make_violation(latitude=None)]), timestamp_at(weeks=10).date()
    )
    found = risks.toPandas().set_index("geo_grid_cell")
    assert (
        set(found.week_start) == {timestamp_at(weeks=10).date()}
        and found.is_fitted.all()
    )
    assert (
        found.hotspot_risk["0.0_20.0"] > 0.5 > found.hotspot_risk.drop("0.0_20.0").max()
    )


def test_risk_beats_repeating_last_weeks_hotspots(spark, sample_tables):
    violations = read_table(spark, sample_tables, "violations")
    time = F.col("timestamp")
    week = dt.timedelta(weeks=1)
    held_out = periods.HISTORY_END - week

    def hot_in(monday):
        rows = violations.where(
            (time >= start_of_day(monday)) & (time < start_of_day(monday + week))
        )
        return [row.geo_grid_cell for row in significant_hotspots(rows).collect()]

    cells = models.next_week_hotspot_risk(
        spark, sample_tables, week=held_out
    ).toPandas()
    assert set(cells.week_start) == {held_out}
    was_hot, is_hot = (
        cells.geo_grid_cell.isin(hot_in(day)) for day in (held_out - week, held_out)
    )
    assert sum_squared_errors(cells.hotspot_risk, is_hot) < sum_squared_errors(
        was_hot * 1.0, is_hot
    )


def test_risk_is_a_probability_on_odd_rows(spark, odd_tables):
    found = models.next_week_hotspot_risk(spark, odd_tables).toPandas()
    assert len(found) > 0 and found.geo_grid_cell.is_unique
    assert found.hotspot_risk.between(0, 1).all()


def test_with_too_short_a_history_risk_is_the_share_of_hot_weeks(frame):
    rows = frame(
        [
            make_violation(),
            make_violation(timestamp=timestamp_at(weeks=1), latitude=11.0),
        ]
    )
    risks = hotspot_risk.hotspot_risk(rows, timestamp_at(weeks=2).date())
    assert_same_rows(risks.select("hotspot_risk", "is_fitted"), [(0.5, False)] * 2)
