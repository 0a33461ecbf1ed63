"""Compare column expressions with reference results from the Python standard library."""

import datetime as dt
import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock, grid, outliers, parsing, sphere
from kerbside.functions.outliers import OutlierRule

UTC = dt.timezone.utc


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over a ``value`` column, in input order."""

    def run(expression, values):
        df = spark.createDataFrame(pa.table({"value": values}))
        return df.select(expression).toArrow().column(0).to_pylist()

    return run


def _generate_timestamps():
    rng = random.Random(1)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    seconds = [0, -0.5, 86_399.999999, *(rng.uniform(-4e9, 4e9) for _ in range(500))]
    return [epoch + dt.timedelta(seconds=offset) for offset in seconds]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (clock.hour_of_day, lambda ts: ts.hour),
        (clock.date_of, lambda ts: ts.date()),
        (clock.weekday_label, lambda ts: ts.ctime()[:3]),
        (clock.week_start, lambda ts: ts.date() - dt.timedelta(ts.weekday())),
        (clock.day_type, lambda ts: "Weekend" if ts.isoweekday() > 5 else "Weekday"),
        (clock.window_label, lambda ts: str(ts.hour - ts.hour % 3)),
    ],
)
def test_calendar_parts_are_in_utc(evaluate, function, expected):
    assert evaluate(function("value"), _generate_timestamps()) == list(
        map(expected, _generate_timestamps())
    )


def test_hour_of_week_preserves_weekday_and_hour(evaluate):
    hour_buckets = evaluate(clock.hour_of_week("value"), _generate_timestamps())
    assert [f"{ts:%a %H}" for ts in hour_buckets] == [
        f"{ts:%a %H}" for ts in _generate_timestamps()
    ]
    assert len(set(hour_buckets)) <= 168


def test_unknown_weekday_labels_sort_last(evaluate):
    assert evaluate(clock.weekday_position("value"), ["Sun", "Mon", "mon", None]) == [
        7,
        1,
        8,
        8,
    ]


@pytest.mark.parametrize("decimals", [0, 3, 4])
def test_snap_to_grid_rounds_shortest_decimal_repr_half_up(evaluate, decimals):
    rng = random.Random(decimals)
    ties = [
        (rng.randrange(-180_000, 180_000) + 0.5) / 10**decimals for _ in range(2_000)
    ]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    values = [*ties, *near_ties, 0.0, -1e-300, 1_234_567.8905]
    step = Decimal(10) ** -decimals
    expected = [
        float(Decimal(repr(value)).quantize(step, ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(grid.snap_to_grid("value", decimals), values) == expected


def test_cell_labels(evaluate):
    expected_labels = {
        12.3: "12.3_-4.0",
        -8.1235: "-8.124_-4.0",
        -0.0004: "0.0_-4.0",
        0.001: "0.001_-4.0",
        1.2e7: "1.2E7_-4.0",
        math.nan: "NaN_-4.0",
        -math.inf: "-Infinity_-4.0",
        None: None,
    }
    label_expr = grid.cell_label(grid.snap_to_grid("value"), F.lit(-4.0))
    assert evaluate(label_expr, list(expected_labels)) == list(expected_labels.values())


def test_parse_timestamp_accepts_only_supported_formats(evaluate):
    valid = ["2024-02-29 10:00:00", "2024-02-29T10:00:00Z"]
    invalid = [
        "2025-02-29 10:00:00",
        "2025-03-05 24:00:00",
        "2025-03-05 10:00:60",
        "2025-3-5 10:00:00",
    ]
    invalid += [
        "2025-03-05T10:00:00",
        "2025-03-05T10:00:00.5Z",
        "2025-03-05T10:00:00+01:00",
    ]
    invalid += ["2025-03-05 10:00:00\n", "2025-03-05", "now", "", None]
    expected = [dt.datetime(2024, 2, 29, 10, tzinfo=UTC)] * len(valid) + [None] * len(
        invalid
    )
    assert (
        evaluate(parsing.parse_timestamp(F.col("value")), valid + invalid) == expected
    )


def test_timestamp_in_session_dst_gap_is_parsed_as_utc(evaluate):
    parsed = evaluate(parsing.parse_timestamp(F.col("value")), ["2025-03-09 02:30:00"])
    assert parsed == [dt.datetime(2025, 3, 9, 2, 30, tzinfo=UTC)]


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            parsing.parse_integer,
            {"+3": 3, "03": 3, "\t-1 ": -1, "2147483647": 2**31 - 1},
            ["3.0", "High", "2147483648", "3L", "٣", "", None],
        ),
        (
            parsing.parse_double,
            {"1e1": 10.0, " .5\t": 0.5, "-7.": -7.0, "+Infinity": math.inf},
            ["10,5", "20°", "10d", "0x1p3", "1e", ".", "n/a", None],
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_independent_of_ansi_mode(
    evaluate, settings, parser, good, bad, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(parser(F.col("value")), [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_great_circle_distances(evaluate):
    metres_per_degree = math.pi * sphere.EARTH_RADIUS_M / 180
    expected_degrees = {
        (10.0, 20.0, 11.0, 20.0): 1,
        (0.0, 179.5, 0.0, -179.5): 1,
        (90.0, 0.0, 90.0, 120.0): 0,
        (12.3, 45.6, -12.3, -134.4): 180,
    }
    distance = sphere.great_circle_m(*[f"value[{index}]" for index in range(4)])
    assert evaluate(
        distance / metres_per_degree, list(expected_degrees)
    ) == pytest.approx(list(expected_degrees.values()), abs=1e-5)


@pytest.mark.parametrize("multiplier", [0.0, 1.5, 3.0])
def test_outlier_cutoff_matches_exact_arithmetic(spark, multiplier):
    rng = random.Random(2)
    samples = [
        [rng.choice([1, 1, 2, 9]) for _ in range(rng.randint(11, 30))]
        for _ in range(200)
    ]
    samples += [[7] * 11, [10**12] * 12, [1] * 15 + [5]]
    samples_df = spark.createDataFrame(
        pa.table({"sample": range(len(samples)), "counts": samples})
    )
    cutoffs_df = (
        samples_df.select("sample", F.explode("counts").alias("value"))
        .groupBy("sample")
        .agg(*outliers.moments("value"))
        .select("sample", OutlierRule(multiplier).cutoff())
    )

    def is_outlier(count, sample):
        exact_values = list(map(Fraction, sample))
        deviation = count - statistics.mean(exact_values)
        return deviation >= 0 and deviation**2 >= Fraction(
            multiplier
        ) ** 2 * statistics.variance(exact_values)

    for sample_id, cutoff in cutoffs_df.collect():
        assert is_outlier(cutoff, samples[sample_id]) and not is_outlier(
            cutoff - 1, samples[sample_id]
        )


@pytest.mark.parametrize("multiplier", [-1.0, math.nan, math.inf])
def test_outlier_rule_rejects_invalid_multiplier(multiplier):
    with pytest.raises(ValueError, match="multiplier"):
        OutlierRule(multiplier)
