"""Daily and weekly violation trends.

Window functions run over counts pre-aggregated by day or time interval, so their size is bounded by
the date range, however many rows a type or location has. Only burst detection sorts individual
rows; it partitions them by location and period, and salts skewed partitions.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import clock, outliers
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators.counts import count_by
from kerbside.operators.features import time_feature
from kerbside.operators.ranking import count_desc_order, top_per_group
from kerbside.operators.skew import hot_key_salt, join_lookup
from kerbside.schema import TOTAL, UNKNOWN
from kerbside.sources.workspace import checkpoint

_GAPS_PER_PERIOD = 144  # one day when the maximum gap is ten minutes


def daily_type_trend(violations: DataFrame) -> DataFrame:
    """Compute the daily count, 7-day average, week-over-week change and running total per type."""
    daily = count_by(
        violations, "violation_type", clock.epoch_day("timestamp").alias("day")
    )
    type_window = Window.partitionBy("violation_type").orderBy("day")
    count_week_ago = F.coalesce(
        F.sum(TOTAL).over(type_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return daily.select(
        "violation_type",
        F.date_from_unix_date("day").alias("violation_date"),
        TOTAL,
        (F.sum(TOTAL).over(type_window.rangeBetween(-6, 0)) / 7).alias("average_7d"),
        (F.col(TOTAL) - count_week_ago).alias("week_change"),
        F.sum(TOTAL).over(type_window).alias("running_total"),
    )


def location_daily_spikes(
    violations: DataFrame, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Find days whose count is a high outlier among a location's days with violations.

    A location needs enough days for the rule to apply, and a non-zero standard deviation.
    """
    daily = count_by(violations, "location", time_feature("violation_date"))
    with_stats = daily.select(
        "*", *outliers.moments(TOTAL, over=Window.partitionBy("location"))
    )
    return (
        with_stats.filter((F.col("n") > rule.few) & (F.col(TOTAL) >= rule.cutoff()))
        .select(
            *daily.columns,
            outliers.mean().alias("mean_violations"),
            outliers.stddev().alias("stddev_violations"),
        )
        .filter(F.col("stddev_violations") > 0)
    )


def location_outages(
    violations: DataFrame, start: dt.date, end: dt.date, *, min_expected: float = 10.0
) -> DataFrame:
    """Find gaps of whole days in which a known location unexpectedly reported no violations.

    Only days in [``start``, ``end``) can open or close an outage, so out-of-range timestamps from a
    faulty clock do neither. ``expected_violations`` is the location's overall share of what all
    locations reported during the gap, so low-volume days cause no false positives. The probability
    of such a gap by chance is ``exp(-expected_violations)``. ``next_seen`` is null if the location
    did not report again in the period.
    """
    event_time = F.col("timestamp")
    in_range = violations.filter(
        (event_time >= clock.start_of_day(start))
        & (event_time < clock.start_of_day(end))
    )
    daily = checkpoint(count_by(in_range, "location", time_feature("violation_date")))
    date_desc_window = Window.orderBy(F.desc("violation_date"))
    cumulative_totals = count_by(daily, "violation_date").select(
        "violation_date",
        F.sum(TOTAL).over(date_desc_window).alias("rows_from"),
        (F.sum(TOTAL).over(date_desc_window) - F.col(TOTAL)).alias("rows_after"),
        F.sum(TOTAL).over(Window.partitionBy()).alias("all_rows"),
    )

    location_window = Window.partitionBy("location")
    ordered_window = location_window.orderBy("violation_date")
    rows_in_gap = F.col("rows_after") - F.lead("rows_from", default=0).over(
        ordered_window
    )
    expected = (
        F.sum(TOTAL).over(location_window).cast("double")
        * rows_in_gap
        / F.col("all_rows")
    )
    return (
        join_lookup(daily, checkpoint(cumulative_totals), ["violation_date"])
        .filter(F.col("location") != UNKNOWN)
        .select(
            "location",
            F.col("violation_date").alias("last_seen"),
            F.lead("violation_date").over(ordered_window).alias("next_seen"),
            expected.alias("expected_violations"),
        )
        .filter(F.col("expected_violations") >= min_expected)
    )


def weekly_top_locations(violations: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` locations, with their rank and count in the previous week.

    To avoid a full sort of each week, a top location's previous rank is computed by counting the
    locations ranked at or above it, which takes ``n`` comparisons per location and week.
    """
    weekly = checkpoint(count_by(violations, time_feature("week_start"), "location"))
    top_locations = top_per_group(
        weekly, ["week_start"], count_desc_order("location"), n, "location_rank"
    )
    previous_week = weekly.withColumn("week_start", F.date_add("week_start", 7))
    join_keys = ["week_start", "location"]

    top_locations = checkpoint(top_locations)
    previous_counts = previous_week.withColumnRenamed(TOTAL, "previous_violations")
    matched_counts = checkpoint(
        join_lookup(
            previous_counts, top_locations.select(*join_keys), join_keys, "left_semi"
        )
    )

    peer_counts = previous_week.withColumnsRenamed(
        {"location": "rival", TOTAL: "rival_violations"}
    )
    count_diff = F.col("rival_violations") - F.col("previous_violations")
    ranks_at_or_above = (count_diff > 0) | (
        (count_diff == 0) & (F.col("rival") <= F.col("location"))
    )
    previous_ranks = (
        join_lookup(peer_counts, matched_counts, ["week_start"])
        .filter(ranks_at_or_above)
        .groupBy(*join_keys, "previous_violations")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_locations.join(previous_ranks, join_keys, "left").select(
        *join_keys,
        "location_rank",
        TOTAL,
        "previous_rank",
        F.coalesce("previous_violations", F.lit(0)).alias("previous_violations"),
    )


def violation_bursts(
    violations: DataFrame, *, max_gap_seconds: int = 600, min_violations: int = 5
) -> DataFrame:
    """Find bursts: sessions of violations at a known location, at most ``max_gap_seconds`` apart.

    Rows are shuffled once, by location and period, and most are pruned as too far apart. The rest
    are aggregated into a few time intervals, and only those are merged across periods.
    """
    gap_micros = max_gap_seconds * 1_000_000
    known = violations.filter(F.col("location") != UNKNOWN)
    intervals = _count_burst_candidates(known, gap_micros, min_violations)
    location_window = Window.partitionBy("location").orderBy("first", "violation_type")
    previous_end = F.max("last").over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_flags = {
        "follows_a_gap": F.col("first") - previous_end > gap_micros,
        "precedes_a_gap": F.lead("first").over(location_window) - F.col("last")
        > gap_micros,
    }
    is_burst_candidate = (
        ~F.col("follows_a_gap")
        | ~F.col("precedes_a_gap")
        | (F.col(TOTAL) >= min_violations)
    )
    return (
        intervals.withColumns(gap_flags)
        .filter(is_burst_candidate)
        .withColumn("run", F.count_if("follows_a_gap").over(location_window))
        .groupBy("location", "run")
        .agg(
            F.timestamp_micros(F.min("first")).alias("burst_start"),
            F.timestamp_micros(F.max("last")).alias("burst_end"),
            F.sum(TOTAL).alias(TOTAL),
            F.count_distinct("violation_type").alias("type_count"),
        )
        .filter(F.col(TOTAL) >= min_violations)
        .drop("run")
    )


def _count_burst_candidates(
    violations: DataFrame, gap_micros: int, min_violations: int
) -> DataFrame:
    """Count rows per location and type over intervals (``first`` to ``last``) within one session.

    Every row in a session of at least ``min_violations`` is counted. Most other rows are pruned.
    """
    micros = F.col("micros")
    period = F.col("period")
    bucket_micros = max(gap_micros, 1)
    interval_aggs = (
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.count("*").alias(TOTAL),
    )
    df = violations.withColumn("micros", F.unix_micros("timestamp"))
    if violations.filter(F.isnull("timestamp")).count():
        # Null timestamps count towards a location's first session, however short, so skip pruning.
        bucket = micros - F.pmod(micros, bucket_micros)
        return df.groupBy("location", bucket, "violation_type").agg(*interval_aggs)

    period_micros = bucket_micros * _GAPS_PER_PERIOD
    df = df.withColumn("period", micros - F.pmod(micros, period_micros))
    df = df.withColumn("salt", hot_key_salt(df, ["location", "period"]))
    period_window = Window.partitionBy("location", "period", "salt").orderBy("micros")

    # A row in a burst has at least `half` close neighbours on one side. Period boundaries substitute
    # for rows outside the period. Salting separates neighbours, so salted rows are never pruned.
    half = min_violations // 2
    lag_gap = micros - F.coalesce(F.lag(micros, half).over(period_window), period)
    lead_gap = (
        F.coalesce(F.lead(micros, half).over(period_window), period + period_micros)
        - micros
    )
    return (
        df.withColumn("has_company", F.least(lag_gap, lead_gap) <= half * gap_micros)
        .filter(F.col("has_company") | F.isnotnull("salt"))
        .withColumn(
            "follows_a_gap", micros - F.lag(micros).over(period_window) > gap_micros
        )
        .withColumn("run", F.count_if("follows_a_gap").over(period_window))
        .groupBy("location", "period", "salt", "run", "violation_type")
        .agg(*interval_aggs)
        .drop("period", "salt", "run")
    )
