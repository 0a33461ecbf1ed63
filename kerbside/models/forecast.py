"""Daily violation forecasts per location, fitted on the full history.

A location's expected count is its own level times a weekday factor shared by all locations.
Observations are weighted with exponential time decay, and outliers, such as a spike from a faulty
signal, are downweighted by how far they exceed the location's outlier threshold. Cameras are also
installed and removed, so the level is averaged over all candidates for the latest changepoint,
each weighted by its Poisson likelihood.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.operators.counts import count_by
from kerbside.operators.skew import join_lookup
from kerbside.schema import TOTAL
from kerbside.sources.workspace import checkpoint

# Log-likelihood gain a changepoint needs to get the same weight as no change.
_CHANGEPOINT_PENALTY = 8.0

# Pseudocount added to every weekday, so that a sparse history gives factors near 1.
_WEEKDAY_PRIOR = 10.0


def forecast_daily_counts(
    violations: DataFrame,
    start: dt.date,
    days: int = 14,
    *,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Return ``predicted_violations`` for ``days`` days from ``start`` per location seen before.

    Rows from ``start`` onwards are held out and reported as ``actual_violations``. A day with no
    rows at any location is treated as missing data rather than as a zero count.
    """
    day = F.col("day")
    dated = violations.withColumn(
        "day", F.datediff(clock.date_of("timestamp"), F.lit(start))
    )
    daily_counts = checkpoint(count_by(dated, "location", "day"))
    history = _with_outlier_weights(daily_counts.filter(day < 0))
    decay = F.pow(0.5, -day / half_life_days)
    calendar = checkpoint(
        count_by(history.withColumn(TOTAL, F.col("trust") * F.col(TOTAL)), "day")
    )
    seasonality = F.lit(_weekday_factors(calendar, decay))[F.pmod(day, 7)]
    return (
        _estimate_levels(history, calendar, decay, seasonality)
        .withColumn("day", F.explode(F.lit(list(range(days)))))
        .join(
            daily_counts.filter(day.between(0, days - 1)), ["location", "day"], "left"
        )
        .select(
            "location",
            F.date_add(F.lit(start), day).alias("forecast_date"),
            (F.col("level") * seasonality).alias("predicted_violations"),
            F.coalesce(TOTAL, F.lit(0)).alias("actual_violations"),
        )
    )


def _with_outlier_weights(days: DataFrame) -> DataFrame:
    """Add a ``trust`` weight: 1 up to a threshold based on the location's median, less above it."""
    median = F.median(TOTAL).over(Window.partitionBy("location"))
    threshold = 1.5 * median + 3 * F.sqrt(median)
    return days.withColumn("trust", F.least(threshold / F.col(TOTAL), F.lit(1.0)) ** 2)


def _weekday_factors(calendar: DataFrame, decay: Column) -> list[float]:
    """Return each weekday's volume relative to the mean, starting with the first forecast day."""
    sums = calendar.groupBy(F.pmod("day", 7)).agg(
        F.sum(decay * F.col(TOTAL)), F.sum(decay)
    )
    volumes, weights = [0.0] * 7, [0.0] * 7
    for weekday, volume, weight in sums.collect():
        volumes[weekday], weights[weekday] = volume, weight
    mean = sum(volumes) / (sum(weights) or 1)
    return [
        (volume + _WEEKDAY_PRIOR) / (mean * weight + _WEEKDAY_PRIOR)
        for volume, weight in zip(volumes, weights)
    ]


def _estimate_levels(
    history: DataFrame, calendar: DataFrame, decay: Column, seasonality: Column
) -> DataFrame:
    """Estimate each location's current level, its expected count on an average day.

    A day's *exposure* is its expected weighted count at a level of 1. Summing it over the calendar
    accounts for zero-count days, which have no rows.
    """
    exposure = decay * seasonality
    count = decay * F.col("trust") * F.col(TOTAL)
    calendar_window = Window.orderBy(
        F.desc("day")
    )  # unpartitioned, but only one row per day
    exposures = calendar.select(
        "day",
        F.sum(exposure).over(calendar_window).alias("exposure_since"),
        (F.row_number().over(calendar_window) == 1).alias("is_last_day"),
        F.sum(exposure).over(Window.partitionBy()).alias("exposure_ever"),
    )
    location_window = Window.partitionBy("location")
    running_window = location_window.orderBy(F.desc("day"))
    discount = exposure * (1 - F.col("trust"))
    sums = join_lookup(history, checkpoint(exposures), ["day"]).select(
        "location",
        "is_last_day",
        (F.row_number().over(running_window) == 1).alias("is_latest"),
        count.alias("own_count"),
        (exposure - discount).alias("own_exposure"),
        F.sum(count).over(running_window).alias("count"),
        (F.col("exposure_since") - F.sum(discount).over(running_window)).alias(
            "exposure"
        ),
        F.sum(count).over(location_window).alias("all_count"),
        (F.col("exposure_ever") - F.sum(discount).over(location_window)).alias(
            "all_exposure"
        ),
    )

    # Candidate changepoints: just before a day with violations, just after it, or no change.
    segments_sql = f"""stack(3,
        count, exposure, {_CHANGEPOINT_PENALTY}D,
        count - own_count, exposure - own_exposure, if(is_last_day, NULL, {_CHANGEPOINT_PENALTY}D),
        all_count, all_exposure, if(is_latest, 0D, NULL)) AS (count, exposure, penalty)"""
    count = F.col("count")
    exposure = F.col("exposure")
    pre_change_score = _log_likelihood(
        F.col("all_count") - count, F.col("all_exposure") - exposure
    )
    score = _log_likelihood(count, exposure) + pre_change_score - F.col("penalty")
    candidates = sums.selectExpr(
        "location", "all_count", "all_exposure", segments_sql
    ).select("location", _rate(count, exposure).alias("rate"), score.alias("score"))
    weighted = candidates.withColumn(
        "odds", F.exp(F.col("score") - F.max("score").over(location_window))
    )
    level = F.sum(F.col("rate") * F.col("odds")) / F.sum("odds")
    return weighted.groupBy("location").agg(level.alias("level"))


def _rate(count: Column, exposure: Column) -> Column:
    return F.when((count > 0) & (exposure > 1e-9), count / exposure).otherwise(0.0)


def _log_likelihood(count: Column, exposure: Column) -> Column:
    """Return the maximised Poisson log-likelihood of a segment of days, omitting constant terms."""
    return F.coalesce(count * F.log(_rate(count, exposure)), F.lit(0.0))
