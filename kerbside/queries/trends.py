"""Daily and weekly trends in the stored violations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import trends
from kerbside.queries.periods import HISTORY_END, HISTORY_START
from kerbside.queries.shared_sql import VIOLATIONS, with_hotspot_stats
from kerbside.sources.tables import read_table


def daily_type_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily counts by type with a 7-day average, week-over-week change and running total."""
    return trends.daily_type_trend(read_table(spark, tables, "violations"))


DAILY_TYPE_TREND_SQL = f"""
    WITH days AS (
        SELECT violation_type, violation_date, count(*) AS n FROM {VIOLATIONS} GROUP BY ALL)
    SELECT violation_type, today.violation_date, today.n AS total_violations,
        sum(past.n) FILTER (today.violation_date - past.violation_date < 7) / 7 AS average_7d,
        today.n - coalesce(max(past.n) FILTER (today.violation_date - past.violation_date = 7), 0)
            AS week_change,
        sum(past.n)::BIGINT AS running_total
    FROM days AS today JOIN days AS past USING (violation_type)
    WHERE past.violation_date <= today.violation_date GROUP BY 1, 2, 3"""


def location_daily_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect days on which a location had an unusually high violation count."""
    return trends.location_daily_spikes(read_table(spark, tables, "violations"))


_LOCATION_DAYS = f"""(
    SELECT location, violation_date, count(*) AS total_violations FROM {VIOLATIONS} GROUP BY ALL)"""

LOCATION_DAILY_SPIKES_SQL = f"""
    SELECT location, violation_date, total_violations, mean_violations, stddev_violations
    FROM {with_hotspot_stats(_LOCATION_DAYS, "location")}
    WHERE is_hot AND cell_count > 10 AND stddev_violations > 0"""


def location_outages(
    spark: SparkSession,
    tables: str,
    *,
    start: dt.date = HISTORY_START,
    end: dt.date = HISTORY_END,
) -> DataFrame:
    """Detect statistically unlikely reporting gaps at each location, such as camera outages."""
    return trends.location_outages(read_table(spark, tables, "violations"), start, end)


LOCATION_OUTAGES_SQL = f"""
    WITH days AS MATERIALIZED (
        FROM {_LOCATION_DAYS}
        WHERE violation_date >= '{HISTORY_START}' AND violation_date < '{HISTORY_END}'),
    silences AS (
        SELECT location, violation_date AS last_seen,
            lead(violation_date) OVER (PARTITION BY location ORDER BY violation_date) AS next_seen,
            sum(total_violations) OVER (PARTITION BY location) AS own_rows
        FROM days WHERE location <> 'Unknown')
    SELECT * FROM (
        SELECT location, last_seen, next_seen, own_rows * (
            SELECT sum(total_violations) FROM days
            WHERE violation_date > last_seen AND violation_date < coalesce(next_seen, 'infinity')
        ) / (SELECT sum(total_violations) FROM days) AS expected_violations
        FROM silences)
    WHERE expected_violations >= 10"""


def weekly_top_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each week's top ten locations by count, with their previous week's rank and count."""
    return trends.weekly_top_locations(read_table(spark, tables, "violations"))


WEEKLY_TOP_LOCATIONS_SQL = f"""
    WITH ranked AS (
        SELECT week_start, location,
            row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, location)::INTEGER
                AS location_rank,
            count(*) AS total_violations
        FROM {VIOLATIONS} GROUP BY week_start, location)
    SELECT this.*, previous.location_rank AS previous_rank,
        coalesce(previous.total_violations, 0) AS previous_violations
    FROM ranked AS this LEFT JOIN ranked AS previous
        ON previous.location = this.location AND previous.week_start = this.week_start - 7
    WHERE this.location_rank <= 10"""


def violation_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionise violations by location to detect bursts, such as after a signal failure."""
    return trends.violation_bursts(read_table(spark, tables, "violations"))


VIOLATION_BURSTS_SQL = f"""
    WITH gaps AS (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY location ORDER BY timestamp) AS gap
        FROM {VIOLATIONS} WHERE location <> 'Unknown'),
    runs AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 600 SECONDS)
            OVER (PARTITION BY location ORDER BY timestamp) AS run
        FROM gaps)
    SELECT location, min(timestamp) AS burst_start, max(timestamp) AS burst_end,
        count(*) AS total_violations, count(DISTINCT violation_type) AS type_count
    FROM runs GROUP BY location, run HAVING total_violations >= 5"""
