"""Models trained on the stored violations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import start_of_day
from kerbside.models import forecast, geo_clusters, hotspot_risk, rhythm, severity
from kerbside.operators.cleaning import clean
from kerbside.queries.periods import HISTORY_END, HOLDOUT_START
from kerbside.schema import POINT_COLUMNS
from kerbside.sources.results import write_table
from kerbside.sources.tables import read_table, read_tables
from kerbside.sources.workspace import new_workspace_path


def kmeans_cluster_density(spark: SparkSession, tables: str) -> DataFrame:
    """Fit five geographic clusters and return their centroids and violation counts."""
    return geo_clusters.cluster_density(read_table(spark, tables, "violations"))


def kmeans_score_new_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Fit k-means on the history, save and reload the model, and assign new records to clusters."""
    history, raw = read_tables(spark, tables, "violations", "raw_violations")
    model = write_table(
        geo_clusters.cluster_density(history), new_workspace_path(spark, "clusters")
    )
    records = clean(raw).select("record_id", "violation_id", *POINT_COLUMNS).distinct()
    return geo_clusters.with_cluster(records, model)


def kmeans_k_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Return geographic clusters and their cost for k from 2 to 8, to help choose k."""
    return geo_clusters.k_sweep(read_table(spark, tables, "violations"))


def kmeans_by_type(spark: SparkSession, tables: str) -> DataFrame:
    """Fit five geographic clusters for each violation type."""
    return geo_clusters.clusters_by_type(read_table(spark, tables, "violations"))


def location_rhythm_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster locations by time-of-day profile, such as rush-hour, midday and night sites."""
    return rhythm.location_rhythm_clusters(read_table(spark, tables, "violations"))


def severity_model(
    spark: SparkSession, tables: str, *, holdout_start: dt.date = HOLDOUT_START
) -> DataFrame:
    """Train a severity model, then score holdout rows and rows without a valid severity."""
    violations = read_table(spark, tables, "violations")
    is_training = severity.has_valid_severity() & (
        F.col("timestamp") < start_of_day(holdout_start)
    )
    model = severity.fit_severity(violations.filter(is_training))
    return severity.with_predicted_severity(
        violations.filter(~is_training), model
    ).select(
        "violation_id", "timestamp", "violation_type", "severity", "predicted_severity"
    )


def location_count_forecast(
    spark: SparkSession,
    tables: str,
    *,
    holdout_start: dt.date = HOLDOUT_START,
    days: int = 14
) -> DataFrame:
    """Return forecast and actual daily counts per location, over two weeks by default."""
    violations = read_table(spark, tables, "violations")
    return forecast.forecast_daily_counts(violations, holdout_start, days)


def next_week_hotspot_risk(
    spark: SparkSession, tables: str, *, week: dt.date = HISTORY_END
) -> DataFrame:
    """Predict next week's hotspot probability for each recently active grid cell."""
    return hotspot_risk.hotspot_risk(read_table(spark, tables, "violations"), week)
