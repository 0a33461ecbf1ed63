"""End-to-end batch jobs. Each runs in a new workspace and reads back its output."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import analysis, ingest
from kerbside.plans.batch_run import OutputFolders, run_batch
from kerbside.plans.dashboard import Dashboard
from kerbside.queries import shared_sql as sql
from kerbside.queries.hotspots import GEO_GRID_COUNTS_SQL, SIGNIFICANT_HOTSPOTS_SQL
from kerbside.queries.patterns import (
    TOP_LOCATIONS_SQL,
    TYPE_3HR_CROSSTAB_SQL,
    TYPE_COUNTS_SQL,
    TYPE_DAYTYPE_COUNTS_SQL,
)
from kerbside.queries.stacking import sizes, union_results
from kerbside.sources import landing
from kerbside.sources.tables import read_cleaned, read_table, table_path
from kerbside.sources.workspace import new_workspace_path


def ingest_json_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the uploads as JSON files, ingest them and return the cleaned table."""
    workspace = new_workspace_path(spark, "ingest-files")
    landing.write_upload_files(
        read_table(spark, tables, "violation_files"), f"{workspace}/landing"
    )
    ingest.ingest_json_files(spark, f"{workspace}/landing", f"{workspace}/cleaned")
    return read_cleaned(spark, f"{workspace}/cleaned")


INGEST_JSON_FILES_SQL = f"SELECT {sql.FIELD_LIST} FROM {sql.cleaned(sql.FILE_RECORDS)}"


def ingest_json_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the feed as JSON Lines files, ingest them and return the cleaned table."""
    workspace = new_workspace_path(spark, "ingest-lines")
    landing_path = f"{workspace}/landing"
    cleaned_path = f"{workspace}/cleaned"
    landing.write_feed_lines(read_table(spark, tables, "violation_lines"), landing_path)
    ingest.ingest_json_lines(
        spark, landing_path, cleaned_path, f"{workspace}/quarantine"
    )
    return read_cleaned(spark, cleaned_path)


INGEST_JSON_LINES_SQL = f"SELECT {sql.FIELD_LIST} FROM {sql.cleaned(sql.LINE_RECORDS)}"


def standard_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Run the standard analysis on stored violations and union its four output tables."""
    source = table_path(tables, "violations")
    workspace = new_workspace_path(spark, "standard")
    return union_results(analysis.run_standard_analysis(spark, source, workspace)).drop(
        "sub_label"
    )


STANDARD_ANALYSIS_SQL = f"SELECT * FROM {sql.standard_results(sql.VIOLATIONS)}"


def advanced_analysis(spark: SparkSession, tables: str) -> DataFrame:
    """Run the advanced analysis on stored violations and union its five output tables."""
    source = table_path(tables, "violations")
    workspace = new_workspace_path(spark, "advanced")
    return union_results(analysis.run_advanced_analysis(spark, source, workspace))


ADVANCED_ANALYSIS_SQL = f"""
    SELECT 'type_3hr_crosstab' AS result_table, violation_type_time_window_3hr AS label,
        sub_label, total_violations
    FROM (
        UNPIVOT ({TYPE_3HR_CROSSTAB_SQL}) ON COLUMNS('^[0-9]')
        INTO NAME sub_label VALUE total_violations)
    UNION ALL SELECT 'type_daytype_counts', * FROM ({TYPE_DAYTYPE_COUNTS_SQL})
    UNION ALL SELECT 'geo_grid_counts', geo_grid_cell, 'all', total_violations
        FROM ({GEO_GRID_COUNTS_SQL})
    UNION ALL SELECT 'significant_hotspots', geo_grid_cell, 'all', total_violations
        FROM ({SIGNIFICANT_HOTSPOTS_SQL})
    UNION ALL SELECT 'kmeans_cluster_density', 'all', 'all', count(*) FROM violations
        WHERE isfinite(latitude) AND isfinite(longitude) HAVING count(*) >= 5"""


def full_batch_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the batch pipeline on the uploads and return the sizes of its ten output tables."""
    workspace = new_workspace_path(spark, "batch-run")
    landing.write_upload_files(
        read_table(spark, tables, "violation_files"), f"{workspace}/landing"
    )
    output = OutputFolders.under(workspace)
    report = run_batch(spark, f"{workspace}/landing", output)
    if report.standard_failure is not None:
        raise report.standard_failure
    return sizes(
        {"cleaned_violations": read_cleaned(spark, output.cleaned), **report.results}
    )


FULL_BATCH_RUN_SQL = f"""
    WITH kept AS MATERIALIZED (FROM {sql.cleaned(sql.FILE_RECORDS)})
    SELECT 'cleaned_violations' AS table_name, count(*) AS row_count, count(*) AS total_violations
        FROM kept
    UNION ALL SELECT 'hourly_counts', count(DISTINCT violation_hour), count(*) FROM kept
    UNION ALL SELECT 'dayofweek_counts', count(DISTINCT violation_dayofweek), count(*) FROM kept
    UNION ALL SELECT 'type_counts', count(DISTINCT violation_type), count(*) FROM kept
    UNION ALL SELECT 'top_10_locations', count(*), coalesce(sum(n), 0)::BIGINT
        FROM (SELECT count(*) AS n FROM kept GROUP BY location ORDER BY n DESC LIMIT 10)
    UNION ALL SELECT 'type_3hr_crosstab', count(DISTINCT violation_type), count(*) FROM kept
    UNION ALL SELECT 'type_daytype_counts', count(DISTINCT (violation_type, day_type)), count(*)
        FROM kept
    UNION ALL SELECT 'geo_grid_counts', count(DISTINCT geo_grid_cell), count(geo_grid_cell)
        FROM kept
    UNION ALL SELECT 'significant_hotspots', count(*), coalesce(sum(total_violations), 0)::BIGINT
        FROM {sql.cell_hotspot_stats("kept")} WHERE is_hot
    UNION ALL SELECT 'kmeans_cluster_density', NULL, if(count(*) >= 5, count(*), 0) FROM kept
        WHERE isfinite(latitude) AND isfinite(longitude)"""


def dashboard_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the dashboard KPIs from stored results: total count, top type and top location."""
    workspace = new_workspace_path(spark, "dashboard")
    analysis.run_standard_analysis(spark, table_path(tables, "violations"), workspace)
    return Dashboard(spark, workspace, workspace).headline()


DASHBOARD_KPIS_SQL = f"""
    SELECT sum(total_violations)::BIGINT AS total_violations,
        coalesce(first(violation_type ORDER BY total_violations DESC, violation_type), 'N/A')
            AS most_common_violation,
        (SELECT coalesce(first(location ORDER BY total_violations DESC, location), 'N/A')
            FROM ({TOP_LOCATIONS_SQL})) AS top_location
    FROM ({TYPE_COUNTS_SQL})"""


def dashboard_charts(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sorted chart series, axis limits and hotspot table from stored results."""
    workspace = new_workspace_path(spark, "dashboard")
    analysis.write_dashboard_results(read_table(spark, tables, "violations"), workspace)
    return Dashboard(spark, workspace, workspace).panels()


DASHBOARD_CHARTS_SQL = f"""
    WITH panels AS (
        SELECT 'hourly' AS panel, violation_hour::VARCHAR AS label, count(*) AS total_violations,
            violation_hour AS place FROM {sql.VIOLATIONS} GROUP BY violation_hour
        UNION ALL SELECT 'dayofweek', violation_dayofweek, count(*), isodow(timestamp)
            FROM {sql.VIOLATIONS} GROUP BY ALL
        UNION ALL SELECT 'types', *, -total_violations FROM ({TYPE_COUNTS_SQL})
        UNION ALL SELECT 'locations', *, -total_violations FROM ({TOP_LOCATIONS_SQL})
        UNION ALL SELECT 'hotspots', *, -total_violations FROM ({SIGNIFICANT_HOTSPOTS_SQL}))
    SELECT panel, label,
        row_number() OVER (PARTITION BY panel ORDER BY place, label)::INTEGER AS sort_position,
        total_violations,
        CASE WHEN panel <> 'hotspots'
            THEN max(total_violations) OVER (PARTITION BY panel) * 1.1::DOUBLE + 1 END AS axis_upper
    FROM panels"""
