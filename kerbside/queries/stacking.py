"""Helpers for combining multiple result tables into one DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.counts import union_all
from kerbside.schema import TOTAL

_ALL = "all"


def union_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results in long format, keyed by ``result_table``, ``label`` and ``sub_label``."""
    return union_all(
        [
            _to_long_format(name, df).select(F.lit(name).alias("result_table"), "*")
            for name, df in results.items()
        ]
    )


def sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``row_count`` and total violation count.

    ``row_count`` is null for the k-means table because the number of clusters depends on the fit.
    """
    summaries = []
    for name, df in tables.items():
        count_columns = [
            F.col(column) for column, data_type in df.dtypes if data_type == "bigint"
        ]
        row_count = (
            F.lit(None).cast("long")
            if name == "kmeans_cluster_density"
            else F.count("*")
        )
        total = (
            F.coalesce(F.sum(sum(count_columns)), F.lit(0))
            if count_columns
            else F.count("*")
        )
        columns = (
            F.lit(name).alias("table_name"),
            row_count.alias("row_count"),
            total.alias(TOTAL),
        )
        summaries.append(df.agg(*columns))
    return union_all(summaries)


def _to_long_format(name: str, df: DataFrame) -> DataFrame:
    label_column, *value_columns = df.columns
    if name == "type_3hr_crosstab":
        df = df.unpivot(label_column, value_columns, "sub_label", TOTAL)
    elif name == "kmeans_cluster_density":
        df = df.groupBy(F.lit(_ALL).alias(label_column)).agg(
            F.sum("violation_count").alias(TOTAL)
        )
    sub_label = F.col(df.columns[1]) if len(df.columns) == 3 else F.lit(_ALL)
    label = F.col(label_column).cast("string")
    return df.select(label.alias("label"), sub_label.alias("sub_label"), TOTAL)
