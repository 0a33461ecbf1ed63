"""Ranks, running totals and modes computed without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.schema import TOTAL
from kerbside.sources.workspace import checkpoint


def count_desc_order(*labels: str) -> list[Column]:
    """Return the sort order for all rankings: count descending, then labels ascending."""
    return [F.desc(TOTAL), *map(F.asc, labels)]


def most_frequent_label(label: str) -> Column:
    """Aggregate counted rows to the non-null label that ranks first by `count_desc_order`."""
    candidate = F.struct((-F.col(TOTAL)).alias("rank"), F.col(label).alias("label"))
    return F.min(F.when(F.col(label).isNotNull(), candidate))["label"]


def top_per_group(
    counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For n up to 1000 Spark applies the limit before the shuffle too, so a group's task receives at
    most n rows from each input partition.
    """
    ranked = counts.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add each row's ``running_total`` of ``weight`` within its group, and the ``group_total``.

    Rows are range-partitioned evenly. Only per-partition totals are shuffled to a group's task;
    each partition then computes its own running sum, offset by the preceding partitions' total.
    Keys must not be null, and ``order`` should have no ties, because tied rows share a partition.
    """
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("_start"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumn(
            "running_total", F.col("_start") + F.sum(weight).over(running_window)
        )
        .drop("_slice", "_start")
    )


def weighted_median(value_col: str) -> Column:
    """Aggregate `with_running_total` output, ordered by ``value_col``, to its exact median."""
    twice_running = F.col("running_total") * 2
    total = F.col("group_total")
    lower = F.min(F.when(twice_running >= total, F.col(value_col)))
    upper = F.min(F.when(twice_running > total, F.col(value_col)))
    return (lower + upper) / 2


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the values of several columns per group, in one pass.

    Each output row counts one value of one column and holds null in the other columns, so that
    `most_frequent_label` returns a column's mode and ``count`` its number of distinct values.
    """
    grouping_sets = [[*keys, column] for column in columns]
    return df.groupingSets(grouping_sets, *keys, *columns).agg(
        F.count("*").alias(TOTAL)
    )
