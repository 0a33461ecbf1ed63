"""Associations between violation types and times, locations and vehicles."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.parsing import pushdown_barrier
from kerbside.operators.counts import count_by, window_counts_by
from kerbside.operators.features import time_feature
from kerbside.schema import TOTAL

_ANTECEDENT_COLUMNS = ("location", "vehicle_type", "time_window_3hr", "day_type")
_MIN_SUPPORT_FLOOR = 1e-5


def type_window_association(violations: DataFrame) -> DataFrame:
    """Return observed and expected counts per type and 3-hour window, with lift and chi-square."""
    labels = clock.window_labels()
    contingency_table = window_counts_by(violations, "violation_type")
    window_totals = contingency_table.agg(F.array(*map(F.sum, labels))).scalar()

    counts = F.col("counts")
    marginals = F.col("window_totals")
    zero = F.lit(0).cast("long")
    pairs = contingency_table.select(
        "violation_type",
        F.array(*labels).alias("counts"),
        pushdown_barrier(window_totals).alias("window_totals"),
    ).select(
        "violation_type",
        F.aggregate(counts, zero, lambda total, count: total + count).alias(
            "type_total"
        ),
        F.aggregate(marginals, zero, lambda total, count: total + count).alias(
            "all_rows"
        ),
        F.inline(F.arrays_zip(F.lit(labels), counts, marginals)).alias(
            "time_window_3hr", TOTAL, "window_total"
        ),
    )

    expected = F.col("expected_violations")
    cells = pairs.filter(F.col("window_total") > 0).withColumn(
        "expected_violations",
        F.col("type_total").cast("double") * F.col("window_total") / F.col("all_rows"),
    )
    chi_square = cells.agg(F.sum((F.col(TOTAL) - expected) ** 2 / expected)).scalar()
    return cells.select(
        "violation_type",
        "time_window_3hr",
        TOTAL,
        expected,
        (F.col(TOTAL) / expected).alias("lift"),
        chi_square.alias("chi_square"),
    )


def violation_type_rules(
    violations: DataFrame, *, min_support: float = 0.001, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules from location, vehicle, time window and day type to violation type.

    Columns outside a rule's antecedent are null. A location or type below ``min_support`` cannot
    appear in any rule, so such locations are pooled before the counts expand into fifteen grouping
    sets. At most 1 / ``min_support`` of each remain, which bounds the size of both broadcasts.
    """
    if min_support < _MIN_SUPPORT_FLOOR:
        raise ValueError(
            f"min_support must be at least {_MIN_SUPPORT_FLOOR}, got {min_support}"
        )
    support = F.col(TOTAL) / max(violations.count(), 1)

    def get_frequent_values(column: str) -> DataFrame:
        values = count_by(violations, column).filter(support >= min_support)
        return F.broadcast(values.select(column, support.alias(f"{column}_share")))

    pooled = violations.join(
        get_frequent_values("location"), "location", "left"
    ).select(
        F.when(F.isnotnull("location_share"), F.col("location")).alias("location"),
        "vehicle_type",
        time_feature("time_window_3hr"),
        time_feature("day_type"),
        "violation_type",
    )
    grouping_sets = [
        [*antecedent, "violation_type"]
        for size in range(1, len(_ANTECEDENT_COLUMNS) + 1)
        for antecedent in combinations(_ANTECEDENT_COLUMNS, size)
    ]
    has_null_key = F.greatest(
        *[(F.grouping(name) == 0) & F.isnull(name) for name in _ANTECEDENT_COLUMNS]
    )
    support_counts = (
        count_by(pooled, *pooled.columns)
        .groupingSets(grouping_sets, *pooled.columns)
        .agg(F.sum(TOTAL).alias(TOTAL), has_null_key.alias("fixes_null"))
        .filter(~F.col("fixes_null"))
    )

    consequent = F.struct("violation_type", F.col(TOTAL).alias("support_count"))
    antecedents = support_counts.groupBy(*_ANTECEDENT_COLUMNS).agg(
        F.sum(TOTAL).alias("condition_rows"),
        F.collect_list(F.when(support >= min_support, consequent)).alias("supported"),
    )
    confidence = F.col("support_count") / F.col("condition_rows")
    return (
        antecedents.select("*", F.inline("supported"))
        .filter(confidence >= min_confidence)
        .join(get_frequent_values("violation_type"), "violation_type")
        .select(
            *pooled.columns,
            "support_count",
            confidence.alias("confidence"),
            (confidence / F.col("violation_type_share")).alias("lift"),
        )
    )
