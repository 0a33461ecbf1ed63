"""Data quality metrics: what cleaning keeps, what it drops, and the issues it does not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.functions.grid import has_point
from kerbside.functions.parsing import blank_to_null, normalise_text
from kerbside.operators.cleaning import PARSERS, has_required_fields, normalise
from kerbside.operators.counts import count_by
from kerbside.operators.ranking import count_desc_order
from kerbside.schema import FIELDS, TOTAL

_LABEL_COLUMNS = ("location", "violation_type", "vehicle_type")


def quality_counters() -> list[Column]:
    """Return aggregates counting normalised rows read, kept, dropped, and kept with coordinates."""
    is_valid = has_required_fields()
    return [
        F.count("*").alias("initial_count"),
        F.count_if(is_valid).alias("final_count"),
        F.count_if(~is_valid).alias("rows_dropped"),
        F.count_if(is_valid & has_point()).alias("valid_coord_count"),
    ]


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Compute one row of `quality_counters` in a single pass over the raw records."""
    return normalise(raw_df).agg(*quality_counters())


def field_quality_profile(raw_df: DataFrame) -> DataFrame:
    """Count the null, blank, unparsable and usable raw values of each field."""
    field_counts = []
    for name in FIELDS:
        text = blank_to_null(F.col(name))
        parsed = PARSERS[name](text) if name in PARSERS else text
        field_counts.append(
            F.struct(
                F.lit(name).alias("field_name"),
                F.count(name).alias("present"),
                F.count(text).alias("filled"),
                F.count(parsed).alias("usable_count"),
            )
        )
    totals = raw_df.agg(
        F.count("*").alias("rows"), F.array(*field_counts).alias("fields")
    )
    return totals.select("rows", F.inline("fields")).select(
        "field_name",
        (F.col("rows") - F.col("present")).alias("null_count"),
        (F.col("present") - F.col("filled")).alias("blank_count"),
        (F.col("filled") - F.col("usable_count")).alias("unparsable_count"),
        "usable_count",
    )


def label_variants(violations: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, whitespace or Unicode form.

    Cleaning does not merge these variants, so each one lowers every count for the most frequent
    spelling. Each window partition holds only the distinct spellings of one label.
    """
    labels = violations.unpivot([], _LABEL_COLUMNS, "field_name", "spelling").dropna()
    label_window = Window.partitionBy("field_name", normalise_text("spelling"))
    frequency_window = label_window.orderBy(*count_desc_order("spelling"))
    return (
        count_by(labels, "field_name", "spelling")
        .select(
            "*",
            F.first("spelling").over(frequency_window).alias("usual_spelling"),
            F.first(TOTAL).over(frequency_window).alias("usual_violations"),
        )
        .filter(F.col("spelling") != F.col("usual_spelling"))
    )


def clock_faults(
    deliveries: DataFrame, *, max_lead_seconds: int = 300, max_age_days: int = 365
) -> DataFrame:
    """Find locations with cleaned records timestamped after arrival, or implausibly long before it.

    These timestamps are well-formed, so cleaning keeps them. ``last_fault_at`` is the latest
    arrival time of such a record, which shows whether a clock is still wrong or has been corrected.
    """
    delay = clock.seconds_between("timestamp", "received_at")
    is_ahead = delay < -max_lead_seconds
    is_behind = delay > max_age_days * clock.DAY
    return (
        deliveries.groupBy("location")
        .agg(
            F.count("*").alias(TOTAL),
            F.count_if(is_ahead).alias("future_violations"),
            F.count_if(is_behind).alias("ancient_violations"),
            F.max(F.when(is_ahead | is_behind, F.col("received_at"))).alias(
                "last_fault_at"
            ),
        )
        .filter(F.isnotnull("last_fault_at"))
    )
