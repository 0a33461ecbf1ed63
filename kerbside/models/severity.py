"""Predict severity from type, vehicle, hour and location to impute missing values.

The model is additive and fitted in stages. It starts from the overall mean, and each stage fits
one effect per level of its factor to the residuals of the earlier stages. Effects are shrunk
towards zero according to their sampling variance (empirical Bayes), so rare levels and
uninformative factors add very little noise. Effects are stored in DataFrames, so every level gets
its own regardless of the number of types or locations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock
from kerbside.operators.counts import count_by, weight
from kerbside.operators.skew import join_lookup
from kerbside.schema import SEVERITY_SCALE
from kerbside.sources.workspace import checkpoint

# The columns of each factor, in fitting order.
_FACTORS = (("violation_type",), ("vehicle_type", "_hour"), ("location",))


@dataclass(frozen=True)
class SeverityModel:
    """The mean severity, and for each factor a table with the ``_effect`` of each ``_level``."""

    mean: float
    effects: tuple[DataFrame, ...] = ()


def has_valid_severity() -> Column:
    """Return whether a row's severity is non-null and within `SEVERITY_SCALE`."""
    return F.coalesce(F.col("severity").between(*SEVERITY_SCALE), F.lit(False))


def fit_severity(violations: DataFrame) -> SeverityModel | None:
    """Fit the model on rows with a valid severity, or return None if there are none.

    The input is scanned twice. All factors except location are fitted on one small table of counts.
    """
    training_df = _with_hour(violations.filter(has_valid_severity()))
    counts = checkpoint(
        count_by(training_df, "violation_type", "vehicle_type", "_hour", "severity")
    )
    mean = counts.agg(_weighted_mean(F.col("severity"), counts)).first()[0]
    if mean is None:
        return None
    model = SeverityModel(mean)
    residual = F.col("severity") - F.col("_estimate")
    for factor in _FACTORS:
        source_df = counts if set(factor) <= set(counts.columns) else training_df
        level_stats = (
            _with_estimate(source_df, model)
            .groupBy(_level_key(factor).alias("_level"))
            .agg(
                F.sum(weight(source_df)).alias("rows"),
                _weighted_mean(residual, source_df).alias("offset"),
                _weighted_mean(residual**2, source_df).alias("mean_square"),
            )
        )
        model = SeverityModel(
            mean, (*model.effects, _shrink_offsets(checkpoint(level_stats)))
        )
    return model


def with_predicted_severity(
    violations: DataFrame, model: SeverityModel | None
) -> DataFrame:
    """Add ``predicted_severity``, clamped to `SEVERITY_SCALE`, or null if there is no model."""
    if model is None:
        return violations.withColumn("predicted_severity", F.lit(None).cast("double"))
    lower_bound, upper_bound = map(F.lit, SEVERITY_SCALE)
    clamped = F.least(F.greatest("_estimate", lower_bound), upper_bound).alias(
        "predicted_severity"
    )
    return _with_estimate(_with_hour(violations), model).select(
        *violations.columns, clamped
    )


def _with_hour(violations: DataFrame) -> DataFrame:
    return violations.withColumn("_hour", clock.hour_of_day("timestamp"))


def _weighted_mean(value: Column, df: DataFrame) -> Column:
    return F.sum(value * weight(df)) / F.sum(weight(df))


def _with_estimate(input_df: DataFrame, model: SeverityModel) -> DataFrame:
    scored_df = input_df.withColumn("_estimate", F.lit(model.mean))
    for factor, effects in zip(_FACTORS, model.effects):
        keyed_df, keyed_input_df = (
            df.withColumn("_level", _level_key(factor)) for df in (scored_df, input_df)
        )
        scored_df = (
            join_lookup(keyed_df, effects, ["_level"], "left", census=keyed_input_df)
            .withColumn("_estimate", F.expr("_estimate + coalesce(_effect, 0)"))
            .drop("_level", "_effect")
        )
    return scored_df


def _level_key(factor: tuple[str, ...]) -> Column:
    """Hash the factor's columns into a fixed-width, null-safe join key."""
    return F.xxhash64(*factor)


def _shrink_offsets(level_stats: DataFrame) -> DataFrame:
    """Shrink each level's ``offset`` by the estimated ratio of signal to total variance."""
    noise_variance, offset_variance, levels_per_row = level_stats.selectExpr(
        "sum(rows * greatest(mean_square - offset * offset, 0)) / greatest(sum(rows - 1), 1)",
        "sum(rows * offset * offset) / sum(rows)",
        "count(*) / sum(rows)",
    ).first()
    signal_variance = offset_variance - noise_variance * levels_per_row
    shrinkage_factor = signal_variance / (
        signal_variance + noise_variance / F.col("rows")
    )
    effects = level_stats.select(
        "_level", (shrinkage_factor * F.col("offset")).alias("_effect")
    )
    return effects.filter(F.lit(signal_variance > 0))
