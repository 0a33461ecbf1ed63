"""The probability that a grid cell is a hotspot in a given week, fitted on all earlier weeks."""

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import clock, grid
from kerbside.functions.grid import CELL
from kerbside.functions.outliers import THREE_SIGMA, OutlierRule
from kerbside.operators import hotspots
from kerbside.operators.counts import count_by
from kerbside.operators.features import time_feature
from kerbside.operators.skew import join_lookup
from kerbside.schema import TOTAL
from kerbside.sources.workspace import checkpoint

_LAGS = 4
_FEATURES = ("last_load", "mean_load", "least_load", "hot_share")

# Cap the load so that a few extreme cells do not dominate the fit.
_FULL_LOAD = 2.0


def hotspot_risk(
    violations: DataFrame, week: dt.date, rule: OutlierRule = THREE_SIGMA
) -> DataFrame:
    """Predict ``hotspot_risk`` per recently active cell for the week starting on Monday ``week``.

    A logistic regression predicts each week from the previous four. It is trained on every earlier
    week with any rows, however few. If the training labels have only one class, ``is_fitted`` is
    false and the risk falls back to the fraction of recent weeks in which the cell was a hotspot.
    """
    if week.weekday():
        raise ValueError(f"a week starts on a Monday, not on {week:%A} {week}")
    history = violations.filter(F.col("timestamp") < clock.start_of_day(week))
    cells = checkpoint(hotspots.cell_counts(history, time_feature("week_start")))
    features_df = checkpoint(_build_cell_features(cells, rule))
    scoring_df = features_df.filter(F.col("week_start") == week)
    return _with_risk(scoring_df, features_df.filter("is_observed")).select(
        grid.cell_label(),
        "week_start",
        "last_week_violations",
        "recent_hot_weeks",
        "hotspot_risk",
        "is_fitted",
    )


def _explode_lags(df: DataFrame) -> DataFrame:
    """Repeat each row per ``lag`` from 0 to `_LAGS`, moving ``week_start`` ``lag`` weeks ahead."""
    lagged = df.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(_LAGS))))
    return lagged.withColumn("week_start", F.date_add("week_start", F.col("lag") * 7))


def _build_cell_features(cells: DataFrame, rule: OutlierRule) -> DataFrame:
    """Build the ``is_hot`` label and features from earlier observed weeks, per cell and week.

    A week's *load* is the square root of the ratio of the cell's count to that week's cutoff.
    Features are rounded to two decimals so that similar cells aggregate into one weighted example.
    """
    lag = F.col("lag")
    is_hotspot = hotspots.is_hotspot()
    calendar = (
        _explode_lags(cells.select("week_start").distinct())
        .groupBy("week_start")
        .agg(
            F.bool_or(lag == 0).alias("is_observed"),
            F.count_if(lag > 0).alias("weeks_behind"),
        )
    )
    cutoff_ratio = F.col(TOTAL) / F.greatest("cutoff", F.lit(1))
    load = F.when(lag > 0, F.least(F.sqrt(cutoff_ratio), F.lit(_FULL_LOAD)))
    lag_stats = (
        _explode_lags(
            hotspots.with_cutoff(cells, ["week_start"], rule).repartition(*CELL)
        )
        .groupBy(*CELL, "week_start")
        .agg(
            F.count_if((lag == 0) & is_hotspot).alias("is_hot"),
            F.count_if((lag > 0) & is_hotspot).alias("recent_hot_weeks"),
            F.sum(F.when(lag == 1, F.col(TOTAL)).otherwise(0)).alias(
                "last_week_violations"
            ),
            F.count_if(lag > 0).alias("occupied_weeks"),
            F.max(F.when(lag == 1, load)).alias("last_load"),
            F.sum(load).alias("all_load"),
            F.min(load).alias("least_load"),
        )
        .filter(F.col("occupied_weeks") > 0)
    )
    lookback_weeks = F.col("weeks_behind")
    features = {
        "last_load": F.col("last_load"),
        "mean_load": F.col("all_load") / lookback_weeks,
        "least_load": F.when(
            F.col("occupied_weeks") == lookback_weeks, F.col("least_load")
        ),
        "hot_share": F.col("recent_hot_weeks") / lookback_weeks,
    }
    return join_lookup(
        lag_stats, checkpoint(calendar), ["week_start"], census=cells
    ).withColumns(
        {
            name: F.rint(F.coalesce(value, F.lit(0)) * 100) / 100
            for name, value in features.items()
        }
    )


def _with_risk(cells: DataFrame, training_df: DataFrame) -> DataFrame:
    weighted_df = checkpoint(count_by(training_df, *_FEATURES, "is_hot"))
    if weighted_df.agg(F.count_distinct("is_hot")).first()[0] < 2:
        return cells.withColumns(
            {"hotspot_risk": F.col("hot_share"), "is_fitted": F.lit(False)}
        )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    # With so few features, Newton's method needs far fewer iterations than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="is_hot", weightCol=TOTAL, regParam=1e-3, tol=1e-2
    )
    model = estimator.fit(assembler.transform(weighted_df))
    terms = [
        F.col(name) * coef for name, coef in zip(_FEATURES, model.coefficients.tolist())
    ]
    risk = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return cells.withColumns({"hotspot_risk": risk, "is_fitted": F.lit(True)})
