"""Outlier detection for counts at least k sample standard deviations above the mean.

All statistics derive from the columns produced by `moments`. Those sums are exact, so they do not
depend on row order, and identical counts have a standard deviation of exactly zero.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_VARIANCE_NUMERATOR = "double(n * squares - cast(total AS decimal(19, 0)) * total)"
_MEAN = "if(n > 0, total / n, 0)"
_STDDEV = f"if(n > 1, sqrt({_VARIANCE_NUMERATOR} / n / (n - 1)), 0)"


def moments(count_col: str, over: WindowSpec | None = None) -> list[Column]:
    """Return the sample size ``n``, sum ``total`` and sum of ``squares`` of a count column."""
    aggregates = {
        "n": F.count(count_col),
        "total": F.sum(count_col),
        "squares": F.expr(f"sum(cast({count_col} AS decimal(18, 0)) * {count_col})"),
    }
    return [
        (agg.over(over) if over else agg).alias(name)
        for name, agg in aggregates.items()
    ]


def mean() -> Column:
    """Return the mean of the counts, or 0 if there are none."""
    return F.expr(_MEAN)


def stddev() -> Column:
    """Return the sample standard deviation of the counts, or 0 if there are fewer than two."""
    return F.expr(_STDDEV)


@dataclass(frozen=True)
class OutlierRule:
    """Flags counts at least ``multiplier`` standard deviations above the mean as outliers.

    A sample of size ``few`` or less is too small for statistics, so every count is flagged.
    """

    multiplier: float = 3.0
    few: int = 10

    def __post_init__(self) -> None:
        if not 0 <= self.multiplier < math.inf:
            raise ValueError(
                f"multiplier must be finite and not negative, got {self.multiplier}"
            )

    def threshold(self) -> Column:
        """Return ``mean + multiplier * stddev``, or null if the sample is too small."""
        return F.expr(f"if(n > {self.few}, {self._threshold}, NULL)")

    def cutoff(self) -> Column:
        """Return the smallest integer count that qualifies as an outlier.

        The integer nearest to the threshold is tested without a square root or division, so
        floating-point error never excludes a count that lies exactly on the threshold.
        """
        nearest = f"rint({self._threshold})"
        excess = f"({nearest} * n - total)"
        below_threshold = f"{excess} * abs({excess}) * (n - 1) < {self.multiplier**2}D * n * {_VARIANCE_NUMERATOR}"
        return F.expr(
            f"if(n > {self.few}, bigint({nearest}) + int({below_threshold}), 0)"
        )

    @property
    def _threshold(self) -> str:
        return f"{_MEAN} + {self.multiplier}D * {_STDDEV}"


THREE_SIGMA = OutlierRule()
