"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import (
    cleaning,
    detections,
    estimates,
    hotspots,
    jobs,
    maintenance,
    models,
    patterns,
    sites,
    streams,
    trends,
)

_ANALYSIS_MODULES = (
    cleaning,
    patterns,
    trends,
    hotspots,
    sites,
    detections,
    estimates,
    models,
)
_JOB_MODULES = (jobs, maintenance, streams)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_ANALYSIS_MODULES, *_JOB_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
