"""Operators that turn raw pages and documents into training data for language models.

Each operator selects only the columns it needs, so extra columns never cause name collisions. Null
text is treated as empty, and an empty input produces an empty result. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
