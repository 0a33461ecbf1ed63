"""Default date boundaries (UTC) for the built-in queries."""

import datetime as dt

# The history spans Monday to Monday, end exclusive. Dates outside this range are clock errors.
HISTORY_START = dt.date(2024, 12, 2)
HISTORY_END = dt.date(2025, 3, 3)

# Predictive models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = dt.date(2025, 2, 17)
