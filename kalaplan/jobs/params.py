"""Run parameters used when a job is called without its own."""

import datetime as dt

from kalaplan.functions.jalali import months_through

# Snapshot date of a planning run (Jalali 1403-12-20).
DEFAULT_DATE = dt.date(2025, 3, 10)

# Jalali months that history jobs cover.
HISTORY_MONTHS = tuple(months_through(140201, 140312))

# Planned quantities up to this count as nothing.
NOT_SHIPPED = 1e-6
