"""Column expressions shared by the reports.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from daytally.functions.dates import (
    as_midnight,
    day_of,
    day_range,
    days_in_month,
    in_days,
    month_bounds,
    month_start,
    ntz,
)
from daytally.functions.labels import DAY_SUBTOTAL_LABELS, day_label_sort_key
from daytally.functions.names import DEFAULT_ALIASES, map_service_name

__all__ = [
    "DAY_SUBTOTAL_LABELS",
    "DEFAULT_ALIASES",
    "as_midnight",
    "day_label_sort_key",
    "day_of",
    "day_range",
    "days_in_month",
    "in_days",
    "map_service_name",
    "month_bounds",
    "month_start",
    "ntz",
]
