"""Ordering of the day labels of the service revenue grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subtotal labels of the service revenue grid, in report order:
# "month to date total" for the whole month, then "total up to the report day".
DAY_SUBTOTAL_LABELS = ("Lũy kế Tháng", "Lũy kế tới ngày")


def day_label_sort_key(label: Column | str) -> Column:
    """A key that orders day labels by number, with a subtotal label as 32 and others NULL.

    The key holds the number's length and digits without leading zeros, so a
    number of any length has its place. Sort with ``asc_nulls_last`` so that
    other labels come last, and break ties by the label itself.
    """
    label = F.col(label) if isinstance(label, str) else label
    number = F.when(label.isin(*DAY_SUBTOTAL_LABELS), F.lit("32")).when(
        label.rlike(r"\A[0-9]+\z"), F.regexp_replace(label, "^0+", "")
    )
    return F.when(number.isNotNull(), F.struct(F.length(number).alias("length"), number.alias("digits")))
