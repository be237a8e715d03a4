"""Report grids: long rows turned into one column per day, and back.

Grids are built by conditional aggregation with a fixed list of output columns,
so Spark never has to discover pivot values with an extra job, and every cell
expression stays in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_column(day: int, prefix: str = "d") -> str:
    return f"{prefix}{day:02d}"


def day_grid(
    df: DataFrame,
    keys: Sequence[str],
    day_col: Column,
    value: str,
    n_days: int = 31,
    prefix: str = "d",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``; column ``dNN`` holds the sum of ``value`` on day NN.

    A cell with no input row is NULL, so a day that a month lacks stays NULL
    when the input comes from a calendar spine.
    """
    cells = [
        F.sum(F.when(day_col == F.lit(d), F.col(value))).alias(day_column(d, prefix))
        for d in range(1, n_days + 1)
    ]
    return df.groupBy(*keys).agg(*cells, *extra)


def transpose(
    df: DataFrame,
    index_col: str,
    new_index: str,
    value_type: str = "bigint",
    column_names: Sequence[str] | None = None,
    row_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Turn each row into a column and each column into a row.

    ``index_col`` holds the labels that become the new column names; every
    other column becomes one output row whose label goes to ``new_index``.
    The input is a small report grid (one row per day or service), so the
    label list is read once from it. Columns are addressed by position, so
    labels that differ only in case stay apart.
    """
    if df.columns[0] != index_col:
        raise ValueError(f"transpose needs {index_col!r} as the first column")
    value_cols = df.columns[1:]
    labels = list(column_names) if column_names is not None else value_cols
    positional = df.toDF(index_col, *[f"_c{i}" for i in range(len(value_cols))])
    stacked_args = ", ".join(
        f"{_sql_string(label)}, CAST(`_c{i}` AS {value_type})" for i, label in enumerate(labels)
    )
    long = positional.select(
        F.col(index_col).cast("string").alias("_row"),
        F.expr(f"stack({len(labels)}, {stacked_args}) AS (`_label`, `_value`)"),
    )
    if row_labels is None:
        row_labels = [r[0] for r in df.select(F.col(index_col).cast("string")).collect()]
    row_labels = list(row_labels)
    if len(set(row_labels)) != len(row_labels):
        raise ValueError(f"transpose needs unique values in {index_col!r}")
    cells = [
        F.max(F.when(F.col("_row") == F.lit(label), F.col("_value"))).alias(f"_r{i}")
        for i, label in enumerate(row_labels)
    ]
    wide = long.groupBy(F.col("_label").alias(new_index)).agg(*cells)
    return wide.toDF(new_index, *row_labels)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
