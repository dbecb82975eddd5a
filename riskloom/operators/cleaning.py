"""Detect and fill missing values. Both null and NaN are treated as missing."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.literals import quoted
from riskloom.functions.numbers import finite_or_zero
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    numeric_columns,
    project,
    stack,
)


def null_if_missing_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression that returns its value, or null if it is missing."""
    return {
        name: (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    }


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that SQL aggregates skip all missing values."""
    return project(df, [], **null_if_missing_exprs(df))


def fill_missing(
    df: DataFrame,
    value: float,
    columns: Iterable[str] | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """Fill missing values in ``columns`` (default: all numeric columns) with a constant, preserving types."""
    fill_cols = numeric_columns(df) if columns is None else columns
    return df.fillna(value, [quoted(name) for name in fill_cols if name not in without])


def zero_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to double and replace null, NaN and infinity with 0."""
    return with_columns(df, **{name: finite_or_zero(quoted(name)) for name in columns})


def count_missing(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and a ``has_missing`` flag per group and non-grouping column.

    All columns are counted in a single aggregation, so this also works on streaming DataFrames.
    """
    value_exprs = {
        name: expr
        for name, expr in null_if_missing_exprs(df).items()
        if name not in group_cols
    }
    count_exprs = {
        f"present_{i}": f"count({expr})" for i, expr in enumerate(value_exprs.values())
    }
    counts_df = aggregate(df, group_cols, row_count="count(*)", **count_exprs)
    stats_by_column = {
        name: {
            "row_count": "row_count",
            "missing_count": f"row_count - {count_col}",
            "has_missing": f"int({count_col} < row_count)",
        }
        for name, count_col in zip(value_exprs, count_exprs)
    }
    return stack(counts_df, group_cols, "column_name", stats_by_column)
