"""Projection and aggregation helpers that take a mapping from column name to Spark SQL expression."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.literals import quoted, text
from riskloom.functions.numbers import double_array


def _aliased_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]


def project(rows: DataFrame, keep: Iterable[str], /, **exprs: str) -> DataFrame:
    """Select the ``keep`` columns, followed by the named expressions."""
    return rows.selectExpr(*map(quoted, keep), *_aliased_exprs(exprs))


def with_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Append the named expressions as columns, replacing existing columns of the same name in place."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def move_columns_first(rows: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Reorder the columns so that ``leading_cols`` come first."""
    return project(
        rows,
        [*leading_cols, *(name for name in rows.columns if name not in leading_cols)],
    )


def aggregate(rows: DataFrame, group_cols: Iterable[str], /, **exprs: str) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregate expressions."""
    return rows.groupBy(*map(quoted, group_cols)).agg(
        *map(F.expr, _aliased_exprs(exprs))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {quoted(tag_col)}", "*")
        for name, df in dfs.items()
    )


def stack(
    rows: DataFrame,
    keep: Iterable[str],
    tag_col: str,
    exprs_by_tag: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``exprs_by_tag``, with the entry's key in ``tag_col``.

    Every entry must define the same columns, in the same order and with the same types.
    """
    aliases = ", ".join(map(quoted, [tag_col, *next(iter(exprs_by_tag.values()))]))
    stack_args = ", ".join(
        ", ".join([text(tag), *exprs.values()]) for tag, exprs in exprs_by_tag.items()
    )
    return rows.selectExpr(
        *map(quoted, keep), f"stack({len(exprs_by_tag)}, {stack_args}) AS ({aliases})"
    )


def unpivot_numeric(
    rows: DataFrame,
    keep: Sequence[str],
    tag_col: str,
    columns: Sequence[str],
    pad: bool = False,
) -> DataFrame:
    """Unpivot numeric columns, with the column name in ``tag_col`` and its value as a double in ``value``.

    ``pad`` adds a null row per column, so that grouping by ``tag_col`` lists every column even for empty input.
    """
    names_expr = f"array({', '.join(map(text, columns))})"
    id_cols = list(map(quoted, keep))
    # Unlike stack(), which is interpreted beyond 50 columns, this keeps using codegen. Without "outer",
    # Catalyst infers a filter on the whole array, and planning takes time exponential in the number of columns.
    array_df = project(rows, keep, _values=double_array(columns))
    exploded_df = array_df.selectExpr(
        *id_cols, "posexplode_outer(_values) AS (_at, value)"
    )
    unpivoted_df = exploded_df.selectExpr(
        *id_cols, f"get({names_expr}, _at) AS {quoted(tag_col)}", "value"
    )
    if not pad:
        return unpivoted_df
    padding_df = rows.sparkSession.sql(
        f"SELECT explode({names_expr}) AS {quoted(tag_col)}"
    )
    return unpivoted_df.unionByName(padding_df, allowMissingColumns=True)


def numeric_columns(rows: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, NumericType) and f.name not in without
    ]
