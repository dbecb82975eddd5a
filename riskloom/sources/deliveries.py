"""Load a delivery of the eight CSV inputs into typed tables and compute control totals for reconciliation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.literals import quoted
from riskloom.functions.numbers import total
from riskloom.operators.frames import aggregate, stack, union_tagged
from riskloom.sources.inputs import read_csv_input
from riskloom.sources.schemas import MODEL_INPUTS
from riskloom.storage.sinks import write_table

# Expression summed into a column's control total, by data type. Numeric columns use the absolute value.
_CONTROL_TOTAL_EXPRS = {"string": "length({})", "timestamp": "unix_seconds({})"}


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's ``row_count``, ``missing_count`` and a control ``total`` that the sender can verify."""
    agg_exprs, metrics_by_column = {}, {}
    for index, (name, dtype) in enumerate(df.dtypes):
        value_expr = _CONTROL_TOTAL_EXPRS.get(dtype, "abs(double({}))").format(
            quoted(name)
        )
        agg_exprs |= {
            f"present_{index}": f"count({quoted(name)})",
            f"total_{index}": total(f"double({value_expr})"),
        }
        metrics_by_column[name] = {
            "row_count": "row_count",
            "missing_count": f"row_count - present_{index}",
            "total": f"total_{index}",
        }
    return stack(
        aggregate(df, [], row_count="count(*)", **agg_exprs),
        [],
        "column_name",
        metrics_by_column,
    )


def load_delivery(spark: SparkSession, csv_dir: str, table_dir: str) -> DataFrame:
    """Load the eight CSV inputs into typed Parquet tables, overwriting previous loads, and return control totals.

    The totals are computed per column from the written tables, which any job can then read from ``table_dir``.
    """
    # Validate every header before overwriting any table.
    input_dfs = dict(
        zip(
            MODEL_INPUTS,
            map_concurrently(
                spark, partial(read_csv_input, spark, csv_dir), MODEL_INPUTS
            ),
        )
    )

    def load_table(name: str) -> DataFrame:
        return compute_control_totals(
            write_table(input_dfs[name], f"{table_dir}/{name}.parquet")
        )

    return union_tagged(
        "table_name",
        dict(zip(input_dfs, map_concurrently(spark, load_table, input_dfs))),
    )
