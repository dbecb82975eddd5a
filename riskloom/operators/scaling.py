"""Scale and clip raw scores for publishing."""

from collections import Counter
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskloom.functions.literals import number, quoted
from riskloom.functions.numbers import finite_or_null, clip_at_zero
from riskloom.operators.frames import aggregate, with_columns

PERCENTILE_STEPS = 1_000
SKETCH_ACCURACY = 2_000

# A single task merges all per-partition quantile sketches, so their number must not grow with the data.
MAX_SKETCHES = 4_096


def min_max_scale(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Min-max scale a column to [0, 1]. A constant column becomes 0.

    Missing and infinite values become null. The input is read twice, so materialise it first if it is expensive.
    """
    value_expr = finite_or_null(quoted(column))
    low, high = aggregate(
        df,
        [],
        low=f"coalesce(min({value_expr}), 0)",
        high=f"coalesce(max({value_expr}), 0)",
    ).first()
    return with_columns(
        df,
        **{output_col: f"({value_expr} - {number(low)}) / {number(high - low or 1)}"},
    )


def percentile_scale(
    df: DataFrame, population_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add the fraction of population values less than or equal to each row's value, accurate to about 0.002.

    The population is summarised as ``PERCENTILE_STEPS`` quantiles, and each row is bucketed independently.
    The result is null if the value is null or the population has no values.
    """
    probabilities = ", ".join(
        number(step / PERCENTILE_STEPS) for step in range(1, PERCENTILE_STEPS + 1)
    )
    quantiles_expr = f"percentile_approx({quoted(column)}, array({probabilities}), {SKETCH_ACCURACY})"
    quantile_counts = Counter(
        aggregate(population_df.coalesce(MAX_SKETCHES), [], quantiles=quantiles_expr)
        .first()
        .quantiles
    )
    if not quantile_counts:
        return with_columns(df, **{output_col: "double(NULL)"})

    cdf_values = ", ".join(
        number(cumulative_count / PERCENTILE_STEPS)
        for cumulative_count in accumulate(quantile_counts.values(), initial=0)
    )
    bucketizer = Bucketizer(
        splits=[-float("inf"), *quantile_counts, float("inf")],
        inputCol=column,
        outputCol="_step",
    )
    return with_columns(
        bucketizer.transform(df),
        **{output_col: f"get(array({cdf_values}), int(_step))"},
    ).drop("_step")


def clip_negative(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Clip negative values to 0, independently for each row. Missing values become null."""
    return with_columns(
        df, **{output_col: clip_at_zero(f"nanvl({quoted(column)}, NULL)")}
    )
