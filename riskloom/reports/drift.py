"""Feature drift between the training applications and the batch being scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import (
    APPLICATION_CATEGORIES,
    encode_applications,
    fit_application_encoder,
)
from riskloom.features.histories import get_feature_names
from riskloom.functions.literals import number, text
from riskloom.operators.frames import aggregate, with_columns, unpivot_numeric
from riskloom.operators.ranking import with_running_totals
from riskloom.sources.inputs import Inputs

NUM_BINS = 10
MIN_BIN_SHARE = 0.0001


def _bin_share_expr(count_col: str) -> str:
    """Return SQL for a bin's share of its feature's rows, clamped to at least ``MIN_BIN_SHARE`` to avoid log(0)."""
    return f"greatest(try_divide(sum({count_col}), max({count_col}_total)), {number(MIN_BIN_SHARE)})"


def population_stability_index(
    features_df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (``psi``) and the number of non-empty ``bins`` per ``feature``.

    ``features_df`` must have a ``population`` column of train or test. Categorical features get one bin per
    code, other features are binned by exact training deciles, and nulls get a separate bin.
    """
    counts_df = aggregate(
        unpivot_numeric(
            features_df, ["population"], "feature", get_feature_names(features_df)
        ),
        ["feature", "value"],
        train="count_if(population = 'train')",
        test="count_if(population = 'test')",
    )
    cumulative_df = with_running_totals(
        counts_df,
        ["feature"],
        ["value"],
        known="IF(value IS NULL, 0, train)",
        train="train",
        test="test",
    )

    # A value exceeds the k-th decile boundary if and only if it exceeds at least k/10 of the training values,
    # so the bin can be derived from the running total without computing the boundaries.
    decile_expr = f"IF(known_total = 0, 0, least({NUM_BINS - 1}, {NUM_BINS} * known_before DIV known_total))"
    is_null_or_categorical = f"value IS NULL OR array_contains(array({', '.join(map(text, categorical_cols))}), feature)"
    binned_df = with_columns(
        cumulative_df, bin=f"IF({is_null_or_categorical}, value, {decile_expr})"
    )
    bin_shares_df = aggregate(
        binned_df,
        ["feature", "bin"],
        a=_bin_share_expr("train"),
        b=_bin_share_expr("test"),
    )
    return aggregate(
        bin_shares_df, ["feature"], bins="int(count(*))", psi="sum((b - a) * ln(b / a))"
    )


def application_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift (PSI) of each application feature between the training set and the batch being scored."""
    inputs = Inputs(spark, data_dir)
    features_df = encode_applications(
        inputs.applications(), fit_application_encoder(inputs["application_train"])
    )
    return population_stability_index(features_df, APPLICATION_CATEGORIES)
