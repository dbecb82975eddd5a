"""Exact error and ranking metrics, computed per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numbers import is_finite
from riskloom.operators.frames import aggregate, project
from riskloom.operators.ranking import with_running_totals


def _pairs(
    df: DataFrame, group_cols: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Select ``truth`` and ``estimate`` as doubles. Both are null unless both are finite, so no group is dropped."""
    both_finite = is_finite(f"double({actual}) - double({predicted})")
    return project(
        df,
        group_cols,
        truth=f"IF({both_finite}, double({actual}), NULL)",
        estimate=f"IF({both_finite}, double({predicted}), NULL)",
    )


def squared_error(
    df: DataFrame, actual: str, predicted: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows_used``, ``mse`` and ``constant_mse``, the baseline MSE of always predicting the mean."""
    return aggregate(
        _pairs(df, group_cols, actual, predicted),
        group_cols,
        rows_used="count(truth)",
        mse="avg((truth - estimate) * (truth - estimate))",
        constant_mse="var_pop(truth)",
    )


def mean_absolute_percentage_error(
    df: DataFrame, actual: str, predicted: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mape`` over ``rows_used``. Rows with an actual value of 0 are excluded and counted in ``zero_rows``."""
    return aggregate(
        _pairs(df, group_cols, actual, predicted),
        group_cols,
        rows_used="count_if(truth != 0)",
        zero_rows="count_if(truth = 0)",
        mape="100 * avg(abs(try_divide(truth - estimate, truth)))",
    )


def ranking_metrics(
    df: DataFrame, label: str, score: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``roc_auc`` and ``ks`` for a score where higher indicates label 1.

    ROC AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting
    as half. It is computed from running totals over the distinct scores, without materialising the pairs.
    """
    score_counts_df = aggregate(
        _pairs(df, group_cols, label, score),
        [*group_cols, "estimate"],
        positives="count_if(truth = 1)",
        negatives="count_if(truth = 0)",
    )
    cumulative_df = with_running_totals(
        score_counts_df,
        group_cols,
        ["estimate"],
        positives="positives",
        negatives="negatives",
    )
    positive_cdf = "try_divide(positives_before + positives, positives_total)"
    negative_cdf = "try_divide(negatives_before + negatives, negatives_total)"
    concordant_pairs = "sum(positives * (negatives_before + negatives / 2))"
    return aggregate(
        cumulative_df,
        group_cols,
        positives="sum(positives)",
        negatives="sum(negatives)",
        roc_auc=f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))",
        ks=f"max(abs({positive_cdf} - {negative_cdf}))",
    )
