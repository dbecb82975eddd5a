"""Feature distributions and correlations with the default label."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.features.application import build_training_application_features
from riskloom.features.histories import get_feature_names, history_features
from riskloom.functions.literals import number
from riskloom.operators.frames import aggregate, unpivot_numeric, union_tagged
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, LABEL

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 10_000

# Floating-point sums depend on summation order, so values within this tolerance are treated as equal.
NOISE_THRESHOLD = 1e-9


def _aggregate_per_feature(
    tables: dict[str, DataFrame], id_cols: list[str], **agg_exprs: str
) -> DataFrame:
    """Unpivot each source's features and aggregate ``value`` by source and feature in a single group-by."""
    unpivoted_dfs = {
        source: unpivot_numeric(df, id_cols, "feature", get_feature_names(df), pad=True)
        for source, df in tables.items()
    }
    return aggregate(
        union_tagged("source", unpivoted_dfs), ["source", "feature"], **agg_exprs
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every history feature before training to detect missing values, constant features and outliers."""
    return _aggregate_per_feature(
        history_features(Inputs(spark, data_dir)),
        [APPLICANT_ID],
        value_count="count(value)",
        null_count=f"count({APPLICANT_ID}) - count(value)",
        zero_count=f"count_if(abs(value) <= {NOISE_THRESHOLD})",
        mean_value="avg(value)",
        stddev_value="stddev_samp(value)",
        min_value="min(value)",
        max_value="max(value)",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of every history feature, for choosing bins and outlier thresholds."""
    probabilities_sql = ", ".join(
        number(percentile / 100) for percentile in PERCENTILES
    )
    quantiles_df = _aggregate_per_feature(
        history_features(Inputs(spark, data_dir)),
        [],
        value_count="count(value)",
        quantiles=f"percentile_approx(value, array({probabilities_sql}), {QUANTILE_ACCURACY})",
    )
    percentiles_expr = f"array({', '.join(map(str, PERCENTILES))})"
    exploded_df = quantiles_df.selectExpr(
        "*", f"posexplode({percentiles_expr}) AS (position, percentile)"
    )
    return exploded_df.selectExpr(
        "source", "feature", "percentile", "value_count", "quantiles[position] AS value"
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each of the 143 model features with the label, or null if either is constant."""
    inputs = Inputs(spark, data_dir)
    application_features_df, history_dfs = run_concurrently(
        spark,
        lambda: build_training_application_features(inputs),
        lambda: history_features(inputs),
    )
    labelled_dfs = {
        source: df.join(inputs.labels(), APPLICANT_ID)
        for source, df in history_dfs.items()
    }

    masked_label_expr = f"IF(value IS NULL, NULL, {LABEL})"
    has_variance = f"min(value) < max(value) AND min({masked_label_expr}) < max({masked_label_expr})"
    pearson_expr = f"try_divide(covar_pop(value, {LABEL}), stddev_pop(value) * stddev_pop({masked_label_expr}))"
    return _aggregate_per_feature(
        {"application": application_features_df, **labelled_dfs},
        [LABEL],
        rows_used="count(value)",
        correlation=f"IF({has_variance}, nanvl({pearson_expr}, NULL), NULL)",
    )
