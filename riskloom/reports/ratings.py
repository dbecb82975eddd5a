"""Evaluate external ratings as predictors of default, the baseline that in-house models must beat.

Ratings range from 0 to 1 and higher is safer, so the predicted risk is 1 minus the rating.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import aggregate, with_columns, project, unpivot_numeric
from riskloom.operators.metrics import (
    mean_absolute_percentage_error,
    ranking_metrics,
    squared_error,
)
from riskloom.operators.ranking import with_running_totals
from riskloom.operators.scaling import percentile_scale
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LABEL,
    EXTERNAL_RATINGS,
)


def _unpivot_ratings(inputs: Inputs) -> DataFrame:
    return unpivot_numeric(
        inputs["application_train"],
        [APPLICANT_ID, LABEL],
        "score_name",
        EXTERNAL_RATINGS,
        pad=True,
    )


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE of each external rating as a predictor of default, along with a constant baseline's MSE."""
    return squared_error(
        _unpivot_ratings(Inputs(spark, data_dir)), LABEL, "1 - value", ["score_name"]
    )


def mean_abs_pct_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAPE of external ratings against labels, and of payments against amounts due."""
    inputs = Inputs(spark, data_dir)
    rating_errors = mean_absolute_percentage_error(
        _unpivot_ratings(inputs), LABEL, "1 - value", ["score_name"]
    )
    payment_errors = mean_absolute_percentage_error(
        inputs["installments_payments"], "amt_instalment", "amt_payment"
    )
    errors = rating_errors.unionByName(
        with_columns(payment_errors, score_name="'amt_payment'")
    )
    return errors.withColumnRenamed("score_name", "measure")


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and KS statistic of each external rating as a predictor of default."""
    metrics_df = ranking_metrics(
        _unpivot_ratings(Inputs(spark, data_dir)), LABEL, "-value", ["score_name"]
    )
    return metrics_df.withColumnsRenamed(
        {"positives": "defaults", "negatives": "non_defaults"}
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table by risk decile for each external rating, for choosing a cutoff and checking calibration."""
    ratings_df = _unpivot_ratings(Inputs(spark, data_dir)).where("value IS NOT NULL")
    ranked_df = with_running_totals(
        ratings_df, ["score_name"], ["value", APPLICANT_ID], rated="1"
    )
    deciles_df = aggregate(
        with_columns(ranked_df, decile="int(10 * rated_before DIV rated_total) + 1"),
        ["score_name", "decile"],
        applicants="count(*)",
        defaults=f"count_if({LABEL} = 1)",
        default_rate=f"avg({LABEL})",
        mean_risk="avg(1 - value)",
    )
    cumulative_defaults = "sum(defaults) OVER (PARTITION BY score_name ORDER BY decile)"
    return with_columns(
        deciles_df,
        captured_share=f"try_divide({cumulative_defaults}, sum(defaults) OVER (PARTITION BY score_name))",
    )


def approx_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test applicant's risk percentile in the training population, independent of the scoring batch."""
    tables = Inputs(spark, data_dir).tables(APPLICATION_TABLES.values())
    worst_rating = f"least({', '.join(EXTERNAL_RATINGS)})"
    train_df, test_df = (
        project(df, [APPLICANT_ID], risk=f"1 - {worst_rating}")
        for df in tables.values()
    )
    return percentile_scale(test_df, train_df, "risk", "risk_percentile")
