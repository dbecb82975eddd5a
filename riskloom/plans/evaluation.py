"""Model evaluation: holdout metrics, hyperparameter search results and feature importances."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.functions.literals import number
from riskloom.models.search import NO_SEARCH, QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import aggregate, with_columns, project, unpivot_numeric
from riskloom.operators.joins import sort_merge_join
from riskloom.operators.metrics import ranking_metrics, squared_error
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import (
    BLEND_METHODS,
    FOREST_SCORERS,
    get_default_scores,
    fit_blender,
    score_matrix,
    build_training_matrix,
)
from riskloom.scoring.matrix import SCORES, fill_default_scores
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.storage.workspace import checkpointed, resolve_output_dir

NUM_FOLDS = 5

# Folds are derived from the applicant ID, so assignments stay stable as the table grows. Fold 0 is the holdout set.
FOLD_EXPR = f"int(pmod({APPLICANT_ID}, {NUM_FOLDS}))"


def with_holdout(run: Run) -> Run:
    """Return a run that holds out one training fold as its labelled test table. History tables are not split."""
    labelled_df = run.inputs["application_train"]
    return run.replacing(
        application_train=labelled_df.where(f"{FOLD_EXPR} != 0"),
        application_test=labelled_df.where(f"{FOLD_EXPR} = 0"),
    )


def ensemble_score_labelled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Score the holdout set, report the MSE and write the predictions with their labels.

    The models are always retrained, because saved models may have been trained on the holdout labels.
    """
    run = with_holdout(
        Run.at(spark, data_dir, resolve_output_dir(spark), output_dir, budget)
    )
    run.fit_ensemble()
    batch = run.score("test")
    return batch.rows.select(
        APPLICANT_ID,
        "blend",
        "preds",
        LABEL,
        lit(batch.mse).cast("double").alias("mse"),
    )


def scorer_holdout_report(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUICK_SEARCH
) -> DataFrame:
    """Compare the eight base scores, the three blenders and a constant baseline on the holdout set."""
    run = with_holdout(Run.at(spark, data_dir, budget=budget))
    scorers = run.train_scorers()
    holdout_df = run.applications("test")
    labels_df = holdout_df.select(APPLICANT_ID, LABEL)
    train_df, scored_df = run_concurrently(
        spark,
        lambda: fill_default_scores(
            build_training_matrix(run.inputs, scorers, run.matrix_path),
            get_default_scores(scorers),
        ),
        lambda: checkpointed(
            sort_merge_join(score_matrix(holdout_df, scorers), labels_df, APPLICANT_ID)
        ),
    )

    blenders = map_concurrently(
        spark,
        lambda method: fit_blender(train_df, SCORES, method, budget),
        BLEND_METHODS,
    )
    for method, blender in zip(BLEND_METHODS, blenders):
        scored_df = blender.predict(scored_df, method)
    scored_df = with_columns(
        scored_df,
        constant=number(aggregate(train_df, [], rate=f"avg({LABEL})").first().rate),
    )

    model_cols = [*SCORES, *BLEND_METHODS, "constant"]
    predictions_df = unpivot_numeric(
        checkpointed(scored_df), [LABEL], "model", model_cols, pad=True
    )
    errors_df = squared_error(predictions_df, LABEL, "value", ["model"])
    report_df = errors_df.join(
        ranking_metrics(predictions_df, LABEL, "value", ["model"]), "model"
    )
    return project(
        report_df,
        ["model"],
        holdout_rows="rows_used",
        defaults="positives",
        mse="mse",
        roc_auc="roc_auc",
    )


def forest_search_report(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Report the candidate and best hyperparameters of the seven forests, tuning and saving any that are missing."""
    scorers = Run.at(
        spark, data_dir, model_dir, budget=budget, scorers=FOREST_SCORERS
    ).train_scorers()
    return spark.createDataFrame(
        [
            (output, *astuple(scorer.search_report(output)))
            for scorer in scorers
            for output in scorer.outputs
        ],
        """scorer string, training_rows bigint, folds int, trees array<int>, split_features array<int>,
           cv_mse array<double>, best_setting int""",
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = NO_SEARCH,
) -> DataFrame:
    """Return the feature importances of the seven forests, training any that are not saved yet."""
    scorers = Run.at(
        spark, data_dir, model_dir, budget=budget, scorers=FOREST_SCORERS
    ).train_scorers()
    importance_rows = [
        (output, feature, importance)
        for scorer in scorers
        for output, forest in scorer.forests.items()
        for feature, importance in forest.importances().items()
    ]
    return spark.createDataFrame(
        importance_rows, "scorer string, feature string, importance double"
    )
