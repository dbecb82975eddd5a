"""Alternative blending strategies: a single tree, a random forest, a custom scorer and out-of-fold stacking."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.models.kernel import KernelRegression
from riskloom.models.search import (
    NO_SEARCH,
    QUICK_SEARCH,
    SearchBudget,
    out_of_fold_predictions,
)
from riskloom.operators.frames import with_columns
from riskloom.plans.evaluation import FOLD_EXPR
from riskloom.plans.run import Run
from riskloom.scoring.category_rate import OccupationScorer
from riskloom.scoring.ensemble import (
    STANDARD_SCORERS,
    get_default_scores,
    build_labelled_matrix,
)
from riskloom.scoring.forest_scorer import ForestScorer
from riskloom.scoring.matrix import SCORES, join_scores, fill_default_scores
from riskloom.scoring.scorer import Scorer
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_KEY, LABEL
from riskloom.storage.workspace import resolve_output_dir


def _blend_all_applicants(run: Run, method: str) -> DataFrame:
    ensemble, _ = run.fit_ensemble(method)
    return ensemble.score(run.inputs.applications(), APPLICATION_KEY)


def tree_blend(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Blend the eight scores with a single regression tree, and save the model."""
    return _blend_all_applicants(
        Run.at(spark, data_dir, model_dir, budget=budget), "tree"
    )


def forest_blend(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Blend the eight scores with a tuned random forest, and save the model."""
    return _blend_all_applicants(
        Run.at(spark, data_dir, model_dir, budget=budget), "forest"
    )


def custom_scorer_blend(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Add an occupation scorer to the ensemble through the ``Scorer`` interface, and blend all nine scores."""
    run = Run.at(
        spark,
        data_dir,
        model_dir,
        budget=budget,
        scorers=(*STANDARD_SCORERS, OccupationScorer),
    )
    return _blend_all_applicants(run, "kernel").select(
        *APPLICATION_KEY, *OccupationScorer.outputs, "blend"
    )


def _out_of_fold_scores(run: Run, scorer_cls: type[Scorer]) -> list[DataFrame]:
    """Return out-of-fold scores for the training applicants, one DataFrame per scorer output."""
    spark = run.inputs.spark
    if not issubclass(scorer_cls, ForestScorer):
        # The refusal model is not trained on the default label, so one fit covers all folds.
        return [run.train_scorer(scorer_cls).predict(run.inputs.labels().drop(LABEL))]
    labelled_df, feature_cols = scorer_cls.prepare(
        run.inputs, resolve_output_dir(spark)
    )

    def predict(output_col: str) -> DataFrame:
        params = run.budget.draw(scorer_cls.split_features[output_col])[0]
        return out_of_fold_predictions(
            labelled_df, feature_cols[output_col], params, FOLD_EXPR
        ).withColumnRenamed("prediction", output_col)

    return map_concurrently(spark, predict, scorer_cls.outputs)


def out_of_fold_stacking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: SearchBudget = NO_SEARCH,
) -> DataFrame:
    """Fit the blender on out-of-fold scores, which avoids the optimistic bias of in-sample scores.

    The forests use the budget's first hyperparameter candidate, since tuning on all folds would leak labels.
    """
    run = Run.at(spark, data_dir, resolve_output_dir(spark), output_dir, budget)
    labels_df = run.inputs.labels()
    dfs_per_scorer = map_concurrently(
        spark, lambda scorer_cls: _out_of_fold_scores(run, scorer_cls), STANDARD_SCORERS
    )
    scores_df = join_scores(labels_df.drop(LABEL), chain.from_iterable(dfs_per_scorer))

    default_scores = get_default_scores(STANDARD_SCORERS)
    labelled_df = build_labelled_matrix(
        scores_df, labels_df, default_scores, f"{run.output_dir}/out_of_fold_matrix"
    )
    matrix_df = with_columns(
        fill_default_scores(labelled_df, default_scores), fold=FOLD_EXPR
    ).select(APPLICANT_ID, LABEL, "fold", *SCORES)
    return KernelRegression.fit(matrix_df, SCORES).predict(matrix_df, "blend")
