"""Production pipelines: fit the ensemble, score applicants for a submission, and replace a scorer."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.concurrency import map_concurrently
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import project, stack
from riskloom.operators.joins import sort_merge_join
from riskloom.plans.run import Run
from riskloom.scoring.history import CardScorer
from riskloom.scoring.matrix import SCORES, audit_matrix
from riskloom.scoring.submission import read_submission
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    RECEIVED_AT,
    LABEL,
    MODEL_INPUTS,
)
from riskloom.storage.workspace import scratch_scope

OLD_CARDS_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def default_risk_end_to_end(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    mode: str = "actual",
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Read the eight inputs, train six scorers and the blender, and write one risk score per applicant.

    Inputs are validated before training starts. A rerun with the same model directory reuses
    every completed scorer unless its training data or the search budget has changed.
    Returns the submission as written.
    """
    run = Run.at(spark, data_dir, model_dir, output_dir, budget)
    with scratch_scope(spark):
        run.inputs.tables(MODEL_INPUTS)
        has_labels = LABEL in run.applications(mode).columns
        map_concurrently(spark, run.inputs.require_unique, APPLICATION_TABLES.values())

        run.fit_ensemble(scorers=run.update_scorers())
        if (
            incomplete_scores := audit_matrix(spark, run.matrix_path)
            .where("has_missing = 1")
            .collect()
        ):
            raise RuntimeError(
                f"the score matrix lacks values of {', '.join(row.score_name for row in incomplete_scores)}"
            )
        run.score(mode)
    return read_submission(spark, run.submission_path, has_labels)


def ensemble_fit(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Score the training applicants with the saved scorers, write the score matrix, and fit and save the blender."""
    ensemble, matrix_df = Run.at(
        spark, data_dir, model_dir, output_dir, budget
    ).fit_ensemble()
    return ensemble.blender.predict(matrix_df, "blend")


def ensemble_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Score the new applicants with the saved scorers and blender, and write the submission."""
    run = Run.for_scoring(spark, data_dir, model_dir, output_dir, budget)
    return run.score("actual").rows.withColumnRenamed("preds", LABEL)


def ensemble_replace_scorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = OLD_CARDS_CUTOFF,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Replace a card scorer trained on statements before ``cutoff``, refit the blender, and compare the scores."""
    run = Run.at(spark, data_dir, output_dir=output_dir, budget=budget)
    pre_cutoff_run = run.replacing(
        credit_card_balance=run.inputs["credit_card_balance"].where(
            col(RECEIVED_AT) < cutoff
        )
    )
    if run.models.has(CardScorer.name):
        pre_cutoff_run.train_scorer(CardScorer)
    old_ensemble, _ = pre_cutoff_run.fit_ensemble()
    run.train_scorer(CardScorer)
    new_ensemble, _ = run.fit_ensemble()

    score_cols = [*SCORES, "blend"]
    applications_df = run.applications("actual")
    old_scores_df = project(
        old_ensemble.score(applications_df),
        [APPLICANT_ID],
        **{f"old_{name}": name for name in score_cols},
    )
    score_exprs = {
        name: {"old_score": f"old_{name}", "new_score": name} for name in score_cols
    }
    return stack(
        sort_merge_join(
            new_ensemble.score(applications_df), old_scores_df, APPLICANT_ID
        ),
        [APPLICANT_ID],
        "score_name",
        score_exprs,
    )
