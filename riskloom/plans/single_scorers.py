"""Pipelines that train and save individual scorers, then score all applicants with the reloaded models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.features.previous import filter_final_applications
from riskloom.functions.literals import number
from riskloom.incremental.loads import Load
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import aggregate, project
from riskloom.plans.run import Run
from riskloom.scoring.application import ApplicationScorer
from riskloom.scoring.history import (
    BureauScorer,
    CardScorer,
    HistoryScorer,
    InstallmentScorer,
    PosScorer,
)
from riskloom.scoring.refusal import RefusalScorer, log_prediction_error
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_KEY

TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def application_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Train, save and apply the three application forests, producing document, property and general risk scores."""
    run = Run.at(spark, data_dir, model_dir, budget=budget)
    applications_df = run.inputs.applications()
    run.inputs.require_unique("application_test")
    scorer = run.train_scorer(ApplicationScorer)
    return scorer.score(applications_df).select(*APPLICATION_KEY, *scorer.outputs)


def _score_with_history_scorer(run: Run, scorer_cls: type[HistoryScorer]) -> DataFrame:
    scorer, applications_df = run_concurrently(
        run.inputs.spark, lambda: run.train_scorer(scorer_cls), run.inputs.applications
    )
    return project(
        scorer.predict(applications_df.select(*APPLICATION_KEY)),
        APPLICATION_KEY,
        has_history=f"{scorer.output} IS NOT NULL",
        score=f"coalesce({scorer.output}, {number(scorer.default)})",
    )


def bureau_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Train and save a forest on bureau credits, and score each applicant (0.5 if they have no history)."""
    return _score_with_history_scorer(
        Run.at(spark, data_dir, model_dir, budget=budget), BureauScorer
    )


def card_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Train and save a forest on monthly card balances, and score each applicant (0.5 if they have no history)."""
    return _score_with_history_scorer(
        Run.at(spark, data_dir, model_dir, budget=budget), CardScorer
    )


def pos_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Train and save a forest on monthly loan balances, and score each applicant (0.5 if they have no history)."""
    return _score_with_history_scorer(
        Run.at(spark, data_dir, model_dir, budget=budget), PosScorer
    )


def installment_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Train and save a forest on installment payments, and score each applicant (0.5 if they have no history)."""
    return _score_with_history_scorer(
        Run.at(spark, data_dir, model_dir, budget=budget), InstallmentScorer
    )


def previous_application_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train and save the refusal model, and score applicants by their previous applications' predicted refusal rate."""
    run = Run.at(spark, data_dir, model_dir)
    scorer, applications_df = run_concurrently(
        spark, lambda: run.train_scorer(RefusalScorer), run.inputs.applications
    )
    return project(
        applications_df.select(*APPLICATION_KEY).join(
            scorer.features, APPLICANT_ID, "left"
        ),
        APPLICATION_KEY,
        earlier_count="coalesce(earlier_count, 0)",
        score=f"coalesce(prev_app, {number(scorer.default)})",
    )


def score_new_batch(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Score all applicants with application and refusal scorers trained only on rows received before ``cutoff``.

    ``new_count`` is the number of previous applications received at or after ``cutoff``.
    """
    run = Run.at(
        spark, data_dir, budget=budget, scorers=[ApplicationScorer, RefusalScorer]
    )
    run.inputs.require_unique("application_test")
    tables = run.inputs.tables(["application_train", "previous_application"])
    run.replacing(
        **{name: Load(end=cutoff).of(df) for name, df in tables.items()}
    ).train_scorers()

    application_scorer, refusal_scorer = run.load_scorers()
    log_prediction_error(refusal_scorer.model, refusal_scorer.earlier)
    post_cutoff_df = filter_final_applications(
        Load(start=cutoff).of(tables["previous_application"])
    )
    refusal_features_df = refusal_scorer.features.join(
        aggregate(post_cutoff_df, [APPLICANT_ID], new_count="count(*)"),
        APPLICANT_ID,
        "left",
    )
    return project(
        application_scorer.score(run.inputs.applications()).join(
            refusal_features_df, APPLICANT_ID, "left"
        ),
        [*APPLICATION_KEY, *application_scorer.outputs],
        earlier_count="coalesce(earlier_count, 0)",
        new_count="coalesce(new_count, 0)",
        prev_app=f"coalesce(prev_app, {number(refusal_scorer.default)})",
    )
