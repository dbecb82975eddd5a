"""Reason codes: the sources that increased an applicant's risk score, and the top feature of each."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.functions.literals import number, quoted, text
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    project,
    stack,
    union_tagged,
)
from riskloom.operators.joins import sort_merge_join
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import Ensemble, get_default_scores, predict_all
from riskloom.scoring.matrix import fill_default_scores
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.storage.workspace import checkpointed

MAX_REASONS = 3
NO_HISTORY = "no_history"


def compute_source_lifts(scored_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute ``lift`` per applicant and ``source``: the drop in ``blend`` when that score is set to its baseline."""
    baselines = ensemble.usual_scores
    source_exprs = {
        name: {"source_score": quoted(name), "usual_score": number(mean)}
        for name, mean in baselines.items()
    }
    stacked_df = stack(scored_df, scored_df.columns, "source", source_exprs)
    ablated_df = with_columns(
        stacked_df,
        **{
            name: f"IF(source = {text(name)}, usual_score, {quoted(name)})"
            for name in baselines
        },
    )
    return project(
        ensemble.blender.predict(ablated_df, "blend_if_usual"),
        [APPLICANT_ID, "source", "source_score", "usual_score"],
        lift="blend - blend_if_usual",
        defaulted="array_contains(defaulted_scores, source)",
    )


def find_top_features(
    applications_df: DataFrame, reasons_df: DataFrame, ensemble: Ensemble
) -> DataFrame:
    """Return the ``feature`` with the largest positive effect for each applicant and source in ``reasons_df``."""
    scorer_by_source = {
        output: scorer for scorer in ensemble.scorers for output in scorer.outputs
    }

    def get_positive_effects(source: str) -> DataFrame:
        matched_df = sort_merge_join(
            applications_df,
            reasons_df.where(f"source = {text(source)}"),
            APPLICANT_ID,
            "left_semi",
        )
        return (
            scorer_by_source[source]
            .feature_effects(matched_df, source)
            .where("effect > 0")
        )

    effects_df = union_tagged(
        "source",
        dict(
            zip(
                scorer_by_source,
                map_concurrently(
                    reasons_df.sparkSession, get_positive_effects, scorer_by_source
                ),
            )
        ),
    )
    return aggregate(
        effects_df,
        [APPLICANT_ID, "source"],
        feature="max(struct(effect, feature)).feature",
    )


def explain(
    applications_df: DataFrame, ensemble: Ensemble, max_reasons: int = MAX_REASONS
) -> DataFrame:
    """Return each applicant's ``blend`` and up to ``max_reasons`` sources that increased it, ranked by lift.

    ``feature`` is ``no_history`` when the lift comes from the source's default score. An applicant with
    no positive lift gets a single row with null reason columns.
    """
    default_scores = get_default_scores(ensemble.scorers)
    missing_sources_sql = ", ".join(
        f"IF({quoted(name)} IS NULL, {text(name)}, NULL)" for name in default_scores
    )
    raw_scores_df = with_columns(
        predict_all(applications_df, ensemble.scorers),
        defaulted_scores=f"array_compact(array({missing_sources_sql}))",
    )
    scored_df = checkpointed(
        ensemble.blender.predict(
            fill_default_scores(raw_scores_df, default_scores), "blend"
        )
    )

    rank_expr = (
        f"row_number() OVER (PARTITION BY {APPLICANT_ID} ORDER BY lift DESC, source)"
    )
    ranked_df = with_columns(
        compute_source_lifts(scored_df, ensemble), reason_rank=rank_expr
    )
    top_sources_df = checkpointed(
        ranked_df.where(f"reason_rank <= {max_reasons} AND lift > 0")
    )

    reasons_df = sort_merge_join(
        top_sources_df,
        find_top_features(applications_df, top_sources_df, ensemble),
        [APPLICANT_ID, "source"],
        "left",
    )
    return project(
        sort_merge_join(
            scored_df.select(APPLICANT_ID, "blend"), reasons_df, APPLICANT_ID, "left"
        ),
        [
            APPLICANT_ID,
            "blend",
            "reason_rank",
            "source",
            "source_score",
            "usual_score",
            "lift",
        ],
        feature=f"IF(defaulted, {text(NO_HISTORY)}, feature)",
    )


def score_explanations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Return the sources and features that increased each new applicant's score most, for use as decline reasons."""
    run = Run.for_scoring(spark, data_dir, model_dir, None, budget)
    return explain(run.applications("actual"), run.ensemble())
