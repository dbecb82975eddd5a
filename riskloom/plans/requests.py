"""On-demand scoring of applicants requested by ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import with_columns, project
from riskloom.operators.joins import build_id_filter, lookup_join
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import get_default_scores, predict_all, score_matrix
from riskloom.scoring.scorer import Scorer
from riskloom.sources.requests import parse_requests
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_KEY
from riskloom.storage.sinks import publish
from riskloom.storage.workspace import checkpointed


def find_invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return a row with a ``reason`` for each parsed request with an unknown mode and each malformed ID ``entry``."""
    request_cols = ["request_id", "score_type"]
    unknown_mode_df = requests_df.where("population IS NULL")
    valid_mode_df = requests_df.where("population IS NOT NULL")
    mode_errors_df = project(
        unknown_mode_df, request_cols, reason="'unknown_mode'", entry="string(NULL)"
    )
    return mode_errors_df.unionByName(
        project(
            valid_mode_df,
            request_cols,
            reason="'not_an_id'",
            entry="explode(bad_entries)",
        )
    )


def score_requests(
    requests_df: DataFrame, applications_df: DataFrame, scorers: Sequence[Scorer]
) -> DataFrame:
    """Return one row of scores per parsed request and ID. Applicants are deduplicated before scoring.

    If an ID is not in its mode's application table, ``known`` is false and the application scores are
    null. History scores are still computed.
    """
    join_keys = list(APPLICATION_KEY)
    requested_df = project(
        requests_df.where("population IS NOT NULL"),
        ["request_id", "population"],
        sk_id_curr="explode(ids)",
    )
    distinct_keys_df = checkpointed(requested_df.select(join_keys).distinct())
    id_filter = build_id_filter(distinct_keys_df.select(APPLICANT_ID).distinct())

    application_scorers = [scorer for scorer in scorers if scorer.reads_form]
    history_scorers = [
        scorer.narrowed_to(id_filter) for scorer in scorers if not scorer.reads_form
    ]
    application_scores_df = with_columns(
        predict_all(
            id_filter(applications_df).join(distinct_keys_df, join_keys, "left_semi"),
            application_scorers,
            join_keys,
        ),
        known="true",
    )
    joined_df = with_columns(
        distinct_keys_df.join(application_scores_df, join_keys, "left"),
        known="known IS NOT NULL",
    )
    responses_df = lookup_join(
        requested_df,
        score_matrix(joined_df, history_scorers, joined_df.columns),
        join_keys,
    )
    return responses_df.select(
        "request_id", APPLICANT_ID, "known", *get_default_scores(scorers)
    )


def score_requested_applicants(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Parse requests that list applicant IDs as text, and score those applicants with the saved scorers.

    Without ``model_dir``, the scorers are trained first as a trial run. Invalid requests and entries are
    quarantined in the ``unanswerable_requests`` table.
    """
    run = Run.at(spark, data_dir, model_dir, output_dir, budget)

    def parse_and_validate_requests() -> DataFrame:
        parsed_df = checkpointed(
            parse_requests(run.inputs["score_requests"]).drop("applicant_ids")
        )
        publish(
            find_invalid_requests(parsed_df), "unanswerable_requests", run.output_dir
        )
        return parsed_df

    requests_df, scorers = run_concurrently(
        spark,
        parse_and_validate_requests,
        run.load_scorers if model_dir else run.train_scorers,
    )
    return score_requests(requests_df, run.inputs.applications(), scorers)
