"""Fairness audit: the ensemble's decline rates and error metrics by applicant segment."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import quoted
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    project,
    stack,
    union_tagged,
)
from riskloom.operators.joins import sort_merge_join
from riskloom.operators.metrics import ranking_metrics
from riskloom.operators.ranking import with_running_totals
from riskloom.plans.evaluation import with_holdout
from riskloom.plans.run import Run
from riskloom.reports.default_rates import get_usable_histories
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.storage.sinks import publish
from riskloom.storage.workspace import checkpointed, resolve_output_dir, scratch_scope

DECLINED_SHARE = Fraction(1, 5)
DAYS_PER_DECADE = 3652.5

# Segmentation attributes: three model inputs, plus the number of history sources to identify thin credit files.
AUDIT_ATTRIBUTES = {
    "code_gender": "code_gender",
    "name_family_status": "name_family_status",
    "age": f"10 * floor(-double(days_birth) / {DAYS_PER_DECADE})",
    "histories": "coalesce(histories, 0)",
}


def assign_segments(applications_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Return each applicant's label and a string segment column for each of the ``AUDIT_ATTRIBUTES``."""
    history_ids_df = union_tagged(
        "source",
        {
            name: df.select(APPLICANT_ID)
            for name, df in get_usable_histories(inputs).items()
        },
    )
    source_counts_df = aggregate(
        history_ids_df, [APPLICANT_ID], histories="count(DISTINCT source)"
    )
    segment_exprs = {
        name: f"coalesce(string({expr}), 'unknown')"
        for name, expr in AUDIT_ATTRIBUTES.items()
    }
    return project(
        sort_merge_join(applications_df, source_counts_df, APPLICANT_ID, "left"),
        [APPLICANT_ID, LABEL],
        **segment_exprs,
    )


def decline_riskiest(
    blended_df: DataFrame, decline_rate: Fraction = DECLINED_SHARE
) -> DataFrame:
    """Add ``is_declined``, true for the top ``decline_rate`` of rows by ``blend``, rounded down. Ties go by lowest ID."""
    keyed_df = with_columns(blended_df, _batch="0", _safety="-blend")
    ranked_df = with_running_totals(
        keyed_df, ["_batch"], ["_safety", APPLICANT_ID], _rows="1"
    )
    quota_expr = (
        f"_rows_total * {decline_rate.numerator} DIV {decline_rate.denominator}"
    )
    return project(
        ranked_df, blended_df.columns, is_declined=f"_rows_before < {quota_expr}"
    )


def compare_segments(
    decisions_df: DataFrame, attribute_cols: Sequence[str]
) -> DataFrame:
    """Compute decline and error metrics for each segment of ``attribute_cols``, plus an overall ``all`` row.

    ``approval_ratio`` is the segment's approval rate divided by the overall rate. ``false_decline_rate`` is the
    decline rate among applicants who did not default. Metrics that are undefined for a segment are null.
    """
    segment_exprs = {"all": {"segment": "'all'"}} | {
        name: {"segment": quoted(name)} for name in attribute_cols
    }
    stacked_df = stack(
        decisions_df, [LABEL, "blend", "is_declined"], "attribute", segment_exprs
    )
    group_cols = ["attribute", "segment"]
    counts_df = aggregate(
        stacked_df,
        group_cols,
        applicants="count(*)",
        defaults=f"count_if({LABEL} = 1)",
        declined="count_if(is_declined)",
        wrongly_declined=f"count_if(is_declined AND {LABEL} = 0)",
        mse=f"avg(pow({LABEL} - blend, 2))",
    )
    total_count, approved_count = decisions_df.selectExpr(
        "count(*)", "count_if(NOT is_declined)"
    ).first()
    return project(
        counts_df.join(
            ranking_metrics(stacked_df, LABEL, "blend", group_cols), group_cols
        ),
        [*group_cols, "applicants", "defaults", "declined", "wrongly_declined"],
        approval_ratio=f"try_divide((applicants - declined) / applicants, try_divide({approved_count}, {total_count}))",
        false_decline_rate="try_divide(wrongly_declined, applicants - defaults)",
        mse="mse",
        roc_auc="roc_auc",
    )


def score_fairness_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Compare the ensemble's declines and errors across gender, age, family status and thin credit files.

    A fifth of the training applicants is held out from training, and the riskiest fifth of that holdout is declined.
    Each holdout applicant's blended score, decision and segments are written to the ``fairness_evidence`` table.
    """
    audit_dir = resolve_output_dir(spark, output_dir)
    with scratch_scope(spark):
        run = with_holdout(
            Run.at(spark, data_dir, resolve_output_dir(spark), audit_dir, budget)
        )
        run.fit_ensemble()
        blended_df = checkpointed(
            run.ensemble()
            .score(run.applications("actual"))
            .select(APPLICANT_ID, "blend")
        )
        decisions_df = sort_merge_join(
            decline_riskiest(blended_df),
            assign_segments(run.applications("test"), run.inputs),
            APPLICANT_ID,
        )
        evidence_df = publish(decisions_df, "fairness_evidence", audit_dir)
    return compare_segments(evidence_df, list(AUDIT_ATTRIBUTES))
