"""Recurring production job that incrementally updates features, scores and the submission using fixed models."""

import logging

from pyspark.sql import DataFrame

from riskloom.functions.literals import quoted
from riskloom.incremental.applicants import ScoringInputs
from riskloom.operators.frames import with_columns, project
from riskloom.operators.joins import sort_merge_join
from riskloom.plans.run import Run
from riskloom.scoring.ensemble import Ensemble, blender_name
from riskloom.scoring.history import HistoryScorer
from riskloom.scoring.refusal import RefusalScorer
from riskloom.scoring.submission import write_submission
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, LABEL, MODEL_INPUTS
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, scratch_scope

log = logging.getLogger(__name__)


def _rescore_applicants(inputs: Inputs, ensemble: Ensemble) -> DataFrame:
    """Compute applicant scores and their blend from the inputs, with each history's features as a struct column."""
    scorers, feature_tables = [], []
    for scorer in ensemble.refreshed(inputs).scorers:
        if isinstance(scorer, HistoryScorer | RefusalScorer):
            scorer = scorer.with_features(checkpointed(scorer.features))
            struct_sql = f"struct({', '.join(map(quoted, scorer.features.drop(APPLICANT_ID).columns))})"
            feature_tables.append(
                project(
                    scorer.features,
                    [APPLICANT_ID],
                    **{f"{scorer.name}_features": struct_sql},
                )
            )
        scorers.append(scorer)
    scored = ensemble.with_scorers(scorers).score(
        inputs["application_test"].drop(LABEL)
    )
    for features in feature_tables:
        scored = sort_merge_join(scored, features, APPLICANT_ID, "left")
    return scored


def _with_merge_actions(
    scored: DataFrame, store: TableStore, affected_ids: DataFrame
) -> DataFrame:
    """Add the merge ``action`` and ``first_blend`` columns to the rescored rows of the affected applicants."""
    if not store.has_table("applicants"):
        return with_columns(scored, action="'keep'", first_blend="blend")
    existing = store.read("applicants", only=affected_ids).select(
        APPLICANT_ID, "action", "first_blend"
    )
    return with_columns(
        sort_merge_join(scored, existing, APPLICANT_ID, "left"),
        action="IF(action != 'insert', 'update', 'insert')",
    )


def _merge_applicants(store: TableStore, run: Run, model_version: str) -> None:
    """Upsert or delete applicants whose input rows changed. A model or column change triggers a full refresh."""
    sources = ScoringInputs(run.inputs, store.folder)
    fingerprint = {"models": model_version, "columns": sources.columns}
    watermarks = (
        store.mark_of("inputs") if store.mark_of("basis") == fingerprint else None
    )
    if watermarks is not None and not sources.changed_tables(watermarks):
        return
    if watermarks is None and store.has_table("applicants"):
        log.warning(
            "the models or the columns of an input have changed, so all applicants are scored anew"
        )
    sources.require_unique()
    affected_ids = sources.concerned(watermarks)
    with store.loading("inputs", sources.marks, afresh=watermarks is None):
        store.note("basis", fingerprint)
        if watermarks is None or not affected_ids.isEmpty():
            scored = _rescore_applicants(
                sources.of(affected_ids),
                Ensemble.load(run.models, "kernel", run.scorers),
            )
            store.replace(
                "applicants",
                _with_merge_actions(scored, store, affected_ids),
                [APPLICANT_ID],
                affected_ids,
            )


def refresh_submission(run: Run) -> DataFrame:
    """Ingest inserted, updated and deleted rows, rescore the affected applicants, and overwrite the submission.

    Models are fitted only if none are saved. Rerun on the same directories whenever the inputs change, or after
    an interruption. For Parquet inputs, only new files and files containing rows of the affected applicants are
    read; a run that detects no changes reads none of their rows and leaves the stored table unchanged.

    Returns the stored rows of the current applicants with the scaled score ``preds``. ``first_blend`` is the blend
    from the first run with these models, and ``action`` records the change since then: keep, update or insert.
    """
    spark = run.inputs.spark
    model_name = blender_name("kernel", run.scorers)
    if not run.models.has(model_name):
        # Validate the inputs first to fail fast, since training is slow.
        run.inputs.tables(MODEL_INPUTS)
        run.inputs.require_unique("application_test")
        run.fit_ensemble(scorers=run.update_scorers())

    store = TableStore(spark, f"{run.output_dir}/applicant_scores")
    with scratch_scope(spark):
        _merge_applicants(store, run, run.models.current(model_name)["version"])
    scaled = write_submission(
        store.read("applicants").select(APPLICANT_ID, "blend"), run.submission_path
    )
    return sort_merge_join(store.read("applicants"), scaled.drop("blend"), APPLICANT_ID)
