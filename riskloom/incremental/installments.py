"""Incremental updates of payment-delay features and scores from new and corrected payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from riskloom.features.installments import (
    DELAY_COLUMNS,
    MEASURE_COLUMNS,
    payment_totals,
    with_delay_features,
)
from riskloom.functions.literals import number, quoted
from riskloom.incremental.contributions import IncrementalTableSpec
from riskloom.incremental.loads import (
    DEFAULT_CUTOFF,
    QUARTERLY_LOADS,
    SINGLE_LOAD,
    Load,
    split_loads_at,
)
from riskloom.incremental.manifest import ChangeSet, Manifest
from riskloom.models.search import QUICK_SEARCH, SearchBudget
from riskloom.operators.frames import with_columns, project
from riskloom.plans.run import Run
from riskloom.scoring.history import InstallmentScorer
from riskloom.scoring.matrix import fill_default_scores
from riskloom.scoring.model_store import get_scorer_version
from riskloom.sources.inputs import Inputs
from riskloom.sources.payment_files import ingest_files
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, resolve_output_dir, scratch_scope

# The merge action that the "new" load applied to an applicant's row, relative to the "old" load.
_MERGE_ACTION_SQL = "CASE WHEN by_load['new'] IS NULL THEN 'keep' WHEN by_load['old'] IS NULL THEN 'insert' ELSE 'update' END"


def _combine_delays_across_loads(applicants: DataFrame) -> DataFrame:
    sum_exprs = {
        field.name: f"""aggregate(
            map_values(by_load).{quoted(field.name)}, CAST(0 AS {field.dataType.simpleString()}), (sum, x) -> sum + x
        )"""
        for field in applicants.schema["by_load"].dataType.valueType
        if isinstance(field.dataType, NumericType)
    }
    return with_delay_features(with_columns(applicants, **sum_exprs))


def _aggregate_payments_with_arrival(payments: DataFrame) -> DataFrame:
    return payment_totals(payments, last_received_at=f"max({RECEIVED_AT})")


DELAYS_TABLE = IncrementalTableSpec(
    "delays", APPLICANT_ID, payment_totals, _combine_delays_across_loads
)
DATED_DELAYS_TABLE = IncrementalTableSpec(
    "delays",
    APPLICANT_ID,
    _aggregate_payments_with_arrival,
    _combine_delays_across_loads,
)


def installment_features_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored payment-delay table by merging each new, corrected or deleted quarter.

    Only new files and files that contain an affected quarter are read.
    """
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/installment_loads"
    )
    with scratch_scope(spark):
        manifest = Manifest(
            Inputs(spark, data_dir),
            "installments_payments",
            APPLICANT_ID,
            QUARTERLY_LOADS,
            store.folder,
        )
        DATED_DELAYS_TABLE.follow(store, manifest)
    return project(
        store.read("delays"),
        [APPLICANT_ID, *DELAY_COLUMNS, "payment_rows"],
        loads="size(by_load)",
        last_received_at="array_max(map_values(by_load).last_received_at)",
    )


def merge_payment_files(store: TableStore, lines: DataFrame) -> None:
    """Merge the accepted lines of new and corrected files, and record those files in the same open transaction."""
    affected_ids = checkpointed(ingest_files(store, lines))
    accepted_df = store.read("payments", only=affected_ids).select(
        APPLICANT_ID, *MEASURE_COLUMNS
    )
    DELAYS_TABLE.merge(store, "new", accepted_df, affected_ids)


def payment_files_feature_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly delivered payment files into the stored payment-delay features, each file exactly once."""
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/installment_files"
    )
    inputs = Inputs(spark, data_dir)
    with scratch_scope(spark):
        payments_manifest = Manifest(
            inputs, "installments_payments", APPLICANT_ID, SINGLE_LOAD, store.folder
        )
        if not payments_manifest.is_merged(Load(), store.mark_of("old")):
            changes = payments_manifest.change(Load(), store.mark_of("old"))
            with store.loading("old", changes.mark):
                DELAYS_TABLE.merge(
                    store,
                    "old",
                    changes.rows.select(APPLICANT_ID, *MEASURE_COLUMNS),
                    changes.keys,
                )
        lines_manifest = Manifest(
            inputs, "payment_file_lines", "file_id", SINGLE_LOAD, store.folder
        )
        if not lines_manifest.is_merged(Load(), store.mark_of("new")):
            changes = lines_manifest.change(Load(), store.mark_of("new"))
            with store.loading("new", changes.mark):
                merge_payment_files(store, changes.rows)
    merged_df = with_columns(
        store.read("delays"),
        action=_MERGE_ACTION_SQL,
        new_rows="coalesce(by_load['new'].payment_rows, 0)",
    )
    return merged_df.select(APPLICANT_ID, "action", "new_rows", *DELAY_COLUMNS)


def rescore(
    store: TableStore, scorer: InstallmentScorer, load_name: str, changes: ChangeSet
) -> None:
    """Merge payments and rescore their applicants in an open transaction. ``old_score`` keeps the initial score."""
    features = DELAYS_TABLE.merge(store, load_name, changes.rows, changes.keys)
    scores = fill_default_scores(
        scorer.forest.predict(features, "new_score"), {"new_score": scorer.default}
    )
    if store.has_table("scores"):
        initial_scores = store.read(
            "scores", only=features.select(APPLICANT_ID)
        ).select(APPLICANT_ID, "old_score")
        old_score_expr = f"coalesce(old_score, {number(scorer.default)})"
        scores = with_columns(
            scores.join(initial_scores, APPLICANT_ID, "left"), old_score=old_score_expr
        )
    else:
        scores = with_columns(scores, old_score="new_score")
    store.replace(
        "scores",
        scores.select(APPLICANT_ID, "old_score", "new_score"),
        [APPLICANT_ID],
        changes.keys,
    )


def rescore_changed_applicants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    budget: SearchBudget = QUICK_SEARCH,
) -> DataFrame:
    """Refresh stored scores with the saved model when newer payments arrive or are corrected, without retraining.

    The model is trained on the labels and the payments before the cutoff, and is retrained only if those change.
    """
    store = TableStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/installment_scores"
    )
    run = Run.at(
        spark,
        data_dir,
        output_dir=store.folder,
        budget=budget,
        scorers=[InstallmentScorer],
    )
    old_load = Load(end=cutoff)
    new_load = Load(start=cutoff)
    with scratch_scope(spark):
        manifest = Manifest(
            run.inputs,
            "installments_payments",
            APPLICANT_ID,
            split_loads_at(cutoff),
            store.folder,
        )
        training_run = run.replacing(installments_payments=manifest.rows(old_load))
        training_run.inputs.set_checksum(
            manifest.table, manifest.mark(old_load)["checksum"]
        )
        [scorer] = training_run.update_scorers()
        if store.mark_of("model") != get_scorer_version(scorer):
            with store.loading("model", get_scorer_version(scorer), afresh=True):
                rescore(store, scorer, "old", manifest.change(old_load, None))
        if not manifest.is_merged(new_load, store.mark_of("new")):
            changes = manifest.change(new_load, store.mark_of("new"))
            with store.loading("new", changes.mark):
                rescore(store, scorer, "new", changes)

    scored_df = with_columns(
        store.read("delays").join(store.read("scores"), APPLICANT_ID),
        action=_MERGE_ACTION_SQL,
    )
    return scored_df.select(
        APPLICANT_ID, "action", *DELAY_COLUMNS, "old_score", "new_score"
    )
