"""Incremental bureau tables that handle new, late-arriving, corrected and deleted reports."""

import logging
from datetime import datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.features.bureau import fit_bureau_encoder, roll_up_bureau
from riskloom.functions.literals import quoted
from riskloom.incremental.contributions import IncrementalTableSpec
from riskloom.incremental.loads import (
    DEFAULT_CUTOFF,
    QUARTERLY_LOADS,
    Load,
    split_loads_at,
)
from riskloom.incremental.manifest import Manifest
from riskloom.operators.encoding import CategoryEncoder
from riskloom.operators.frames import (
    aggregate,
    with_columns,
    project,
    union_all,
    move_columns_first,
)
from riskloom.operators.joins import build_id_filter, restrict
from riskloom.sources.inputs import Inputs
from riskloom.sources.schemas import APPLICANT_ID, RECEIVED_AT, CREDIT_ID
from riskloom.storage.table_store import TableStore
from riskloom.storage.workspace import checkpointed, resolve_output_dir, scratch_scope

log = logging.getLogger(__name__)

# Sort columns for picking a credit's latest report. The remaining columns break ties, in schema order.
RECENCY_COLUMNS = (RECEIVED_AT, "days_credit_update")


class BureauHistory(NamedTuple):
    """Manifests for bureau credits, keyed by applicant, and their monthly balances, keyed by credit."""

    credits: Manifest
    months: Manifest

    @classmethod
    def open(cls, inputs: Inputs, load_expr: str, manifest_dir: str) -> "BureauHistory":
        """Open and refresh both manifests."""
        return cls(
            *run_concurrently(
                inputs.spark,
                lambda: Manifest(
                    inputs, "bureau", APPLICANT_ID, load_expr, manifest_dir
                ),
                lambda: Manifest(
                    inputs, "bureau_balance", CREDIT_ID, load_expr, manifest_dir
                ),
            )
        )

    def concerned(
        self, applicants_df: DataFrame, credit_ids_df: DataFrame
    ) -> DataFrame:
        """Return the union of the given applicants and the holders of the given credits. Both must be distinct."""
        credit_holders_df = build_id_filter(checkpointed(credit_ids_df))(
            self.credits.rows()
        ).select(APPLICANT_ID)
        return checkpointed(applicants_df.union(credit_holders_df).dropna().distinct())

    def rows_of(self, applicants_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all credits of the given applicants and all monthly balances of those credits."""
        credits = checkpointed(self.credits.rows_of(build_id_filter(applicants_df)))
        return credits, self.months.rows_of(
            build_id_filter(checkpointed(credits.select(CREDIT_ID).distinct()))
        )


def _is_merged(history: BureauHistory, load: Load, checkpoints: list | None) -> bool:
    return checkpoints is not None and all(
        manifest.is_merged(load, checkpoint)
        for manifest, checkpoint in zip(history, checkpoints)
    )


def store_initial_features(
    store: TableStore, history: BureauHistory, load: Load
) -> None:
    """Write the ``features`` table and encoder for the initial load, unless they are already up to date.

    The encoder is fitted on this load, so any change to the load triggers a full rebuild of the features.
    """
    if (baseline := store.mark_of("baseline")) is not None:
        if baseline["load"] == load.name and _is_merged(
            history, load, baseline["marks"]
        ):
            return
        log.warning(
            "the bureau rows of the load %s have changed, so codes and features are built anew",
            load.name,
        )
    credits, balances = (manifest.rows(load) for manifest in history)
    checkpoint = {
        "load": load.name,
        "marks": [manifest.mark(load) for manifest in history],
        "encoder": f"encoders/{uuid4().hex}",
    }
    with store.loading("baseline", checkpoint, afresh=True):
        encoder = fit_bureau_encoder(credits)
        encoder.save(store.spark, f"{store.folder}/{checkpoint['encoder']}")
        store.upsert(
            "features",
            with_columns(roll_up_bureau(credits, balances, encoder), action="'keep'"),
            [APPLICANT_ID],
        )


def _classify_merge_actions(
    credits: DataFrame, balances: DataFrame, initial_load: Load
) -> DataFrame:
    """Classify each applicant as ``keep``, ``update`` or ``insert`` based on the rows after the initial load."""
    incremental_load = Load(start=initial_load.end)
    updated_credits_df = restrict(
        credits,
        checkpointed(incremental_load.of(balances).select(CREDIT_ID).distinct()),
    )
    credits_by_flag = {
        "true": initial_load.of(credits),
        "false": incremental_load.of(credits).union(updated_credits_df),
    }
    action_expr = "CASE WHEN bool_and(is_first) THEN 'keep' WHEN bool_or(is_first) THEN 'update' ELSE 'insert' END"
    flagged_df = union_all(
        project(df, [APPLICANT_ID], is_first=flag)
        for flag, df in credits_by_flag.items()
    )
    return aggregate(flagged_df, [APPLICANT_ID], action=action_expr)


def refresh_features(store: TableStore, history: BureauHistory, load: Load) -> None:
    """Recompute features for applicants whose credits or monthly balances changed in an incremental load.

    A credit's status is averaged over all its months, so affected applicants are recomputed from their full history,
    or deleted if no rows remain. The stored encoder is reused because the models were trained on its codes.
    """
    if _is_merged(history, load, checkpoints := store.mark_of(load.name)):
        return
    changed_key_dfs = (
        manifest.changed_keys(load, checkpoint)
        for manifest, checkpoint in zip(history, checkpoints or [None, None])
    )
    affected_applicants_df = history.concerned(*changed_key_dfs)
    baseline = store.mark_of("baseline")
    credits, balances = history.rows_of(affected_applicants_df)
    encoder = CategoryEncoder.load(store.spark, f"{store.folder}/{baseline['encoder']}")
    features_df = roll_up_bureau(credits, balances, encoder)
    actions_df = _classify_merge_actions(
        credits, balances, Load.named(baseline["load"])
    )
    with store.loading(load.name, [manifest.mark(load) for manifest in history]):
        store.replace(
            "features",
            features_df.join(actions_df, APPLICANT_ID),
            [APPLICANT_ID],
            affected_applicants_df,
        )


def bureau_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update stored bureau features with new credits and late-arriving statuses, for affected applicants only.

    ``action`` records how the rows at or after the cutoff changed the features built from the earlier rows.
    """
    store = TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/bureau_refresh")
    with scratch_scope(spark):
        history = BureauHistory.open(
            Inputs(spark, data_dir), split_loads_at(cutoff), store.folder
        )
        store_initial_features(store, history, Load(end=cutoff))
        refresh_features(store, history, Load(start=cutoff))
    return move_columns_first(store.read("features"), [APPLICANT_ID, "action"])


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    sort_columns = [
        *RECENCY_COLUMNS,
        *(
            column
            for column in reports.columns
            if column not in (CREDIT_ID, *RECENCY_COLUMNS)
        ),
    ]
    return aggregate(
        reports,
        [CREDIT_ID],
        report=f"max(struct({', '.join(map(quoted, sort_columns))}))",
    )


def _get_latest_across_loads(credits: DataFrame) -> DataFrame:
    return with_columns(credits, report="array_max(map_values(by_load).report)")


# Reports are totally ordered, so merging is idempotent and independent of load order. The latest report from each
# load is retained so that a credit falls back to an earlier report when a later one is deleted.
CREDITS_TABLE = IncrementalTableSpec(
    "credits", CREDIT_ID, _get_latest_reports, _get_latest_across_loads
)


def bureau_latest_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest report for each bureau credit, deduplicating repeated and corrected reports."""
    store = TableStore(spark, f"{resolve_output_dir(spark, output_dir)}/bureau_latest")
    inputs = Inputs(spark, data_dir)
    with scratch_scope(spark):
        CREDITS_TABLE.follow(
            store, Manifest(inputs, "bureau", CREDIT_ID, QUARTERLY_LOADS, store.folder)
        )
        return project(
            store.read("credits").select(CREDIT_ID, "report.*"),
            inputs["bureau"].columns,
        )
